from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    make_edge_case_documents,
    generate_text,
)
from zonecast.llm.arrays import ngram_hashes, mix64
from zonecast.llm.fingerprints import OrderMinHash


def brute_force_fingerprint(hasher: OrderMinHash, text: str) -> str:
    kmers = (
        ngram_hashes(np.array([ord(character) for character in text]), hasher.k) >> 32
    )
    occurrences, indexed_kmers = Counter(), []
    for kmer in kmers.tolist():
        indexed_kmers.append(kmer << 32 | occurrences[kmer])
        occurrences[kmer] += 1
    hashes = mix64(np.array(indexed_kmers, np.uint64)).tolist()
    slots = []
    for multiplier in hasher.multipliers().tolist():
        min_hash_positions = sorted(
            range(len(hashes)), key=lambda pos: hashes[pos] * multiplier % 2**32
        )[: hasher.order]
        slots.append(
            f"{ngram_hashes(kmers[sorted(min_hash_positions)], hasher.order)[0] % 2**32:08x}"
        )
    return "".join(slots)


@pytest.mark.parametrize(
    "text",
    [
        "abcdefghij",
        "ab" * 300,
        generate_text(1, 50),
        generate_text(2, 1500),
        "x" * 4104,
        "y" * 4106,
    ],
)
def test_fingerprint_matches_brute_force(text):
    hasher = OrderMinHash(order=3, slots=16, seed=5)
    assert hasher.sign(text, hasher.multipliers()) == brute_force_fingerprint(
        hasher, text
    )


def compute_similarities(
    spark, hasher: OrderMinHash, original: str, texts: list[str]
) -> list[float]:
    fingerprints = hasher.fingerprints(lit(original), "text")
    similarity_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", hasher.likeness(fingerprints[0], fingerprints[1])
    )
    return [similarity for _, similarity in collect_sorted_rows(similarity_df)]


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(3, 600, 10**6)
    variants = [mutate_text(text, 1, n_edits) for n_edits in (0, 6, 60, 200, 600)]
    similarities = compute_similarities(spark, OrderMinHash(slots=512), text, variants)
    assert (
        similarities == sorted(similarities, reverse=True)
        and len(set(similarities)) == 5
    )
    assert similarities[0] == 1 and similarities[1] > 0.85 and similarities[-1] < 0.02


def test_similarity_is_sensitive_to_order_and_repetition_unlike_plain_minhash(spark):
    parts = [generate_text(seed, 150, 10**9) for seed in range(8)]
    original = " ".join(parts)
    variants = [" ".join(reversed(parts)), " ".join(parts * 3)]
    assert (
        compute_similarities(
            spark, OrderMinHash(k=16, order=1, slots=256), original, variants
        )[0]
        > 0.9
    )
    assert (
        max(
            compute_similarities(
                spark, OrderMinHash(k=16, order=2, slots=256), original, variants
            )
        )
        < 0.3
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    hasher = OrderMinHash()
    actual = (
        make_documents_df(spark, make_edge_case_documents())
        .select("text", hasher.fingerprint("text"))
        .collect()
    )
    assert all(
        fingerprint == hasher.sign(text or "", hasher.multipliers())
        and len(fingerprint) == 512
        for text, fingerprint in actual
    )
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {text or "" for text, _ in actual}
    )
    assert (
        make_documents_df(spark, []).select(hasher.fingerprint("text")).collect() == []
    )
