import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    mutate_text,
    make_edge_case_documents,
    generate_text,
    rank,
)
from zonecast.llm import queries
from zonecast.llm.components import connected_components
from zonecast.llm.jaccard import (
    drop_near_duplicates,
    assign_near_duplicate_clusters,
    similar_pairs,
)
from zonecast.llm.scratch import Scratch


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_similarity(a: frozenset, b: frozenset) -> Fraction:
    intersection_size = len(a & b)
    return Fraction(intersection_size, len(a) + len(b) - intersection_size or 1)


def brute_force_clusters(
    rows: list[tuple], width: int, threshold: str
) -> dict[tuple, tuple]:
    shingle_sets = {row: shingle_set(row[1], width) for row in rows}
    clusters = {row: {row} for row in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if clusters[a] is not clusters[b] and jaccard_similarity(
            shingle_sets[a], shingle_sets[b]
        ) >= Fraction(threshold):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        row: (
            len(shingle_sets[row]),
            min((doc_id for doc_id, _ in clusters[row]), key=rank),
        )
        for row in shingle_sets
    }


def make_mixed_corpus() -> list[tuple]:
    """Build a corpus of dense and sparse clusters, a chain with disjoint ends, exact duplicates and unrelated texts."""
    dense_base = generate_text(20, 200)
    sparse_base = generate_text(21, 120)
    chain_words = generate_text(22, 700).split()
    texts = [mutate_text(dense_base, i, 1) for i in range(40)] + [
        mutate_text(sparse_base, i, 1 + i % 5) for i in range(50)
    ]
    texts += [
        " ".join(chain_words[start : start + 100])
        for start in range(0, 600, 6)
        if start % 150
    ]
    texts += [
        generate_text(23, 30),
        generate_text(23, 30).replace("k", "K").replace(" ", "\n"),
    ] * 10
    return list(enumerate(texts + [generate_text(100 + i, 3 * i) for i in range(20)]))


@pytest.mark.parametrize("region_weight", [2**20, 12_000])
def test_clusters_match_brute_force_regardless_of_region_splits(spark, region_weight):
    rows = make_mixed_corpus() + make_edge_case_documents()
    result = assign_near_duplicate_clusters(
        make_documents_df(spark, rows), region_weight=region_weight
    )
    actual = result.collect()
    assert len(actual) == len(rows)
    assignments = {
        (row.doc_id, row.text): (row.n_shingles, row.component_id) for row in actual
    }
    assert assignments == brute_force_clusters(rows, 5, "0.8")
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("region_weight", [2**20, 12_000])
def test_each_similar_pair_of_distinct_shingle_sets_is_returned_once(
    spark, region_weight
):
    rows = make_mixed_corpus()
    representatives = {shingle_set(text, 4): doc_id for doc_id, text in reversed(rows)}
    expected = sorted(
        (
            *sorted([representatives[a], representatives[b]]),
            float(jaccard_similarity(a, b)),
        )
        for a, b in combinations(representatives, 2)
        if jaccard_similarity(a, b) >= Fraction("0.85")
    )
    pairs, members = similar_pairs(
        make_documents_df(spark, rows), 4, 0.85, region_weight
    )
    assert collect_sorted_rows(pairs) == expected
    shingle_sets = [shingle_set(text, 4) for _, text in rows]
    assert collect_sorted_rows(members, "doc_id", "representative", "n_links") == [
        (
            i,
            representatives[shingles],
            sum(
                jaccard_similarity(shingles, other) >= Fraction("0.85")
                for other in shingle_sets[:i] + shingle_sets[i + 1 :]
            ),
        )
        for i, shingles in enumerate(shingle_sets)
    ]


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "p q r"),
        (4, "p q r s"),
        (5, None),
        (6, ""),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, width=1)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_handles_empty_input(spark):
    assert assign_near_duplicate_clusters(make_documents_df(spark, [])).count() == 0


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        spark.range(300)
        .selectExpr("id AS a", "id + 1 AS b")
        .union(spark.range(500, 900).selectExpr("id", "700"))
    )
    with Scratch(spark) as scratch:
        sizes = connected_components(edges, scratch).groupBy("component").count()
        assert collect_sorted_rows(sizes, "count") == [(301,), (400,)]


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in brute_force_clusters(rows, 4, "0.85").items()
    ]
    assert (
        collect_sorted_rows(
            queries.near_duplicates(spark, sample_dir),
            "doc_id",
            "n_shingles",
            "component_id",
        )
        == expected
    )
