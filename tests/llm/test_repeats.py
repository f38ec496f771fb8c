import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    mutate_text,
    make_edge_case_documents,
    generate_text,
    rank,
)
from zonecast.llm import queries, repeats
from zonecast.llm.bwt import bounded_lcp_array, suffix_array
from zonecast.llm.repeats import remove_repeats


def brute_force_remove_repeats(rows: list[tuple], length: int) -> dict[tuple, tuple]:
    """Return the removed spans and remaining bytes for each row, keyed by (doc_id, text)."""
    first_seen_rank, results = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank.setdefault(
                data[start : start + length], rank(doc_id)
            ) < rank(doc_id):
                removed_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            [match.span() for match in re.finditer(b"\1+", removed_mask)],
            kept_bytes,
        )
    return results


def assert_equals_brute_force(spark, rows, length=50, **options):
    result = remove_repeats(make_documents_df(spark, rows), length, **options).collect()
    assert len(result) == len(rows)
    actual = {
        (row.doc_id, row.text): (
            list(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in result
    }
    assert actual == brute_force_remove_repeats(rows, length)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=120).map(bytes),
    st.integers(1, 40),
)
def test_bounded_lcp_array_matches_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data, limit)
    prefixes = [(text * (limit + 1))[start : start + limit] for start in suffix_order]
    assert prefixes == sorted(prefixes)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert bounded_lcp_array(data[suffix_order - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    "length, options",
    [(50, {}), (50, {"crowd": 2, "block_bytes": 20_000}), (7, {"crowd": 5})],
)
def test_matches_brute_force_with_edge_cases(spark, length, options):
    base_text = generate_text(10, 200)
    passage = generate_text(11, 25)
    long_text = generate_text(2, 30_000)
    rows = [(i, mutate_text(base_text, i, i % 4)) for i in range(-3, 12)]
    rows += [
        (100 + i, f"{generate_text(100 + i, 12)} {passage} {generate_text(200 + i, i)}")
        for i in range(30)
    ]
    rows += [
        (300, "ab" * 400),
        (301, "ba" * 90),
        (302, "z" * 70),
        (9999, long_text[55_000:125_000]),
    ]
    assert_equals_brute_force(
        spark, rows + make_edge_case_documents(), length, **options
    )


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    text = "".join(map(chr, range(33, 127)))
    rows = [
        (1, text[:40]),
        (2, text[40:80]),
        (3, text),
        (4, f" {text[5:54]} "),
        (5, f"\n{text[5:55]}\n"),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "size(removed_spans)") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
    ]
    assert result_df.filter("doc_id = 5").first().kept_text == "\n\n"
    assert_extra_columns_preserved(result_df)


def test_oversized_shard_is_deduplicated(spark, monkeypatch, configure):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 500)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    base_text = generate_text(5, 80)
    assert_equals_brute_force(
        spark, [(i, mutate_text(base_text, i, i % 2)) for i in range(60)], crowd=40
    )


def test_handles_empty_input_and_texts_below_min_length(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0
    assert_equals_brute_force(spark, [(1, "short"), (2, "short"), (3, None)])


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in brute_force_remove_repeats(
            rows, 50
        ).items()
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == expected
