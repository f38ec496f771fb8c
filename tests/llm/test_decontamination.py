import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    mutate_text,
    make_edge_case_documents,
    generate_text,
)
from zonecast.llm import queries
from zonecast.llm.decontamination import find_contamination, greedy_string_tiling


def brute_force_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        word_positions, match_lengths, best = {}, {}, (0, 0, 0)
        for text_pos, word in enumerate(text):
            word_positions.setdefault(word, []).append(text_pos)
        for item_pos in reversed(range(len(item))):
            match_lengths = {
                text_pos: match_lengths.get(text_pos + 1, 0) + 1
                for text_pos in word_positions.get(item[item_pos], ())
            }
            best = min(
                [
                    best,
                    *(
                        (-length, item_pos, text_pos)
                        for text_pos, length in match_lengths.items()
                    ),
                ]
            )
        length, item_pos, text_pos = -best[0], *best[1:]
        if length < min_match:
            return tiles
        item[item_pos : item_pos + length], text[text_pos : text_pos + length] = [
            "marked item"
        ] * length, ["marked text"] * length
        tiles.append((item_pos, text_pos, length))


def brute_force_leaks(text: str | None, items: list[tuple]) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    leaks = set()
    for item_id, item in items:
        item = re.findall(r"[^\W_]+", (item or "").lower())
        tiles = brute_force_tiles(item, words, 4)
        if tiles and 2 * (n_covered := sum(length for _, _, length in tiles)) >= len(
            item
        ):
            leaks.add((item_id, n_covered / len(item), tuple(tiles)))
    return leaks


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.lists(st.integers(1, 3), max_size=50),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force(item, text, min_match):
    actual = greedy_string_tiling(
        np.array(item, np.uint64) * 8, np.array(text, np.uint64) * 8, min_match
    )
    assert actual == brute_force_tiles(item, text, min_match)


def test_contamination_matches_brute_force_on_reordered_edited_and_partial_passages(
    spark,
):
    words = generate_text(60, 40).split()
    prefix = "Which of the following is true"
    items = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (None, generate_text(61, 12)),
        (2, None),
        (3, "one"),
        (4, "la " * 9),
    ]
    items += [
        (10 + i, f"{prefix}? {generate_text(70 + i, 3 + 2 * i)}") for i in range(5)
    ]
    reordered = " AND THEN ".join(
        ", ".join(words[start : start + 5]) for start in reversed(range(0, 40, 5))
    )
    texts = [
        reordered,
        mutate_text(items[0][1], 1, 4),
        " ".join(words[:20]),
        " ".join(words[:19]),
        " ".join(words[19:38]),
    ]
    texts += [
        f"{generate_text(62, 20_000)} “{items[2][1].upper()}”",
        "la " * 500,
        f"{prefix}? No.",
        f"{prefix} " * 9,
    ]
    rows = list(enumerate(texts)) + make_edge_case_documents()
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        leaks = [
            (leak.item_id, leak.coverage, tuple(map(tuple, leak.tiles)))
            for leak in row.leaks
        ]
        assert len(leaks) == len(set(leaks)) and set(leaks) == brute_force_leaks(
            row.text, items
        )
    assert {row.doc_id for row in actual if row.contaminated} == {0, 1, 2, 5, 6, 7, 8}
    assert_extra_columns_preserved(result)


def test_handles_empty_documents_and_empty_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).count()
        == 0
    )
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result, "contaminated", "leaks") == [(False, [])]


def test_benchmark_leaks_query_matches_brute_force(spark, corpus_dir):
    items = collect_sorted_rows(
        queries.read_corpus_table(spark, corpus_dir, "benchmark")
    )
    docs = collect_sorted_rows(
        queries.read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id,) for doc_id, text in docs if brute_force_leaks(text, items)]
    result = queries.benchmark_leaks(spark, corpus_dir)
    assert result.count() == len(docs)
    assert (
        expected
        and collect_sorted_rows(result.filter("contaminated"), "doc_id") == expected
    )
