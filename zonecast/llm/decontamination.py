"""Detect benchmark items in documents with greedy string tiling, which also catches reordered passages.

A *seed* is a word n-gram of the minimum match length. Documents and items are joined on shared seeds, and each
candidate pair is tiled (Wise, 1993): the longest common runs of unmarked words are repeatedly found by
Karp-Rabin hashing and marked. An item has leaked if its tile coverage reaches the threshold.

Two filters keep the join small without false negatives. A fixed-size bitmap of all item seeds reduces each
document to the *excerpts* that could be part of a tile, so full texts are never shuffled. Prefix filtering
then drops an item's most frequent seeds from the join, as long as those alone could not reach the threshold.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    octet_length,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    udf,
)

from zonecast.llm.arrays import (
    to_list_array,
    bounded_slices,
    ngram_hashes,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_offsets,
)
from zonecast.llm.rows import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results_to_docs,
    select_with_doc_key,
    unpack_row,
    text_or_empty,
)
from zonecast.llm.scratch import Scratch
from zonecast.llm.words import tokenize_words

# The bitmap takes 2 MB. A benchmark of many millions of words saturates it, so more excerpts reach the join.
_BITMAP_BITS = 24
_SLICE_BYTES = 2 * 2**20
_TILES = "array<struct<item_start: int, doc_start: int, words: int>>"


def _find_shared_ngrams(
    item: np.ndarray, text: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    item_hashes = ngram_hashes(item, length)
    text_hashes = ngram_hashes(text, length)
    return np.flatnonzero(np.isin(item_hashes, text_hashes)), item_hashes, text_hashes


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping ``(item start, text start, length)`` tiles, longest first and then left to right."""
    # Reserve 0 (item) and 1 (text) as sentinels for marked words, so that no later match can cover them.
    item = item | np.uint64(2)
    text = text | np.uint64(2)
    tiles = []
    max_length = min(len(item), len(text))
    while max_length >= min_match:
        length, probe_length = min_match - 1, max_length
        while length < max_length:
            length, max_length = (
                (probe_length, max_length)
                if len(_find_shared_ngrams(item, text, probe_length)[0])
                else (length, probe_length - 1)
            )
            probe_length = (length + max_length + 1) // 2
        if length < min_match:
            break
        item_starts, item_hashes, text_hashes = _find_shared_ngrams(item, text, length)
        for item_start in item_starts.tolist():
            unmarked = item[item_start] and item[item_start + length - 1]
            for text_start in (
                np.flatnonzero(text_hashes == item_hashes[item_start]).tolist()
                if unmarked
                else ()
            ):
                if np.array_equal(
                    item[item_start : item_start + length],
                    text[text_start : text_start + length],
                ):
                    (
                        item[item_start : item_start + length],
                        text[text_start : text_start + length],
                    ) = (0, 1)
                    tiles.append((item_start, text_start, length))
                    break
        max_length = min(length - 1, np.count_nonzero(item))
    return tiles


def _iter_slices_with_seeds(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[tuple]:
    """Yield size-bounded slices of rows with their word hashes, row offsets and the seed at each word."""
    for batch in batches:
        for start, end in bounded_slices(
            lengths_to_offsets(batch["size"].to_numpy()), _SLICE_BYTES
        ):
            words = tokenize_words(batch["text"][start:end])
            tokens = words.hashes()
            yield batch[start:end].drop_columns(
                ["text", "size"]
            ), tokens, words.offsets, ngram_hashes(tokens, min_match)


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return the deduplicated benchmark items with their packed ``item_tokens`` and ordered ``seeds``."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, offsets, seeds in _iter_slices_with_seeds(batches, min_match):
            counts = np.maximum(np.diff(offsets) - min_match + 1, 0)
            seeds = to_list_array(
                seeds[concat_ranges(offsets[:-1], counts)].view(np.int64),
                lengths_to_offsets(counts),
            )
            yield rows.append_column(
                "item_tokens", pack_binary(tokens, offsets)
            ).append_column("seeds", seeds)

    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = items.selectExpr(
        "item_id",
        "xxhash64(item_id, text) AS item",
        "text",
        "octet_length(text) AS size",
    )
    key_schema = items.select("item_id", "item").schema.toDDL()
    return items.mapInArrow(
        tokenize_items, f"{key_schema}, item_tokens binary, seeds array<long>"
    )


def _extract_candidate_excerpts(
    docs: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return the candidate ``seeds``, covered ``tokens`` and their ``positions`` per document with a bitmap hit."""
    bits = item_seeds.select(
        shiftrightunsigned("seed", 64 - _BITMAP_BITS).cast("int").alias("bit")
    )
    nonzero_bytes = (
        bits.groupBy(expr("bit DIV 8"))
        .agg(expr("bit_or(shiftleft(1, bit % 8))"))
        .toArrow()
    )
    bitmap = np.zeros(2**_BITMAP_BITS // 8, np.uint8)
    bitmap[nonzero_bytes[0].to_numpy()] = nonzero_bytes[1].to_numpy()

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_filter = np.unpackbits(bitmap, bitorder="little").view(bool)
        for rows, tokens, offsets, seeds in _iter_slices_with_seeds(batches, min_match):
            hits = np.flatnonzero(
                seed_filter.take((seeds >> 64 - _BITMAP_BITS).view(np.int64))
            )
            doc_indices = np.searchsorted(offsets, hits, "right") - 1
            within_doc = hits + min_match <= offsets[doc_indices + 1]
            hits = hits[within_doc]
            doc_indices = doc_indices[within_doc]
            # Each hit emits the words up to the next contiguous hit, or all its words plus a non-matching separator.
            distances = np.diff(
                hits + doc_indices * (min_match + 1), append=np.iinfo(np.int64).max
            )
            sizes = np.minimum(distances, min_match + 1)
            span_offsets = lengths_to_offsets(sizes)
            token_indices = concat_ranges(hits, sizes)
            doc_offsets = run_offsets(doc_indices)
            excerpt_tokens = tokens.take(token_indices, mode="clip")
            excerpt_tokens[span_offsets[1:][distances > min_match] - 1] = 0
            positions = (token_indices - np.repeat(offsets[doc_indices], sizes)).astype(
                np.int32
            )
            candidates = rows.take(doc_indices[doc_offsets[:-1]])
            candidates = candidates.append_column(
                "seeds", to_list_array(seeds[hits].view(np.int64), doc_offsets)
            )
            candidates = candidates.append_column(
                "tokens", pack_binary(excerpt_tokens, span_offsets[doc_offsets])
            )
            yield candidates.append_column(
                "positions", pack_binary(positions, span_offsets[doc_offsets])
            )

    texts = select_with_doc_key(docs, text_or_empty().alias("text")).withColumn(
        "size", octet_length("text")
    )
    excerpts = texts.mapInArrow(
        extract_excerpts,
        f"{DOC_KEY_SCHEMA}, seeds array<long>, tokens binary, positions binary",
    )
    return excerpts.dropDuplicates(DOC_KEY)


def _select_probe_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return each item's seeds, excluding the most frequent ones that together cover fewer than ``needed`` words."""
    seeds = item_seeds.join(
        doc_seeds.groupBy("seed").agg(count("*").alias("holders")), "seed"
    )
    words = seeds.withColumn(
        "word", explode(sequence("start", col("start") + (min_match - 1)))
    )
    frequency_order = [desc("holders"), "seed"]
    is_new = (
        row_number().over(Window.partitionBy("item", "word").orderBy(*frequency_order))
        == 1
    )
    covered_words = count_if("is_new").over(
        Window.partitionBy("item").orderBy(*frequency_order)
    )
    words = (
        words.repartition("item")
        .withColumn("is_new", is_new)
        .withColumn("covered", covered_words)
    )
    return words.filter("covered >= needed").select("item", "seed").distinct()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the benchmark items with tile coverage of at least ``threshold``.

    ``benchmark`` has ``item_id`` and ``text`` columns and may be of any size. Each leak has the ``item_id``, the
    ``coverage``, and the ``tiles`` of at least ``min_match`` words, in word positions. Case and punctuation
    are ignored, and texts are never truncated.

    A document or item that is null or shorter than ``min_match`` words matches nothing. Duplicate items count
    once, and duplicate documents get the same result. Ids may be null or duplicated in either input. Empty
    ``docs`` gives an empty result, and an empty ``benchmark`` flags no documents.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A match needs at least one word, and the threshold must be above 0 and at most 1"
        )

    def compute_tiles(
        item_tokens: bytes, tokens: bytes, positions: bytes
    ) -> list[tuple[int, int, int]]:
        tiles = greedy_string_tiling(
            np.frombuffer(item_tokens, np.uint64),
            np.frombuffer(tokens, np.uint64),
            min_match,
        )
        return [
            (item_start, int(np.frombuffer(positions, np.int32)[excerpt_start]), length)
            for item_start, excerpt_start, length in tiles
        ]

    item_words = octet_length("item_tokens") / 8
    min_covered_words = ceil(item_words * math.nextafter(threshold, 0))
    with Scratch(docs.sparkSession) as scratch:
        items = scratch.table(
            _prepare_benchmark_items(benchmark, min_match).withColumn(
                "needed", min_covered_words
            )
        )
        item_seeds = items.select(
            "item", "needed", posexplode("seeds").alias("start", "seed")
        )
        excerpts = scratch.table(
            _extract_candidate_excerpts(docs, item_seeds, min_match)
        )
        doc_seeds = excerpts.select(
            *DOC_KEY, explode(array_distinct("seeds")).alias("seed")
        )
        candidate_pairs = (
            doc_seeds.join(
                _select_probe_seeds(item_seeds, doc_seeds, min_match), "seed"
            )
            .select(*DOC_KEY, "item")
            .distinct()
        )

        tiles = udf(compute_tiles, _TILES, useArrow=True).asNondeterministic()(
            "item_tokens", "tokens", "positions"
        )
        covered_words = expr("aggregate(tiles, 0, (total, tile) -> total + tile.words)")
        tiled = (
            candidate_pairs.join(excerpts, DOC_KEY)
            .join(items, "item")
            .withColumn("tiles", tiles)
        )
        tiled = tiled.filter(covered_words >= col("needed"))
        leak = struct(
            "item_id", (covered_words / item_words).alias("coverage"), "tiles"
        )
        leaks = scratch.result(
            tiled.groupBy(DOC_KEY).agg(sort_array(collect_list(leak)).alias("leaks"))
        )

    new_columns = {
        "contaminated": col("leaks").isNotNull(),
        "leaks": coalesce("leaks", array()),
    }
    return unpack_row(join_results_to_docs(docs, leaks), new_columns)
