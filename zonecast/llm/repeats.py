"""Exact substring deduplication across documents, using sharded suffix arrays.

A corpus-wide suffix array does not fit in one task, so substrings are sharded by content:

1. A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the smallest hash among its
   substrings of half that length, so equal windows have equal anchors. Adjacent windows with the same anchor
   form a *fragment*.
2. Anchors are counted over the corpus. A fragment whose anchor occurs in no other text cannot be a duplicate
   and is not shuffled.
3. The remaining fragments are partitioned by anchor. Each shard builds the Burrows-Wheeler transform of its
   distinct fragments and expands intervals up to the minimum length to find the earliest document containing
   each window.

Even a passage that occurs in a third of all documents does not skew a shard. Fragments are deduplicated within
each block before the shuffle, and those with a *hot* (very frequent) anchor are partitioned by content hash
instead, then searched window by window in a second pass.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    substring,
    udf,
    when,
)

from zonecast.llm.arrays import (
    to_list_array,
    bounded_slices,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_offsets,
    run_start_mask,
    lengths_to_segment_ids,
    unpack_binary,
)
from zonecast.llm.blocks import (
    BLOCK_BYTES,
    partition_into_blocks,
    hash_bucket,
    partition_by_index,
    with_corpus_counts,
)
from zonecast.llm.bwt import min_owner_per_position
from zonecast.llm.rows import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    NULL_ID_RANK,
    join_results_to_docs,
    select_with_doc_key,
    unpack_row,
    text_or_empty,
)
from zonecast.llm.scratch import Scratch

_PIECE_WINDOWS = 2**16
_FRAGMENT_WINDOWS = 64
# Indexes and hashing passes of this size fit in the CPU cache.
_INDEX_BYTES = 2**16 - 1
_SHARD_BYTES = 16 * 2**20

# Span states: pending search, hot anchor (needs a second, per-window search), or duplicate (to be removed).
_OPEN, _CROWDED, _REPEATED = range(3)
_LOCATION_DTYPE = np.dtype(
    [
        ("group", "u4"),
        ("text_hash", "i8"),
        ("doc_rank", "i8"),
        ("start", "i4"),
        ("size", "i4"),
        ("state", "u1"),
    ]
)
_SHUFFLE_PAYLOAD_SCHEMA = "shard int, settled boolean, places binary, data binary"


class _Fragments(NamedTuple):
    """Document fragments: their locations (``places``), bytes (``data``) and partition hashes (``routes``)."""

    places: np.ndarray
    data: pa.Array
    routes: np.ndarray

    def take(self, rows: np.ndarray) -> "_Fragments":
        return _Fragments(
            self.places.take(rows), self.data.take(rows), self.routes[rows]
        )


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    anchors = np.zeros(len(data), np.uint64)
    ngram_size = (length + 1) // 2
    for start in range(0, len(data) - length + 1, _INDEX_BYTES):
        min_hashes = ngram_hashes(
            data[start : start + _INDEX_BYTES + length - 1], ngram_size
        )
        covered = 1
        while step := min(covered, length - ngram_size + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[start : start + len(min_hashes)] = min_hashes
    return anchors


def _split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Split text chunks into fragments and return each one's chunk index, start offset, window count and anchor."""
    anchors = _window_anchors(data, length)
    window_ends = offsets[1:] - length + 1
    is_run_start = run_start_mask(anchors)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    chunk_ids = lengths_to_segment_ids(np.diff(np.searchsorted(starts, offsets)))
    ends = np.minimum(np.append(starts[1:], len(data)), window_ends[chunk_ids])
    fragment_counts = -(-np.maximum(ends - starts, 0) // _FRAGMENT_WINDOWS)
    run_ids = lengths_to_segment_ids(fragment_counts)
    starts = starts[run_ids] + concat_ranges(0, fragment_counts) * _FRAGMENT_WINDOWS
    # Minimum hashes are skewed towards zero, so rehash them before using them as partition keys.
    return (
        chunk_ids[run_ids],
        starts,
        np.minimum(ends[run_ids] - starts, _FRAGMENT_WINDOWS),
        mix64(anchors[starts]),
    )


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(sizes)
    parts = [
        data[concat_ranges(starts[a:b], sizes[a:b])]
        for a, b in bounded_slices(offsets, _INDEX_BYTES)
    ]
    return pack_binary(np.concatenate([data[:0], *parts]), offsets)


def _content_hashes(data: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, data.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(data),
    )


def _find_first_occurrences(
    fragments: _Fragments,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct contents, each fragment's dictionary code, and the minimum document rank per content."""
    encoded = fragments.data.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ranks = np.full(len(encoded.dictionary), NULL_ID_RANK)
    np.minimum.at(min_ranks, codes, fragments.places["doc_rank"].copy())
    return encoded.dictionary, codes, min_ranks


def _deduplicate_fragments(fragments: _Fragments) -> tuple[_Fragments, np.ndarray]:
    """Return the fragments from the earliest document with each content, and the locations of later duplicates."""
    _, codes, min_ranks = _find_first_occurrences(fragments)
    is_duplicate = fragments.places["doc_rank"] > min_ranks[codes]
    return fragments.take(np.flatnonzero(~is_duplicate)), fragments.places.compress(
        is_duplicate
    )


def _find_repeated_windows(fragments: _Fragments, length: int) -> np.ndarray:
    """Return the locations of all windows that also occur in a fragment of an earlier document."""
    fragments = fragments.take(np.argsort(fragments.routes))
    contents, codes, min_ranks = _find_first_occurrences(fragments)
    data, offsets = unpack_binary(contents)
    window_counts = np.diff(offsets) - length + 1
    window_offsets = lengths_to_offsets(window_counts)
    shard_keys = np.empty(len(contents), np.uint64)
    shard_keys[codes] = fragments.routes
    group_offsets = run_offsets(shard_keys)

    window_min_ranks = np.repeat(min_ranks, window_counts)
    for start, end in (
        group_offsets[[a, b]]
        for a, b in bounded_slices(offsets[group_offsets], _INDEX_BYTES)
    ):
        text = data[offsets[start] : offsets[end]]
        window_slice = slice(window_offsets[start], window_offsets[end])
        # Substrings that cross a fragment boundary belong to no document.
        positions = concat_ranges(
            offsets[start:end] - offsets[start], window_counts[start:end]
        )
        owner_ranks = np.full(len(text), NULL_ID_RANK)
        owner_ranks[positions] = window_min_ranks[window_slice]
        window_min_ranks[window_slice] = min_owner_per_position(
            text, owner_ranks, length
        )[positions]

    fragment_ids = lengths_to_segment_ids(window_counts[codes])
    relative_starts = concat_ranges(0, window_counts[codes])
    is_duplicate = (
        window_min_ranks[window_offsets[codes][fragment_ids] + relative_starts]
        < fragments.places["doc_rank"][fragment_ids]
    )
    runs = run_offsets(fragment_ids, is_duplicate)
    run_starts = runs[:-1][is_duplicate[runs[:-1]]]
    run_lengths = np.diff(runs)[is_duplicate[runs[:-1]]]
    locations = fragments.places.take(fragment_ids[run_starts])
    locations["start"] += relative_starts[run_starts]
    locations["size"] = run_lengths + length - 1
    return locations


def _explode_windows(fragments: _Fragments, length: int) -> _Fragments:
    data, offsets = unpack_binary(fragments.data)
    window_counts = np.diff(offsets) - length + 1
    locations = fragments.places.repeat(window_counts)
    starts = concat_ranges(offsets[:-1], window_counts)
    locations["start"] += concat_ranges(0, window_counts)
    locations["size"], locations["state"] = length, _OPEN
    return _Fragments(
        locations,
        _substrings(data, starts, locations["size"]),
        ngram_hashes(data, length)[starts],
    )


def _merge_spans(locations: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans, returning them grouped by document and sorted by start offset."""
    rank_codes, text_codes = (
        pa.array(locations[name].copy()).dictionary_encode().indices.to_numpy()
        for name in DOC_KEY
    )
    doc_codes = (
        pa.array(rank_codes.astype(np.int64) << 32 | text_codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = doc_codes.astype(np.int64) << 32 | locations["start"]
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(starts + locations["size"][order])
    runs = run_offsets(np.cumsum(starts > np.roll(max_ends, 1)))
    merged = locations.take(order[runs[:-1]])
    merged["size"] = max_ends[runs[1:] - 1] - starts[runs[:-1]]
    return merged


def _map_binary(
    func: Callable[[bytes], bytes], values: pa.Array | pa.ChunkedArray
) -> pa.Array:
    return pa.array(map(func, values.to_numpy(zero_copy_only=False)), pa.binary())


def _serialize_payloads(
    fragments: _Fragments, duplicates: np.ndarray, num_shards: int
) -> pa.Table:
    """Serialize one row per shard for fragments and one for duplicate spans, which are partitioned by document."""
    duplicates = _merge_spans(duplicates)
    duplicates["state"] = _REPEATED
    shard_keys = (
        mix64((duplicates["doc_rank"] ^ duplicates["text_hash"]).view(np.uint64))
        >> 32
        << 32
    )
    spans = _Fragments(duplicates, pa.repeat(b"", len(duplicates)), shard_keys)
    # Overlapping fragments dominate the shuffle, and are about 50% larger with Spark's own codec than with zstd.
    tables = []
    compress = zstandard.ZstdCompressor(level=1).compress
    for is_resolved, payload in ((False, fragments), (True, spans)):
        payload = payload.take(np.argsort(payload.routes))
        payload.places["group"] = payload.routes.astype(np.uint32)
        shard_ids = hash_bucket(payload.routes, num_shards)
        shard_offsets, (data, offsets) = run_offsets(shard_ids), unpack_binary(
            payload.data
        )
        compressed = (
            _map_binary(compress, packed)
            for packed in (
                pack_binary(payload.places, shard_offsets),
                pack_binary(data, offsets[shard_offsets]),
            )
        )
        columns = [
            shard_ids[shard_offsets[:-1]],
            np.full(len(shard_offsets) - 1, is_resolved),
            *compressed,
        ]
        tables.append(pa.table(columns, ["shard", "settled", "places", "data"]))
    return pa.concat_tables(tables)


def _deserialize_payloads(payloads: pa.Table) -> tuple[_Fragments, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    locations = unpack_binary(
        _map_binary(decompress, payloads["places"]), _LOCATION_DTYPE
    )[0]
    is_resolved = locations["state"] == _REPEATED
    pending = locations.compress(~is_resolved)
    data = pack_binary(
        unpack_binary(_map_binary(decompress, payloads["data"]))[0],
        lengths_to_offsets(pending["size"]),
    )
    return _Fragments(
        pending, data, pending["group"].astype(np.uint64)
    ), locations.compress(is_resolved)


def _find_shared_fragments(
    docs: DataFrame, length: int, block_bytes: int, crowd: int
) -> tuple[DataFrame, int]:
    """Return shuffle payloads for fragments whose anchor occurs in multiple texts, and the number of shards."""
    texts_df = select_with_doc_key(
        docs, text_or_empty().cast("binary").alias("whole")
    ).filter(octet_length("whole") >= length)
    starts = sequence(
        lit(0), greatest(octet_length("whole") - length, lit(0)), lit(_PIECE_WINDOWS)
    )
    chunks_df = texts_df.withColumn("start", explode(starts)).select(
        *DOC_KEY,
        "start",
        substring("whole", col("start") + 1, _PIECE_WINDOWS + length - 1).alias("data"),
    )
    blocks = partition_into_blocks(chunks_df, "data", block_bytes)
    num_shards = blocks.count

    def count_anchors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        chunk_ids, _, _, anchors = _split_into_fragments(
            *unpack_binary(block["data"]), length
        )
        keys, codes = np.unique(anchors, return_inverse=True)
        anchor_chunk_pairs = np.sort(codes << 32 | chunk_ids)
        return keys, np.bincount(
            anchor_chunk_pairs[run_start_mask(anchor_chunk_pairs)] >> 32
        )

    def emit_shared_fragments(block: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        data, offsets = unpack_binary(block["data"])
        fragment_columns = _split_into_fragments(data, offsets, length)
        anchor_counts = corpus_counts[
            np.unique(fragment_columns[-1], return_inverse=True)[1]
        ]
        chunk_ids, fragment_starts, window_counts, shard_keys, anchor_counts = (
            column[anchor_counts > 1] for column in (*fragment_columns, anchor_counts)
        )
        locations = np.zeros(len(chunk_ids), _LOCATION_DTYPE)
        for name in DOC_KEY:
            locations[name] = block[name].to_numpy()[chunk_ids]
        locations["start"] = (
            block["start"].to_numpy()[chunk_ids] + fragment_starts - offsets[chunk_ids]
        )
        locations["size"] = window_counts + length - 1
        contents = _substrings(data, fragment_starts, locations["size"])
        hot_rows = np.flatnonzero(anchor_counts > crowd)
        locations["state"][hot_rows], shard_keys[hot_rows] = _CROWDED, _content_hashes(
            contents.take(hot_rows)
        )
        return _serialize_payloads(
            *_deduplicate_fragments(_Fragments(locations, contents, shard_keys)),
            num_shards,
        )

    return (
        with_corpus_counts(
            blocks,
            count_anchors,
            emit_shared_fragments,
            _SHUFFLE_PAYLOAD_SCHEMA,
            exact=False,
        ),
        num_shards,
    )


def _search_shards(payloads_df: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Search each shard and return payloads of duplicate spans and of individual windows that need a second pass."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, bytes_since_compaction = [], 0
        for batch in batches:
            buffer.append(pa.table(batch).select(["places", "data"]))
            bytes_since_compaction += batch.nbytes
            if bytes_since_compaction > _SHARD_BYTES:
                # Every block may send a copy of the same fragment, so deduplicate the buffer as it grows.
                fragments, resolved = _deserialize_payloads(pa.concat_tables(buffer))
                fragments, new_duplicates = _deduplicate_fragments(fragments)
                compacted = _serialize_payloads(
                    fragments, np.concatenate([resolved, new_duplicates]), num_shards
                )
                yield from compacted.filter(compacted["settled"]).to_batches()
                buffer = [
                    compacted.filter(~compacted["settled"].to_numpy()).select(
                        ["places", "data"]
                    )
                ]
                bytes_since_compaction = 0
        fragments, resolved = _deserialize_payloads(pa.concat_tables(buffer))
        duplicates = np.concatenate(
            [resolved, _find_repeated_windows(fragments, length)]
        )
        hot_fragments, _ = _deduplicate_fragments(
            fragments.take(np.flatnonzero(fragments.places["state"] == _CROWDED))
        )
        windows, new_duplicates = _deduplicate_fragments(
            _explode_windows(hot_fragments, length)
        )
        yield from _serialize_payloads(
            windows, np.concatenate([duplicates, new_duplicates]), num_shards
        ).to_batches()

    return (
        partition_by_index(payloads_df, "shard", num_shards)
        .groupBy("shard")
        .applyInArrow(search_shard, _SHUFFLE_PAYLOAD_SCHEMA)
    )


def _spans_by_document(payloads: pa.Table) -> pa.Table:
    spans = _merge_spans(_deserialize_payloads(payloads)[1])
    doc_offsets = run_offsets(spans["doc_rank"], spans["text_hash"])
    bounds = pa.StructArray.from_arrays(
        [spans["start"].copy(), spans["start"] + spans["size"]], ["start", "end"]
    )
    return pa.table(
        {name: spans[name][doc_offsets[:-1]] for name in DOC_KEY}
        | {"spans": to_list_array(bounds, doc_offsets)}
    )


def _remove_spans(
    data: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> bytes | None:
    return data and b"".join(
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Adds ``removed_spans`` (maximal UTF-8 byte ranges, end exclusive), ``kept_bytes``, and ``kept_text``,
    in which a partially removed character becomes U+FFFD. Substrings are matched against the original input and
    never cross documents. ``block_bytes`` and ``crowd`` (the number of texts above which an anchor is treated
    as a hot key) affect only partitioning, not the result.

    Null text is treated as empty, and long texts are searched in full, in overlapping chunks. Rows with the
    same id are not deduplicated against each other. Null ids sort last. Empty input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    payloads_df, num_shards = _find_shared_fragments(
        docs, min_bytes, block_bytes, crowd
    )
    span_type = "array<struct<start: int, end: int>>"
    with Scratch(docs.sparkSession) as scratch:
        first_pass_df = scratch.table(
            _search_shards(payloads_df, min_bytes, num_shards)
        )
        duplicates_df = first_pass_df.filter("settled").union(
            _search_shards(first_pass_df.filter("NOT settled"), min_bytes, num_shards)
        )
        by_shard = partition_by_index(duplicates_df, "shard", num_shards).groupBy(
            "shard"
        )
        spans_df = scratch.result(
            by_shard.applyInArrow(
                _spans_by_document, f"{DOC_KEY_SCHEMA}, spans {span_type}"
            )
        )

    # Only texts with spans to remove are sent to the Python UDF.
    data = text_or_empty("row.text").cast("binary")
    deduplicated = udf(_remove_spans, "binary", useArrow=True)(
        when(isnotnull("spans"), data), "spans.start", "spans.end"
    )
    new_columns = {
        "removed_spans": coalesce("spans", array().cast(span_type)),
        "kept_bytes": col("kept"),
        "kept_text": make_valid_utf8(col("kept").cast("string")),
    }
    return unpack_row(
        join_results_to_docs(docs, spans_df).withColumn(
            "kept", coalesce(deduplicated, data)
        ),
        new_columns,
    )
