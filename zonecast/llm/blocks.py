"""Corpus-wide counts of hashed keys, joined back to the texts that contain them.

One row per occurrence would shuffle many times the corpus size and cause skew on hot keys. Instead, texts
are partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and emits one row per
hash range; each range sums the counts and returns the totals in the same order. A key that appears in every
document therefore costs one entry per block, and no table of counts is broadcast or collected.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit, octet_length, pmod, xxhash64

from zonecast.llm.arrays import pack_binary, run_offsets, unpack_binary

BLOCK_BYTES = 4 * 2**20
# Maximum number of partitions. Beyond this, a task processes several blocks sequentially.
_MOST_TASKS = 2**17


class Blocks(NamedTuple):
    """Deduplicated rows with their number of ``copies`` and a ``block`` index in ``[0, count)``."""

    rows: DataFrame
    count: int


def partition_by_index(df: DataFrame, index_col: str, num_partitions: int) -> DataFrame:
    """Repartition using ``index_col`` as the partition id, regardless of the session's partition count."""
    return df.repartitionById(min(num_partitions, _MOST_TASKS), index_col)


def partition_into_blocks(
    df: DataFrame, content_col: str, block_bytes: int = BLOCK_BYTES
) -> Blocks:
    """Hash-partition and deduplicate rows by their non-content columns, which must determine ``content_col``."""
    total_bytes = (
        df.agg(F.sum(octet_length(content_col) + lit(32).cast("long"))).first()[0] or 0
    )
    num_blocks = max(
        -(-total_bytes // block_bytes), df.sparkSession.sparkContext.defaultParallelism
    )
    key_cols = [name for name in df.columns if name != content_col]
    partitioned = partition_by_index(
        df.withColumn("block", pmod(xxhash64(*key_cols), lit(num_blocks)).cast("int")),
        "block",
        num_blocks,
    )
    deduplicated = partitioned.groupBy("block", *key_cols).agg(
        first(content_col).alias(content_col), F.count("*").alias("copies")
    )
    return Blocks(deduplicated, num_blocks)


def hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal ranges, using only its upper 32 bits."""
    return ((hashes >> 32) * num_buckets >> 32).astype(np.int32)


def with_corpus_counts(
    blocks: Blocks,
    count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    process_block: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    exact: bool = True,
) -> DataFrame:
    """Call ``process_block(block, totals)`` on every block and return the resulting rows.

    ``count_keys(block)`` returns the block's distinct 64-bit keys in ascending order and their counts;
    ``totals`` are the sums of those counts over all blocks. If ``exact`` is false, only 32 bits of each key
    are shuffled: a total can then be too high, but it is never too low and is the same in every block.
    """
    num_ranges = blocks.count
    shuffle_dtype = np.uint64 if exact else np.uint32

    def emit_partial_counts(block: pa.Table) -> pa.Table:
        keys, counts = count_keys(block)
        key_ranges = hash_bucket(keys, num_ranges)
        offsets = run_offsets(key_ranges)
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, block["block"][0].as_py(), np.int32),
                "key_range": key_ranges[offsets[:-1]],
                "keys": pack_binary(keys.astype(shuffle_dtype), offsets),
                "counts": pack_binary(counts.astype(shuffle_dtype), offsets),
            }
        )

    def merge_counts(partials: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary(partials["keys"], shuffle_dtype)
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            codes, unpack_binary(partials["counts"], shuffle_dtype)[0]
        ).astype(np.int64)
        return partials.select(["block", "key_range"]).append_column(
            "totals", pack_binary(totals[codes], offsets)
        )

    def apply_totals(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return process_block(
            block,
            unpack_binary(block_totals.sort_by("key_range")["totals"], np.int64)[0],
        )

    texts_by_block = blocks.rows.groupBy("block")
    routing_schema = "block int, key_range int"
    partial_counts = partition_by_index(
        texts_by_block.applyInArrow(
            emit_partial_counts, f"{routing_schema}, keys binary, counts binary"
        ),
        "key_range",
        num_ranges,
    )
    total_counts = partial_counts.groupBy("key_range").applyInArrow(
        merge_counts, f"{routing_schema}, totals binary"
    )
    total_counts = partition_by_index(total_counts, "block", blocks.count)
    return texts_by_block.cogroup(total_counts.groupBy("block")).applyInArrow(
        apply_totals, schema
    )
