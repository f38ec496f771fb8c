"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Unrelated texts are all at distance 1 from every pivot, so the triangle inequality cannot separate them.
The Voronoi join therefore starts from regions found by prefix filtering: two similar sets must share one
of their rarest shingles, so no matching pair spans two connected components of those shingles. Identical
sets are deduplicated before the join. Shingles are compared as 64-bit hashes.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from zonecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_start_mask,
    lengths_to_segment_ids,
)
from zonecast.llm.blocks import partition_into_blocks, with_corpus_counts
from zonecast.llm.components import connected_components
from zonecast.llm.region_join import RegionJoin
from zonecast.llm.rows import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results_to_docs,
    rank_to_id,
    select_with_doc_key,
    unpack_row,
    text_or_empty,
)
from zonecast.llm.scratch import Scratch
from zonecast.llm.voronoi import VoronoiJoin
from zonecast.llm.words import hash_shingles, tokenize_on_whitespace

REGION_WEIGHT = 2**20

_PROFILE_SCHEMA = f"""
    {DOC_KEY_SCHEMA}, copies long, n_shingles long, digest binary, typicality double, rare array<long>, elements binary
"""


class SimilarPairs(NamedTuple):
    """Matching ``pairs`` (doc_a, doc_b, similarity) of representatives; ``members`` maps every row to its representative."""

    pairs: DataFrame
    members: DataFrame


def _build_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle hashes, each text's set as sorted indices into them, and the set sizes."""
    hashes, counts = hash_shingles(tokenize_on_whitespace(block["text"]), width)
    unique_hashes, indices = np.unique(hashes, return_inverse=True)
    doc_shingles = np.sort(lengths_to_segment_ids(counts) << 32 | indices)
    doc_shingles = doc_shingles[run_start_mask(doc_shingles)]
    return (
        unique_hashes,
        doc_shingles & 0xFFFFFFFF,
        np.bincount(doc_shingles >> 32, minlength=len(counts)),
    )


def _build_profiles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each document's shingle set size, digest and ``rare`` (prefix shingles also found in other documents).

    The set is included only if ``rare`` is non-empty. ``typicality`` is its shingles' mean document frequency.
    """

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        unique_hashes, indices, _ = _build_shingle_sets(block, width)
        return unique_hashes, np.bincount(indices)

    def profile_block(block: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        unique_hashes, indices, sizes = _build_shingle_sets(block, width)
        shingles = unique_hashes[indices]
        doc_freqs = corpus_counts[indices]
        offsets = lengths_to_offsets(sizes)
        # A similar set lacks at most this many shingles, so it must overlap any prefix longer than that.
        max_missing = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        singleton_counts = np.diff(lengths_to_offsets(doc_freqs == 1)[offsets])
        prefix_sizes = np.where(
            sizes > 0, np.maximum(max_missing + 1 - singleton_counts, 0), 0
        )
        prefixes = [shingles[:0]]
        for row in np.flatnonzero(prefix_sizes):
            row_slice = slice(offsets[row], offsets[row + 1])
            prefixes.append(
                shingles[row_slice][
                    np.argsort(doc_freqs[row_slice], kind="stable")[
                        singleton_counts[row] : max_missing[row] + 1
                    ]
                ]
            )
        stored_sizes = np.where(prefix_sizes > 0, sizes, 0)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) if b > a else None
            for a, b in zip(offsets, offsets[1:])
        ]
        return pa.table(
            {name: block[name] for name in (*DOC_KEY, "copies")}
            | {
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "typicality": np.diff(lengths_to_offsets(doc_freqs)[offsets])
                / np.maximum(sizes, 1),
                "rare": to_list_array(
                    np.concatenate(prefixes).view(np.int64),
                    lengths_to_offsets(prefix_sizes),
                ),
                "elements": pack_binary(
                    shingles[concat_ranges(offsets[:-1], stored_sizes)],
                    lengths_to_offsets(stored_sizes),
                ),
            }
        )

    blocks = partition_into_blocks(
        select_with_doc_key(docs, text_or_empty().alias("text")), "text"
    )
    return with_corpus_counts(
        blocks, count_shingles, profile_block, _PROFILE_SCHEMA, exact=False
    )


def _join(
    docs: DataFrame, width: int, voronoi_join: VoronoiJoin, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their shingle set's ``member`` id, and the similarity edges between members."""
    if width < 1 or not 0 < voronoi_join.rule.threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    profiles = _build_profiles(docs, width, voronoi_join.rule.threshold).withColumn(
        "member", monotonically_increasing_id()
    )
    profiles = scratch.table(profiles)
    representatives = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("member").alias("member"))
    )
    representatives = scratch.table(representatives)
    doc_columns = [*DOC_KEY, "copies", "n_shingles"]
    doc_members = (
        profiles.select(*doc_columns, "digest")
        .join(representatives, "digest")
        .drop("digest")
    )
    doc_members = doc_members.union(
        profiles.filter("n_shingles = 0").select(*doc_columns, "member")
    )

    prefix_shingles = profiles.join(representatives, "member", "left_semi").select(
        "member", explode("rare").alias("shingle")
    )
    shared_shingles = (
        prefix_shingles.groupBy("shingle")
        .agg(F.min("member").alias("a"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    prefix_edges = prefix_shingles.join(
        scratch.table(shared_shingles), "shingle"
    ).selectExpr("a", "member AS b")
    regions = connected_components(prefix_edges, scratch)
    return doc_members, voronoi_join.links(
        profiles.join(regions.toDF("member", "region"), "member"), scratch
    )


def _make_region_join(threshold: float, spanning: bool) -> RegionJoin:
    return RegionJoin(Fraction(threshold).limit_denominator(10**6), spanning)


def _cluster_documents(
    docs: DataFrame, width: int, threshold: float, region_weight: int
) -> DataFrame:
    """Return every row with its cluster's smallest document key (``first``) and row count (``class_size``)."""
    with Scratch(docs.sparkSession) as scratch:
        doc_members, edges = _join(
            docs,
            width,
            VoronoiJoin(_make_region_join(threshold, spanning=True), region_weight),
            scratch,
        )
        components = connected_components(edges, scratch).toDF("member", "component")
        doc_members = doc_members.join(components, "member", "left")
        doc_members = scratch.table(
            doc_members.withColumn("component", coalesce("component", "member"))
        )
        clusters = doc_members.groupBy("component").agg(
            F.min(struct(*DOC_KEY)).alias("first"), F.sum("copies").alias("class_size")
        )
        clustered_docs = doc_members.join(scratch.table(clusters), "component").drop(
            "member", "component"
        )
        return join_results_to_docs(docs, scratch.result(clustered_docs))


def assign_near_duplicate_clusters(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    region_weight: int = REGION_WEIGHT,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``component_size``.

    Two documents match when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``, compared using integer arithmetic. Text is split on ASCII whitespace, with A-Z lowercased.
    ``region_weight`` affects only how the work is partitioned.

    Texts are never truncated. A text with fewer than ``width`` words is a single shingle, and null or blank
    texts match nothing. Duplicate rows get the same result. Rows with the same id but different texts are
    separate documents. Null ids sort last. Empty input produces an empty result.
    """
    added_columns = {
        "n_shingles": col("n_shingles"),
        "component_id": rank_to_id(col("first.doc_rank")),
        "component_size": col("class_size"),
    }
    return unpack_row(
        _cluster_documents(docs, width, threshold, region_weight), added_columns
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id per ``assign_near_duplicate_clusters`` cluster, once even if duplicated."""
    representatives = _cluster_documents(docs, width, threshold, REGION_WEIGHT).filter(
        col("first") == struct(*DOC_KEY)
    )
    return unpack_row(
        representatives.select(*DOC_KEY, "row").dropDuplicates(DOC_KEY), {}
    )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    region_weight: int = REGION_WEIGHT,
) -> SimilarPairs:
    """Return each matching pair of distinct shingle sets once, as defined in ``assign_near_duplicate_clusters``.

    Duplicates are not expanded: each set is identified by its ``representative``, the smallest id with that
    set. A member's ``n_links`` counts the other rows it matches, including duplicates. The number of pairs
    grows quadratically with cluster size, so prefer cluster assignments when they are sufficient.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_members, edges = _join(
            docs,
            width,
            VoronoiJoin(_make_region_join(threshold, spanning=False), region_weight),
            scratch,
        )
        doc_members, edges = scratch.table(doc_members), scratch.table(edges)
        set_stats = doc_members.groupBy("member").agg(
            F.min("doc_rank").alias("name"), F.sum("copies").alias("rows")
        )
        set_stats = scratch.table(set_stats)
        enriched_edges = edges.join(set_stats.toDF("a", "name_a", "rows_a"), "a").join(
            set_stats.toDF("b", "name_b", "rows_b"), "b"
        )
        endpoint_ids = (
            rank_to_id(selector("name_a", "name_b")) for selector in (least, greatest)
        )
        pairs = scratch.result(
            enriched_edges.select(*endpoint_ids, "similarity").toDF(
                "doc_a", "doc_b", "similarity"
            )
        )

        match_counts = enriched_edges.selectExpr(
            "stack(2, a, rows_b, b, rows_a) AS (member, rows)"
        )
        match_counts = match_counts.groupBy("member").agg(
            F.sum("rows").alias("partners")
        )
        members = doc_members.join(
            scratch.table(set_stats.join(match_counts, "member", "left")), "member"
        )
        n_links_expr = (
            "IF(n_shingles = 0, 0, rows - 1 + coalesce(partners, 0)) AS n_links"
        )
        members = join_results_to_docs(
            docs, scratch.result(members.selectExpr(*DOC_KEY, "name", n_links_expr))
        )
    added_columns = {
        "representative": rank_to_id(col("name")),
        "n_links": col("n_links"),
    }
    return SimilarPairs(pairs, unpack_row(members, added_columns))
