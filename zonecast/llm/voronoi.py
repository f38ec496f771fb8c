"""An exact set similarity join using Voronoi partitioning under Jaccard distance.

A region is partitioned around a few *pivots*: each set is assigned to the Voronoi cell of its nearest pivot,
or to an outer cell if none is close. By the triangle inequality, a set can be within the radius of a set in
another cell only if that cell's pivot is at most two radii further away than its own, so only sets in this
*window* are replicated there. Spark splits regions until each fits in a task, which continues in memory.
See ``region_join`` for the ``marks`` bitmask that prevents a pair from being compared twice.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    bit_and,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from zonecast.llm.region_join import (
    CELL_RADIUS,
    MAX_LEAF_SETS,
    NUM_PIVOTS,
    PROGRESS_THRESHOLD,
    SPARK_LEVELS,
    RegionJoin,
)
from zonecast.llm.scratch import Scratch

# Fixed overhead added to each set's element count, which bounds the number of sets in a task.
_SET_WEIGHT = 512
_SET_COLUMNS = ["member", "elements", "rare", "typicality"]
_LINKS_SCHEMA = "a long, b long, similarity double"


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = (
        (np.frombuffer(side.as_buffer(), np.uint64) for side in pair)
        for pair in zip(left, right)
    )
    return pa.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], pa.int64()
    )


def _size(packed_col: str) -> Column:
    return expr(f"octet_length({packed_col}) DIV 8")


def _to_bit_flag(condition: Column, bit: int) -> Column:
    return shiftleft(condition.cast("long"), bit)


@dataclass(frozen=True)
class VoronoiJoin:
    """Splits regions down to roughly ``region_weight`` elements or fewer, then joins each using ``rule``.

    With a spanning rule, sets that match the same pivot are not compared with each other, so the cost of
    a large cluster of near-duplicates is linear in its size.
    """

    rule: RegionJoin
    region_weight: int

    def links(self, members: DataFrame, scratch: Scratch) -> DataFrame:
        """Find matches ``(a, b, similarity)`` among rows of ``region``, ``member``, packed ``elements`` and ``rare``.

        Any two matching sets must share at least one of their ``rare`` elements. The set with the highest
        ``typicality`` in a region is always a pivot, since most of a near-duplicate cluster will match it.
        """
        members = members.selectExpr(
            "region",
            *_SET_COLUMNS,
            "0L AS marks",
            "false AS linked",
            "double('inf') AS parent_weight",
        )
        weight = _size("elements") + _SET_WEIGHT
        leaf_regions = []
        pivot_links = []
        for level in range(SPARK_LEVELS + 1):
            members = scratch.table(members)
            stop_splitting = (
                F.sum(weight) > PROGRESS_THRESHOLD * F.max("parent_weight")
            ) | lit(level == SPARK_LEVELS)
            region_stats = members.groupBy("region").agg(
                count("*").alias("sets"),
                F.sum(weight).alias("weight"),
                F.sum(when(col("linked"), 0).otherwise(weight)).alias("open_weight"),
                when(bit_and("marks") != 0, "skip")
                .when(stop_splitting | (count("*") <= MAX_LEAF_SETS), "tile")
                .otherwise("split")
                .alias("action"),
            )
            oversized = scratch.table(
                region_stats.filter(
                    (col("weight") > self.region_weight) & (col("sets") > 2)
                )
            )
            actions = {
                row.action for row in oversized.select("action").distinct().collect()
            }
            leaf_regions.append(
                members.join(oversized, "region", "left_anti") if actions else members
            )
            if "tile" in actions:
                leaf_regions.append(
                    self._tiles(members, oversized.filter("action = 'tile'"), scratch)
                )
            if "split" not in actions:
                break
            distances = scratch.table(
                self._pivot_distances(
                    members, oversized.filter("action = 'split'"), level, scratch
                )
            )
            pivot_links.append(
                distances.filter("linked AND member != pivot").selectExpr(
                    "member", "pivot", "1 - distance"
                )
            )
            members = self._cells(members, distances, level, scratch)

        join_input = reduce(
            DataFrame.union,
            (df.select("region", "member", "elements", "marks") for df in leaf_regions),
        )
        join_input = join_input.repartition("region").sortWithinPartitions(
            "region", "member"
        )
        region_links = join_input.mapInArrow(self.rule.join_all, _LINKS_SCHEMA)
        return reduce(
            DataFrame.union, pivot_links if self.rule.spanning else [], region_links
        )

    def _pivot_distances(
        self, members: DataFrame, regions: DataFrame, level: int, scratch: Scratch
    ) -> DataFrame:
        """Sample a few pivots in each of the ``regions`` and compute every member's distance to them."""
        member_hash = xxhash64("member", lit(level))
        candidates = members.withColumn(
            "seat", explode(array(lit(0), 1 + pmod(member_hash, lit(NUM_PIVOTS - 1))))
        )
        top_member = max_by(
            "member", when(col("seat") == 0, col("typicality")).otherwise(member_hash)
        )
        pivot_ids = (
            candidates.groupBy("region", "seat")
            .agg(top_member.alias("member"))
            .drop("seat")
            .distinct()
        )
        pivots = members.join(pivot_ids.join(regions, "region"), ["region", "member"])
        pivots = scratch.table(
            pivots.selectExpr(
                "region", "weight", "member AS pivot", "elements AS pivot_elements"
            )
        )
        intersection_size = arrow_udf(_intersection_sizes, "long")(
            "elements", "pivot_elements"
        )
        union_size = _size("elements") + _size("pivot_elements") - intersection_size
        metric_cols = (1 - intersection_size / union_size).alias(
            "distance"
        ), self.rule.reaches(intersection_size, union_size).alias("linked")
        return members.join(pivots, "region").select(
            "region", "weight", "member", "pivot", *metric_cols
        )

    def _cells(
        self, members: DataFrame, distances: DataFrame, level: int, scratch: Scratch
    ) -> DataFrame:
        """Assign each set to its nearest cell and replicate it to lower-numbered cells whose window it is in."""
        # The outer cell acts as a pivot with id -1 that is equidistant from all sets, so one radius suffices.
        outer_cell = expr(f"struct({CELL_RADIUS}D AS distance, -1L AS pivot)")
        cells = sort_array(
            array_append(collect_list(struct("distance", "pivot")), outer_cell)
        )
        window_width = when(col("pivot") < 0, self.rule.radius).otherwise(
            2 * self.rule.radius
        )
        linked_to = collect_list(when(col("linked"), col("pivot"))).alias("linked_to")
        member_cells = scratch.table(
            distances.groupBy("region", "weight", "member").agg(
                cells.alias("cells"), linked_to
            )
        )
        pivots = member_cells.filter("array_contains(linked_to, member)")
        assignments = (
            member_cells.selectExpr(
                "region",
                "weight",
                "member",
                "linked_to",
                "cells[0] AS home",
                "inline(cells)",
            )
            .filter(
                expr("pivot <= home.pivot")
                & (expr("distance - home.distance") <= window_width)
            )
            .join(
                pivots.selectExpr("region", "member AS pivot", "linked_to AS allies"),
                ["region", "pivot"],
                "left",
            )
        )
        # A set is transitively linked to its cell's pivot if both match a common pivot.
        is_linked = expr("coalesce(arrays_overlap(linked_to, allies), false)") & lit(
            self.rule.spanning
        )
        bitmask = (
            col("marks")
            + _to_bit_flag(expr("pivot != home.pivot"), 2 * level)
            + _to_bit_flag(is_linked, 2 * level + 1)
        )
        return members.join(assignments, ["region", "member"]).select(
            xxhash64("region", "pivot").alias("region"),
            *_SET_COLUMNS,
            bitmask.alias("marks"),
            is_linked.alias("linked"),
            col("weight").cast("double").alias("parent_weight"),
        )

    def _tiles(
        self, members: DataFrame, regions: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Bucket regions that pivots cannot split, and create a region per bucket pair unless both are linked.

        A set is only replicated to buckets that contain one of its rare elements. The cost of a very large
        region of dissimilar sets therefore scales with its neighbouring pairs, not quadratically with its size.
        """
        num_unlinked_buckets, num_linked_buckets = (
            least(ceil(expr(weight_expr) * 2 / self.region_weight), "sets")
            for weight_expr in ("open_weight", "weight - open_weight")
        )
        member_hash = xxhash64("member")
        # Buckets of linked sets have negative ids.
        bucket_id = when(
            col("linked"), -1 - pmod(member_hash, num_linked_buckets)
        ).otherwise(pmod(member_hash, num_unlinked_buckets))
        bucketed = scratch.table(
            members.join(regions, "region").select(
                "region", "member", "rare", bucket_id.alias("own")
            )
        )
        exploded = bucketed.withColumn("rare", explode("rare"))
        inverted_index = scratch.table(
            exploded.selectExpr("region", "rare", "own AS other").distinct()
        )
        # Use two joins so that pairs of a linked set and a linked bucket are never generated.
        to_unlinked = exploded.join(
            inverted_index.filter("other >= 0"), ["region", "rare"]
        )
        to_linked = exploded.filter("own >= 0").join(
            inverted_index.filter("other < 0"), ["region", "rare"]
        )
        assignments = (
            to_unlinked.union(to_linked)
            .select("region", "member", "own", "other")
            .distinct()
        )
        side_flags = _to_bit_flag(expr("own < other"), 2 * SPARK_LEVELS) + _to_bit_flag(
            expr("own > other"), 2 * SPARK_LEVELS + 1
        )
        tile_id = xxhash64(
            "region", lit("tile"), least("own", "other"), greatest("own", "other")
        )
        return members.join(assignments, ["region", "member"]).withColumns(
            {"region": tile_id, "marks": col("marks") + side_flags}
        )
