"""Find surge regions: connected components of high-surge (zone, bin) cells in space and time.

Edges only connect cells in the same or consecutive bins, so the graph can be partitioned into time
blocks. Edges within each week are merged first. The remaining edges cross week boundaries, at most
one per zone and boundary, and are merged in blocks that grow 64-fold per pass. The data per task is
therefore bounded by the zone map regardless of region duration, and a century of data takes four passes.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from zonecast.functions import clock
from zonecast.functions.surge import HIGH_SURGE_DER
from zonecast.operators.neighbours import build_neighbour_pairs
from zonecast.session import checkpoint

# Pickle the merge function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIME_BLOCK_GROWTH_FACTOR = 64
_MERGE_COLUMNS = ["bin", "zone", "into_bin", "into_zone"]


def find_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the lowest node ID in their connected component."""
    labels = np.arange(num_nodes)
    while not np.array_equal(labels[src], labels[dst]):
        endpoint_labels = np.stack([labels[src], labels[dst]])
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def _merge_time_block(edges: pa.Table) -> pa.Table:
    """Map each non-root cell in a time block to its component's root (earliest bin, then lowest zone)."""
    (bins, bin_ranks), (zones, zone_ranks) = (
        np.unique(
            np.concatenate([edges[f"a_{field}"], edges[f"b_{field}"]]),
            return_inverse=True,
        )
        for field in ("bin", "zone")
    )
    cells, endpoints = np.unique(
        bin_ranks * len(zones) + zone_ranks, return_inverse=True
    )
    roots = cells[find_connected_components(*np.split(endpoints, 2), len(cells))]
    merged, roots = cells[cells != roots], roots[cells != roots]
    return pa.table(
        [
            c
            for ids in (merged, roots)
            for c in (bins[ids // len(zones)], zones[ids % len(zones)])
        ],
        _MERGE_COLUMNS,
    )


def _apply_merges(df: DataFrame, prefix: str, merges: DataFrame) -> DataFrame:
    """Replace ``<prefix>_bin`` and ``<prefix>_zone`` with the root cell from ``merges``, if there is one."""
    join_keys = [f"{prefix}_bin", f"{prefix}_zone"]
    return (
        df.join(merges.toDF(*join_keys, "into_bin", "into_zone"), join_keys, "left")
        .withColumns(
            {
                join_keys[0]: coalesce("into_bin", join_keys[0]),
                join_keys[1]: coalesce("into_zone", join_keys[1]),
            }
        )
        .drop("into_bin", "into_zone")
    )


def _build_edges(cells: DataFrame, borders: DataFrame) -> DataFrame:
    """Build unique edges from each cell ``a`` to cells ``b`` in adjacent zones or the zone's next bin."""
    neighbour_pairs = build_neighbour_pairs(borders).filter("zone < neighbour")
    spatial_edges = cells.join(neighbour_pairs, "zone").selectExpr(
        "bin", "zone", "bin", "neighbour"
    )
    temporal_edges = cells.selectExpr(
        "bin AS a_bin", "zone AS a_zone", "bin + 1 AS b_bin", "zone AS b_zone"
    )
    targets = cells.selectExpr("bin AS b_bin", "zone AS b_zone")
    return temporal_edges.union(spatial_edges).join(
        targets, targets.columns, "left_semi"
    )


def find_surge_regions(
    panel: DataFrame,
    borders: DataFrame,
    threshold: float = HIGH_SURGE_DER,
    slab_bins: int = clock.BINS_PER_WEEK,
) -> DataFrame:
    """Return each cell at or above ``threshold`` with its region's origin, cell count and zone count."""
    high_surge = panel.filter(col("der") >= threshold).withColumn(
        "bin", clock.to_bin_index("time_bin")
    )
    cells = checkpoint(high_surge.selectExpr("zone", "time_bin", "der", "bin"))
    labelled_cells = cells.selectExpr(
        "zone", "time_bin", "der", "bin AS origin_bin", "zone AS origin_zone"
    )

    edges = _build_edges(cells, borders)
    has_edges = True
    while has_edges:
        same_block = f"a_bin div {slab_bins} = b_bin div {slab_bins}"
        blocks = (
            edges.filter(same_block)
            .selectExpr("*", f"a_bin div {slab_bins} AS slab")
            .groupBy("slab")
        )
        merges = checkpoint(
            blocks.applyInArrow(
                _merge_time_block,
                ", ".join(f"{name} BIGINT" for name in _MERGE_COLUMNS),
            )
        )
        labelled_cells = _apply_merges(labelled_cells, "origin", merges)
        edges = checkpoint(
            _apply_merges(
                _apply_merges(edges.filter(f"NOT {same_block}"), "a", merges),
                "b",
                merges,
            )
        )
        has_edges = not edges.isEmpty()
        slab_bins *= _TIME_BLOCK_GROWTH_FACTOR

    # Join sizes back on both region and zone so a very large region does not skew the join.
    region_key = ["origin_bin", "origin_zone"]
    region_window = Window.partitionBy(*region_key)
    region_sizes = (
        labelled_cells.groupBy(*region_key, "zone")
        .count()
        .withColumns(
            {
                "region_cells": F.sum("count").over(region_window),
                "region_zones": count("zone").over(region_window),
            }
        )
    )
    return (
        labelled_cells.join(region_sizes, [*region_key, "zone"])
        .withColumn("origin_bin", clock.bin_index_to_timestamp("origin_bin"))
        .selectExpr(
            "zone", "time_bin", "der", *region_key, "region_cells", "region_zones"
        )
    )
