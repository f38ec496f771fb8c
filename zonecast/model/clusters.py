"""Cluster zones by their hourly pickup and dropoff profiles."""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    from_json,
    hour,
    inline,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)

from zonecast.operators.panel import sum_counts, explode_demand_and_supply
from zonecast.session import checkpoint

_SQUARED_DISTANCE = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, d) -> total + d)"
_CONVERGENCE_TOLERANCE = 1e-12

# Maps each restart to its centroid matrix, with one centroid per row.
_Centroids = dict[int, np.ndarray]


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each zone's total ``activity`` and its hourly pickups and dropoffs as shares of that total."""
    counts = sum_counts(
        explode_demand_and_supply(trips).withColumn("hour", hour("ts")),
        ["zone", "hour"],
    )
    shares_sql = "transform(sequence(0, 47), slot -> coalesce(try_element_at(hours, slot % 24)[slot div 24], 0) / activity)"
    return (
        counts.groupBy("zone")
        .agg(
            expr("sum(demand + supply) AS activity"),
            expr(
                "map_from_entries(collect_list(struct(hour, array(demand, supply)))) AS hours"
            ),
        )
        .selectExpr("zone", "activity", f"{shares_sql} AS profile")
    )


def _assign_nearest_centroid(points: DataFrame, centroids: _Centroids) -> DataFrame:
    """Return the nearest centroid's ``label`` and squared distance (``gap``) for each zone and ``restart``."""
    centroids_json = json.dumps(
        [
            {"restart": restart, "centres": matrix.tolist()}
            for restart, matrix in centroids.items()
        ]
    )
    restarts = from_json(
        lit(centroids_json),
        "array<struct<restart: int, centres: array<array<double>>>>",
    )
    return (
        points.select("*", inline(restarts))
        .withColumn("gaps", expr(f"transform(centres, centre -> {_SQUARED_DISTANCE})"))
        .selectExpr(
            "*",
            "array_min(gaps) AS gap",
            "array_position(gaps, array_min(gaps)) - 1 AS label",
        )
    )


def _init_centroids(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> _Centroids:
    """Initialise centroids with weighted k-means++, returning fewer if the distinct profiles run out.

    MLlib's initialisation ignores weights, so it would waste centroids on the noisy profiles of zones
    with few trips. Picking the zone with the smallest exponential sampling key instead samples in
    proportion to activity times squared distance from the nearest existing centroid.
    """
    centroids = {restart: np.empty(0) for restart in range(num_restarts)}
    for step in range(num_clusters):
        uniform = (
            shiftrightunsigned(xxhash64("zone", "restart", lit(step)), 11) + 1
        ) / 2**53
        sampling_key = try_divide(-log(uniform), expr("activity * nvl(gap, 1)"))
        sampled = (
            _assign_nearest_centroid(points, centroids)
            .groupBy("restart")
            .agg(min_by("profile", sampling_key))
            .dropna()
            .collect()
        )
        centroids |= {
            restart: np.array([*centroids[restart], profile])
            for restart, profile in sampled
        }
    return centroids


def _run_lloyd_iterations(points: DataFrame, centroids: _Centroids) -> _Centroids:
    """Run Lloyd's algorithm to convergence, updating all unconverged restarts in one pass per iteration."""
    active = {restart: matrix for restart, matrix in centroids.items() if matrix.size}
    while active:
        shares = _assign_nearest_centroid(points, active).selectExpr(
            "restart", "label", "activity", "posexplode(profile)"
        )
        means = shares.groupBy("restart", "label", "pos").agg(
            expr("sum(activity * col) / sum(activity)")
        )
        updated = {restart: matrix.copy() for restart, matrix in active.items()}
        for restart, label, pos, mean in means.collect():
            updated[restart][label, pos] = mean
        centroids = centroids | updated
        active = {
            restart: matrix
            for restart, matrix in updated.items()
            if np.abs(matrix - active[restart]).max() > _CONVERGENCE_TOLERANCE
        }
    return centroids


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 8
) -> DataFrame:
    """Cluster zones with activity-weighted k-means, numbering clusters from 1 by their lowest zone ID.

    Selects the converged restart with the most non-empty clusters, breaking ties by lowest cost.
    """
    points = checkpoint(profiles)
    centroids = _run_lloyd_iterations(
        points, _init_centroids(points, num_clusters, num_restarts)
    )
    groups = _assign_nearest_centroid(points, centroids).groupBy("restart", "label")
    min_zones = {restart: [] for restart in centroids}
    costs = dict.fromkeys(centroids, 0.0)
    for restart, label, zone, cost in groups.agg(
        F.min("zone"), expr("sum(activity * gap)")
    ).collect():
        min_zones[restart].append((zone, label))
        costs[restart] += cost
    best_restart = min(
        centroids, key=lambda restart: (-len(min_zones[restart]), costs[restart])
    )
    ordered_labels = lit([label for _, label in sorted(min_zones[best_restart])]).cast(
        "array<long>"
    )
    return _assign_nearest_centroid(
        points, {best_restart: centroids[best_restart]}
    ).select(
        "zone",
        "activity",
        array_position(ordered_labels, col("label")).cast("int").alias("cluster"),
        sqrt("gap").alias("distance"),
    )
