"""Approximate aggregations with bounded error, using sketches whose size does not grow with trip volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hour,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    xxhash64,
)

from zonecast.functions import clock
from zonecast.operators.flows import ROUTE_KEY, count_trips_by_route

# A quantile's relative rank error is about 1 / RANK_ACCURACY, or twice that after many merges.
RANK_ACCURACY = 1000
# A daily sketch retains 2**14 route hashes: exact up to that many routes, then within about 0.8%.
ROUTE_SKETCH_BITS = 14


def estimate_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, count_alias: str
) -> DataFrame:
    """Return the exact row count and approximate median, 90th and 99th percentiles for each group."""
    quantiles = percentile_approx(value_col, [0.5, 0.9, 0.99], RANK_ACCURACY)
    return (
        df.groupBy(*group_cols)
        .agg(expr(f"count(*) AS {count_alias}"), quantiles.alias("q"))
        .selectExpr(
            *group_cols, count_alias, "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def estimate_trip_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate trip duration quantiles, in minutes, by dropoff zone and pickup hour."""
    durations = trips.filter(
        "dropoff_zone IS NOT NULL AND pickup_ts <= dropoff_ts"
    ).select(
        col("dropoff_zone").alias("zone"),
        hour("pickup_ts").alias("hour_of_day"),
        clock.minutes_between("pickup_ts", "dropoff_ts").alias("minutes"),
    )
    return estimate_quantiles(durations, ["zone", "hour_of_day"], "minutes", "trips")


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Return one row per pickup day with its trip count and a theta sketch of its routes.

    Unlike HyperLogLog, this sketch gives an estimate that does not depend on row order.
    """
    return (
        trips.dropna(subset=["pickup_ts", *ROUTE_KEY])
        .groupBy(to_date("pickup_ts").alias("day"))
        .agg(
            expr("count(*) AS trips"),
            theta_sketch_agg(xxhash64(*ROUTE_KEY), ROUTE_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip counts and approximate distinct routes per day, per month and overall."""
    periods = array(clock.format_day("day"), clock.format_month("day"), lit("all"))
    route_count = theta_sketch_estimate(theta_union_agg("sketch", ROUTE_SKETCH_BITS))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("trips").alias("trips"), route_count.alias("routes"))
    )


def find_busiest_routes(trips: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the routes that account for at least 1 / ``share_denominator`` of all trips.

    The zone map bounds route cardinality, so a table of exact counts is no larger than a
    frequent-items sketch, can be merged across many tasks, and has no approximation error.
    """
    route_counts = count_trips_by_route(trips)
    return (
        route_counts.withColumn(
            "total_trips", route_counts.agg(F.sum("trips")).scalar()
        )
        .filter(f"trips * {share_denominator} >= total_trips")
        .selectExpr(*ROUTE_KEY, "total_trips", "trips AS estimated_trips")
    )
