"""File inventory, data quality reporting and validation for the trip feeds."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    to_json,
    when,
)

from zonecast.defaults import PERIOD_END, PERIOD_START
from zonecast.functions import clock
from zonecast.sources.trips import Feed, common_column_exprs, union_all

DUPLICATE_REASON = "surplus_copy"


def build_file_inventory(trips: DataFrame) -> DataFrame:
    """Report the row count, pickup time range and out-of-month row counts per feed and monthly file."""
    # Pre-aggregate by day so that the month is formatted once per day instead of once per trip.
    daily_counts = trips.groupBy(
        "feed", "file_month", to_date("pickup_ts").alias("day")
    ).agg(
        expr("count(*) AS trips"),
        expr("min(pickup_ts) AS earliest"),
        expr("max(pickup_ts) AS latest"),
    )
    return (
        daily_counts.withColumn("pickup_month", clock.format_month("day"))
        .groupBy("feed", "file_month")
        .agg(
            expr("concat(feed, '_tripdata_', file_month, '.parquet') AS file_name"),
            expr("sum(trips) AS row_count"),
            expr("min(earliest) AS first_pickup"),
            expr("max(latest) AS last_pickup"),
            expr("sum(IF(pickup_month < file_month, trips, 0)) AS late_rows"),
            expr("sum(IF(pickup_month > file_month, trips, 0)) AS early_rows"),
            expr("sum(IF(day IS NULL, trips, 0)) AS undated_rows"),
        )
    )


def _build_quality_checks(start: datetime, end: datetime) -> dict[str, Column]:
    """Return each check's failure condition for rows from ``_deduplicate_trips``. A null result counts as a pass."""
    return {
        "null_pickup_time": isnull("pickup_ts"),
        "null_dropoff_time": isnull("dropoff_ts"),
        "null_pickup_zone": isnull("pickup_zone"),
        "null_dropoff_zone": isnull("dropoff_zone"),
        "unknown_zone": expr(
            "NOT (pickup_zone <=> known_pickup_zone AND dropoff_zone <=> known_dropoff_zone)"
        ),
        "outside_period": ~clock.in_time_range("pickup_ts", start, end),
        "reversed_times": expr("dropoff_ts < pickup_ts"),
    }


def _get_dedup_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "file_month"]


def _deduplicate_trips(feed: Feed, df: DataFrame, zones: DataFrame) -> DataFrame:
    """Deduplicate trips on all columns except ``file_month``, adding a ``copies`` count and the common columns.

    Duplicates are partially aggregated before the shuffle, so each task shuffles a distinct row only once.
    """
    # Cast the month to a date, because max() on a string would force a sort-based aggregation of all rows.
    trips = (
        df.groupBy(*_get_dedup_columns(df))
        .agg(
            expr("count(*) AS copies"),
            expr("max(try_cast(file_month AS DATE)) AS last_month"),
        )
        .selectExpr(
            "*",
            *(column for column in common_column_exprs(feed) if column != "file_month"),
        )
    )
    for zone_column in ("pickup_zone", "dropoff_zone"):
        trips = trips.join(
            zones.selectExpr(f"zone_id AS known_{zone_column}"),
            expr(f"{zone_column} = known_{zone_column}"),
            "left",
        )
    return trips


def build_quality_report(
    feeds: dict[Feed, DataFrame],
    zones: DataFrame,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Count quality check failures per feed, including duplicates. A row counts under every check it fails."""
    copies = col("copies")
    failure_counts = {
        name: when(condition, copies)
        for name, condition in _build_quality_checks(start, end).items()
    }
    metrics = {"row_count": copies, **failure_counts, "repeated_rows": copies - 1}
    totals = [
        coalesce(F.sum(metric), lit(0)).alias(name) for name, metric in metrics.items()
    ]
    return union_all(
        _deduplicate_trips(feed, df, zones).agg(lit(feed.name).alias("feed"), *totals)
        for feed, df in feeds.items()
    )


def validate_trips(
    feeds: dict[Feed, DataFrame],
    zones: DataFrame,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Mark every input row as accepted (null ``reason``) or rejected for its first failed check or as a duplicate.

    Each output row represents ``row_count`` identical input rows. Accepted rows keep the columns the panel needs.
    Rejected rows keep all their columns as JSON in ``record``, because the feeds' schemas differ.
    """
    first_failed_check = coalesce(
        *(
            when(condition, name)
            for name, condition in _build_quality_checks(start, end).items()
        )
    )
    validation_columns = {
        "reason": expr(f"IF(surplus, '{DUPLICATE_REASON}', flaw)"),
        "row_count": expr(
            "CASE WHEN surplus THEN copies - 1 WHEN flaw IS NULL THEN 1 ELSE copies END"
        ),
    }
    is_rejected = isnotnull("reason")

    def validate_feed(feed: Feed, df: DataFrame) -> DataFrame:
        record_json = to_json(
            struct(*_get_dedup_columns(df)),
            {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
        )
        return (
            _deduplicate_trips(feed, df, zones)
            .withColumn("flaw", first_failed_check)
            .selectExpr(
                "*",
                "explode(IF(flaw IS NULL AND copies > 1, array(false, true), array(false))) AS surplus",
            )
            .withColumns(validation_columns)
            .select(
                "feed",
                "pickup_ts",
                "pickup_zone",
                "dropoff_zone",
                *validation_columns,
                when(is_rejected, clock.format_month("last_month")).alias(
                    "last_delivery"
                ),
                when(is_rejected, record_json).alias("record"),
            )
        )

    return union_all(validate_feed(feed, df) for feed, df in feeds.items())


def aggregate_accepted_trips(validated_trips: DataFrame) -> DataFrame:
    """Aggregate the accepted rows from ``validate_trips`` into ``demand`` and ``supply`` per zone and bin.

    Rejected rows pass through the same aggregation under separate grouping keys, so the trips are scanned once.
    """
    is_accepted = isnull("reason")
    group_key = {
        "zone": when(is_accepted, expr("IF(demand = 1, pickup_zone, dropoff_zone)")),
        "time_bin": when(
            is_accepted, clock.bin_index_to_timestamp(clock.to_bin_index("pickup_ts"))
        ),
        "feed": when(~is_accepted, col("feed")),
    }
    return (
        validated_trips.selectExpr("*", "explode(array(1, 0)) AS demand")
        .filter(is_accepted | (col("demand") == 1))
        .withColumns(group_key)
        .groupBy(*group_key, "reason", "last_delivery", "record")
        .agg(
            F.sum(when(is_accepted, col("demand"))).alias("demand"),
            F.sum(when(is_accepted, 1 - col("demand"))).alias("supply"),
            F.sum(when(~is_accepted, col("row_count"))).alias("row_count"),
        )
    )
