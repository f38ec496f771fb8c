"""Incremental demand and supply aggregations over the trip streams."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from zonecast import schemas
from zonecast.defaults import CITY_TIMEZONE
from zonecast.functions.clock import timestamp_literal, format_month
from zonecast.operators.features import with_history
from zonecast.operators.panel import (
    count_trips,
    aggregate_sliding_windows,
    sum_counts,
    with_ratios,
)
from zonecast.schemas import COUNT_COLUMNS, PANEL_KEY
from zonecast.sources.stored import WriteId, StoredTable
from zonecast.sources.trips import FEEDS, TripFolder
from zonecast.streaming.job import CountingJob, StreamJob

_DEMAND_SUPPLY_SCHEMA = "demand BIGINT, supply BIGINT, der DOUBLE"


def upsert_counts(table: StoredTable, counts_df: DataFrame, write_id: WriteId) -> None:
    """Increment the counts for existing keys, insert new keys and recompute the ratios."""

    def merge_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return with_ratios(
            sum_counts(
                existing_df.selectExpr(*table.key, *COUNT_COLUMNS).unionByName(new_df),
                table.key,
            )
        )

    table.merge(counts_df, merge_counts, write_id)


class LivePanel(CountingJob):
    """Maintains the panel of all trips so far. A late-arriving trip updates its bin, however old."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self.table(
            "panel", schemas.PANEL_SCHEMA, PANEL_KEY, format_month("time_bin")
        )

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        upsert_counts(self.result, count_trips(batch_df), write_id)


class SlidingDemand(CountingJob):
    """Aggregates demand and supply per zone over one-hour windows that slide every 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"zone BIGINT, span_start TIMESTAMP_NTZ, span_end TIMESTAMP_NTZ, {_DEMAND_SUPPLY_SCHEMA}"
        self.result = self.table(
            "spans",
            schema,
            ["zone", "span_start", "span_end"],
            format_month("span_start"),
        )

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        upsert_counts(
            self.result, aggregate_sliding_windows(count_trips(batch_df)), write_id
        )


class ZoneState(CountingJob):
    """Maintains one row per zone with its latest market features, ready for scoring.

    Each row stores the counts for the zone's latest three bins. No other history is needed, because an
    evicted bin can never be among the latest three again.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime | None = None):
        """Trips at or after ``as_of`` (default: now in the city's time zone) are dropped as future-dated."""
        super().__init__(spark, folder)
        self.present = as_of
        recent_ddl = (
            "recent ARRAY<STRUCT<time_bin TIMESTAMP_NTZ, demand BIGINT, supply BIGINT>>"
        )
        self.result = self.table(
            "zones",
            f"{schemas.PANEL_SCHEMA}, {schemas.LAG_FEATURES_SCHEMA}, {recent_ddl}",
            ["zone"],
            lit("all"),
        )

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        as_of = self.present or datetime.now(ZoneInfo(CITY_TIMEZONE)).replace(
            tzinfo=None
        )
        counts_df = count_trips(
            batch_df.filter(col("pickup_ts") < timestamp_literal(as_of))
        )
        recent_bins_df = (
            sum_counts(
                self.result.read()
                .selectExpr("zone", "inline(recent)")
                .unionByName(counts_df)
            )
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY zone ORDER BY time_bin DESC) AS age",
            )
            .filter("age <= 3")
            .selectExpr(
                "*",
                "collect_list(struct(time_bin, demand, supply)) OVER (PARTITION BY zone) AS recent",
            )
        )
        self.result.replace(
            ["all"],
            with_history(with_ratios(recent_bins_df)).filter("age = 1"),
            write_id,
        )

    def read(self) -> DataFrame:
        return self.result.read().drop("recent")


class ClosedBins(StreamJob):
    """Publishes each month's bins once, after both feeds' files for that month have been read.

    Months close on file arrival rather than pickup time, so a misdated trip cannot close one early.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        bin_schema = f"zone BIGINT, time_bin TIMESTAMP_NTZ, {_DEMAND_SUPPLY_SCHEMA}"
        rejected_schema = """feed STRING, file_month STRING, pickup_ts TIMESTAMP_NTZ, dropoff_ts TIMESTAMP_NTZ,
            pickup_zone BIGINT, dropoff_zone BIGINT, reason STRING"""
        self.counted = self.table(
            "counted", bin_schema, PANEL_KEY, format_month("time_bin")
        )
        self.result = self.table(
            "closed", bin_schema, PANEL_KEY, format_month("time_bin")
        )
        self.set_aside = self.table("set_aside", rejected_schema, [], col("file_month"))

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        pickup_month = format_month("pickup_ts")
        file_month = col("file_month")
        # This check runs on every trip, so it compares dates; the month is only formatted for rejected rows.
        file_month_start = (
            "IF(length(file_month) = 7, try_cast(file_month AS DATE), NULL)"
        )
        in_file_month = expr(
            f"coalesce(trunc(date(pickup_ts), 'MONTH') = {file_month_start}, false)"
        )
        is_accepted = in_file_month & ~file_month.isin(self.result.parts)
        reason = (
            when(isnull("pickup_ts"), "undated")
            .when(pickup_month < file_month, "late")
            .when(pickup_month > file_month, "future_dated")
            .otherwise("month_closed")
        )
        self.set_aside.append(
            batch_df.filter(~is_accepted).withColumn("reason", reason), write_id
        )
        upsert_counts(self.counted, count_trips(batch_df.filter(is_accepted)), write_id)

    def publish(self, source: TripFolder) -> None:
        """Process the available files, then close the months that every feed has reached or passed."""
        # List the folder first, so every listed file is guaranteed to be processed when the stream ends.
        batches = source.deliveries()
        self.start(source.stream()).awaitTermination()
        cutoff_month = min(
            max((b.file_month for b in batches if b.feed == feed.name), default="")
            for feed in FEEDS
        )
        self.close([month for month in self.counted.parts if month <= cutoff_month])

    def close(self, months: list[str]) -> None:
        """Append each given month's bins to the result at most once, without waiting for more files."""
        for month in months:
            self.result.append(self.counted.read([month]), WriteId(month))
