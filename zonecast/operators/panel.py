"""Build the panel of demand, supply and their ratios per zone and time bin.

In most jobs this is the only step that processes every trip. Counts are partially aggregated before
the shuffle, so even a zone with a third of all trips shuffles only one row per bin from each scan task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
    window,
)

from zonecast.defaults import BIN_MINUTES, PERIOD_END, PERIOD_START
from zonecast.functions import clock
from zonecast.functions.ratios import demand_excess_ratio, supply_elasticity
from zonecast.schemas import PANEL_KEY

_SUPPLY_TIME_COLUMNS = {"pickup": "pickup_ts", "dropoff": "dropoff_ts"}


def explode_demand_and_supply(
    trips: DataFrame, supply_time: str = "pickup", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each trip into a demand row for its pickup zone and a supply row for its dropoff zone.

    ``supply_time`` selects the ``pickup`` or ``dropoff`` timestamp for the supply row. A row with a
    null zone or timestamp is dropped without affecting the trip's other row.
    """
    if supply_time not in _SUPPLY_TIME_COLUMNS:
        raise ValueError(
            f"supply_time must be one of {list(_SUPPLY_TIME_COLUMNS)}, not {supply_time!r}"
        )
    # Exploding a constant array avoids a per-trip allocation, which makes it faster here than `stack`.
    return (
        trips.selectExpr("*", "explode(array(1, 0)) AS demand")
        .selectExpr(
            *keep,
            "IF(demand = 1, pickup_zone, dropoff_zone) AS zone",
            f"IF(demand = 1, pickup_ts, {_SUPPLY_TIME_COLUMNS[supply_time]}) AS ts",
            "demand",
            "1 - demand AS supply",
        )
        .filter("zone IS NOT NULL AND ts IS NOT NULL")
    )


def sum_counts(df: DataFrame, group_key: Sequence[str] = PANEL_KEY) -> DataFrame:
    """Sum demand and supply by ``group_key``."""
    return df.groupBy(*group_key).agg(
        expr("sum(demand) AS demand"), expr("sum(supply) AS supply")
    )


def count_trips(
    trips: DataFrame,
    bin_minutes: int = BIN_MINUTES,
    supply_time: str = "pickup",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count demand and supply per zone, bin and any ``by`` columns, in a single scan with no join."""
    trip_endpoints = explode_demand_and_supply(trips, supply_time, by).withColumn(
        "time_bin", clock.bin_start("ts", bin_minutes)
    )
    return sum_counts(trip_endpoints, [*PANEL_KEY, *by])


def with_ratios(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {"supply_elasticity": supply_elasticity(), "der": demand_excess_ratio()}
    )


def zone_panel(
    trips: DataFrame, bin_minutes: int = BIN_MINUTES, supply_time: str = "pickup"
) -> DataFrame:
    """Build a sparse panel with one row per zone and bin. Bins without trips are omitted."""
    return with_ratios(count_trips(trips, bin_minutes, supply_time))


def build_panels_by_width(
    trips: DataFrame, widths: Sequence[int] = (5, 15, 30, 60)
) -> DataFrame:
    """Build the panel and its ``target_der`` at several bin widths, rolled up from one pass at the smallest width."""
    if any(60 % width or width % min(widths) for width in widths):
        raise ValueError(
            "Every width must divide an hour and be a multiple of the smallest"
        )
    rebinned_counts = (
        count_trips(trips, min(widths))
        .repartition("zone")
        .withColumn("bin_minutes", explode(lit(list(widths))))
        .withColumn(
            "time_bin",
            expr("time_bin - INTERVAL 1 MINUTE * (minute(time_bin) % bin_minutes)"),
        )
    )
    return (
        sum_counts(rebinned_counts, ["bin_minutes", *PANEL_KEY])
        .withColumn("der", demand_excess_ratio())
        .selectExpr(
            "*",
            "lead(der) OVER (PARTITION BY zone, bin_minutes ORDER BY time_bin) AS target_der",
        )
    )


def build_dense_panel(
    trips: DataFrame, start: datetime = PERIOD_START, end: datetime = PERIOD_END
) -> DataFrame:
    """Build a panel with every bin of the period for each zone observed in it, filling gaps with zero counts.

    Each row is exploded to cover the empty bins that follow it, which avoids joining a zone-by-bin grid.
    """
    first_bin = clock.to_bin_index(clock.timestamp_literal(start))
    last_bin = clock.ceil_bin_index(clock.timestamp_literal(end)) - 1
    zone_window = "OVER (PARTITION BY zone ORDER BY own)"
    bin_range = sequence(
        when(expr(f"row_number() {zone_window} = 1"), first_bin).otherwise(col("own")),
        coalesce(expr(f"lead(own) {zone_window} - 1"), last_bin),
    )
    dense_counts = (
        count_trips(trips.filter(clock.in_time_range("pickup_ts", start, end)))
        .withColumn("own", clock.to_bin_index("time_bin"))
        .withColumn("stretch", bin_range)
        .withColumn("number", explode("stretch"))
        .withColumn("time_bin", clock.bin_index_to_timestamp("number"))
        .selectExpr(
            *PANEL_KEY,
            "number = own AS observed",
            "IF(number = own, demand, 0) AS demand",
            "IF(number = own, supply, 0) AS supply",
        )
    )
    return with_ratios(dense_counts)


def aggregate_sliding_windows(counts: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Sum each zone's per-bin counts over sliding windows that advance by one bin."""
    sliding_window = window(
        "time_bin", f"{window_minutes} minutes", f"{BIN_MINUTES} minutes"
    )
    windowed_counts = counts.withColumn("span", sliding_window).selectExpr(
        "*", "span.start AS span_start", "span.end AS span_end"
    )
    return sum_counts(windowed_counts, ["zone", "span_start", "span_end"])
