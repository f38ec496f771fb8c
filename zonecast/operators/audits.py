"""Data quality audits of the model's training and serving inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from zonecast.defaults import BIN_MINUTES
from zonecast.functions import clock
from zonecast.functions.ratios import demand_excess_ratio
from zonecast.functions.surge import surge_level
from zonecast.operators.features import with_forecast_bin
from zonecast.operators.splits import filter_labelled_rows
from zonecast.schemas import FEATURE_GROUPS

MARKET_FEATURES = FEATURE_GROUPS["market"]


def with_market_at_request(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``market``, the zone's latest closed bin and its features. Requests without a zone are dropped.

    The as-of join is resolved once per distinct zone and request bin and then joined back, which
    avoids skewed window partitions for zones with many requests.
    """
    join_keys = ["zone_id", "open_bin"]
    binned_requests = requests.filter("zone_id IS NOT NULL").withColumn(
        "open_bin", clock.bin_start("received_at")
    )
    closed_bins = with_forecast_bin(features).selectExpr(
        "zone AS zone_id",
        "forecast_bin AS open_bin",
        f"struct(time_bin, {', '.join(MARKET_FEATURES)}) AS market",
    )
    forward_fill_sql = (
        "last(market) IGNORE NULLS OVER (PARTITION BY zone_id ORDER BY open_bin)"
    )
    market_lookup = (
        closed_bins.unionByName(
            binned_requests.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .selectExpr(
            *join_keys, "market IS NULL AS asked", f"{forward_fill_sql} AS market"
        )
        .filter("asked")
    )
    return binned_requests.join(market_lookup, join_keys, "left").selectExpr(
        *requests.columns, "market"
    )


def compute_input_skew(requests: DataFrame) -> DataFrame:
    """Compare each caller-supplied market feature with the actual value from ``with_market_at_request``."""
    stack_args = ", ".join(
        f"'{name}', {name}, double(market.{name})" for name in MARKET_FEATURES
    )
    return (
        requests.selectExpr(
            f"stack({len(MARKET_FEATURES)}, {stack_args}) AS (feature, claimed, actual)"
        )
        .dropna()
        .groupBy("feature")
        .agg(
            expr("count(*) AS requests"),
            expr("avg(claimed) AS mean_claimed"),
            expr("avg(actual) AS mean_actual"),
            expr("avg(abs(claimed - actual)) AS mae"),
            expr("avg(int(claimed > actual)) AS overstated_share"),
        )
    )


def audit_target_gaps(features: DataFrame) -> DataFrame:
    """Summarise, per zone, the time gap between each row and the next row, which supplies its label."""
    return (
        filter_labelled_rows(features)
        .withColumn("gap", clock.minutes_between("time_bin", "target_bin"))
        .groupBy("zone")
        .agg(
            expr("count(*) AS labelled_rows"),
            expr(f"avg(int(gap = {BIN_MINUTES})) AS next_bin_share"),
            expr("avg(int(gap > 60)) AS over_an_hour_share"),
            expr("max(gap) AS longest_gap_minutes"),
        )
    )


def audit_supply_timing(trips: DataFrame) -> DataFrame:
    """Compare surge levels with supply binned by pickup time and by dropoff time, for bins with demand."""
    events_sql = """stack(3,
        pickup_zone, pickup_ts, 1, 0, 0,
        dropoff_zone, pickup_ts, 0, 1, 0,
        dropoff_zone, dropoff_ts, 0, 0, 1) AS (zone, ts, demand, sent, arrived)"""
    return (
        trips.selectExpr(events_sql)
        .dropna()
        .groupBy("zone", clock.bin_start("ts"))
        .agg(*(F.sum(name).alias(name) for name in ("demand", "sent", "arrived")))
        .filter("demand > 0")
        .withColumns(
            {name: demand_excess_ratio(supply=name) for name in ("sent", "arrived")}
        )
        .groupBy(
            surge_level("sent").alias("level_by_pickup"),
            surge_level("arrived").alias("level_by_arrival"),
        )
        .agg(expr("count(*) AS panel_rows"), expr("sum(demand) AS demand"))
    )


def audit_weather_alignment(
    panel_with_actual_weather: DataFrame, weather_series: DataFrame
) -> DataFrame:
    """Compare, per day, the model's weather inputs with the actual weather in each panel row's hour."""
    model_weather = weather_series.selectExpr(
        "time_bin", "temp AS given_temp", "precip AS given_precip"
    )
    return (
        panel_with_actual_weather.join(model_weather, "time_bin")
        .dropna(subset=["temp", "precip", "given_temp", "given_precip"])
        .groupBy(to_date("time_bin").alias("day"))
        .agg(
            expr("count(*) AS panel_rows"),
            expr("avg(abs(given_temp - temp)) AS temp_mae"),
            expr("avg(abs(given_precip - precip)) AS precip_mae"),
            expr("count_if(precip > 1 AND given_precip <= 1) AS missed_rain_rows"),
            expr("count_if(precip <= 1 AND given_precip > 1) AS false_rain_rows"),
        )
    )
