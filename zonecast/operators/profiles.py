"""Demand and imbalance profiles by location, time of week and weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from zonecast.functions import clock
from zonecast.functions.ratios import demand_excess_ratio
from zonecast.functions.surge import surge_share
from zonecast.operators.panel import sum_counts, explode_demand_and_supply
from zonecast.sources.trips import FEEDS


def build_weekly_profile(panel: DataFrame) -> DataFrame:
    """Aggregate the panel by zone, weekday (Monday is 1) and hour. Each group grows by at most four rows per week."""
    return (
        panel.selectExpr(
            "*", "weekday(time_bin) + 1 AS weekday", "hour(time_bin) AS hour_of_day"
        )
        .groupBy("zone", "weekday", "hour_of_day")
        .agg(
            expr("count(*) AS panel_rows"),
            expr("sum(demand) AS demand"),
            expr("sum(supply) AS supply"),
            expr("avg(der) AS mean_der"),
            expr("median(der) AS median_der"),
            surge_share("der").alias("surge_share"),
        )
    )


def compute_rain_effect(panel_with_weather: DataFrame) -> DataFrame:
    """Aggregate demand and imbalance by hour of day and rain class (dry, light, rain or unknown)."""
    rain_class = """CASE WHEN precip IS NULL THEN 'unknown' WHEN precip > 1 THEN 'rain'
        WHEN precip > 0 THEN 'light' ELSE 'dry' END"""
    return (
        panel_with_weather.selectExpr(
            "*", f"{rain_class} AS rain_class", "hour(time_bin) AS hour_of_day"
        )
        .groupBy("rain_class", "hour_of_day")
        .agg(
            expr("count(*) AS panel_rows"),
            expr("avg(demand) AS mean_demand"),
            expr("avg(der) AS mean_der"),
            surge_share("der").alias("surge_share"),
        )
    )


def roll_up_by_district(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up per-feed demand, supply and the demand excess ratio to district and city level, by day and by month.

    Trips are pre-aggregated by zone, feed and day before the district lookup and the four grouping sets.
    """
    trip_endpoints = explode_demand_and_supply(trips, keep=["feed"]).withColumn(
        "day", to_date("ts")
    )
    demand_columns = [f"{feed.name}_demand" for feed in FEEDS]
    grain = "concat(IF(grouping(area) = 1, 'city', 'district'), IF(grouping(day) = 1, '_month', '_day'))"
    return (
        sum_counts(trip_endpoints, ["zone", "feed", "day"])
        .join(zones.selectExpr("zone_id AS zone", "district"), "zone", "left")
        .withColumns(
            {
                "area": expr("coalesce(district, 'Unknown')"),
                "month": clock.format_month("day"),
            }
        )
        .groupingSets(
            [["area", "day"], ["area", "month"], ["day"], ["month"]],
            "area",
            "day",
            "month",
        )
        .agg(
            expr(f"{grain} AS grain"),
            *(
                expr(f"sum(IF(feed = '{feed.name}', demand, 0)) AS {name}")
                for feed, name in zip(FEEDS, demand_columns)
            ),
            expr("sum(supply) AS supply"),
            demand_excess_ratio(F.sum("demand"), F.sum("supply")).alias("der"),
        )
        .selectExpr(
            "grain",
            "coalesce(area, 'All') AS district",
            "coalesce(string(day), month) AS period",
            *demand_columns,
            "supply",
            "der",
        )
    )
