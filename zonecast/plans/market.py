"""Market analytics queries: demand patterns, surges and driver flows."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.model import clusters
from zonecast.operators import (
    events,
    flows,
    profiles,
    rebalancing,
    regions,
    sketches,
    surges,
)
from zonecast.operators.enrichment import with_local_weather
from zonecast.operators.panel import count_trips
from zonecast.plans.inputs import read_all_trips, panel_rows
from zonecast.session import checkpoint, new_run_folder
from zonecast.sources.tables import read_table, save_table


def zone_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each zone's typical demand and imbalance by weekday and hour, for shift planning."""
    return profiles.build_weekly_profile(panel_rows(spark, data_dir))


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-feed demand, supply and the demand/supply ratio to district and city level, by day and month."""
    return profiles.roll_up_by_district(
        read_all_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by hourly profile, since the forecast model does not use zone as a feature."""
    return clusters.cluster_profiles(
        clusters.build_hourly_profiles(read_all_trips(spark, data_dir))
    )


def top_shortage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five zones by driver shortage for each 15-minute bin."""
    return surges.find_top_shortages(panel_rows(spark, data_dir))


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each zone's consecutive surge bins into episodes, with their duration and peak."""
    return surges.find_surge_episodes(panel_rows(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand spikes and label the likely cause: a recently ended event, rain or unexplained."""
    weather_df, events_df = (
        read_table(spark, data_dir, name)
        for name in ("weather_responses", "scheduled_events")
    )
    spikes_df = surges.detect_demand_spikes(
        panel_rows(spark, data_dir).select("zone", "time_bin", "demand", "der")
    )
    cause_expr = "CASE WHEN minutes_since_end < 60 THEN 'event' WHEN precip > 1 THEN 'rain' ELSE 'unexplained' END"
    enriched_df = with_local_weather(
        events.with_event_proximity(spikes_df, events_df), weather_df
    )
    return enriched_df.selectExpr(
        *spikes_df.columns, f"IF(status = 'spike', {cause_expr}, NULL) AS likely_cause"
    )


def surge_level_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's surge level probabilities up to an hour ahead from its observed transitions."""
    return surges.forecast_level_probabilities(panel_rows(spark, data_dir))


def surge_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-surge regions connected across adjacent zones and time bins."""
    return regions.find_surge_regions(
        panel_rows(spark, data_dir), read_table(spark, data_dir, "zone_borders")
    )


def event_demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals before and pickups after each event with the same hours a week earlier."""
    return events.compute_demand_uplift(
        read_all_trips(spark, data_dir), read_table(spark, data_dir, "scheduled_events")
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origin-destination flows and net outflow per route, by hour of day."""
    return flows.compute_hourly_flows(read_all_trips(spark, data_dir))


def driver_flow_equilibrium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the steady-state driver distribution with demand, assuming drivers move only with fares."""
    return flows.compute_flow_equilibrium(read_all_trips(spark, data_dir))


def driver_rebalancing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the shortage that surplus drivers in adjacent zones could cover, and write the plan to ``moves``."""
    counts_df = checkpoint(count_trips(read_all_trips(spark, data_dir)))
    moves_df = rebalancing.plan_moves(
        counts_df, read_table(spark, data_dir, "zone_borders")
    )
    return rebalancing.coverage(
        counts_df,
        save_table(
            moves_df, output_dir or new_run_folder(spark, "rebalancing"), "moves"
        ),
    )


def approx_der_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand/supply ratio quantiles per zone, to check how well the fixed surge thresholds fit."""
    return sketches.estimate_quantiles(
        panel_rows(spark, data_dir), ["zone"], "der", "panel_rows"
    )


def approx_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles per dropoff zone. Counting supply at pickup time ignores this delay."""
    return sketches.estimate_trip_duration_quantiles(read_all_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from stored daily sketches."""
    sketches_df = sketches.build_daily_route_sketches(read_all_trips(spark, data_dir))
    return sketches.estimate_distinct_routes(
        save_table(sketches_df, new_run_folder(spark, "routes"), "daily_sketches")
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.1% of all trips."""
    return sketches.find_busiest_routes(read_all_trips(spark, data_dir))
