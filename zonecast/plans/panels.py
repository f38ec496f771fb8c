"""Queries for trip ingestion, data quality checks, and building and maintaining the zone panel."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import ingest
from zonecast.jobs.panel_store import PanelStore
from zonecast.operators import panel, quality
from zonecast.plans.inputs import read_all_trips, get_trip_source
from zonecast.session import new_run_folder
from zonecast.sources.landing import land_all_files, land_files_by_month
from zonecast.sources.tables import read_table
from zonecast.sources.trips import Delivery, TripFolder


def trips_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds to a single table with a common schema."""
    return ingest.save_standardized_trips(
        get_trip_source(spark, data_dir), new_run_folder(spark, "trips")
    )


def trip_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feeds as monthly files and report per-file statistics, including late-arriving rows."""
    landing = land_all_files(
        get_trip_source(spark, data_dir), new_run_folder(spark, "landing")
    )
    return quality.build_file_inventory(landing.delivered(landing.deliveries()))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each feed that silently distort the panel."""
    return quality.build_quality_report(
        get_trip_source(spark, data_dir).feeds(), read_table(spark, data_dir, "zones")
    )


def build_zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write demand, supply and their ratios per zone and 15-minute bin."""
    return ingest.save_panel(
        get_trip_source(spark, data_dir), new_run_folder(spark, "panel")
    )


def validated_zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel built from valid, deduplicated trips and quarantine the rejected rows."""
    zones_df = read_table(spark, data_dir, "zones")
    return ingest.save_validated_panel(
        get_trip_source(spark, data_dir), zones_df, new_run_folder(spark, "validated")
    )


def panel_supply_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with supply counted at dropoff time instead of pickup time."""
    return panel.zone_panel(read_all_trips(spark, data_dir), supply_time="dropoff")


def panel_bin_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with 5-, 15-, 30- and 60-minute bins, for choosing the forecast step."""
    return panel.build_panels_by_width(read_all_trips(spark, data_dir))


def panel_monthly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each month's files into the stored panel, merging late-arriving trips into their event-time bins."""
    landing = TripFolder(spark, new_run_folder(spark, "landing"))
    store = PanelStore(spark, new_run_folder(spark, "panel-store"))
    latest_batches = []
    for _ in land_files_by_month(get_trip_source(spark, data_dir), landing.folder):
        latest_batches = store.catch_up(landing)
    # Simulate a scheduler retry of the latest month. Loads are idempotent, so the store skips it.
    store.load(landing, latest_batches)
    return store.read()


def panel_file_withdrawal(
    spark: SparkSession,
    data_dir: str,
    invalid_batch: Delivery = Delivery("yellow", "2025-02"),
) -> DataFrame:
    """Roll back an invalid monthly batch from the stored panel and return the changed rows."""
    source = get_trip_source(spark, data_dir)
    store = PanelStore(spark, new_run_folder(spark, "panel-store"))
    store.load(source, source.deliveries())
    return store.withdraw(invalid_batch)
