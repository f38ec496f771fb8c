"""Queries that build feature tables from zone history, neighbouring zones and scheduled events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.jobs.feature_store import FeatureStore
from zonecast.operators import events, features, flows, neighbours, panel
from zonecast.plans.inputs import (
    read_all_trips,
    feature_rows,
    panel_rows,
    get_trip_source,
)
from zonecast.schemas import (
    DEMAND_LAGS,
    FEATURE_VALUE_COLUMNS,
    LABEL_COLUMN,
    LAG_FEATURES,
    PANEL_KEY,
)
from zonecast.session import new_run_folder
from zonecast.sources.stored import WriteId
from zonecast.sources.tables import read_table, save_table
from zonecast.sources.trips import FHVHV


def zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each panel row's target, lags and velocities, sorted by zone and time within partitions."""
    # The window functions have already partitioned the data by zone, so this sort needs no extra shuffle.
    features_df = feature_rows(spark, data_dir).selectExpr(
        *PANEL_KEY, *FEATURE_VALUE_COLUMNS, *DEMAND_LAGS
    )
    return save_table(
        features_df.sortWithinPartitions(*PANEL_KEY),
        new_run_folder(spark, "features"),
        "features",
    )


def features_time_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target and lags at exact 15- and 30-minute offsets, null where the offset bin has no trips."""
    features_df = features.with_history(panel_rows(spark, data_dir), offsets="time")
    return features_df.selectExpr(
        *PANEL_KEY, "demand", "der", LABEL_COLUMN, *LAG_FEATURES, *DEMAND_LAGS
    )


def dense_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over a dense panel, zero-filling empty bins so that every step is 15 minutes."""
    dense_panel_df = panel.build_dense_panel(read_all_trips(spark, data_dir))
    return features.with_history(dense_panel_df).selectExpr(
        *PANEL_KEY, "observed", *FEATURE_VALUE_COLUMNS
    )


def rolling_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's rolling demand over the trailing hour, day and week."""
    return features.compute_trailing_demand(panel_rows(spark, data_dir))


def features_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the latest month's files into the feature store and return the changed rows."""
    source = get_trip_source(spark, data_dir)
    store = FeatureStore(spark, new_run_folder(spark, "feature-store"))
    trips_df = source.trips()
    latest_month = max((batch.file_month for batch in source.deliveries()), default="")
    store.add(
        panel.count_trips(trips_df.filter(col("file_month") < latest_month)),
        WriteId("history"),
    )
    store.add(
        panel.count_trips(trips_df.filter(col("file_month") == latest_month)),
        WriteId(latest_month),
    )
    return store.latest_changes()


def neighbour_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and supply across adjacent zones for each panel row."""
    return neighbours.compute_neighbour_pressure(
        panel_rows(spark, data_dir), read_table(spark, data_dir, "zone_borders")
    )


def event_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled events active in each panel row's zone and time bin."""
    panel_df = panel_rows(spark, data_dir).drop("supply_elasticity")
    return events.with_event_count(
        panel_df, read_table(spark, data_dir, "scheduled_events")
    )


def event_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes to the zone's next event start and since its last event end, to capture crowd movement."""
    panel_df = panel_rows(spark, data_dir).selectExpr(*PANEL_KEY, "demand")
    return events.with_event_proximity(
        panel_df, read_table(spark, data_dir, "scheduled_events")
    )


def inbound_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied vehicles en route to each zone every 15 minutes, as a leading indicator of supply."""
    return flows.count_inbound_drivers(read_all_trips(spark, data_dir))


def waiting_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count riders waiting in each zone every 15 minutes, to capture demand not yet reflected in pickups."""
    return flows.count_waiting_riders(get_trip_source(spark, data_dir).feed(FHVHV))
