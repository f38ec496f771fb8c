"""Queries that build the labelled training datasets and their train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from zonecast.jobs.training import load_design_matrix
from zonecast.jobs.training_tables import build_tables, read_tables
from zonecast.operators import splits
from zonecast.plans.inputs import get_city_weather_source, feature_rows, model_rows
from zonecast.schemas import LABEL_COLUMN, PANEL_KEY
from zonecast.session import new_run_folder
from zonecast.sources.trips import FEED_TABLES


def prepare_tables(spark: SparkSession, data_dir: str) -> str:
    """Build the train and test tables in a new directory and return its path."""
    processed_dir = new_run_folder(spark, "processed")
    build_tables(spark, data_dir, processed_dir, layout=FEED_TABLES)
    return processed_dir


def build_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test tables from the raw feeds, labelled with each zone's next demand/supply ratio."""
    return read_tables(spark, prepare_tables(spark, data_dir))


def resume_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables in two runs, resuming from the saved panel, and aggregate by split and zone."""
    processed_dir = new_run_folder(spark, "processed")
    build_tables(spark, data_dir, processed_dir, layout=FEED_TABLES, splits=["train"])
    build_tables(spark, data_dir, processed_dir, layout=FEED_TABLES, resume=True)
    return (
        read_tables(spark, processed_dir)
        .groupBy("split", "zone")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(time_bin) AS first_bin"),
            expr("max(time_bin) AS last_bin"),
            expr("sum(demand) AS demand"),
            expr("sum(supply) AS supply"),
            expr(f"avg({LABEL_COLUMN}) AS mean_target"),
        )
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weather and hour-of-day features to the stored tables and drop rows with missing values."""
    return load_design_matrix(
        spark, prepare_tables(spark, data_dir), get_city_weather_source(data_dir)
    )


def purged_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows by time, purging training rows whose label falls in the test period."""
    split_df = splits.split_by_time(feature_rows(spark, data_dir), purge=True)
    return split_df.selectExpr(*PANEL_KEY, "split", "der", "target_bin", LABEL_COLUMN)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per split at each stage from the panel to the design matrix."""
    return splits.summarise_splits(model_rows(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled rows to expanding-window folds for walk-forward validation."""
    folds_df = splits.build_walk_forward_folds(
        splits.filter_labelled_rows(feature_rows(spark, data_dir))
    )
    return folds_df.selectExpr("fold", *PANEL_KEY, "role", "der", LABEL_COLUMN)
