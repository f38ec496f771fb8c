"""Shared query inputs, read from a data directory that contains one table per source."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs.weather import CityWeather
from zonecast.operators.enrichment import build_design_matrix, with_model_features
from zonecast.operators.features import with_history
from zonecast.operators.panel import zone_panel
from zonecast.operators.splits import with_split
from zonecast.session import checkpoint
from zonecast.sources.trips import FEED_TABLES, TripFolder


def get_trip_source(spark: SparkSession, data_dir: str) -> TripFolder:
    return TripFolder(spark, data_dir, FEED_TABLES)


def get_city_weather_source(data_dir: str) -> CityWeather:
    return CityWeather(f"{data_dir}/weather_responses.parquet")


def read_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_trip_source(spark, data_dir).trips()


def panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_panel(read_all_trips(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_history(panel_rows(spark, data_dir))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every panel row with its split and the nine model features, including rows with missing values."""
    return with_split(
        with_model_features(
            feature_rows(spark, data_dir),
            get_city_weather_source(data_dir).series(spark),
        )
    )


def load_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and checkpoint the design matrix so that fitting and scoring read the trips only once."""
    return checkpoint(build_design_matrix(model_rows(spark, data_dir)))
