"""Audits of the model's inputs that measure the impact of each of the library's stricter options."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import audits
from zonecast.operators.enrichment import with_local_weather
from zonecast.operators.inputs import VALID_REQUEST_FILTER, deduplicate_requests
from zonecast.plans.inputs import (
    read_all_trips,
    get_city_weather_source,
    feature_rows,
    panel_rows,
)
from zonecast.session import checkpoint
from zonecast.sources.tables import read_table


def request_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up point-in-time market features for each request, to replace caller-supplied estimates."""
    requests = read_table(spark, data_dir, "api_requests").drop("body").distinct()
    enriched_requests = audits.with_market_at_request(
        requests, feature_rows(spark, data_dir)
    )
    return enriched_requests.selectExpr(
        "request_id", "received_at", "zone_id AS zone", "market.*"
    )


def request_input_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between caller-supplied features and their actual values."""
    valid_requests = deduplicate_requests(
        read_table(spark, data_dir, "api_requests")
    ).filter(VALID_REQUEST_FILTER)
    request_features = checkpoint(
        valid_requests.select("received_at", "zone_id", *audits.MARKET_FEATURES)
    )
    return audits.compute_input_skew(
        audits.with_market_at_request(request_features, feature_rows(spark, data_dir))
    )


def target_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each zone's label horizon, which can be hours rather than 15 minutes as empty bins have no row."""
    return audits.audit_target_gaps(feature_rows(spark, data_dir))


def supply_timing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bins that change surge level when supply is binned by dropoff time instead of pickup time."""
    return audits.audit_supply_timing(read_all_trips(spark, data_dir))


def weather_alignment_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily weather feature error caused by the stretched time axis and the ignored UTC offset."""
    ground_truth = with_local_weather(
        panel_rows(spark, data_dir), read_table(spark, data_dir, "weather_responses")
    )
    return audits.audit_weather_alignment(
        ground_truth, get_city_weather_source(data_dir).series(spark)
    )
