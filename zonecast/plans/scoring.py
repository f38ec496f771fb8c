"""Queries that parse and validate API requests and score form entries with the fixed formula."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import inputs
from zonecast.schemas import MODEL_FEATURES
from zonecast.sources.tables import read_table


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged requests into the nine model features, with a rejection reason for invalid requests."""
    parsed_df = inputs.deduplicate_requests(
        read_table(spark, data_dir, "api_requests").select("request_id", "body")
    )
    return parsed_df.selectExpr("request_id", "status", *MODEL_FEATURES)


def request_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the request values that lie outside the documented ranges."""
    requests_df = read_table(spark, data_dir, "api_requests").select(
        "request_id", "body"
    )
    return inputs.flag_out_of_range_inputs(inputs.deduplicate_requests(requests_df))


def score_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each form entry and add its surge level, colour, recommendation and key factors."""
    return inputs.score_entries(read_table(spark, data_dir, "form_entries"))


def scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score what-if entries that override a subset of a named scenario's inputs."""
    return inputs.score_scenarios(read_table(spark, data_dir, "form_entries"))
