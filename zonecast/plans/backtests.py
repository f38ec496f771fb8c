"""Backtests of baseline forecasts and checks of the model's assumptions."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.model import linear
from zonecast.operators import backtests, diagnostics
from zonecast.operators.enrichment import build_design_matrix
from zonecast.operators.splits import holdout_rows, split_by_time
from zonecast.operators.surges import with_surge_level
from zonecast.plans.inputs import feature_rows, model_rows, panel_rows, get_trip_source
from zonecast.schemas import PANEL_KEY
from zonecast.sources.trips import FHVHV


def heuristic_panel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heuristic score, surge level and advice for every historical zone and bin."""
    scores = backtests.compute_formula_scores(feature_rows(spark, data_dir)).selectExpr(
        *PANEL_KEY, "heuristic_score"
    )
    return with_surge_level(scores, "heuristic_score")


def heuristic_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heuristic's forecast error for the train and test periods."""
    return backtests.compute_formula_errors(feature_rows(spark, data_dir))


def surge_level_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of heuristic versus actual surge levels for the test period."""
    scored = backtests.compute_formula_scores(
        holdout_rows(split_by_time(feature_rows(spark, data_dir)))
    )
    return backtests.compute_level_confusion_matrix(scored, "heuristic_score")


def surge_onset_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the heuristic predicts surge onsets in the test period at several thresholds."""
    scored = backtests.compute_formula_scores(
        holdout_rows(split_by_time(feature_rows(spark, data_dir)))
    )
    return backtests.evaluate_onset_warnings(scored, "heuristic_score")


def key_factor_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each of the form's five key factors precedes a higher imbalance."""
    return backtests.compute_factor_outcomes(model_rows(spark, data_dir))


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error of the naive baselines that a model must outperform."""
    return backtests.compute_baseline_errors(feature_rows(spark, data_dir))


def smoothed_der_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest exponential smoothing of each zone's ratio with several smoothing factors."""
    return backtests.compute_smoothing_errors(feature_rows(spark, data_dir))


def zone_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the heuristic's weights to each zone's own history."""
    return linear.fit_zone_models(split_by_time(feature_rows(spark, data_dir)))


def der_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of imbalance and demand to guide lag selection."""
    return diagnostics.compute_autocorrelation(panel_rows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's train and test distributions, and compute its correlation with the label."""
    return diagnostics.compute_feature_drift(
        build_design_matrix(model_rows(spark, data_dir))
    )


def wait_and_fare_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wait times and fares by surge level to check that the ratio reflects real shortages."""
    trips = get_trip_source(spark, data_dir).feed(FHVHV)
    return diagnostics.aggregate_waits_and_fares_by_level(
        trips, panel_rows(spark, data_dir)
    )
