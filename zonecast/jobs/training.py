"""Train, evaluate and save a model using the stored train and test tables and weather data."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from zonecast.jobs.training_tables import SPLITS, read_tables, split_sizes
from zonecast.jobs.weather import CityWeather
from zonecast.model.forecaster import DEFAULT_BOOSTING, Boosting
from zonecast.model.validation import ErrorMetrics, fit_and_evaluate
from zonecast.operators.enrichment import build_design_matrix, with_model_features
from zonecast.schemas import MODEL_FEATURES
from zonecast.session import checkpoint

log = logging.getLogger(__name__)


def load_design_matrix(
    spark: SparkSession, processed_dir: str, weather: CityWeather
) -> DataFrame:
    """Load the complete train and test rows with all nine features, logging total and complete counts per split."""
    row_counts = split_sizes(spark, processed_dir)
    observation = Observation()
    complete_rows = build_design_matrix(
        with_model_features(read_tables(spark, processed_dir), weather.series(spark))
    )
    design_matrix = checkpoint(
        complete_rows.observe(
            observation,
            *(count_if(col("split") == split).alias(split) for split in SPLITS)
        )
    )
    for split in SPLITS:
        log.info(
            "%s: %d rows, %d of them complete",
            split,
            row_counts[split],
            observation.get[split],
        )
    return design_matrix


def train_model(
    spark: SparkSession,
    processed_dir: str,
    weather: CityWeather,
    model_dir: str,
    settings: Boosting = DEFAULT_BOOSTING,
) -> ErrorMetrics:
    """Fit on the train table, evaluate on the test table, and save the model with its error metrics.

    If there are no complete training rows, the metrics are None and any existing model is left in place.
    """
    model, metrics = fit_and_evaluate(
        load_design_matrix(spark, processed_dir, weather), settings
    )
    log.info("Features: %s", ", ".join(MODEL_FEATURES))
    log.info(
        "Holdout MAE %s, against %s for the mean training label",
        metrics.mae,
        metrics.baseline_mae,
    )
    if model:
        model.save(model_dir, errors=metrics._asdict())
    return metrics
