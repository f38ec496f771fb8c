"""Queries that fit the gradient-boosted tree model. Each trains from scratch instead of reusing an earlier run."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs.forecasts import publish_forecasts
from zonecast.jobs.request_scoring import score_requests
from zonecast.jobs.training import train_model
from zonecast.model import explain, validation
from zonecast.model.forecaster import (
    COMPACT_BOOSTING,
    DEFAULT_BOOSTING,
    Boosting,
    Forecaster,
)
from zonecast.model.intervals import IntervalForecaster
from zonecast.model.pricing import build_price_plan
from zonecast.operators.enrichment import (
    EXTENDED_FEATURES,
    build_extended_design_matrix,
    filter_scorable_rows,
)
from zonecast.operators.splits import (
    holdout_rows,
    split_by_time,
    train_rows,
    with_split,
)
from zonecast.plans.datasets import prepare_tables
from zonecast.plans.inputs import (
    read_all_trips,
    get_city_weather_source,
    load_design_matrix,
    model_rows,
    get_trip_source,
)
from zonecast.schemas import LABEL_COLUMN, PANEL_KEY
from zonecast.session import checkpoint, new_run_folder, create_local_dataframe
from zonecast.sources.tables import read_table, save_table


def _fit_model_with_holdout(
    spark: SparkSession, data_dir: str, settings: Boosting
) -> tuple[Forecaster, DataFrame]:
    design_df = load_design_matrix(spark, data_dir)
    return Forecaster.fit(train_rows(design_df), settings), holdout_rows(design_df)


def save_new_model(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> str:
    """Fit a model on the training period, save it to a new directory and return the path."""
    model_dir = new_run_folder(spark, "model")
    _fit_model_with_holdout(spark, data_dir, settings)[0].save(model_dir)
    return model_dir


def train_and_evaluate(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Train and save the city-wide model from the stored tables, and return its holdout error metrics."""
    processed_dir = prepare_tables(spark, data_dir)
    model_dir = new_run_folder(spark, "model")
    metrics = train_model(
        spark, processed_dir, get_city_weather_source(data_dir), model_dir, settings
    )
    return create_local_dataframe(spark, [metrics], validation.ERROR_METRICS_SCHEMA)


def train_extended_model(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Train and evaluate with dropoff-time supply, exact time offsets, demand lags, same-hour weather and events."""
    weather_df, events_df = (
        read_table(spark, data_dir, name)
        for name in ("weather_responses", "scheduled_events")
    )
    design_df = checkpoint(
        with_split(
            build_extended_design_matrix(
                read_all_trips(spark, data_dir), weather_df, events_df
            )
        )
    )
    _, metrics = validation.fit_and_evaluate(design_df, settings, EXTENDED_FEATURES)
    event_row_count = design_df.filter("event_count > 0").count()
    report_df = create_local_dataframe(
        spark,
        [(*metrics, event_row_count)],
        f"{validation.ERROR_METRICS_SCHEMA}, event_rows BIGINT",
    )
    return report_df.select(
        "train_rows", "test_rows", "event_rows", "baseline_mae", "mae"
    )


def forecast_next_bin(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Publish a forecast, surge level and recommendation for each zone from raw trip and weather data."""
    output_dir = new_run_folder(spark, "forecast")
    return publish_forecasts(
        get_trip_source(spark, data_dir),
        get_city_weather_source(data_dir),
        f"{output_dir}/model",
        output_dir,
        settings,
    )


def score_api_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score all logged requests with a saved model, training one first if ``model_dir`` is not given."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return score_requests(
        requests_df,
        model_dir or save_new_model(spark, data_dir),
        new_run_folder(spark, "request-scores"),
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Write the predicted and actual values for each holdout row."""
    predictions_df = explain.predictions(
        *_fit_model_with_holdout(spark, data_dir, settings)
    )
    return save_table(predictions_df, new_run_folder(spark, "holdout"), "predictions")


def model_roundtrip(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Save and reload the model, then compare its holdout predictions with the original's."""
    model, holdout_df = _fit_model_with_holdout(spark, data_dir, settings)
    model_dir = new_run_folder(spark, "model")
    model.save(model_dir)
    return validation.compare_reloaded_model(
        model, Forecaster.load(spark, model_dir), holdout_df
    )


def model_error_breakdown(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Break down holdout error by zone, hour and surge level."""
    return explain.compute_error_breakdown(
        explain.predictions(*_fit_model_with_holdout(spark, data_dir, settings))
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Rank the nine model features by permutation importance."""
    return explain.compute_permutation_importance(
        *_fit_model_with_holdout(spark, data_dir, settings)
    )


def weather_what_if(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Measure how each zone's forecasts change under the rainy and default weather scenarios."""
    return explain.forecast_weather_scenarios(
        *_fit_model_with_holdout(spark, data_dir, settings)
    )


def walk_forward_mae(
    spark: SparkSession, data_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Run walk-forward validation, retraining at each cutoff and evaluating on the following period."""
    return validation.evaluate_walk_forward(
        load_design_matrix(spark, data_dir), settings=settings
    )


def feature_group_ablation(
    spark: SparkSession, data_dir: str, settings: Boosting = COMPACT_BOOSTING
) -> DataFrame:
    """Measure the contribution of the market, weather and time feature groups by ablation."""
    return validation.run_feature_group_ablation(
        load_design_matrix(spark, data_dir), settings
    )


def tune_model(spark: SparkSession, data_dir: str, **param_grid) -> DataFrame:
    """Tune depth and tree count on a validation period, without using the holdout, and save the best model."""
    best_model, trials_df = validation.tune_hyperparameters(
        load_design_matrix(spark, data_dir), **param_grid
    )
    best_model.save(new_run_folder(spark, "tuned-model"))
    return trials_df


def forecast_intervals(
    spark: SparkSession, data_dir: str, settings: Boosting = COMPACT_BOOSTING
) -> DataFrame:
    """Add a 90% prediction interval to each holdout forecast, as an empirical measure of confidence."""
    design_df = load_design_matrix(spark, data_dir)
    intervals_df = IntervalForecaster.fit(
        train_rows(design_df), settings=settings
    ).predict(holdout_rows(design_df))
    covered_expr = f"{LABEL_COLUMN} BETWEEN lower_bound AND upper_bound AS covered"
    return intervals_df.selectExpr(
        *PANEL_KEY,
        LABEL_COLUMN,
        "prediction",
        "lower_bound",
        "upper_bound",
        covered_expr,
    )


def proactive_price_plan(
    spark: SparkSession, data_dir: str, settings: Boosting = COMPACT_BOOSTING
) -> DataFrame:
    """Plan each zone's next-bin price multiplier from the cutoff onwards, using a purged split to avoid leakage."""
    scorable_df = checkpoint(filter_scorable_rows(model_rows(spark, data_dir)))
    model = Forecaster.fit(train_rows(split_by_time(scorable_df, purge=True)), settings)
    return build_price_plan(model.predict(holdout_rows(scorable_df)))
