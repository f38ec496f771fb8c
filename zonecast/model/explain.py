"""Predictions, error analysis, feature importance and weather scenarios for a fitted model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zonecast.functions.surge import surge_level, surge_share
from zonecast.model.forecaster import Forecaster
from zonecast.operators.inputs import get_scenario_inputs
from zonecast.schemas import LABEL_COLUMN, PANEL_KEY
from zonecast.session import create_local_dataframe

_ROWS_PER_CYCLE = 10_000


def predictions(model: Forecaster, rows: DataFrame) -> DataFrame:
    """Return the prediction, predicted surge level and absolute error for each labelled row."""
    return (
        model.predict(rows)
        .selectExpr(
            *PANEL_KEY,
            LABEL_COLUMN,
            "prediction",
            f"abs(prediction - {LABEL_COLUMN}) AS abs_error",
        )
        .withColumn("surge_level", surge_level("prediction"))
    )


def compute_error_breakdown(predictions_df: DataFrame) -> DataFrame:
    """Aggregate the errors from ``predictions`` by zone, by hour and by actual surge level."""
    buckets_sql = "stack(3, 'zone', string(zone), 'hour', string(hour(time_bin)), 'level', actual) AS (dimension, bucket)"
    return (
        predictions_df.withColumn("actual", surge_level(LABEL_COLUMN))
        .selectExpr("*", buckets_sql)
        .groupBy("dimension", "bucket")
        .agg(
            expr("count(*) AS test_rows"),
            expr(f"avg({LABEL_COLUMN}) AS mean_target"),
            expr("avg(prediction) AS mean_prediction"),
            expr("avg(abs_error) AS mae"),
        )
    )


def with_permuted_columns(
    rows: DataFrame, columns: list[str], seed: int = 42
) -> DataFrame:
    """Add a ``donor`` struct holding the ``columns`` of another row, chosen by a random permutation.

    Rows are hash-bucketed into cycles of bounded length, and each takes the next row's values. This
    avoids a global sort. Every row is a donor exactly once, with any other row an equally likely recipient.
    """
    num_cycles = rows.count() // _ROWS_PER_CYCLE + 1
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    window_sql = "OVER (PARTITION BY cycle ORDER BY lot, zone, time_bin)"
    return (
        rows.selectExpr(
            "*",
            f"xxhash64(zone, time_bin, {seed}) AS lot",
            f"struct({', '.join(columns)}) AS own",
        )
        .selectExpr("*", f"pmod(lot, {num_cycles}) AS cycle")
        .repartition(num_partitions, "cycle")
        .selectExpr(
            *rows.columns,
            f"coalesce(lead(own) {window_sql}, first(own) {window_sql}) AS donor",
        )
    )


def compute_permutation_importance(model: Forecaster, rows: DataFrame) -> DataFrame:
    """Rank features by the model's MAE when each one is permuted on its own."""
    features = model.features
    feature_exprs = [
        f"IF(shuffled = {i}, donor.{name}, {name}) AS {name}"
        for i, name in enumerate(features, 1)
    ]
    variants = (
        with_permuted_columns(rows, features)
        .selectExpr("*", f"explode(sequence(0, {len(features)})) AS shuffled")
        .selectExpr("shuffled", LABEL_COLUMN, *feature_exprs)
    )
    mae_exprs = [
        f"avg(abs(prediction - {LABEL_COLUMN})) FILTER (WHERE shuffled = {i})"
        for i in range(len(features) + 1)
    ]
    row_count, mae, *permuted_maes = (
        model.predict(variants).selectExpr("count_if(shuffled = 0)", *mae_exprs).first()
    )
    ranked_indices = sorted(
        range(len(features)), key=lambda i: -(permuted_maes[i] or 0.0)
    )
    return create_local_dataframe(
        rows.sparkSession,
        [
            (features[i], i + 1, row_count, mae, permuted_maes[i], rank)
            for rank, i in enumerate(ranked_indices, 1)
        ],
        "feature STRING, feature_index INT, test_rows BIGINT, mae DOUBLE, permuted_mae DOUBLE, importance_rank INT",
    )


def forecast_weather_scenarios(
    model: Forecaster,
    rows: DataFrame,
    scenarios: tuple[str, ...] = ("default", "rainy"),
) -> DataFrame:
    """Return each zone's mean forecast under the observed weather and under each weather scenario."""
    scenario_exprs = ["'observed', temp, precip"]
    scenario_exprs += [
        "'{0}', {temp}D, {precip}D".format(name, **get_scenario_inputs(name))
        for name in scenarios
    ]
    other_columns = [name for name in rows.columns if name not in ("temp", "precip")]
    scenario_df = rows.selectExpr(
        *other_columns,
        f"stack({len(scenario_exprs)}, {', '.join(scenario_exprs)}) AS (scenario, temp, precip)",
    )
    return (
        model.predict(scenario_df)
        .groupBy("scenario", "zone")
        .agg(
            expr("count(*) AS test_rows"),
            expr(f"avg({LABEL_COLUMN}) AS mean_target"),
            expr("avg(prediction) AS mean_prediction"),
            surge_share("prediction").alias("surge_share"),
        )
    )
