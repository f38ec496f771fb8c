"""Backtests of heuristic and baseline forecasts that need no trained model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, explode, expr, hour, lit

from zonecast.defaults import BIN_MINUTES, CUTOFF
from zonecast.functions import clock, surge
from zonecast.operators.features import bins_back, with_bin_number
from zonecast.operators.splits import (
    holdout_rows,
    filter_labelled_rows,
    split_by_time,
    train_rows,
    with_split,
)
from zonecast.schemas import PANEL_KEY
from zonecast.session import checkpoint


def compute_formula_scores(features: DataFrame) -> DataFrame:
    """Score rows with the heuristic formula, keeping only those with two earlier rows in their zone."""
    return features.filter("lag_der_2 IS NOT NULL").withColumn(
        "heuristic_score", surge.heuristic_score()
    )


def compute_formula_errors(features: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Compute the heuristic formula's MAE, RMSE and bias for each split."""
    return (
        compute_formula_scores(split_by_time(features, cutoff))
        .selectExpr("split", "heuristic_score - target_der AS error")
        .groupBy("split")
        .agg(
            expr("count(*) AS scored_rows"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(error) AS bias"),
        )
    )


def compute_level_confusion_matrix(
    scored_df: DataFrame, prediction_column: str
) -> DataFrame:
    """Count rows by actual and predicted surge level, with each pair's share of its actual level."""
    return (
        scored_df.groupBy(
            surge.surge_level("target_der").alias("actual_level"),
            surge.surge_level(prediction_column).alias("predicted_level"),
        )
        .agg(expr("count(*) AS row_count"))
        .selectExpr(
            "*", "row_count / sum(row_count) OVER (PARTITION BY actual_level) AS share"
        )
    )


def evaluate_onset_warnings(
    scored_df: DataFrame,
    prediction_column: str,
    thresholds: Sequence[float] = (0.8, 1.0, 1.2, 1.5),
) -> DataFrame:
    """Compute the hit rate and false alarm share of one-bin-ahead surge warnings at each threshold.

    Only non-surge bins are evaluated. Predicting that a surge continues is easy and gives no advance warning.
    """
    non_surge_df = scored_df.filter(
        f"der < {surge.SURGE_DER}D AND target_bin = time_bin + INTERVAL {BIN_MINUTES} MINUTES"
    )
    return (
        non_surge_df.withColumn("threshold", explode(lit(list(thresholds))))
        .selectExpr(
            "threshold",
            f"{prediction_column} >= threshold AS warned",
            f"target_der >= {surge.SURGE_DER}D AS began",
        )
        .groupBy("threshold")
        .agg(
            expr("count(*) AS calm_rows"),
            expr("count_if(began) AS onsets"),
            expr("count_if(warned) AS warnings"),
            expr("count_if(warned AND began) AS hits"),
        )
        .selectExpr(
            "*",
            "try_divide(hits, onsets) AS hit_rate",
            "1 - try_divide(hits, warnings) AS false_alarm_share",
        )
    )


def compute_factor_outcomes(rows: DataFrame) -> DataFrame:
    """Return the count and mean target ratio of the labelled rows that match each key factor."""
    outcomes_sql = ", ".join(
        f"""struct('{name}' AS factor, count_if({condition}) AS row_count,
                   avg(target_der) FILTER (WHERE {condition}) AS mean_target)"""
        for name, condition in surge.KEY_FACTORS.items()
    )
    labelled_df = filter_labelled_rows(rows).withColumn("hour", hour("time_bin"))
    return labelled_df.selectExpr(f"array({outcomes_sql}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )


def compute_baseline_errors(
    features: DataFrame, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute the holdout MAE of four naive baselines that a trained model should outperform."""
    rows = checkpoint(
        with_bin_number(split_by_time(features, cutoff)).selectExpr(
            "zone",
            "hour(time_bin) AS hour",
            "split",
            "der",
            "target_der",
            f"{bins_back('target_der', clock.BINS_PER_WEEK)} AS week_ago",
        )
    )
    train_df = train_rows(rows)
    hour_means = train_df.groupBy("zone", "hour").agg(
        avg("target_der").alias("hour_mean")
    )
    baselines = {
        "last_value": "der",
        "train_mean": "train_mean",
        "zone_hour_mean": "coalesce(hour_mean, train_mean)",
        "last_week": "coalesce(week_ago, der)",
    }
    mae_exprs = [
        f"avg(abs({forecast_sql} - target_der)) AS {method}"
        for method, forecast_sql in baselines.items()
    ]
    return (
        holdout_rows(rows)
        .join(hour_means, ["zone", "hour"], "left")
        .withColumn("train_mean", train_df.agg(avg("target_der")).scalar())
        .selectExpr("count(*) AS test_rows", *mae_exprs)
        .unpivot("test_rows", list(baselines), "method", "mae")
        .select("method", "test_rows", "mae")
    )


def compute_smoothing_errors(
    features: DataFrame,
    alpha_percents: Sequence[int] = (10, 30, 50, 70),
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Exponentially smooth each zone's ratio and return the train MAE, test MAE and final value per alpha.

    Smoothing a run of rows maps its initial value to ``decay * value + drift``. Each month is reduced
    to those two coefficients, which are composed to get every month's initial value. The months are
    then smoothed independently. No array holds more than a month of bins, and the result is exact.
    """
    monthly_df = (
        with_split(features, cutoff)
        .selectExpr(
            *PANEL_KEY,
            "trunc(date(time_bin), 'MONTH') AS month",
            "split",
            "der",
            "target_der",
        )
        .groupBy("zone", "month", "split")
        .agg(
            expr("sort_array(collect_list(struct(time_bin, der, target_der))) AS bins"),
            expr("min(time_bin) AS opens"),
            expr("count(target_der) AS scored"),
        )
        .withColumn("alpha_percent", explode(lit(list(alpha_percents))))
        .selectExpr("*", "alpha_percent / 100 AS a")
    )
    window_prefix = "OVER (PARTITION BY zone, alpha_percent ORDER BY opens"
    coefficients_sql = """struct(pow(1 - a, size(bins)) AS decay,
        aggregate(bins, 0D, (value, bin) -> a * bin.der + (1 - a) * value) AS drift)"""
    initial_value_sql = f"""aggregate(
        collect_list(effect) {window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        first(bins[0].der) {window_prefix}),
        (value, earlier) -> earlier.decay * value + earlier.drift)"""
    smoothed_sql = "a * bin.der + (1 - a) * state.value"
    final_state_sql = f"""aggregate(bins, struct(opening AS value, 0D AS error), (state, bin) ->
        struct({smoothed_sql} AS value, state.error + coalesce(abs({smoothed_sql} - bin.target_der), 0) AS error))"""

    def build_mae_sql(split: str) -> str:
        split_filter = f"FILTER (WHERE split = '{split}')"
        return f"try_divide(sum(walk.error) {split_filter}, sum(scored) {split_filter}) AS {split}_mae"

    return (
        monthly_df.selectExpr("*", f"{coefficients_sql} AS effect")
        .selectExpr("*", f"{initial_value_sql} AS opening")
        .selectExpr(
            "zone",
            "alpha_percent",
            "split",
            "opens",
            "scored",
            f"{final_state_sql} AS walk",
        )
        .groupBy("zone", "alpha_percent")
        .agg(
            expr(build_mae_sql("train")),
            expr(build_mae_sql("test")),
            expr("max_by(walk.value, opens) AS forecast"),
        )
    )
