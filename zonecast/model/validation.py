"""Out-of-time model evaluation and tuning.

``design`` is always a stored or checkpointed design matrix. Independent fits run in parallel,
since a single fit leaves most of a cluster idle between its many short jobs.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from zonecast.defaults import FOLD_CUTOFFS, VALIDATION_START
from zonecast.errors import MissingInputError
from zonecast.model.forecaster import (
    COMPACT_BOOSTING,
    DEFAULT_BOOSTING,
    Boosting,
    Forecaster,
)
from zonecast.operators.splits import (
    build_fold_split_columns,
    holdout_rows,
    train_rows,
    with_split,
)
from zonecast.schemas import FEATURE_GROUPS, LABEL_COLUMN, MODEL_FEATURES
from zonecast.session import run_in_parallel, create_local_dataframe

ERROR_METRICS_SCHEMA = "train_rows BIGINT, test_rows BIGINT, baseline_mae DOUBLE, train_mae DOUBLE, mae DOUBLE"


class ErrorMetrics(NamedTuple):
    """Row counts and MAEs (None for an empty split). The baseline predicts the mean training label."""

    train_rows: int
    test_rows: int
    baseline_mae: float | None = None
    train_mae: float | None = None
    mae: float | None = None


def fit_and_evaluate(
    design: DataFrame,
    settings: Boosting = DEFAULT_BOOSTING,
    features: Sequence[str] = MODEL_FEATURES,
) -> tuple[Forecaster | None, ErrorMetrics]:
    """Fit on the 'train' rows and evaluate on both splits. The model is None if there are no training rows."""
    train_filter = "FILTER (WHERE split = 'train')"
    test_filter = "FILTER (WHERE split = 'test')"
    *row_counts, mean_label = design.selectExpr(
        f"count(*) {train_filter}",
        f"count(*) {test_filter}",
        f"avg({LABEL_COLUMN}) {train_filter}",
    ).first()
    if mean_label is None:
        return None, ErrorMetrics(*row_counts)
    model = Forecaster.fit(train_rows(design), settings, features)
    mae_sql = f"avg(abs(prediction - {LABEL_COLUMN}))"
    metrics_df = model.predict(design).selectExpr(
        f"avg(abs({mean_label!r}D - {LABEL_COLUMN})) {test_filter}",
        f"{mae_sql} {train_filter}",
        f"{mae_sql} {test_filter}",
    )
    return model, ErrorMetrics(*row_counts, *metrics_df.first())


def evaluate_walk_forward(
    design: DataFrame,
    cutoffs: Sequence[datetime] = FOLD_CUTOFFS,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """For each cutoff, train on all earlier rows and evaluate on the rows up to the next cutoff."""
    folds = [
        design.withColumn("split", split_column)
        for split_column in build_fold_split_columns(cutoffs)
    ]
    fold_metrics = run_in_parallel(
        design.sparkSession, lambda fold: fit_and_evaluate(fold, settings)[1], folds
    )
    rows = [
        (fold_number, cutoff, *metrics)
        for fold_number, (cutoff, metrics) in enumerate(zip(cutoffs, fold_metrics), 1)
    ]
    return create_local_dataframe(
        design.sparkSession,
        rows,
        f"fold INT, cutoff TIMESTAMP_NTZ, {ERROR_METRICS_SCHEMA}",
    ).drop("train_mae")


def run_feature_group_ablation(
    design: DataFrame, settings: Boosting = COMPACT_BOOSTING
) -> DataFrame:
    """Compute the holdout MAE with all features and with each feature group left out."""
    variants = {"all": MODEL_FEATURES}
    for group, group_features in FEATURE_GROUPS.items():
        variants[f"no_{group}"] = [
            name for name in MODEL_FEATURES if name not in group_features
        ]
    results = run_in_parallel(
        design.sparkSession,
        lambda features: fit_and_evaluate(design, settings, features),
        variants.values(),
    )
    rows = [
        (name, len(features), *metrics)
        for (name, features), (_, metrics) in zip(variants.items(), results)
    ]
    return create_local_dataframe(
        design.sparkSession,
        rows,
        f"variant STRING, feature_count INT, {ERROR_METRICS_SCHEMA}",
    ).drop("train_mae")


def tune_hyperparameters(
    design: DataFrame,
    depths: Sequence[int] = (3, 6),
    tree_counts: Sequence[int] = (25, 50, 100),
    validation_start: datetime = VALIDATION_START,
) -> tuple[Forecaster, DataFrame]:
    """Grid-search depth and tree count, validating on the end of the training period, and refit the best pair.

    The first n trees of a boosted model equal the n-tree model, so each depth is fitted only once.
    """
    spark = design.sparkSession
    tuning_df = with_split(train_rows(design), validation_start)
    row_counts = tuning_df.selectExpr(
        "count_if(split = 'train')", "count_if(split = 'test')"
    ).first()
    if not all(row_counts):
        raise MissingInputError(
            f"Tuning needs training rows both before and after {validation_start}"
        )

    def compute_validation_curve(depth: int) -> list[float]:
        largest_model = Forecaster.fit(
            train_rows(tuning_df),
            replace(DEFAULT_BOOSTING, trees=max(tree_counts), depth=depth),
        )
        return largest_model.mae_by_tree_count(holdout_rows(tuning_df))

    curves = zip(depths, run_in_parallel(spark, compute_validation_curve, depths))
    ranked_candidates = sorted(
        (curve[num_trees - 1], num_trees, depth)
        for depth, curve in curves
        for num_trees in tree_counts
    )
    _, best_num_trees, best_depth = ranked_candidates[0]
    model, metrics = fit_and_evaluate(
        design, replace(DEFAULT_BOOSTING, trees=best_num_trees, depth=best_depth)
    )
    rows = [
        (
            depth,
            num_trees,
            *row_counts,
            mae,
            rank == 0,
            metrics.mae if rank == 0 else None,
        )
        for rank, (mae, num_trees, depth) in enumerate(ranked_candidates)
    ]
    schema = """max_depth INT, tree_count INT, fit_rows BIGINT, validation_rows BIGINT,
        validation_mae DOUBLE, selected BOOLEAN, test_mae DOUBLE"""
    return model, create_local_dataframe(spark, rows, schema)


def compare_reloaded_model(
    original: Forecaster, reloaded: Forecaster, rows: DataFrame
) -> DataFrame:
    """Return a one-row summary of a reloaded model, counting predictions that differ from the original's."""
    return reloaded.predict(original.predict(rows, "before"), "after").agg(
        expr("count(*) AS test_rows"),
        lit(reloaded.tree_count).alias("tree_count"),
        lit(", ".join(reloaded.features)).alias("features"),
        expr("count_if(NOT before <=> after) AS differing_rows"),
        expr(f"avg(abs(before - {LABEL_COLUMN})) AS mae"),
        expr(f"avg(abs(after - {LABEL_COLUMN})) AS reloaded_mae"),
    )
