"""Chronological train/test splits. Rows are never split randomly, which would leak future data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    expr,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from zonecast.defaults import CUTOFF, FOLD_CUTOFFS
from zonecast.functions.clock import to_bin_index, timestamp_literal
from zonecast.schemas import (
    FEATURE_VALUE_COLUMNS,
    LABEL_COLUMN,
    MODEL_FEATURES,
    PANEL_KEY,
)


def filter_labelled_rows(features: DataFrame) -> DataFrame:
    """Keep rows with a non-null label, which excludes each zone's last row."""
    return features.filter(f"{LABEL_COLUMN} IS NOT NULL")


def with_split(df: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Add ``split``: 'train' for bins before the cutoff, otherwise 'test'."""
    return df.withColumn(
        "split",
        when(col("time_bin") < timestamp_literal(cutoff), "train").otherwise("test"),
    )


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def holdout_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'test'")


def split_by_time(
    features: DataFrame, cutoff: datetime = CUTOFF, purge: bool = False
) -> DataFrame:
    """Assign labelled rows to a split. ``purge`` drops training rows whose label comes from the test period."""
    df = with_split(filter_labelled_rows(features), cutoff)
    if purge:
        df = df.filter(
            (col("split") == "test") | (col("target_bin") < timestamp_literal(cutoff))
        )
    return df


def build_training_table(
    features: DataFrame, cutoff: datetime = CUTOFF, purge: bool = False
) -> DataFrame:
    """Select the rows and columns for the stored train and test tables. Rows with null lags are kept."""
    return split_by_time(features, cutoff, purge).selectExpr(
        *PANEL_KEY, "split", *FEATURE_VALUE_COLUMNS
    )


def split_by_time_fraction(
    df: DataFrame, fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Split chronologically, with about ``fraction`` of the rows in the first part and the last bin in the second."""
    bin_index = to_bin_index("time_bin")
    cutoff_index = (
        df.agg(
            least(percentile_approx(bin_index, fraction), F.max(bin_index) - 1)
        ).first()[0]
        or 0
    )
    return df.filter(bin_index <= cutoff_index), df.filter(bin_index > cutoff_index)


def build_fold_split_columns(
    cutoffs: Sequence[datetime] = FOLD_CUTOFFS,
) -> list[Column]:
    """Build one column per fold: 'train' before its cutoff, 'test' until the next cutoff, and null afterwards."""
    time_bin = col("time_bin")
    fold_filters = [time_bin < timestamp_literal(end) for end in cutoffs[1:]] + [
        lit(True)
    ]
    return [
        when(time_bin < timestamp_literal(cutoff), "train").when(in_fold, "test")
        for cutoff, in_fold in zip(cutoffs, fold_filters)
    ]


def build_walk_forward_folds(
    df: DataFrame, cutoffs: Sequence[datetime] = FOLD_CUTOFFS
) -> DataFrame:
    """Explode each row into the expanding-window folds it belongs to. Folds are numbered from 1."""
    return (
        df.select(
            "*",
            posexplode(array(*build_fold_split_columns(cutoffs))).alias("fold", "role"),
        )
        .filter("role IS NOT NULL")
        .withColumn("fold", col("fold") + 1)
    )


def summarise_splits(df: DataFrame) -> DataFrame:
    """Count each split's zones and rows, and the rows left after requiring a label, then lags, then weather."""
    has_label = f"{LABEL_COLUMN} IS NOT NULL"
    has_features = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_FEATURES)
    conditions = {
        "panel_rows": "true",
        "labelled_rows": has_label,
        "lagged_rows": f"{has_label} AND lag_der_2 IS NOT NULL",
        "complete_rows": f"{has_label} AND {has_features}",
    }
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return df.groupBy("split").agg(count_distinct("zone").alias("zone_count"), *counts)
