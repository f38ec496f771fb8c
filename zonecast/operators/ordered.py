"""Exact order statistics over groups of any size.

A window or ``percentile`` would process a whole group in a single task. Instead, values are split
into range partitions of similar size, and only one subtotal per partition is combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from zonecast.session import broadcast_if_small, checkpoint

_BUCKETS_PER_LOG_UNIT = 1024
_MAX_BUCKETS = 100_000


def with_running_totals(
    df: DataFrame,
    group_key: Sequence[str],
    order_column: str,
    weight_columns: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum, ``<weight>_running``, and a group total, ``<weight>_total``, per weight column.

    ``order_column`` must be unique within each group, and the ``group_key`` columns must not be null.
    """
    # Range boundaries are sampled. Checkpoint so that both downstream branches and any retries see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_key, order_column).withColumn(
            "range_id", spark_partition_id()
        )
    )
    range_key = [*group_key, "range_id"]
    group_window = Window.partitionBy(*group_key)
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(*(F.sum(name).alias(name) for name in weight_columns))
        .select(
            *range_key,
            *(
                (F.sum(name).over(group_window.orderBy("range_id")) - col(name)).alias(
                    f"{name}_running"
                )
                for name in weight_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weight_columns
            ),
        )
    )
    range_window = (
        Window.partitionBy(*range_key)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_running": col(f"{name}_running") + F.sum(name).over(range_window)
        for name in weight_columns
    }
    return (
        partitioned.join(offsets, range_key)
        .withColumns(running_totals)
        .drop("range_id")
    )


def compute_weighted_summary(df: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Compute the count, mean and exact median of ``value`` per group, using ``n`` as the frequency weight.

    A first pass builds a histogram with log-scale buckets about 0.1% wide. Only the values in the one or two
    buckets containing a group's middle ranks are then shuffled and sorted.
    """
    bucket_key = [*group_key, "bucket"]
    df = df.selectExpr(
        "*",
        f"floor(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT}) AS bucket",
    )
    group_window = Window.partitionBy(*group_key)
    group_stats = {
        "before": F.sum("n").over(group_window.orderBy("bucket")) - col("n"),
        "count": F.sum("n").over(group_window),
        "mean": F.sum("amount").over(group_window) / F.sum("n").over(group_window),
    }
    median_buckets = (
        df.groupBy(*bucket_key)
        .agg(expr("sum(n) AS n"), expr("sum(value * n) AS amount"))
        .withColumns(group_stats)
        .filter("before < count div 2 + 1 AND before + n >= (count + 1) div 2")
    )
    median_buckets = broadcast_if_small(
        median_buckets.select(*bucket_key, *group_stats), _MAX_BUCKETS
    )
    frequencies = (
        df.join(median_buckets, bucket_key, "left_semi")
        .groupBy(*bucket_key, "value")
        .agg(expr("sum(n) AS n"))
    )

    def value_at_rank_sql(rank: str) -> str:
        return f"min(value) FILTER (WHERE before + n_running >= {rank})"

    return (
        with_running_totals(frequencies, bucket_key, "value", ["n"])
        .join(median_buckets, bucket_key)
        .groupBy(*group_key)
        .agg(
            expr("max(count) AS n"),
            expr("max(mean) AS mean"),
            expr(
                f"{value_at_rank_sql('(count + 1) div 2')} / 2 + {value_at_rank_sql('count div 2 + 1')} / 2 AS median"
            ),
        )
    )
