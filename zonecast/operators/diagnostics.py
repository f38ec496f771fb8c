"""Diagnostics for the model's assumptions: autocorrelation, feature drift, and waits and fares by surge level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, stddev_pop, when

from zonecast.defaults import BIN_MINUTES
from zonecast.functions import clock, surge
from zonecast.functions.ratios import correlation
from zonecast.operators.features import bins_back, with_bin_number
from zonecast.operators.ordered import compute_weighted_summary, with_running_totals
from zonecast.schemas import MODEL_FEATURES
from zonecast.session import broadcast_if_small, checkpoint, create_local_dataframe

_BITS_PER_LEVEL = (len(surge.SURGE_LEVELS) - 1).bit_length()
# Broadcast row limit. Each block of bit-packed levels takes about 60 bytes in a broadcast.
MOST_BLOCKS = 1_500_000


def compute_autocorrelation(
    panel: DataFrame, lag_minutes: Sequence[int] = (15, 30, 45, 60, 120, 1440, 10080)
) -> DataFrame:
    """Compute the autocorrelation of the demand ratio and of demand at each lag, pooled over all zones."""
    if any(lag <= 0 or lag % BIN_MINUTES for lag in lag_minutes):
        raise ValueError(f"Lags must be positive multiples of {BIN_MINUTES} minutes")
    lag_exprs = [
        f"{bins_back(c, lag // BIN_MINUTES)} AS {c}_{lag}"
        for lag in lag_minutes
        for c in ("der", "demand")
    ]
    stack_args = ", ".join(f"{lag}, der_{lag}, demand_{lag}" for lag in lag_minutes)
    correlations = (
        with_bin_number(panel)
        .selectExpr("der", "demand", *lag_exprs)
        .selectExpr(
            "der",
            "demand",
            f"stack({len(lag_minutes)}, {stack_args}) AS (lag_minutes, der_then, demand_then)",
        )
        .filter("der_then IS NOT NULL")
        .groupBy("lag_minutes")
        .agg(
            expr("count(*) AS pair_count"),
            correlation("der_then", "der").alias("der_corr"),
            correlation("demand_then", "demand").alias("demand_corr"),
        )
    )
    lags = create_local_dataframe(
        panel.sparkSession, [(lag,) for lag in lag_minutes], "lag_minutes INT"
    )
    return lags.join(correlations, "lag_minutes", "left").fillna(0, "pair_count")


def compute_feature_drift(
    design: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's mean and stddev per split, label correlation, and exact train/test KS distance."""
    feature_values = checkpoint(
        design.selectExpr(
            "split", "target_der", *(f"double({name})" for name in features)
        )
    ).unpivot(["split", "target_der"], list(features), "feature", "value")
    moments = (
        feature_values.selectExpr(
            "feature",
            "IF(split = 'train', value, NULL) AS train",
            "IF(split = 'test', value, NULL) AS test",
            "IF(split = 'train', target_der, NULL) AS target",
        )
        .groupBy("feature")
        .agg(
            *(avg(split).alias(f"{split}_mean") for split in ("train", "test")),
            *(
                stddev_pop(split).alias(f"{split}_stddev")
                for split in ("train", "test")
            ),
            correlation("train", "target").alias("target_corr"),
        )
    )
    # Round to nine decimals: values such as the sines of 5:00 and 7:00 differ only by floating-point error.
    frequencies = feature_values.groupBy(
        "feature", expr("rint(value * 1e9) AS value")
    ).agg(
        expr("count_if(split = 'train') AS train"),
        expr("count_if(split = 'test') AS test"),
    )
    cdf_diff_sql = "abs(try_divide(train_running, train_total) - try_divide(test_running, test_total))"
    ks_distances = (
        with_running_totals(frequencies, ["feature"], "value", ["train", "test"])
        .groupBy("feature")
        .agg(expr(f"max({cdf_diff_sql}) AS ks_distance"))
    )
    feature_names = create_local_dataframe(
        design.sparkSession, [(name,) for name in features], "feature STRING"
    )
    return feature_names.join(moments, "feature", "left").join(
        ks_distances, "feature", "left"
    )


def _with_level_at(rows: DataFrame, ts: str, panel: DataFrame) -> DataFrame:
    """Add the surge ``level`` of each row's zone at ``ts``.

    Levels of consecutive bins are bit-packed into one integer. This keeps years of data small enough
    to broadcast and avoids shuffling the input, which has one row per trip.
    """
    bins_per_block = 63 // _BITS_PER_LEVEL
    position_exprs = [
        f"bin_number div {bins_per_block} AS block",
        f"int(bin_number % {bins_per_block}) * {_BITS_PER_LEVEL} AS shift",
    ]
    packed_levels = (
        with_bin_number(panel)
        .withColumn("level", surge.level_index("der"))
        .selectExpr("zone", *position_exprs, "level")
        .groupBy("zone", "block")
        .agg(expr("bit_or(shiftleft(bigint(level), shift)) AS levels"))
    )
    return (
        rows.withColumn("bin_number", clock.to_bin_index(ts))
        .selectExpr("*", *position_exprs)
        .join(broadcast_if_small(packed_levels, MOST_BLOCKS), ["zone", "block"], "left")
        .selectExpr(
            *rows.columns,
            f"int(shiftright(levels, shift) % {2**_BITS_PER_LEVEL}) AS level",
        )
    )


def aggregate_waits_and_fares_by_level(rides: DataFrame, panel: DataFrame) -> DataFrame:
    """Aggregate rider wait times and fares per mile by surge level. ``rides`` is the app-dispatched feed."""
    wait_seconds = (
        clock.micros_between("request_datetime", "pickup_datetime")
        / clock.MICROS_PER_SECOND
    )
    valid_fare_sql = " AND ".join(
        f"{c} > 0 AND {c} < double('inf')"
        for c in ("base_passenger_fare", "trip_miles")
    )
    ride_metrics = rides.filter(
        "pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL"
    ).select(
        col("pulocationid").alias("zone"),
        "pickup_datetime",
        when(expr("request_datetime <= pickup_datetime"), wait_seconds).alias("wait"),
        expr(f"IF({valid_fare_sql}, base_passenger_fare / trip_miles, NULL) AS fare"),
    )
    # Rides with a null wait get a separate measure ID so that they are still included in the trip count.
    wait_id, null_wait_id, fare_id = range(3)
    measures_sql = f"stack(2, IF(wait IS NULL, {null_wait_id}, {wait_id}), coalesce(wait, 0), {fare_id}, fare) AS (measure, value)"
    measure_values = _with_level_at(ride_metrics, "pickup_datetime", panel).selectExpr(
        "level", measures_sql, "1L AS n"
    )
    return (
        compute_weighted_summary(
            measure_values.filter("value IS NOT NULL"), ["level", "measure"]
        )
        .groupBy(surge.level_name("level").alias("surge_level"))
        .agg(
            expr(f"sum(n) FILTER (WHERE measure <> {fare_id}) AS trips"),
            expr(f"max(mean) FILTER (WHERE measure = {wait_id}) AS mean_wait_s"),
            expr(f"max(median) FILTER (WHERE measure = {wait_id}) AS median_wait_s"),
            expr(
                f"max(median) FILTER (WHERE measure = {fare_id}) AS median_fare_per_mile"
            ),
        )
    )
