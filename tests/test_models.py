"""Tests for model quality on holdout data and the metrics reported by training queries.

Models here use few trees because each tree level triggers a Spark job, regardless of data size.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.builders import bin_timestamp, make_trips_df, write_trip_file
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_rows import parse_timestamp
from zonecast.errors import MissingInputError
from zonecast.jobs.forecasts import get_forecast_table, publish_forecasts
from zonecast.jobs.weather import CityWeather
from zonecast.model import explain, forecaster, validation
from zonecast.model.forecaster import DEFAULT_BOOSTING, Boosting, Forecaster
from zonecast.model.intervals import IntervalForecaster
from zonecast.model.pricing import build_price_plan
from zonecast.operators.enrichment import build_extended_design_matrix
from zonecast.operators.splits import holdout_rows, with_split
from zonecast.plans import models, models_sql, streams
from zonecast.plans.datasets_sql import DESIGN_MATRIX
from zonecast.plans.inputs import (
    read_all_trips,
    get_city_weather_source,
    get_trip_source,
)
from zonecast.plans.scoring_sql import REQUEST_FEATURES
from zonecast.schemas import LABEL_COLUMN, MODEL_FEATURES
from zonecast.session import checkpoint, create_local_dataframe
from zonecast.sources.stored import WriteId
from zonecast.sources.tables import read_table
from zonecast.sources.trips import TripFolder
from zonecast.streaming.refresh import ModelRefresh, RefreshPolicy

SMALL_BOOSTING_SETTINGS = Boosting(trees=3, depth=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data whose label depends on the first lag and rain; all other features are noise."""
    df = spark.range(6000, numPartitions=2).selectExpr(
        "id % 3 AS zone",
        "TIMESTAMP_NTZ'2025-01-10' + INTERVAL 15 MINUTES * id AS time_bin",
        *(f"rand({seed * 10}) AS {name}" for seed, name in enumerate(MODEL_FEATURES)),
    )
    return checkpoint(
        with_split(
            df.selectExpr(
                "*",
                f"3 * lag_der_1 + int(precip > 0.5) + rand(99) / 5 AS {LABEL_COLUMN}",
            )
        )
    )


@pytest.fixture(scope="module")
def fitted(planted):
    return validation.fit_and_evaluate(planted, SMALL_BOOSTING_SETTINGS)


@pytest.fixture(scope="module")
def design(larger_dir):
    """Return the training set, holdout set and baseline MAE from the DuckDB design matrix."""
    design_pdf = run_sql(larger_dir, DESIGN_MATRIX).to_pandas()
    train = design_pdf[design_pdf.split == "train"]
    test = design_pdf[design_pdf.split == "test"]
    return train, test, (test.target_der - train.target_der.mean()).abs().mean()


def test_default_model_uses_documented_hyperparameters(spark):
    regressor = DEFAULT_BOOSTING.regressor()
    settings = (
        regressor.getMaxIter(),
        regressor.getMaxDepth(),
        regressor.getStepSize(),
        regressor.getLossType(),
        regressor.getSeed(),
    )
    assert settings == (100, 6, 0.1, "squared", 42)


def test_model_learns_synthetic_signal(fitted):
    assert fitted[1].mae < fitted[1].baseline_mae / 3


def test_fit_is_independent_of_test_rows_and_partitioning(planted, fitted):
    corrupted_df = planted.withColumn(
        LABEL_COLUMN, expr(f"IF(split = 'test', 1000, {LABEL_COLUMN})")
    ).repartition(5)
    refitted_model, _ = validation.fit_and_evaluate(
        corrupted_df, SMALL_BOOSTING_SETTINGS
    )
    assert (
        validation.compare_reloaded_model(fitted[0], refitted_model, planted)
        .first()
        .differing_rows
        == 0
    )


def test_fit_supports_custom_estimator(planted):
    class LinearSettings(Boosting):
        def regressor(self):
            return LinearRegression(labelCol=LABEL_COLUMN)

    assert validation.fit_and_evaluate(planted, LinearSettings())[1].mae < 0.3


def test_fit_handles_infinite_feature_values(planted):
    df = planted.withColumn("temp", expr("IF(zone = 0, double('inf'), temp)"))
    assert validation.fit_and_evaluate(df, Boosting(trees=1, depth=2))[1].mae < 1


def test_fit_and_load_raise_on_missing_input(spark, planted, tmp_path):
    with pytest.raises(MissingInputError, match="no complete rows"):
        Forecaster.fit(planted.limit(0))
    with pytest.raises(MissingInputError, match="No saved model"):
        Forecaster.load(spark, str(tmp_path))


def test_model_card_records_features_and_settings(model_dir):
    card = json.loads(
        Path(model_dir.removeprefix("file:"), "pipeline", "card.json").read_text()
    )
    assert (card["features"], card["settings"]["maxIter"]) == (MODEL_FEATURES, 3)


def test_permuted_column_preserves_values_and_is_uncorrelated(planted, monkeypatch):
    monkeypatch.setattr(explain, "_ROWS_PER_CYCLE", 500)
    original, permuted = np.array(
        explain.with_permuted_columns(planted, ["temp"])
        .select("temp", "donor.temp")
        .collect()
    ).T
    assert sorted(original) == sorted(permuted)
    assert (
        not any(original == permuted)
        and abs(np.corrcoef(original, permuted)[0, 1]) < 0.05
    )


def test_importance_and_ablation_identify_informative_features(planted, fitted):
    importance_df = explain.compute_permutation_importance(
        fitted[0], holdout_rows(planted)
    )
    assert collect_sorted_rows(importance_df, "importance_rank", "feature")[:2] == [
        (1, "lag_der_1"),
        (2, "precip"),
    ]
    ablation_rows = collect_sorted_rows(
        validation.run_feature_group_ablation(planted, SMALL_BOOSTING_SETTINGS),
        "mae",
        "variant",
        "feature_count",
    )
    assert [row[1:] for row in ablation_rows[2:]] == [
        ("no_weather", 7),
        ("no_market", 4),
    ]


def test_rain_scenario_shifts_forecasts_by_known_effect(planted, fitted):
    scenario_means_df = (
        explain.forecast_weather_scenarios(fitted[0], holdout_rows(planted))
        .groupBy("scenario")
        .avg("mean_prediction")
    )
    dry, observed, rainy = (mean for _, mean in collect_sorted_rows(scenario_means_df))
    assert dry < observed < rainy and rainy - dry == pytest.approx(1, abs=0.1)


def test_tuning_matches_standalone_fit_and_refits_best_model(planted):
    model, trials_df = validation.tune_hyperparameters(
        planted, depths=(1, 3), tree_counts=(1, 2)
    )
    inner_split_df = with_split(
        planted.where("split = 'train'"), parse_timestamp("2025-02-01")
    )
    _, standalone_metrics = validation.fit_and_evaluate(
        inner_split_df, Boosting(trees=1, depth=3)
    )
    trials_by_params = {
        (row.max_depth, row.tree_count): row for row in trials_df.collect()
    }
    assert trials_by_params[3, 1][2:5] == pytest.approx(
        (
            standalone_metrics.train_rows,
            standalone_metrics.test_rows,
            standalone_metrics.mae,
        )
    )
    assert [
        key for key, row in trials_by_params.items() if row.selected or row.test_mae
    ] == [(3, 2)]
    assert (
        trials_by_params[3, 2].selected
        and trials_by_params[3, 2].test_mae > 0
        and model.tree_count == 2
    )


def test_fold_with_empty_train_or_test_set_has_null_metrics(planted):
    folds_df = validation.evaluate_walk_forward(
        planted,
        [
            parse_timestamp("2024-01-01"),
            parse_timestamp("2025-01-20"),
            parse_timestamp("2026-01-01"),
        ],
        SMALL_BOOSTING_SETTINGS,
    )
    check_exprs = ["mae < baseline_mae", "isnull(coalesce(mae, baseline_mae))"]
    results = collect_sorted_rows(
        folds_df, "fold", "train_rows", "test_rows", *check_exprs
    )
    assert results == [
        (1, 0, 960, None, True),
        (2, 960, 5040, True, False),
        (3, 6000, 0, None, True),
    ]


def test_model_beats_mean_baseline_on_holdout(spark, larger_dir, design):
    train, test, baseline_mae = design
    metrics = models.train_and_evaluate(
        spark, larger_dir, SMALL_BOOSTING_SETTINGS
    ).first()
    assert metrics[:3] == pytest.approx((len(train), len(test), baseline_mae))
    assert 0 < metrics.mae < baseline_mae and metrics.train_mae > 0


def test_holdout_reports_are_consistent(spark, larger_dir, design):
    _, test, baseline_mae = design
    predictions_pdf = models.holdout_predictions(
        spark, larger_dir, SMALL_BOOSTING_SETTINGS
    ).toPandas()
    mae = (predictions_pdf.prediction - predictions_pdf.target_der).abs().mean()
    assert (
        sorted(predictions_pdf.target_der) == sorted(test.target_der)
        and mae < baseline_mae
    )

    roundtrip = models.model_roundtrip(
        spark, larger_dir, SMALL_BOOSTING_SETTINGS
    ).first()
    assert tuple(roundtrip) == pytest.approx(
        (len(test), 3, ", ".join(MODEL_FEATURES), 0, mae, mae)
    )

    breakdown = models.model_error_breakdown(
        spark, larger_dir, SMALL_BOOSTING_SETTINGS
    ).groupBy("dimension")
    overall_df = breakdown.agg(
        F.sum("test_rows"), expr("sum(mae * test_rows) / sum(test_rows)")
    )
    assert collect_sorted_rows(overall_df) == [
        (name, len(test), pytest.approx(mae)) for name in ("hour", "level", "zone")
    ]


def test_validation_queries_evaluate_same_model_on_same_rows(spark, odd_dir):
    settings = Boosting(trees=1, depth=2)
    design_pdf = run_sql(odd_dir, DESIGN_MATRIX).to_pandas()
    train = design_pdf[design_pdf.split == "train"]
    test = design_pdf[design_pdf.split == "test"]
    predictions_pdf = models.holdout_predictions(spark, odd_dir, settings).toPandas()
    mae = predictions_pdf.abs_error.mean()
    february_pdf = predictions_pdf[predictions_pdf.time_bin < "2025-03-01"]

    importance_df = models.feature_importance(spark, odd_dir, settings)
    assert (
        collect_sorted_rows(importance_df, "test_rows", "mae")
        == [pytest.approx((len(test), mae))] * 9
    )
    ablation_df = models.feature_group_ablation(spark, odd_dir, settings).where(
        "variant = 'all'"
    )
    assert collect_sorted_rows(ablation_df, "train_rows", "test_rows", "mae") == [
        pytest.approx((len(train), len(test), mae))
    ]
    trials_df = models.tune_model(spark, odd_dir, depths=[2], tree_counts=[1])
    assert collect_sorted_rows(trials_df, "fit_rows + validation_rows", "test_mae") == [
        pytest.approx((len(train), mae))
    ]
    fold_df = models.walk_forward_mae(spark, odd_dir, settings).where("fold = 2")
    assert collect_sorted_rows(fold_df, "test_rows", "mae") == [
        pytest.approx((len(february_pdf), february_pdf.abs_error.mean()))
    ]
    observed_df = models.weather_what_if(spark, odd_dir, settings).where(
        "scenario = 'observed'"
    )
    mean_by_zone = predictions_pdf.groupby("zone").prediction.mean().to_dict()
    assert dict(
        collect_sorted_rows(observed_df, "zone", "mean_prediction")
    ) == pytest.approx(mean_by_zone)


def test_prediction_interval_coverage_is_about_90_percent(spark, larger_dir, design):
    intervals_pdf = models.forecast_intervals(
        spark, larger_dir, SMALL_BOOSTING_SETTINGS
    ).toPandas()
    assert (
        len(intervals_pdf) == len(design[1])
        and intervals_pdf.prediction.between(
            intervals_pdf.lower_bound, intervals_pdf.upper_bound
        ).all()
    )
    assert 0.85 <= intervals_pdf.covered.mean() <= 0.96


def test_extended_design_matrix_matches_sql_and_model_beats_baseline(
    spark, odd_dir, larger_dir
):
    tables = (
        read_table(spark, odd_dir, name)
        for name in ("weather_responses", "scheduled_events")
    )
    assert_same_rows(
        build_extended_design_matrix(read_all_trips(spark, odd_dir), *tables),
        run_sql(odd_dir, models_sql.EXTENDED_ROWS),
    )

    metrics = models.train_extended_model(
        spark, larger_dir, SMALL_BOOSTING_SETTINGS
    ).first()
    design_pdf = run_sql(larger_dir, models_sql.EXTENDED_ROWS).to_pandas()
    assert (metrics.train_rows + metrics.test_rows, metrics.event_rows) == (
        len(design_pdf),
        sum(design_pdf.event_count > 0),
    )
    assert metrics.mae < metrics.baseline_mae


def test_publish_forecasts_uses_latest_row_per_zone_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        published_df = publish_forecasts(
            get_trip_source(spark, odd_dir),
            get_city_weather_source(odd_dir),
            str(tmp_path / "model"),
            str(tmp_path),
            SMALL_BOOSTING_SETTINGS,
        )
    expected = run_sql(odd_dir, models_sql.LATEST_SCORABLE_ROWS)
    assert_same_rows(published_df.select(*expected.column_names), expected)
    assert_same_rows(
        get_forecast_table(spark, str(tmp_path)).read(), published_df.dropna()
    )
    assert Forecaster.is_saved(spark, str(tmp_path / "model"))


def test_api_request_scores_match_model_predictions(spark, odd_dir, model_dir):
    requests_df = spark.createDataFrame(run_sql(odd_dir, REQUEST_FEATURES))
    expected_df = Forecaster.load(spark, model_dir).predict(
        requests_df.where("status = 'valid'")
    )
    scores_df = models.score_api_requests(spark, odd_dir, model_dir)
    columns = ("request_id", "prediction")
    assert_same_rows(
        scores_df.where("status = 'scored'").select(*columns),
        expected_df.select(*columns),
    )
    invalid_df = scores_df.where(
        "status = 'invalid' AND prediction IS NULL AND surge_level IS NULL"
    )
    assert collect_sorted_rows(invalid_df, "request_id") == collect_sorted_rows(
        requests_df.where("status <> 'valid'"), "request_id"
    )


def test_prices_increase_immediately_and_decrease_gradually(spark):
    forecasts = {0: 1.49, 1: 1.5, 2: 9.0, 3: 1.0, 4: 1.8, 5: 1.0, 9: 1.0}
    rows = [
        (1, bin_timestamp(n), 2.0 if n == 3 else 1.0, ratio)
        for n, ratio in forecasts.items()
    ]
    rows.append((2, bin_timestamp(3), 1.0, 1.0))
    price_plan_df = build_price_plan(
        create_local_dataframe(
            spark,
            rows,
            "zone BIGINT, time_bin TIMESTAMP_NTZ, der DOUBLE, prediction DOUBLE",
        )
    )
    assert collect_sorted_rows(
        price_plan_df,
        "zone",
        "forecast_bin",
        "multiplier",
        "reason",
        "reactive_multiplier",
    ) == [
        (1, bin_timestamp(1), 1.0, "base_fare", 1.0),
        (1, bin_timestamp(2), 1.2, "forecast", 1.0),
        (1, bin_timestamp(3), 2.0, "forecast", 1.0),
        (1, bin_timestamp(4), 1.7, "easing", 2.0),
        (1, bin_timestamp(5), 1.6, "forecast", 1.0),
        (1, bin_timestamp(6), 1.3, "easing", 1.0),
        (1, bin_timestamp(10), 1.0, "base_fare", 1.0),
        (2, bin_timestamp(4), 1.0, "base_fare", 1.0),
    ]


def test_price_increases_precede_observed_imbalance(spark, larger_dir, design):
    price_plan_pdf = models.proactive_price_plan(
        spark, larger_dir, SMALL_BOOSTING_SETTINGS
    ).toPandas()
    joined_pdf = price_plan_pdf.assign(
        time_bin=price_plan_pdf.forecast_bin - timedelta(minutes=15)
    ).merge(design[1], on=["zone", "time_bin"])
    mean_target_by_reason = joined_pdf.groupby("reason").target_der.mean()
    assert (
        len(joined_pdf) == len(design[1])
        and mean_target_by_reason["forecast"] > 1.5 > mean_target_by_reason["base_fare"]
    )


def test_refresh_replaces_model_on_drift_and_survives_restarts(
    spark, odd_dir, tmp_path
):
    rng = random.Random(1)
    policy = RefreshPolicy(tolerance=0.5, settings=Boosting(2, 3))
    # Each batch is (bin indices, repeating demand pattern).
    batches = [(range(4), [1, 5]), (range(4, 400), [1, 5]), (range(400, 600), [1, 5])]
    batches += [(range(600, 1200), [9, 9, 14]), (range(1200, 1400), [9, 9, 14])]
    for batch_id, (bins, pattern) in enumerate(batches):
        trip_rows = [
            (bin_timestamp(n), None, 1, None if trip_index else 1)
            for n in bins
            for trip_index in range(pattern[n % len(pattern)] + rng.randrange(2))
        ]
        job = ModelRefresh(
            spark, str(tmp_path), get_city_weather_source(odd_dir), policy
        )
        job.apply(make_trips_df(spark, trip_rows), WriteId("batch", batch_id))
    job.apply(make_trips_df(spark, trip_rows), WriteId("batch", batch_id))

    decisions = collect_sorted_rows(job.read(), "batch", "action", "serving_model")
    assert decisions == [
        (0, "wait", None),
        (1, "first_model", 1),
        (2, "keep", 1),
        (3, "switch", 3),
        (4, "keep", 3),
    ]
    latest_bins_df = job.forecasts.read().groupBy("model").agg(F.max("time_bin"))
    assert collect_sorted_rows(latest_bins_df) == [
        (1, bin_timestamp(1198)),
        (3, bin_timestamp(1399)),
    ]


def test_refresh_rejects_underperforming_challenger(spark, odd_dir, tmp_path):
    # The second policy retrains regardless of error, and its challenger model is a single-leaf tree.
    policies = [
        RefreshPolicy(settings=Boosting(1, 2)),
        RefreshPolicy(tolerance=-1, settings=Boosting(1, 0)),
    ]
    for batch_id, policy in enumerate(policies):
        bins = range(300 * batch_id, 300 * (batch_id + 1))
        trip_rows = [
            (bin_timestamp(n), None, 1, None if trip_index else 1)
            for n in bins
            for trip_index in range(1 + n % 2 * 4 + n % 7 // 6)
        ]
        job = ModelRefresh(
            spark, str(tmp_path), get_city_weather_source(odd_dir), policy
        )
        job.apply(make_trips_df(spark, trip_rows), WriteId("batch", batch_id))
    assert collect_sorted_rows(job.read(), "batch", "action", "serving_model") == [
        (0, "first_model", 0),
        (1, "reject", 0),
    ]


def test_future_dated_trip_does_not_block_live_error_monitoring(spark, odd_dir):
    decisions_df = streams.stream_model_refresh(
        spark, odd_dir, RefreshPolicy(settings=Boosting(1, 2))
    )
    assert collect_sorted_rows(decisions_df, "batch", "isnotnull(live_mae)") == [
        (0, False),
        (1, False),
        (2, True),
        (3, True),
    ]


def test_small_stream_trains_on_full_history_and_forecasts_each_zone(
    spark, odd_dir, tmp_path, monkeypatch
):
    training_bins, original_fit = [], Forecaster.fit

    def spy_fit(rows, settings):
        training_bins.extend(collect_sorted_rows(rows, "time_bin"))
        return original_fit(rows, settings)

    monkeypatch.setattr(Forecaster, "fit", spy_fit)
    # The archive contains city weather for these two periods, which are ten months apart.
    bins = [
        parse_timestamp(start) + timedelta(minutes=15 * n)
        for start in ("2025-01-02", "2025-11-02 04:00")
        for n in range(6)
    ]
    weather_config = CityWeather(
        f"{odd_dir}/weather_responses.parquet", source="archive"
    )
    job = ModelRefresh(
        spark, str(tmp_path), weather_config, RefreshPolicy(settings=Boosting(1, 2))
    )
    job.apply(
        make_trips_df(spark, [(ts, None, 1, 2) for ts in bins[2:]]), WriteId("batch", 0)
    )
    assert collect_sorted_rows(
        job.read(), "action", "watched_rows", "month(trained_until)"
    ) == [("first_model", 14, 11)]
    assert training_bins[0] == (bins[4],)
    assert collect_sorted_rows(job.forecasts.read(), "zone", "time_bin", "model") == [
        (1, bins[-1], 0),
        (2, bins[-1], 0),
    ]


def test_intervals_calibrate_on_holdout_even_with_minimal_data(planted):
    first_bins_df = planted.orderBy("time_bin").limit(2)
    model = IntervalForecaster.fit(first_bins_df, settings=Boosting(1, 2))
    (_, train_label), (_, calibration_label) = collect_sorted_rows(
        first_bins_df, "time_bin", LABEL_COLUMN
    )
    assert model.margin == pytest.approx(
        abs(calibration_label - train_label) / (0.5 + train_label)
    )
    with pytest.raises(MissingInputError, match="two bins"):
        IntervalForecaster.fit(first_bins_df.limit(1))


def test_fit_is_independent_of_cluster_size(spark, planted, monkeypatch):
    monkeypatch.setattr(forecaster, "_FEWEST_ROWS_PER_TASK", 4000)
    train_df = checkpoint(
        planted.withColumn(
            "lag_der_1", expr("explode(array(lag_der_1, lag_der_1 / 2, -lag_der_1))")
        )
    )
    fitted_models = []
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        fitted_models.append(Forecaster.fit(train_df, Boosting(1, 3)))
    assert (
        validation.compare_reloaded_model(*fitted_models, planted)
        .first()
        .differing_rows
        == 0
    )


def test_first_model_is_fitted_when_weather_arrives_late(spark, odd_dir, tmp_path):
    responses_df = read_table(spark, odd_dir, "weather_responses")
    weather_config = CityWeather(str(tmp_path / "weather"))
    write_trip_file(
        tmp_path / "in/fhvhv_tripdata_2025-01.parquet",
        [(bin_timestamp(n), None, 1, 1) for n in range(9)],
    )
    for predicate, expected_action in (("false", "wait"), ("true", "first_model")):
        responses_df.where(predicate).write.parquet(weather_config.path, mode="append")
        job = ModelRefresh(
            spark,
            str(tmp_path / "job"),
            weather_config,
            RefreshPolicy(settings=Boosting(1, 2)),
        )
        assert collect_sorted_rows(
            job.catch_up(TripFolder(spark, str(tmp_path / "in")).stream()), "action"
        ) == [(expected_action,)]
    assert collect_sorted_rows(job.forecasts.read(), "zone", "time_bin") == [
        (1, bin_timestamp(8))
    ]
