"""Test model quality on the sample data with production settings, reusing one default model where possible."""

import pytest
from pyspark.sql.functions import expr

from tests.compare import collect_sorted_rows
from zonecast.model import explain
from zonecast.model.forecaster import Forecaster
from zonecast.operators.splits import holdout_rows
from zonecast.plans import models, scoring, streams
from zonecast.plans.inputs import load_design_matrix
from zonecast.schemas import LABEL_COLUMN, PANEL_KEY
from zonecast.session import run_in_parallel


@pytest.fixture(scope="module")
def fits(spark, larger_dir) -> dict:
    """Return the result of each slow training job. Jobs run in parallel because each leaves most cores idle."""
    jobs = [
        models.tune_model,
        models.walk_forward_mae,
        models.save_new_model,
        models.feature_group_ablation,
    ]
    return dict(
        zip(jobs, run_in_parallel(spark, lambda job: job(spark, larger_dir), jobs))
    )


@pytest.fixture(scope="module")
def holdout(spark, larger_dir):
    return holdout_rows(load_design_matrix(spark, larger_dir))


@pytest.fixture(scope="module")
def model(spark, fits):
    return Forecaster.load(spark, fits[models.save_new_model])


@pytest.mark.parametrize(
    "query", [models.score_api_requests, streams.stream_model_scores]
)
def test_request_scores_correlate_positively_with_lagged_der(
    spark, larger_dir, fits, query
):
    scores_df = (
        query(spark, larger_dir, fits[models.save_new_model])
        .select("request_id", "prediction")
        .dropna()
    )
    assert (
        scores_df.join(scoring.request_features(spark, larger_dir), "request_id").corr(
            "prediction", "lag_der_1"
        )
        > 0
    )


def test_streaming_forecasts_correlate_positively_with_label(
    spark, larger_dir, fits, holdout
):
    forecasts_df = streams.stream_zone_forecasts(
        spark, larger_dir, fits[models.save_new_model]
    )
    assert forecasts_df.join(holdout, PANEL_KEY).corr("prediction", LABEL_COLUMN) > 0.2


def test_recent_ratio_feature_has_highest_permutation_importance(model, holdout):
    top_feature = (
        explain.compute_permutation_importance(model, holdout)
        .filter("importance_rank = 1")
        .first()
    )
    assert (
        model.tree_count == 100
        and top_feature.feature_index <= 3
        and top_feature.permuted_mae > top_feature.mae
    )


def test_observed_weather_forecasts_are_approximately_unbiased(model, holdout):
    observed_df = explain.forecast_weather_scenarios(model, holdout).filter(
        "scenario = 'observed'"
    )
    ratio = observed_df.agg(
        expr("sum(mean_prediction * test_rows) / sum(mean_target * test_rows)")
    ).first()[0]
    assert ratio == pytest.approx(1, abs=0.2)


def test_market_features_reduce_mae(fits):
    variants = {
        row.variant: row for row in fits[models.feature_group_ablation].collect()
    }
    assert variants["all"].mae < min(
        variants["all"].baseline_mae, variants["no_market"].mae
    )


def test_all_folds_and_tuned_model_outperform_mean_baseline(fits):
    assert (
        collect_sorted_rows(
            fits[models.walk_forward_mae], "0 < mae AND mae < baseline_mae"
        )
        == [(True,)] * 3
    )
    baseline_mae = fits[models.feature_group_ablation].first().baseline_mae
    assert fits[models.tune_model].filter("selected").first().test_mae < baseline_mae
