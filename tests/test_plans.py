"""Tests for the physical plan properties that the library relies on to scale."""

import re
from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows, get_final_plan, run_sql
from zonecast.errors import ZonecastError
from zonecast.operators import diagnostics
from zonecast.plans import backtests, features, inputs, market, panels, scoring, weather
from zonecast.plans.backtests_sql import WAITS_AND_FARES
from zonecast.session import broadcast_if_small, get_shared_folder


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (inputs.panel_rows, 1),
        (inputs.feature_rows, 2),
        (features.dense_panel_features, 2),
        (features.features_time_offsets, 2),
        (features.rolling_demand_features, 2),
        (panels.panel_bin_widths, 2),
        (market.surge_episodes, 2),
        (market.surge_level_outlook, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_trips_are_scanned_once_pruned_and_preaggregated_before_shuffle(
    spark, sample_dir, query, shuffles
):
    plan = get_final_plan(query(spark, sample_dir))
    assert [
        len(columns.split(","))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [3, 3]
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "partial_sum(demand" in plan.rsplit("Exchange", 1)[1]
    assert not re.search("Join|Python|SinglePartition", plan)


def test_period_and_location_filters_are_pushed_down(spark, sample_dir):
    assert "GreaterThanOrEqual(pickup_datetime" in get_final_plan(
        features.dense_panel_features(spark, sample_dir).limit(1)
    )
    assert "EqualTo(location_id,city)" in get_final_plan(
        weather.panel_weather_local_time(spark, sample_dir)
    )


def test_weather_gaps_shuffle_by_day_and_filter_before_explode(spark, sample_dir):
    _, daily_stage, daily_exchange, *_ = get_final_plan(
        weather.weather_coverage_gaps(spark, sample_dir)
    ).split("Exchange ")
    assert re.match(r"hashpartitioning\(location_id#\d+, day#", daily_exchange)
    assert daily_stage.index("Filter is_first") < daily_stage.index("posexplode")
    assert daily_stage.count("Sort [") == 1


def test_request_body_is_parsed_once(spark, sample_dir):
    assert (
        get_final_plan(scoring.request_range_check(spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )


def test_form_scoring_needs_no_shuffle(spark, sample_dir):
    assert not re.search(
        "Exchange|Python", get_final_plan(scoring.score_form_entries(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [inputs.model_rows, weather.panel_weather_by_zone, market.event_demand_uplift],
)
def test_joins_are_equi_joins_and_respect_broadcast_threshold(
    spark, sample_dir, configure, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian", get_final_plan(query(spark, sample_dir))
    )


def test_levels_use_shuffle_join_when_too_large_to_broadcast(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(diagnostics, "MOST_BLOCKS", 0)
    assert_same_rows(
        backtests.wait_and_fare_by_level(spark, odd_dir),
        run_sql(odd_dir, WAITS_AND_FARES),
    )
    for max_rows, expected_join in ((3, "BroadcastHashJoin"), (2, "SortMergeJoin")):
        assert expected_join in get_final_plan(
            spark.range(9).join(broadcast_if_small(spark.range(3), max_rows), "id")
        )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ZonecastError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
