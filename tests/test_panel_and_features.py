"""Tests for the zone panel, features and splits, using one night of trips that can be verified by hand."""

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import night, make_panel_df, make_trips_df
from tests.compare import assert_same_rows, collect_sorted_rows
from zonecast.operators import splits
from zonecast.operators.backtests import compute_formula_errors
from zonecast.operators.features import get_market_feature_names, with_history
from zonecast.operators.panel import build_panels_by_width, zone_panel
from zonecast.schemas import FEATURE_GROUPS, FEATURE_VALUE_COLUMNS, PANEL_KEY


@pytest.fixture(scope="module")
def features(spark):
    return with_history(zone_panel(make_trips_df(spark)))


def test_features_match_expected_values(features):
    expected = [
        (1, "23:00", 2, 1, 0.5, 2, 1, None, None, None, None),
        (1, "23:15", 2, 0, 0, 1, 0, 2, None, 0, None),
        (1, "23:30", 0, 1, 0, 0, 3, 1, 2, -2, 0),
        (1, "23:45", 3, 1, 1 / 3, 3, 0.5, 0, 1, 3, -2),
        (1, "00:00", 1, 2, 2, 0.5, 1, 3, 0, -2, 3),
        (1, "00:30", 1, 0, 0, 1, None, 0.5, 3, 0, -2),
        (2, "23:00", 1, 2, 2, 0.5, 1, None, None, None, None),
        (2, "23:30", 1, 0, 0, 1, 0, 0.5, None, 0, None),
        (2, "23:45", 0, 1, 0, 0, 1, 1, 0.5, -1, 0),
        (2, "00:00", 1, 0, 0, 1, 0, 0, 1, 1, -1),
        (2, "00:30", 0, 1, 0, 0, None, 1, 0, -1, 1),
        (3, "23:15", 0, 2, 0, 0, None, None, None, None, None),
    ]
    assert collect_sorted_rows(features, *PANEL_KEY, *FEATURE_VALUE_COLUMNS) == [
        (z, night(t), *rest) for z, t, *rest in expected
    ]


def test_supply_by_dropoff_counts_trips_with_null_pickup_time(spark):
    arrivals_df = zone_panel(make_trips_df(spark), supply_time="dropoff").filter(
        "zone = 1 AND supply > 0"
    )
    bins = ["23:00", "23:30", "23:45", "00:00", "00:15", "00:30"]
    assert collect_sorted_rows(arrivals_df, "time_bin", "supply") == [
        (night(time), 1) for time in bins
    ]


def test_time_offsets_return_null_for_missing_bins(spark):
    features_df = with_history(zone_panel(make_trips_df(spark)), offsets="time").filter(
        "zone = 2"
    )
    values_by_bin = {
        time: rest
        for time, *rest in collect_sorted_rows(
            features_df, "time_bin", "lag_der_1", "lag_der_2", "target_der"
        )
    }
    assert values_by_bin[night("23:30")] == [None, 0.5, 0]
    assert values_by_bin[night("00:00")] == [0, 1, None]


def test_row_and_time_offsets_match_without_gaps(spark):
    panel_df = make_panel_df(
        spark, {(zone, n): (n * zone % 5, n % 3) for zone in (1, 2) for n in range(12)}
    )
    assert_same_rows(with_history(panel_df, "time"), with_history(panel_df, "rows"))


@pytest.mark.parametrize(("purge", "train_rows"), [(False, 7), (True, 5)])
def test_split_sizes(features, purge, train_rows):
    counts_df = splits.split_by_time(features, purge=purge).groupBy("split").count()
    assert collect_sorted_rows(counts_df) == [("test", 2), ("train", train_rows)]


def test_formula_mae_matches_expected_value(features):
    assert compute_formula_errors(features).filter(
        "split = 'test'"
    ).first().mae == pytest.approx(0.495)


def test_market_feature_names_are_returned_in_model_order(features):
    assert get_market_feature_names(features) == FEATURE_GROUPS["market"]


def test_invalid_options_raise_value_error(spark):
    trips_df = make_trips_df(spark)
    with pytest.raises(ValueError, match="supply_time"):
        zone_panel(trips_df, supply_time="arrival")
    with pytest.raises(ValueError, match="offsets"):
        with_history(zone_panel(trips_df), "minutes")
    with pytest.raises(ValueError, match="width"):
        build_panels_by_width(trips_df, [10, 15])


TIMES = (
    st.none()
    | st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1))
    | st.just(datetime(2025, 3, 9, 2, 44))
)
ZONES = st.none() | st.integers(-1, 2)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.tuples(TIMES, TIMES, ZONES, ZONES), max_size=40),
    partitions=st.integers(1, 4),
)
def test_panel_counts_each_valid_pickup_and_dropoff_once_regardless_of_partitioning(
    spark, rows, partitions
):
    binned = [
        (
            t.replace(minute=t.minute // 15 * 15, second=0, microsecond=0),
            pickup_zone,
            dropoff_zone,
        )
        for t, _, pickup_zone, dropoff_zone in rows
        if t
    ]
    demand = Counter((zone, time) for time, zone, _ in binned if zone is not None)
    supply = Counter((zone, time) for time, _, zone in binned if zone is not None)
    panel_df = zone_panel(make_trips_df(spark, rows).repartition(partitions))
    assert collect_sorted_rows(panel_df, *PANEL_KEY, "demand", "supply") == sorted(
        (*k, demand[k], supply[k]) for k in demand | supply
    )
