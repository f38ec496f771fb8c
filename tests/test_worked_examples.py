"""Tests for market reports and audits on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from tests.builders import night, bin_timestamp, make_panel_df, make_trips_df
from tests.compare import get_final_plan, collect_sorted_rows
from tests.odd_rows import parse_timestamp, make_request_body
from zonecast.functions.clock import BINS_PER_WEEK
from zonecast.jobs.weather import CityWeather
from zonecast.operators import audits
from zonecast.operators.backtests import evaluate_onset_warnings
from zonecast.operators.features import with_history
from zonecast.operators.flows import count_waiting_riders
from zonecast.operators.inputs import deduplicate_requests
from zonecast.operators.surges import detect_demand_spikes
from zonecast.schemas import TABLE_SCHEMAS
from zonecast.session import create_local_dataframe


@pytest.mark.parametrize("weeks_later", [0, 52])
def test_spike_baseline_uses_available_prior_weeks(spark, weeks_later):
    def week_to_bin(week: int) -> int:
        return (weeks_later + week) * BINS_PER_WEEK

    # There are no trips citywide in week 2, and none in zone 1 in week 3.
    demand = {(1, 0): 3, (1, 1): 9, (2, 3): 1, (1, 4): 11, (1, 5): 11}
    spikes_df = detect_demand_spikes(
        make_panel_df(
            spark,
            {
                (zone, week_to_bin(n)): (trip_count, 1)
                for (zone, n), trip_count in demand.items()
            },
        )
    )
    assert collect_sorted_rows(
        spikes_df,
        "zone",
        "time_bin",
        "status",
        "earlier_weeks",
        "usual_demand",
        "score",
    ) == [
        (1, bin_timestamp(week_to_bin(0)), "no_history", 0, None, None),
        (1, bin_timestamp(week_to_bin(1)), "spike", 1, 3.0, 3.0),
        (1, bin_timestamp(week_to_bin(4)), "spike", 3, 4.0, pytest.approx(7 / 5**0.5)),
    ]


def test_waiting_riders_are_counted_regardless_of_wait_duration(spark):
    waits = [
        ("20:00", "23:05"),
        ("22:50", "23:15"),
        ("23:01", "23:14"),
        ("23:30", "23:20"),
        (None, "23:20"),
    ]
    schema = "pulocationid BIGINT, request_datetime TIMESTAMP_NTZ, pickup_datetime TIMESTAMP_NTZ"
    waiting_counts = collect_sorted_rows(
        count_waiting_riders(
            create_local_dataframe(
                spark, [(7, *map(night, wait)) for wait in waits], schema
            )
        )
    )
    assert [row[2:] for row in waiting_counts] == [(1, 0, 1)] * 12 + [(2, 1, 1)]
    assert (waiting_counts[0][:2], waiting_counts[-1][:2]) == (
        (7, night("20:00")),
        (7, night("23:00")),
    )


def test_onset_warnings_count_non_surge_bins_with_adjacent_next_bin(spark):
    # The ratios are 1, 2, 0.5, 2, 1, 0.5 and, after a gap, 3. The ratio itself serves as the forecast.
    counts = {
        (1, n): (demand, 2)
        for n, demand in zip([0, 1, 2, 3, 4, 5, 9], [2, 4, 1, 4, 2, 1, 6])
    }
    warnings_df = evaluate_onset_warnings(
        with_history(make_panel_df(spark, counts)), "der", [0.8, 1.5]
    )
    assert collect_sorted_rows(warnings_df) == [
        (0.8, 3, 2, 2, 1, 0.5, 0.5),
        (1.5, 3, 2, 0, 0, 0.0, None),
    ]


def make_requests_with_market(spark, requests: list[tuple]):
    request_rows = [
        (
            f"made-up-{n}",
            parse_timestamp(f"2025-01-01 {time}"),
            zone,
            make_request_body(),
        )
        for n, (time, zone) in enumerate(requests)
    ]
    features_df = with_history(make_panel_df(spark, {(1, 0): (2, 1), (1, 1): (4, 4)}))
    return audits.with_market_at_request(
        deduplicate_requests(
            create_local_dataframe(spark, request_rows, TABLE_SCHEMAS["api_requests"])
        ),
        features_df,
    )


def test_request_is_joined_and_compared_to_latest_closed_bin_in_its_zone(spark):
    requests = [
        ("00:14", 1),
        ("00:15", 1),
        ("00:29", 1),
        ("09:00", 1),
        ("09:00", 2),
        ("09:00", None),
    ]
    joined_df = make_requests_with_market(spark, requests)
    matched_bins = [
        time_bin
        for _, time_bin in collect_sorted_rows(
            joined_df, "request_id", "market.time_bin"
        )
    ]
    assert matched_bins == [
        None,
        bin_timestamp(0),
        bin_timestamp(0),
        bin_timestamp(1),
        None,
    ]
    assert collect_sorted_rows(audits.compute_input_skew(joined_df)) == [
        ("demand_velocity", 1, 5.0, 2.0, 3.0, 1.0),
        pytest.approx(("lag_der_1", 1, 1.2, 2.0, 0.8, 0.0)),
        pytest.approx(("supply_elasticity", 3, 0.8, 2 / 3, 0.8 / 3, 2 / 3)),
    ]


def test_request_burst_in_one_bin_triggers_aqe_skew_join(spark, configure):
    size_configs = [
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]
    size_configs.append("coalescePartitions.minPartitionSize")
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        | {f"spark.sql.adaptive.{name}": "4k" for name in size_configs}
    )
    joined_df = make_requests_with_market(
        spark, [("00:20", 1)] * 20_000 + [("09:00", zone) for zone in range(100)]
    )
    assert "skew=true" in get_final_plan(joined_df)
    assert collect_sorted_rows(joined_df.groupBy("market.time_bin").count()) == [
        (None, 99),
        (bin_timestamp(0), 20_000),
        (bin_timestamp(1), 1),
    ]


def test_target_gaps(spark):
    features_df = with_history(
        make_panel_df(
            spark, {(1, n): (1, 1) for n in (0, 1, 2, 6, 11)} | {(2, 0): (1, 1)}
        )
    )
    assert collect_sorted_rows(audits.audit_target_gaps(features_df)) == [
        (1, 4, 0.5, 0.25, 75.0)
    ]


def test_dropoff_in_next_bin_changes_surge_level(spark):
    trip_rows = [
        ("23:00", "23:10", 1, 1),
        ("23:05", "23:20", 1, 1),
        ("23:00", None, 2, None),
    ]
    trips_df = make_trips_df(
        spark,
        [
            (night(pickup), night(dropoff), *zones)
            for pickup, dropoff, *zones in trip_rows
        ],
    )
    assert collect_sorted_rows(audits.audit_supply_timing(trips_df)) == [
        ("Normal", "Extreme Surge", 1, 2),
        ("Normal", "Normal", 1, 1),
    ]


def test_weather_alignment(spark):
    def make_series_df(*readings: tuple):
        rows = [(bin_timestamp(n), *reading) for n, reading in enumerate(readings)]
        return create_local_dataframe(
            spark, rows, "time_bin TIMESTAMP_NTZ, temp DOUBLE, precip DOUBLE"
        )

    reference_df = make_series_df((5.0, 3.0), (5.0, 0.0), (None, 9.0))
    candidate_df = make_series_df((6.0, 1.0), (2.0, 4.0), (1.0, 0.0))
    assert collect_sorted_rows(
        audits.audit_weather_alignment(reference_df, candidate_df)
    ) == [(date(2025, 1, 1), 2, 2.0, 3.0, 1, 1)]


def test_archive_returns_weather_without_response_for_exact_period(spark, sample_dir):
    config_args = (
        f"{sample_dir}/weather_responses.parquet",
        "city",
        parse_timestamp("2025-02-03 06:00"),
        parse_timestamp("2025-02-10 06:00"),
    )
    assert CityWeather(*config_args).series(spark).isEmpty()
    assert (
        CityWeather(*config_args, source="archive")
        .series(spark)
        .select("time_bin")
        .distinct()
        .count()
        == BINS_PER_WEEK
    )
