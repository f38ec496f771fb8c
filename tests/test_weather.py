"""Tests for weather response time axes, the hourly archive and time zone handling."""

import json
import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import night
from tests.compare import assert_same_rows, get_final_plan, collect_sorted_rows, run_sql
from tests.odd_rows import INF, NAN, parse_timestamp, to_epoch_seconds
from zonecast.jobs.weather import CityWeather, WeatherArchive
from zonecast.operators import weather
from zonecast.operators.enrichment import with_local_weather
from zonecast.plans.weather import weather_coverage_gaps
from zonecast.plans.weather_sql import HOURLY_ARCHIVE
from zonecast.schemas import TABLE_SCHEMAS
from zonecast.session import create_local_dataframe
from zonecast.sources.tables import read_table


@pytest.fixture
def response_file(tmp_path) -> str:
    time_range = {
        "start_epoch_s": to_epoch_seconds("2025-02-14 22:00"),
        "end_epoch_s": to_epoch_seconds("2025-02-15 02:00"),
    }
    values = {
        "temperature_2m": [2.0, 1.5, None, 0.5],
        "precipitation": [0.0, 1.5, 0.25, 0.0],
    }
    path = tmp_path / "responses.json"
    path.write_text(
        json.dumps({"response_id": 1, "location_id": "harbour", **time_range, **values})
    )
    return str(path)


def make_responses_df(spark, rows):
    """Build responses from ``(id, location, fetch time, start, temps)`` tuples, with 0.1 mm of rain per hour."""
    responses = [
        (
            *key,
            0.0,
            0.0,
            parse_timestamp(fetched_at),
            to_epoch_seconds(start),
            to_epoch_seconds(start) + 3600 * len(temps),
            temps,
            [0.1] * len(temps),
        )
        for *key, fetched_at, start, temps in rows
    ]
    return create_local_dataframe(spark, responses, TABLE_SCHEMAS["weather_responses"])


EDGE_CASE_RESPONSES = [
    (1, "pier", "2025-02-02", "2025-01-31 22:00", [0.1, 9.0, None, 4.0]),
    (1, "pier", "2025-02-02", "2025-01-31 22:00", [2.3, 2.0, 3.0, NAN]),
    (2, "pier", "2025-02-03", "2025-02-01 01:00", [None, 5.7]),
    (2, "pier", "2025-02-03", "2025-02-01 01:00", [None, 5.7]),
    (3, "pier", None, "2025-01-30 23:00", [n / 10 for n in range(50)]),
    (4, "pier", "2025-03-01", "2025-01-31 00:00", []),
    (5, None, "2025-02-02", "1969-12-31 23:00", [1.0, NAN, 3.0]),
    (None, None, "2025-02-02", "1970-01-01 00:00", [7.0, 8.0, None]),
    (6, "", "2025-02-02", "2025-03-09 01:00", [INF, 1e-40, -3.3]),
]


@pytest.mark.parametrize(
    ("axis", "last_bin", "temps"),
    [
        ("stretched", "02:00", [2.0] * 6 + [1.5] * 5 + [None] * 5 + [0.5]),
        ("hourly", "01:00", [2.0] * 4 + [1.5] * 4 + [None] * 4 + [0.5]),
    ],
)
def test_samples_are_forward_filled_including_nulls(
    spark, response_file, axis, last_bin, temps
):
    series = collect_sorted_rows(
        CityWeather(
            response_file, "harbour", night("22:00"), night("02:00"), axis
        ).series(spark)
    )
    assert (series[0][0], series[-1][0]) == (night("22:00"), night(last_bin))
    assert [temp for _, temp, _ in series] == temps


def test_series_is_empty_without_response_for_exact_period(spark, response_file):
    assert (
        CityWeather(response_file, "harbour", night("22:00"), night("01:00"))
        .series(spark)
        .isEmpty()
    )


def test_archive_loads_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    responses_df = read_table(spark, odd_dir, "weather_responses")
    for remainder in (2, 0, 1, 0):
        archive = WeatherArchive(spark, str(tmp_path))
        archive.load(
            responses_df.filter(f"response_id % 3 = {remainder}"),
            f"delivery {remainder}",
        )

    assert archive.hours.version == 3
    assert_same_rows(archive.read(), run_sql(odd_dir, HOURLY_ARCHIVE))
    reasons = collect_sorted_rows(
        archive.quarantine.read().filter("location_id = 'broken'"), "reason"
    )
    assert reasons == [("no_data",), ("no_data",), ("off_the_hour",), ("wrong_span",)]


def test_batch_is_exploded_merged_and_written_in_one_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        if path.startswith(f"{tmp_path}/hours"):
            plans.append(get_final_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    archive = WeatherArchive(spark, str(tmp_path))
    responses_df = read_table(spark, sample_dir, "weather_responses")
    for remainder in (0, 1):
        archive.load(
            responses_df.filter(f"response_id % 2 = {remainder}"),
            f"delivery {remainder}",
        )

    first_plan, second_plan = plans
    assert second_plan.count("Exchange") == 1
    for write_stage, exchange_plan in (
        plan.split("Exchange ", 1) for plan in (first_plan, second_plan)
    ):
        assert (write_stage.count("posexplode"), write_stage.count("Sort [")) == (1, 1)
        assert re.match(r"hashpartitioning\(location_id#\d+, day#", exchange_plan)


@pytest.mark.parametrize("crowded_responses", [1, len(EDGE_CASE_RESPONSES)])
def test_merge_handles_null_keys_duplicate_ids_and_empty_batches(
    spark, tmp_path, monkeypatch, crowded_responses
):
    monkeypatch.setattr(weather, "CROWDED_RESPONSES", crowded_responses)
    archive = WeatherArchive(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        (EDGE_CASE_RESPONSES[::2], [], EDGE_CASE_RESPONSES[1::2])
    ):
        archive.load(make_responses_df(spark, rows), f"delivery {batch_id}")

    full_load_df = weather.build_hourly_archive(
        make_responses_df(spark, EDGE_CASE_RESPONSES)
    )
    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(
        full_load_df, *archive.read().columns
    )
    assert archive.hours.parts == [
        "1969-12",
        "1970-01",
        "2025-01",
        "2025-02",
        "2025-03",
    ]
    assert collect_sorted_rows(
        archive.read().filter("response_id < 3"),
        "obs_ts",
        "round(temp, 1)",
        "response_id",
        "versions",
    ) == [
        (parse_timestamp("2025-01-31 22:00"), 2.3, 1, 3),
        (parse_timestamp("2025-01-31 23:00"), 9.0, 1, 3),
        (parse_timestamp("2025-02-01 00:00"), 3.0, 1, 3),
        (parse_timestamp("2025-02-01 01:00"), None, 2, 5),
        (parse_timestamp("2025-02-01 02:00"), 5.7, 2, 3),
    ]


def test_skewed_location_is_preaggregated_to_one_row_per_hour(spark, monkeypatch):
    monkeypatch.setattr(weather, "CROWDED_RESPONSES", 10)
    responses = [
        (n, "city" if n else "pier", "2025-02-02", "2025-01-31 22:00", [float(n)] * 3)
        for n in range(51)
    ]
    chunks = collect_sorted_rows(
        weather.split_into_daily_responses(make_responses_df(spark, responses)),
        "location_id",
        "temperature_2m",
        "versions",
    )
    assert chunks == [("city", [50.0], 50)] * 3 + [
        ("pier", [0.0], 1),
        ("pier", [0.0, 0.0], 1),
    ]


@pytest.mark.parametrize("crowded_responses", [1, len(EDGE_CASE_RESPONSES)])
def test_gaps_merge_across_days_with_null_keys_and_duplicate_ids(
    spark, tmp_path, monkeypatch, crowded_responses
):
    monkeypatch.setattr(weather, "CROWDED_RESPONSES", crowded_responses)
    sparse_responses = [
        (7, "hill", "2025-02-02", "2025-01-01 22:00", [None, None, None, 1.0]),
        (8, "hill", "2025-02-02", "2025-01-02 04:00", [1.0, 1.0, 1.0, None]),
        (9, "hill", "2025-02-02", "2025-01-05 22:00", [NAN, 1.0, 1.0]),
        (10, "blank", "2025-02-02", "2025-01-01 00:00", [None] * 48),
    ]
    responses_df = make_responses_df(spark, EDGE_CASE_RESPONSES + sparse_responses)
    responses_df.write.parquet(f"{tmp_path}/weather_responses.parquet")
    expected_gaps = [
        (
            None,
            parse_timestamp("1970-01-01 00:00"),
            parse_timestamp("1970-01-01 01:00"),
            1,
        ),
        (
            None,
            parse_timestamp("1970-01-01 02:00"),
            parse_timestamp("1970-01-01 03:00"),
            1,
        ),
        (
            "blank",
            parse_timestamp("2025-01-01 00:00"),
            parse_timestamp("2025-01-03 00:00"),
            48,
        ),
        (
            "hill",
            parse_timestamp("2025-01-01 22:00"),
            parse_timestamp("2025-01-02 01:00"),
            3,
        ),
        (
            "hill",
            parse_timestamp("2025-01-02 02:00"),
            parse_timestamp("2025-01-02 04:00"),
            2,
        ),
        (
            "hill",
            parse_timestamp("2025-01-02 07:00"),
            parse_timestamp("2025-01-05 23:00"),
            88,
        ),
        (
            "pier",
            parse_timestamp("2025-02-01 01:00"),
            parse_timestamp("2025-02-01 02:00"),
            1,
        ),
    ]
    assert (
        collect_sorted_rows(weather_coverage_gaps(spark, str(tmp_path)))
        == expected_gaps
    )
    assert (
        collect_sorted_rows(
            weather.find_coverage_gaps(weather.build_hourly_archive(responses_df))
        )
        == expected_gaps
    )


def test_empty_input_has_no_coverage_gaps(spark, tmp_path):
    make_responses_df(spark, []).write.parquet(f"{tmp_path}/weather_responses.parquet")
    assert weather_coverage_gaps(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("timezone", "day"),
    [
        ("America/New_York", "2025-03-09"),
        ("America/New_York", "2025-11-02"),
        ("Australia/Lord_Howe", "2025-04-06"),
    ],
)
def test_local_bins_map_to_utc_hours_across_dst_transitions(spark, timezone, day):
    start = to_epoch_seconds(day) - 86400
    tz = ZoneInfo(timezone)
    response = (
        1,
        "city",
        0.0,
        0.0,
        parse_timestamp(day),
        start,
        start + 72 * 3600,
        [1.0] * 72,
        [0.0] * 72,
    )
    bins = [
        parse_timestamp(day) + timedelta(minutes=15 * bin_index)
        for bin_index in range(24)
    ]

    def to_utc_hour(local_ts: datetime) -> datetime | None:
        utc_ts = local_ts.replace(tzinfo=tz).astimezone(UTC)
        local_time_exists = utc_ts.astimezone(tz).replace(tzinfo=None) == local_ts
        return utc_ts.replace(minute=0, tzinfo=None) if local_time_exists else None

    panel_df = create_local_dataframe(
        spark, [(time,) for time in bins], "time_bin TIMESTAMP_NTZ"
    )
    joined_df = with_local_weather(
        panel_df,
        create_local_dataframe(spark, [response], TABLE_SCHEMAS["weather_responses"]),
        timezone=timezone,
    )
    assert collect_sorted_rows(joined_df, "time_bin", "weather_ts") == [
        (time, to_utc_hour(time)) for time in bins
    ]
