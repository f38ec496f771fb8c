"""Tests for trip file discovery, validation and export, and for quarantining invalid trips."""

import json

import pyarrow as pa
import pytest

from tests.builders import (
    FHVHV_TRIP_ROWS,
    YELLOW_TRIP_ROWS,
    write_sample_trip_files,
    write_trip_file,
)
from tests.compare import collect_sorted_rows
from zonecast.errors import MissingColumnError, MissingInputError
from zonecast.jobs import ingest
from zonecast.operators.panel import zone_panel
from zonecast.plans.inputs import get_trip_source
from zonecast.sources.landing import land_files_by_month
from zonecast.sources.tables import read_table
from zonecast.sources.trips import Delivery, TripFolder


def test_reads_single_feed_with_mixed_id_widths_and_ignores_other_files(
    spark, tmp_path
):
    write_trip_file(
        tmp_path / "yellow_tripdata_2025-01.parquet", YELLOW_TRIP_ROWS[:2], pa.int32()
    )
    write_trip_file(tmp_path / "yellow_tripdata_2025-02.parquet", YELLOW_TRIP_ROWS[:3])
    for ignored_file in (
        "green_tripdata_1.parquet",
        "old/fhvhv_tripdata_1.parquet",
        "fhvhv_tripdata_1.parquet.bak",
    ):
        write_trip_file(tmp_path / ignored_file, FHVHV_TRIP_ROWS)

    source = TripFolder(spark, str(tmp_path))
    source.check_columns()
    assert source.deliveries() == [
        Delivery("yellow", "2025-01"),
        Delivery("yellow", "2025-02"),
    ]
    totals_df = source.trips().groupBy("feed", "file_month").sum("pickup_zone")
    assert collect_sorted_rows(totals_df) == [
        ("yellow", "2025-01", 2),
        ("yellow", "2025-02", 4),
    ]


def test_raises_when_both_feeds_are_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No trip files"):
        TripFolder(spark, str(tmp_path)).trips()


@pytest.mark.parametrize("column", ["tpep_dropoff_datetime", "PULocationID"])
def test_part_file_with_missing_column_is_reported_before_any_write(
    spark, tmp_path, column
):
    source = TripFolder(spark, write_sample_trip_files(tmp_path / "in"))
    batch_dir = tmp_path / "in" / "yellow_tripdata_2025-03.parquet"
    write_trip_file(batch_dir / "a.parquet", YELLOW_TRIP_ROWS)
    write_trip_file(batch_dir / "b.parquet", YELLOW_TRIP_ROWS, without=(column,))
    with pytest.raises(
        MissingColumnError, match=f"b.parquet lacks the column {column.lower()}"
    ):
        ingest.save_standardized_trips(source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_all_null_column_is_not_treated_as_missing(spark, tmp_path):
    write_trip_file(
        tmp_path / "taxi data" / "fhvhv_tripdata_2025-01.parquet",
        [(None, None, None, None)],
    )
    TripFolder(spark, f"{tmp_path}/taxi data").check_columns()


def test_standardized_trips_are_partitioned_by_feed_and_month(spark, tmp_path):
    ingest.save_standardized_trips(
        TripFolder(spark, write_sample_trip_files(tmp_path / "in")), str(tmp_path)
    )
    partitions = {
        f"{path.parent.name}/{path.name}" for path in tmp_path.glob("trips/*/*")
    }
    assert partitions == {
        "feed=yellow/file_month=2025-02",
        "feed=fhvhv/file_month=2025-02",
    }


def test_files_land_one_month_at_a_time(spark, odd_dir, tmp_path):
    months = land_files_by_month(get_trip_source(spark, odd_dir), str(tmp_path))
    file_counts = {month: len(list(tmp_path.glob("*_tripdata_*"))) for month in months}
    assert file_counts == {"2024-12": 1, "2025-01": 3, "2025-02": 5, "2025-03": 7}


def test_quarantine_contains_all_rows_excluded_from_validated_panel(
    spark, odd_dir, tmp_path
):
    source = get_trip_source(spark, odd_dir)
    panel_df = ingest.save_validated_panel(
        source, read_table(spark, odd_dir, "zones"), str(tmp_path)
    )
    quarantined_rows = spark.read.parquet(
        f"{tmp_path}/screened_trips/verdict=quarantined"
    ).collect()

    assert (
        sum(row.row_count for row in quarantined_rows)
        + panel_df.groupBy().sum("demand").first()[0]
        == source.trips().count()
    )
    assert {"null_pickup_time", "unknown_zone", "outside_period", "reversed_times"} < {
        row.reason for row in quarantined_rows
    }
    most_duplicated = max(
        (row for row in quarantined_rows if row.feed == "yellow"),
        key=lambda row: row.row_count,
    )
    assert (
        most_duplicated.reason,
        most_duplicated.row_count,
        json.loads(most_duplicated.record)["pulocationid"],
    ) == ("surplus_copy", 29, 700)
    assert most_duplicated.last_delivery == "2025-02"


def test_accepted_trips_are_stored_only_as_counts(spark, odd_dir, tmp_path):
    panel_df = ingest.save_validated_panel(
        get_trip_source(spark, odd_dir),
        read_table(spark, odd_dir, "zones"),
        str(tmp_path),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/screened_trips/verdict=accepted").count()
        == panel_df.count()
    )


@pytest.mark.parametrize(
    "column", ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]
)
def test_direct_read_fails_on_file_with_missing_column(spark, tmp_path, column):
    source = TripFolder(spark, write_sample_trip_files(tmp_path))
    write_trip_file(
        tmp_path / "fhvhv_tripdata_2025-03.parquet", FHVHV_TRIP_ROWS, without=(column,)
    )
    with pytest.raises(
        Exception, match=f"2025-03.parquet lacks the column {column.lower()}"
    ):
        zone_panel(source.trips(), supply_time="dropoff").filter(
            "time_bin > '2025-01-01' AND zone > 0"
        ).collect()
