"""Tests for stored tables and the panel and feature stores built on them."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    FHVHV_TRIP_ROWS,
    YELLOW_TRIP_ROWS,
    make_counts_df,
    make_panel_df,
    make_trips_df,
    write_sample_trip_files,
    write_trip_file,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from zonecast.jobs.feature_store import FeatureStore
from zonecast.jobs.panel_store import PanelStore
from zonecast.operators.features import with_history
from zonecast.operators.panel import zone_panel
from zonecast.plans.panels import panel_monthly_upsert
from zonecast.schemas import FEATURE_VALUE_COLUMNS, PANEL_KEY, PANEL_VALUE_COLUMNS
from zonecast.session import create_local_dataframe
from zonecast.sources import stored
from zonecast.sources.stored import (
    WriteId,
    RevisedTable,
    StoredTable,
    read_stored_table,
)
from zonecast.sources.trips import Delivery, TripFolder

COLUMNS = "shelf STRING, id INT, amount INT"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), COLUMNS, ["id"], col("shelf"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, COLUMNS)


def test_upsert_rewrites_only_affected_partitions_and_supports_deletes(
    open_table, rows
):
    table = open_table()
    table.append(rows(("a", 1, 1), ("b", 2, 1), ("b", 3, 1), ("c", 4, 1)))
    table.upsert(rows(("b", 2, 5), ("b", 6, 5), ("c", 4, 0)), keep="amount > 0")
    assert (table.last_written, table.parts) == (["b"], ["a", "b"])
    assert collect_sorted_rows(open_table().read()) == [
        ("a", 1, 1),
        ("b", 2, 5),
        ("b", 3, 1),
        ("b", 6, 5),
    ]


def test_writes_are_idempotent_across_writers(open_table, rows):
    for batch_id in (0, 1, 1, 0):
        open_table().append(rows(("a", batch_id, 1)), WriteId("feed", batch_id))
    assert collect_sorted_rows(open_table().read(), "id") == [(0,), (1,)]


def test_failed_merge_leaves_table_unchanged(spark, open_table, rows, tmp_path):
    open_table().append(rows(("a", 1, 1)))
    with pytest.raises(Exception, match="lost a task"):
        open_table().merge(
            rows(("a", 1, 2)),
            lambda existing_df, _: existing_df.filter(
                "raise_error('lost a task') IS NULL"
            ),
            WriteId("feed"),
        )
    assert collect_sorted_rows(read_stored_table(spark, str(tmp_path))) == [("a", 1, 1)]
    assert not open_table().holds(WriteId("feed"))


def test_concurrent_writer_is_rejected(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows(("a", 1, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("a", 2, 1)))


def test_appends_are_compacted_and_writer_deletes_only_its_own_folders(
    open_table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_PART", 2)
    monkeypatch.setattr(stored, "VERSIONS_KEPT", 1)
    open_table().append(rows(("a", 0, 1)))
    (previous_run_dir,) = (tmp_path / "data").iterdir()

    table = open_table()
    for row_id in (1, 2):
        table.insert_missing(rows(("a", 0, 9), ("a", row_id, 1)))
    assert collect_sorted_rows(table.read()) == [("a", 0, 1), ("a", 1, 1), ("a", 2, 1)]
    assert len(table.read().inputFiles()) == 1
    assert table.unused_folders() == [f"file:{previous_run_dir}"]


def test_monthly_batch_is_loaded_withdrawn_and_corrected_idempotently(spark, tmp_path):
    source = TripFolder(spark, write_sample_trip_files(tmp_path / "in"))
    faulty_batch = Delivery("yellow", "2025-02")

    def open_store() -> PanelStore:
        return PanelStore(spark, str(tmp_path / "store"))

    def assert_panel_matches(trip_rows: list[tuple]) -> None:
        assert_same_rows(
            open_store().read().select(*PANEL_KEY, *PANEL_VALUE_COLUMNS),
            zone_panel(make_trips_df(spark, trip_rows)),
        )

    assert len(open_store().catch_up(source)) == 2
    assert set(collect_sorted_rows(open_store().withdraw(faulty_batch), "action")) == {
        ("update",),
        ("delete",),
    }
    assert open_store().withdraw(faulty_batch).isEmpty()
    assert open_store().catch_up(source) == []
    assert open_store().table.version == 2
    assert_panel_matches(FHVHV_TRIP_ROWS)

    # Intentionally corrupt the other feed's file to verify that it is never read again once loaded.
    (tmp_path / "in" / "fhvhv_tripdata_2025-02.parquet").write_text("no longer Parquet")
    for revision in (1, 2):
        write_trip_file(
            tmp_path / "in" / faulty_batch.file_name, YELLOW_TRIP_ROWS[revision:]
        )
        open_store().load(source, [faulty_batch], revision)
    assert_panel_matches(FHVHV_TRIP_ROWS + YELLOW_TRIP_ROWS[2:])


def test_incremental_refresh_matches_full_rebuild_when_adjacent_rows_are_months_apart(
    spark, tmp_path
):
    rng, demand, supply, previous_rows = random.Random(3), Counter(), Counter(), []

    def generate_counts(month: int, per_zone_limit: int) -> dict:
        keys = [
            (zone, 3000 * month + rng.randrange(12))
            for zone in range(12)
            for _ in range(zone % per_zone_limit)
        ]
        return {key: (rng.randrange(3), rng.randrange(1, 3)) for key in keys}

    batches = [
        generate_counts(0, 12)
        | generate_counts(2, 3)
        | generate_counts(4, 2)
        | generate_counts(6, 11)
    ]
    batches += [
        generate_counts(3, 4),
        generate_counts(2, 5),
        generate_counts(7, 3) | generate_counts(0, 2),
    ]
    for batch_id, counts in enumerate(batches):
        store = FeatureStore(spark, str(tmp_path))
        store.add(make_counts_df(spark, counts), WriteId("batch", batch_id))

        demand.update({key: pair[0] for key, pair in counts.items()})
        supply.update({key: pair[1] for key, pair in counts.items()})
        rebuilt_df = with_history(
            make_panel_df(spark, {key: (demand[key], supply[key]) for key in supply})
        )
        expected_rows, existing_keys = collect_sorted_rows(
            rebuilt_df, *PANEL_KEY, *FEATURE_VALUE_COLUMNS
        ), {row[:2] for row in previous_rows}
        assert collect_sorted_rows(store.read()) == expected_rows
        assert collect_sorted_rows(store.latest_changes(), *PANEL_KEY, "action") == [
            (*row[:2], "update" if row[:2] in existing_keys else "insert")
            for row in expected_rows
            if row not in previous_rows
        ]
        previous_rows = expected_rows


def test_new_trips_do_not_rewrite_unaffected_month_partitions(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.add(
        make_counts_df(
            spark, {(1, 3000 * m + n): (1, 1) for m in range(3) for n in range(8)}
        ),
        WriteId("batch", 0),
    )
    store.add(make_counts_df(spark, {(1, 6010): (2, 1)}), WriteId("batch", 1))
    assert store.table.last_written == ["2025-03"]


def test_monthly_upsert_reads_only_current_batch_files(spark, sample_dir, monkeypatch):
    files_read = []
    original_delivered = TripFolder.delivered

    def spy_delivered(source, deliveries):
        trips_df = original_delivered(source, deliveries)
        files_read.append({path.split("/")[-2] for path in trips_df.inputFiles()})
        return trips_df

    monkeypatch.setattr(TripFolder, "delivered", spy_delivered)
    panel_monthly_upsert(spark, sample_dir)
    assert files_read == [
        {Delivery(feed, f"2025-0{n}").file_name for feed in ("yellow", "fhvhv")}
        for n in (1, 2, 3)
    ]


def test_revised_table_returns_latest_rows_and_compacts_old_revisions(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_PART", 3)
    for amount in range(4):
        table = RevisedTable(spark, str(tmp_path), COLUMNS, ["id"], col("shelf"))
        table.revise(rows(("a", 1, amount), *([] if amount else [("a", 2, 0)])))
    assert collect_sorted_rows(
        read_stored_table(spark, str(tmp_path)), "id", "amount"
    ) == [(1, 3), (2, 0)]
    assert table.all_revisions(["a"]).count() == 3
