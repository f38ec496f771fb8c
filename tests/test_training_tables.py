"""Tests for building, overwriting and resuming the stored train and test tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    FHVHV_TRIP_ROWS,
    night,
    write_sample_trip_files,
    write_trip_file,
)
from tests.compare import collect_sorted_rows
from zonecast.errors import MissingInputError, ZonecastError
from zonecast.jobs.training_tables import OutputSummary, build_tables, read_tables
from zonecast.schemas import FEATURE_GROUPS
from zonecast.sources import files
from zonecast.sources.trips import TripFolder


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return write_sample_trip_files(tmp_path / "in"), str(tmp_path / "out")


def written(report) -> list[str]:
    return [name for name, output in report.outputs.items() if output.written]


def test_tables_are_reported_compressed_and_overwritten(spark, folders):
    report = build_tables(spark, *folders)
    assert report.features == FEATURE_GROUPS["market"]
    assert report.outputs == {
        "panel": OutputSummary(12, 6, True),
        "train": OutputSummary(7, 12, True),
        "test": OutputSummary(2, 12, True),
    }
    part_files = Path(folders[1]).glob("*/*.parquet")
    assert {
        pq.read_metadata(part_file).row_group(0).column(0).compression
        for part_file in part_files
    } == {"SNAPPY"}

    assert build_tables(spark, *folders, night("22:00")).outputs["train"].rows == 0
    assert collect_sorted_rows(
        read_tables(spark, folders[1]).groupBy("split").count()
    ) == [("test", 9)]


def test_interrupted_run_resumes_without_rereading_trips(
    spark, folders, tmp_path, monkeypatch
):
    build_tables(spark, folders[0], str(tmp_path / "unbroken"))
    original_publish = files.publish_record

    def fail_on_test_table_commit(session, path, record):
        if "/out/test/" in path:
            raise OSError("stopped")
        original_publish(session, path, record)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "publish_record", fail_on_test_table_commit)
        build_tables(spark, *folders)
    assert list(Path(folders[1]).glob("test/*.parquet"))
    with pytest.raises(MissingInputError, match="No complete test table"):
        read_tables(spark, folders[1])

    monkeypatch.delattr(TripFolder, "feeds")
    assert written(build_tables(spark, *folders, resume=True)) == ["test"]
    assert written(build_tables(spark, *folders, resume=True)) == []
    assert collect_sorted_rows(read_tables(spark, folders[1])) == collect_sorted_rows(
        read_tables(spark, str(tmp_path / "unbroken"))
    )


def test_resume_rebuilds_outputs_invalidated_by_new_files_or_options(spark, folders):
    build_tables(spark, *folders)
    assert written(build_tables(spark, *folders, purge=True, resume=True)) == [
        "train",
        "test",
    ]

    write_trip_file(
        Path(folders[0]) / "fhvhv_tripdata_2025-03.parquet", FHVHV_TRIP_ROWS
    )
    assert written(
        build_tables(spark, *folders, purge=True, resume=True, splits=["train"])
    ) == ["panel", "train"]
    with pytest.raises(MissingInputError, match="different runs"):
        read_tables(spark, folders[1])


def test_output_dir_with_unrelated_files_is_not_overwritten(spark, folders):
    unrelated_file = Path(folders[1], "panel", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    with pytest.raises(ZonecastError, match="notes.txt is not this job's output"):
        build_tables(spark, *folders)
    assert unrelated_file.exists()


def test_rewriting_nested_part_file_rebuilds_panel(spark, folders):
    part_file = Path(
        folders[0], "fhvhv_tripdata_2025-03.parquet", "day=1", "part.parquet"
    )
    Path(folders[0], "fhvhv_tripdata_2025-02.parquet").unlink()
    write_trip_file(part_file, FHVHV_TRIP_ROWS[:1])
    build_tables(spark, *folders)
    write_trip_file(part_file, FHVHV_TRIP_ROWS)
    assert build_tables(spark, *folders, resume=True).outputs["panel"] == OutputSummary(
        12, 6, True
    )
