"""Tests for streaming jobs with late data, replays, failures and restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FHVHV_TRIP_ROWS,
    YELLOW_TRIP_ROWS,
    night,
    make_trips_df,
    write_sample_trip_files,
    write_trip_file,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_rows import parse_timestamp, make_request_body
from zonecast.defaults import PERIOD_END
from zonecast.errors import MissingInputError
from zonecast.jobs.request_scoring import score_requests
from zonecast.jobs.weather import CityWeather
from zonecast.model.forecaster import Boosting, Forecaster
from zonecast.operators.splits import holdout_rows, with_split
from zonecast.plans import panels_sql, streams, streams_sql
from zonecast.plans.inputs import (
    get_city_weather_source,
    load_design_matrix,
    feature_rows,
    get_trip_source,
)
from zonecast.schemas import TABLE_SCHEMAS
from zonecast.session import create_local_dataframe
from zonecast.sources import files
from zonecast.sources.stored import WriteId
from zonecast.sources.tables import read_table, stream_table
from zonecast.sources.trips import TripFolder
from zonecast.streaming.counts import ClosedBins, LivePanel, SlidingDemand, ZoneState
from zonecast.streaming.requests import (
    RequestHealth,
    RequestOutcomes,
    RequestScores,
    union_requests_and_trips,
)
from zonecast.streaming.signals import SurgeAlerts, ZoneForecasts, generate_forecasts


def deliver_two_batches(data_dir: str, landing_dir: Path) -> Iterator[int]:
    """Randomly split the rows into two batches, so the second has late data for nearly every bin."""
    for batch_id in (0, 1):
        for name in ("yellow_trips", "fhvhv_trips", "api_requests"):
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            batch_mask = (
                np.random.default_rng(1).integers(2, size=len(table)) == batch_id
            )
            pq.write_table(
                table.filter(batch_mask),
                landing_dir / f"{name}.parquet" / f"{batch_id}.parquet",
            )
        yield batch_id


@contextmanager
def stopped_before_writing(table: str) -> Iterator[None]:
    original_publish = files.publish_record

    def failing_publish(spark, path, record):
        if f"/{table}/versions/" in path:
            raise OSError("the job was stopped")
        original_publish(spark, path, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the job was stopped"
    ):
        patch.setattr(files, "publish_record", failing_publish)
        yield


def trips(spark, data_dir):
    return get_trip_source(spark, data_dir).stream()


def requests(spark, data_dir):
    return stream_table(spark, data_dir, "api_requests")


def both(spark, data_dir):
    return union_requests_and_trips(requests(spark, data_dir), trips(spark, data_dir))


def run_with_restart(
    spark,
    data_dir: str,
    work_dir: Path,
    make_job: Callable,
    make_stream: Callable,
    last_table: str,
):
    """Run two batches, failing the second just before its last table commits and then replaying it."""

    def run_job():
        return make_job(spark, str(work_dir / "job")).catch_up(
            make_stream(spark, str(work_dir / "in"))
        )

    for batch_id in deliver_two_batches(data_dir, work_dir / "in"):
        if batch_id == 1:
            with stopped_before_writing(last_table):
                run_job()
        result_df = run_job()
    return result_df


JOBS = {
    "panel": (LivePanel, trips, panels_sql.ZONE_PANEL),
    "spans": (SlidingDemand, trips, streams_sql.SLIDING_WINDOWS),
    "zones": (
        lambda *job_args: ZoneState(*job_args, PERIOD_END),
        trips,
        streams_sql.LATEST_ZONE_FEATURES,
    ),
    "alerts": (SurgeAlerts, trips, streams_sql.SURGE_ALERTS),
    "scores": (RequestScores, requests, streams_sql.REQUEST_SCORES),
    "seen": (RequestHealth, requests, streams_sql.HOURLY_HEALTH),
    "outcomes": (RequestOutcomes, both, streams_sql.REQUEST_OUTCOMES),
}


@pytest.mark.parametrize("last_table", JOBS)
def test_late_data_and_restart_do_not_change_result(
    spark, odd_dir, tmp_path, last_table
):
    make_job, make_stream, sql = JOBS[last_table]
    assert_same_rows(
        run_with_restart(spark, odd_dir, tmp_path, make_job, make_stream, last_table),
        run_sql(odd_dir, sql),
    )


def test_running_job_ingests_new_files_in_bounded_batches(spark, tmp_path):
    source = TripFolder(spark, write_sample_trip_files(tmp_path / "in"))
    job = LivePanel(spark, str(tmp_path / "job"))
    write_trip_file(tmp_path / "in" / "fhvhv_tripdata_2025-03.parquet", FHVHV_TRIP_ROWS)
    query = job.start(source.stream(batch_bytes=1), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result.version == 2
        write_trip_file(tmp_path / "late.parquet", FHVHV_TRIP_ROWS)
        (tmp_path / "late.parquet").rename(
            tmp_path / "in" / "fhvhv_tripdata_2025-04.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().groupBy().sum("demand").first()[0] == 6 + 3 * 6


def test_job_fails_to_start_without_input_dir_or_checkpoint(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no folder"):
        TripFolder(spark, str(tmp_path / "in")).stream()

    job = LivePanel(spark, str(tmp_path / "job"))
    job.apply(make_trips_df(spark), WriteId("batch", 0))
    with pytest.raises(MissingInputError, match="counted twice"):
        job.start(TripFolder(spark, write_sample_trip_files(tmp_path / "in")).stream())


def test_month_closes_after_both_feeds_arrive_and_stays_closed(spark, tmp_path):
    source = TripFolder(spark, str(tmp_path / "in"))

    def publish() -> ClosedBins:
        job = ClosedBins(spark, str(tmp_path / "job"))
        job.publish(source)
        return job

    misdated_rows = [
        (parse_timestamp("2031-01-01"), None, 1, 1),
        (parse_timestamp("2025-01-31 23:59"), None, 1, 1),
    ]
    write_trip_file(
        tmp_path / "in/yellow_tripdata_2025-02.parquet",
        YELLOW_TRIP_ROWS + misdated_rows,
    )
    assert publish().result.parts == []

    write_trip_file(
        tmp_path / "in/fhvhv_tripdata_2025-02.parquet/a.parquet",
        FHVHV_TRIP_ROWS + misdated_rows[:1],
    )
    with stopped_before_writing("counted"):
        publish()
    assert publish().result.parts == ["2025-02"]

    write_trip_file(
        tmp_path / "in/fhvhv_tripdata_2025-02.parquet/b.parquet",
        [(night("23:00"), None, 1, 1)],
    )
    job = publish()
    assert (job.result.version, job.read().groupBy().sum("demand").first()[0]) == (
        1,
        12,
    )
    reasons = collect_sorted_rows(job.set_aside.read().groupBy("reason").count())
    assert reasons == [
        ("future_dated", 2),
        ("late", 1),
        ("month_closed", 1),
        ("undated", 1),
    ]


def test_streaming_forecasts_match_batch_forecasts_on_final_features(
    spark, odd_dir, model_dir, tmp_path
):
    weather = get_city_weather_source(odd_dir)
    streamed_df = run_with_restart(
        spark,
        odd_dir,
        tmp_path,
        lambda *job_args: ZoneForecasts(*job_args, model_dir, weather),
        trips,
        "forecasts",
    )
    holdout_df = holdout_rows(with_split(feature_rows(spark, odd_dir)))
    batch_df = generate_forecasts(
        Forecaster.load(spark, model_dir), holdout_df, weather.series(spark)
    ).select(*streamed_df.columns)
    assert_same_rows(streamed_df, batch_df, tolerance=0)
    assert_same_rows(
        streams.stream_zone_forecasts(spark, odd_dir, model_dir),
        streamed_df,
        tolerance=0,
    )


def test_streaming_scores_and_quarantine_match_batch_job(
    spark, odd_dir, model_dir, tmp_path
):
    batch_df = score_requests(
        read_table(spark, odd_dir, "api_requests"), model_dir, str(tmp_path / "batch")
    )
    scored_df = batch_df.filter("status = 'scored'").drop("status")
    assert_same_rows(
        streams.stream_model_scores(spark, odd_dir, model_dir).drop("received_at"),
        scored_df,
        tolerance=0,
    )

    job = RequestScores(spark, str(tmp_path / "job"))
    for _ in deliver_two_batches(odd_dir, tmp_path / "in"):
        job.catch_up(requests(spark, str(tmp_path / "in")))
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/batch/quarantine"), "request_id", "body"
    )
    assert (
        collect_sorted_rows(job.quarantine.read(), "request_id", "body")
        == quarantined_rows
    )
    assert ("odd-3", "{}") in quarantined_rows


def test_restarted_job_keeps_original_model_when_saved_model_is_overwritten(
    spark, odd_dir, model_dir, tmp_path
):
    shared_model_dir = str(tmp_path / "model")
    Forecaster.load(spark, model_dir).save(shared_model_dir)
    original_model = RequestScores(spark, str(tmp_path / "job"), shared_model_dir).model
    Forecaster.fit(load_design_matrix(spark, odd_dir), Boosting(trees=1, depth=1)).save(
        shared_model_dir
    )
    assert Forecaster.load(spark, shared_model_dir).tree_count == 1
    assert (
        RequestScores(spark, str(tmp_path / "job"), shared_model_dir).model.tree_count
        == original_model.tree_count
        > 1
    )


def test_stream_accepts_null_zones_but_fails_before_commit_on_missing_zone_column(
    spark, tmp_path
):
    source = TripFolder(spark, str(tmp_path / "in"))
    job = LivePanel(spark, str(tmp_path / "job"))
    write_trip_file(
        tmp_path / "in/fhvhv_tripdata_2025-01.parquet",
        [(night("23:00"), None, 1, None)],
    )
    assert collect_sorted_rows(job.catch_up(source.stream()), "demand", "supply") == [
        (1, 0)
    ]
    write_trip_file(
        tmp_path / "in/fhvhv_tripdata_2025-02.parquet",
        FHVHV_TRIP_ROWS,
        without=("DOLocationID",),
    )
    with pytest.raises(
        StreamingQueryException, match="2025-02.parquet lacks the column dolocationid"
    ):
        job.catch_up(source.stream())
    assert LivePanel(spark, job.folder).result.version == 1


def test_forecasts_update_with_late_arriving_weather(
    spark, odd_dir, model_dir, tmp_path
):
    responses_df = read_table(spark, odd_dir, "weather_responses")
    path = str(tmp_path / "weather")

    def run_with_weather(predicate: str):
        responses_df.filter(predicate).write.parquet(path, mode="overwrite")
        return ZoneForecasts(
            spark, str(tmp_path / "job"), model_dir, CityWeather(path)
        ).catch_up(trips(spark, odd_dir))

    assert run_with_weather("location_id <> 'city'").isEmpty()
    assert_same_rows(
        run_with_weather("true"),
        streams.stream_zone_forecasts(spark, odd_dir, model_dir),
        tolerance=0,
    )
    assert run_with_weather("false").isEmpty()


def test_late_trip_rewrites_only_affected_outcomes_with_skewed_requests(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    request_rows = [
        (f"made-up-{n}", night("23:01" if n < 3 else "22:01"), 1, make_request_body())
        for n in range(5000)
    ]
    requests_df = create_local_dataframe(
        spark, request_rows, TABLE_SCHEMAS["api_requests"]
    )
    job = RequestOutcomes(spark, str(tmp_path))
    job.apply(
        union_requests_and_trips(
            requests_df, make_trips_df(spark, [(night("22:20"), None, 1, 1)])
        ),
        WriteId("batch", 0),
    )
    job.apply(
        union_requests_and_trips(
            requests_df.limit(0), make_trips_df(spark, [(night("23:20"), None, 2, 1)])
        ),
        WriteId("batch", 1),
    )
    assert collect_sorted_rows(
        job.result.all_revisions(job.result.parts).groupBy("revision").count()
    ) == [(1, 5000), (2, 3)]
    assert collect_sorted_rows(job.read().groupBy("actual_der").count()) == [
        (0.0, 3),
        (1.0, 4997),
    ]
