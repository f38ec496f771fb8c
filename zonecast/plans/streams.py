"""Run the streaming jobs until they have processed all available input in a data directory.

Tables are streamed in place, in size-limited micro-batches. Jobs that depend on month-by-month
arrival instead replay the monthly files in order, stopping and resuming after each month to
simulate scheduled runs.
"""

from pyspark.sql import DataFrame, SparkSession

from zonecast.defaults import PERIOD_END
from zonecast.plans.inputs import get_city_weather_source, get_trip_source
from zonecast.plans.models import save_new_model
from zonecast.session import new_run_folder
from zonecast.sources.landing import land_files_by_month
from zonecast.sources.tables import stream_table
from zonecast.sources.trips import TripFolder
from zonecast.streaming.counts import ClosedBins, LivePanel, SlidingDemand, ZoneState
from zonecast.streaming.job import StreamJob
from zonecast.streaming.refresh import ModelRefresh, RefreshPolicy
from zonecast.streaming.requests import (
    RequestHealth,
    RequestOutcomes,
    RequestScores,
    union_requests_and_trips,
)
from zonecast.streaming.signals import SurgeAlerts, ZoneForecasts


def _read_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_trip_source(spark, data_dir).stream()


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "api_requests")


def _replay_by_month(job: StreamJob, data_dir: str) -> DataFrame:
    landing = TripFolder(job.spark, f"{job.folder}/landing")
    for _ in land_files_by_month(get_trip_source(job.spark, data_dir), landing.folder):
        job.catch_up(landing.stream())
    return job.read()


def stream_zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the panel incrementally as monthly files arrive from both feeds."""
    return _replay_by_month(
        LivePanel(spark, new_run_folder(spark, "live-panel")), data_dir
    )


def stream_closed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each month's final panel rows exactly once, quarantining late and misdated trips."""
    job = ClosedBins(spark, new_run_folder(spark, "closed-bins"))
    landing = TripFolder(spark, f"{job.folder}/landing")
    for _ in land_files_by_month(get_trip_source(spark, data_dir), landing.folder):
        job.publish(landing)
    job.close(job.counted.parts)
    return job.read()


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and supply per zone over a one-hour window that slides every 15 minutes."""
    return SlidingDemand(spark, new_run_folder(spark, "sliding-demand")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_zone_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each zone's latest market features for scoring."""
    return ZoneState(spark, new_run_folder(spark, "zone-state"), PERIOD_END).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a zone reaches the surge pricing threshold, and clear it when the zone drops below."""
    return SurgeAlerts(spark, new_run_folder(spark, "surge-alerts")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


def stream_zone_forecasts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast every zone's next bin as trips stream in. A model is trained first if none is given."""
    model_dir = model_dir or save_new_model(spark, data_dir)
    job = ZoneForecasts(
        spark,
        new_run_folder(spark, "zone-forecasts"),
        model_dir,
        get_city_weather_source(data_dir),
    )
    return job.catch_up(_read_trip_stream(spark, data_dir))


def stream_model_refresh(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy = RefreshPolicy()
) -> DataFrame:
    """Monitor live error, retrain when it increases and promote the better model. Return the decision log."""
    job = ModelRefresh(
        spark,
        new_run_folder(spark, "model-refresh"),
        get_city_weather_source(data_dir),
        policy,
    )
    return _replay_by_month(job, data_dir)


def stream_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request exactly once with the fixed formula."""
    return RequestScores(spark, new_run_folder(spark, "formula-scores")).catch_up(
        _read_request_stream(spark, data_dir)
    )


def stream_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score requests with the saved model as they arrive. A model is trained first if none is given."""
    job = RequestScores(
        spark,
        new_run_folder(spark, "model-scores"),
        model_dir or save_new_model(spark, data_dir),
    )
    return job.catch_up(_read_request_stream(spark, data_dir)).drop("advice")


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request metrics for invalid bodies, duplicate deliveries and out-of-range inputs."""
    return RequestHealth(spark, new_run_folder(spark, "request-health")).catch_up(
        _read_request_stream(spark, data_dir)
    )


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join formula predictions to the actual DER from the trip streams to monitor live accuracy."""
    stream = union_requests_and_trips(
        _read_request_stream(spark, data_dir), _read_trip_stream(spark, data_dir)
    )
    return RequestOutcomes(spark, new_run_folder(spark, "request-outcomes")).catch_up(
        stream
    )
