"""The command line: ``python -m zonecast <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonecast import defaults
from zonecast.errors import MissingInputError, ZonecastError
from zonecast.jobs.forecasts import publish_forecasts
from zonecast.jobs.panel_store import PanelStore
from zonecast.jobs.request_scoring import score_requests
from zonecast.jobs.training import train_model
from zonecast.jobs.training_tables import build_tables
from zonecast.jobs.weather import CityWeather, WeatherArchive
from zonecast.model.forecaster import DEFAULT_BOOSTING, Boosting
from zonecast.plans import (
    audits,
    backtests,
    datasets,
    features,
    market,
    models,
    panels,
    scoring,
    streams,
    weather,
)
from zonecast.schemas import TABLE_SCHEMAS
from zonecast.session import build_session
from zonecast.sources.tables import read_source, save_table, stream_files
from zonecast.sources.trips import (
    FEED_TABLES,
    FEEDS,
    MONTHLY_FILES,
    Delivery,
    TripFolder,
)
from zonecast.streaming import counts, refresh, requests, signals
from zonecast.streaming.job import StreamJob

Arguments = argparse.Namespace

_OPTIONS = {
    "trips": dict(required=True, help="folder of monthly trip files"),
    "tables": dict(
        action="store_true", help="the trip folder holds one table per feed instead"
    ),
    "requests": dict(required=True, help="the request log"),
    "weather": dict(
        required=True, help="stored weather responses, as Parquet or JSON lines"
    ),
    "location": dict(
        default=defaults.CITY_LOCATION, help="the weather point of the whole city"
    ),
    "start": dict(type=datetime.fromisoformat, help="start of the weather period"),
    "end": dict(type=datetime.fromisoformat, help="its exclusive end"),
    "weather-source": dict(
        choices=["response", "archive"],
        default="response",
        help="one response for exactly the period (by default the modelled quarter), or every hour of any response",
    ),
    "cutoff": dict(
        type=datetime.fromisoformat,
        default=defaults.CUTOFF,
        help="start of the test period",
    ),
    "supply-time": dict(
        choices=["pickup", "dropoff"],
        default="pickup",
        help="when a driver counts as supply",
    ),
    "offsets": dict(
        choices=["rows", "time"],
        default="rows",
        help="lags by adjacent rows or by the clock",
    ),
    "purge": dict(
        action="store_true",
        help="drop training rows that are labelled from the test period",
    ),
    "resume": dict(
        action="store_true",
        help="keep outputs that are complete for the same input files",
    ),
    "processed": dict(required=True, help="the output folder of 'prepare'"),
    "model": dict(required=True, help="folder of the saved model"),
    "trees": dict(type=int, default=DEFAULT_BOOSTING.trees),
    "depth": dict(type=int, default=DEFAULT_BOOSTING.depth),
    "bins": dict(
        type=int,
        default=DEFAULT_BOOSTING.bins,
        help="ranges per feature at which a tree may split",
    ),
    "output": dict(required=True, help="folder to write to"),
    "store": dict(
        required=True, help="folder in which the job keeps its tables from run to run"
    ),
    "feed": dict(required=True, choices=[feed.name for feed in FEEDS]),
    "month": dict(required=True, help="YYYY-MM"),
    "revision": dict(
        required=True, type=int, help="1 for a file's first correction, and so on"
    ),
    "every": dict(
        help="keep running at this interval, such as '1 minute', instead of stopping when caught up"
    ),
    "data": dict(required=True, help="folder with one Parquet table per input"),
}
_TRIP_OPTIONS = ("trips", "tables")
_WEATHER_OPTIONS = ("weather", "location", "start", "end", "weather-source")
_BOOSTING_OPTIONS = ("trees", "depth", "bins")
_STREAM_OPTIONS = ("store", "every")

_COMMANDS: dict[Callable, Sequence[str]] = {}


def _register_command(*options: str) -> Callable:
    def register(run: Callable) -> Callable:
        _COMMANDS[run] = options
        return run

    return register


def _build_trip_source(spark: SparkSession, args: Arguments) -> TripFolder:
    return TripFolder(spark, args.trips, FEED_TABLES if args.tables else MONTHLY_FILES)


def _build_weather_config(args: Arguments) -> CityWeather:
    return CityWeather(
        args.weather, args.location, args.start, args.end, source=args.weather_source
    )


def _build_boosting_settings(args: Arguments) -> Boosting:
    return Boosting(args.trees, args.depth, bins=args.bins)


def _read_request_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_files(
        spark, args.requests, "*.parquet", TABLE_SCHEMAS["api_requests"]
    )


def _run_streaming_job(job: StreamJob, stream: DataFrame, args: Arguments) -> None:
    job.start(stream, args.every).awaitTermination()


@_register_command(
    *_TRIP_OPTIONS, "output", "cutoff", "supply-time", "offsets", "purge", "resume"
)
def prepare(spark: SparkSession, args: Arguments) -> None:
    """Turn trip files into the panel and the train and test tables."""
    choices = {
        name: getattr(args, name)
        for name in ("supply_time", "offsets", "purge", "resume")
    }
    build_tables(
        spark,
        args.trips,
        args.output,
        args.cutoff,
        layout=_build_trip_source(spark, args).layout,
        **choices,
    )


@_register_command("processed", *_WEATHER_OPTIONS, "model", *_BOOSTING_OPTIONS)
def train(spark: SparkSession, args: Arguments) -> None:
    """Fit the model on the prepared tables, report its holdout error and save it."""
    errors = train_model(
        spark,
        args.processed,
        _build_weather_config(args),
        args.model,
        _build_boosting_settings(args),
    )
    if errors.train_rows == 0:
        raise MissingInputError(
            "No model was saved, because no training row is complete; check the weather period"
        )


@_register_command(
    *_TRIP_OPTIONS, *_WEATHER_OPTIONS, "model", "output", *_BOOSTING_OPTIONS
)
def forecast(spark: SparkSession, args: Arguments) -> None:
    """Refit on all history and publish every zone's next bin."""
    settings = _build_boosting_settings(args)
    publish_forecasts(
        _build_trip_source(spark, args),
        _build_weather_config(args),
        args.model,
        args.output,
        settings,
    ).orderBy("zone").show()


@_register_command("requests", "model", "output")
def score(spark: SparkSession, args: Arguments) -> None:
    """Answer a log of JSON requests with the saved model."""
    score_requests(
        read_source(spark, args.requests, "api_requests"), args.model, args.output
    )


@_register_command(*_TRIP_OPTIONS, "store")
def load_trips(spark: SparkSession, args: Arguments) -> None:
    """Merge the monthly files that are new into the stored panel."""
    for delivery in PanelStore(spark, args.store).catch_up(
        _build_trip_source(spark, args)
    ):
        print(f"Loaded {delivery.file_name}")


@_register_command("store", "feed", "month")
def withdraw_trips(spark: SparkSession, args: Arguments) -> None:
    """Take a faulty monthly file back out of the stored panel."""
    PanelStore(spark, args.store).withdraw(Delivery(args.feed, args.month)).groupBy(
        "action"
    ).count().show()


@_register_command(*_TRIP_OPTIONS, "store", "feed", "month", "revision")
def correct_trips(spark: SparkSession, args: Arguments) -> None:
    """Load a corrected monthly file in place of its earlier revision."""
    loaded = PanelStore(spark, args.store).load(
        _build_trip_source(spark, args),
        [Delivery(args.feed, args.month)],
        args.revision,
    )
    print(
        f"Revision {args.revision} {'is now loaded' if loaded else 'was skipped, since it is not new'}"
    )


@_register_command("weather", "store")
def load_weather(spark: SparkSession, args: Arguments) -> None:
    """Merge a file of weather responses into the hourly archive, once per path."""
    WeatherArchive(spark, args.store).load(
        read_source(spark, args.weather, "weather_responses"), args.weather
    )


@_register_command(*_TRIP_OPTIONS, *_STREAM_OPTIONS)
def live_panel(spark: SparkSession, args: Arguments) -> None:
    """Keep the panel current as trip files land."""
    _run_streaming_job(
        counts.LivePanel(spark, args.store),
        _build_trip_source(spark, args).stream(),
        args,
    )


@_register_command(*_TRIP_OPTIONS, *_STREAM_OPTIONS)
def live_demand(spark: SparkSession, args: Arguments) -> None:
    """Keep each zone's demand and supply over sliding hours current."""
    _run_streaming_job(
        counts.SlidingDemand(spark, args.store),
        _build_trip_source(spark, args).stream(),
        args,
    )


@_register_command(*_TRIP_OPTIONS, *_STREAM_OPTIONS)
def live_state(spark: SparkSession, args: Arguments) -> None:
    """Keep each zone's latest features current."""
    _run_streaming_job(
        counts.ZoneState(spark, args.store),
        _build_trip_source(spark, args).stream(),
        args,
    )


@_register_command("trips", "store")
def close_months(spark: SparkSession, args: Arguments) -> None:
    """Read the new monthly files and publish the months that both feeds have delivered."""
    counts.ClosedBins(spark, args.store).publish(TripFolder(spark, args.trips))


@_register_command(*_TRIP_OPTIONS, *_STREAM_OPTIONS)
def live_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise and clear surge alerts as trip files land."""
    _run_streaming_job(
        signals.SurgeAlerts(spark, args.store),
        _build_trip_source(spark, args).stream(),
        args,
    )


@_register_command(
    *_TRIP_OPTIONS, *_WEATHER_OPTIONS, "model", "cutoff", *_STREAM_OPTIONS
)
def live_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Forecast every bin from the cutoff on with the saved model as trip files land."""
    job = signals.ZoneForecasts(
        spark, args.store, args.model, _build_weather_config(args), args.cutoff
    )
    _run_streaming_job(job, _build_trip_source(spark, args).stream(), args)


@_register_command(*_TRIP_OPTIONS, *_WEATHER_OPTIONS, *_STREAM_OPTIONS)
def live_model(spark: SparkSession, args: Arguments) -> None:
    """Forecast with a model that is retrained and replaced when its live error worsens."""
    _run_streaming_job(
        refresh.ModelRefresh(spark, args.store, _build_weather_config(args)),
        _build_trip_source(spark, args).stream(),
        args,
    )


@_register_command("requests", "model", *_STREAM_OPTIONS)
def live_scores(spark: SparkSession, args: Arguments) -> None:
    """Score arriving requests with the saved model."""
    _run_streaming_job(
        requests.RequestScores(spark, args.store, args.model),
        _read_request_stream(spark, args),
        args,
    )


@_register_command("requests", *_STREAM_OPTIONS)
def live_formula(spark: SparkSession, args: Arguments) -> None:
    """Score arriving requests with the fixed formula."""
    _run_streaming_job(
        requests.RequestScores(spark, args.store),
        _read_request_stream(spark, args),
        args,
    )


@_register_command("requests", *_STREAM_OPTIONS)
def live_health(spark: SparkSession, args: Arguments) -> None:
    """Keep hourly counts of broken, repeated and out-of-range requests."""
    _run_streaming_job(
        requests.RequestHealth(spark, args.store),
        _read_request_stream(spark, args),
        args,
    )


@_register_command("requests", *_TRIP_OPTIONS, *_STREAM_OPTIONS)
def live_outcomes(spark: SparkSession, args: Arguments) -> None:
    """Match formula scores with the ratios that follow."""
    stream = requests.union_requests_and_trips(
        _read_request_stream(spark, args), _build_trip_source(spark, args).stream()
    )
    _run_streaming_job(requests.RequestOutcomes(spark, args.store), stream, args)


def list_builtin_queries() -> list[Callable]:
    return [
        query
        for module in (
            panels,
            features,
            datasets,
            weather,
            scoring,
            backtests,
            audits,
            market,
            models,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
        and name[0] != "_"
        and query.__annotations__["return"] is DataFrame
    ]


def _run_query(spark: SparkSession, args: Arguments) -> None:
    save_table(args.query(spark, args.data), args.output, args.query.__name__).show(
        truncate=False
    )


def build_parser() -> argparse.ArgumentParser:
    def add(
        group, name: str, summary: str, options: Sequence[str]
    ) -> argparse.ArgumentParser:
        command = group.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        return command

    parser = argparse.ArgumentParser(
        prog="zonecast", description="Ride demand and driver supply by zone, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for run, options in _COMMANDS.items():
        add(
            commands, run.__name__.replace("_", "-"), run.__doc__, options
        ).set_defaults(run=run)
    names = add(
        commands, "query", "Run a ready-made query and save its result.", []
    ).add_subparsers(required=True, metavar="name")
    for query in list_builtin_queries():
        add(names, query.__name__, query.__doc__, ["data", "output"]).set_defaults(
            run=_run_query, query=query
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("zonecast").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except ZonecastError as error:
        print(f"zonecast: {error}", file=sys.stderr)
        return 1
    return 0
