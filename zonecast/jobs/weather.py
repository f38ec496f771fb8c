"""Weather inputs and storage for jobs: the model's city time series and the persisted hourly archive."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonecast.defaults import CITY_LOCATION, PERIOD_END, PERIOD_START
from zonecast.functions.clock import format_month
from zonecast.operators.weather import (
    RESPONSE_STATUS_EXPR,
    USABLE_RESPONSE_FILTER,
    archive_to_responses,
    build_archive_series,
    repartition_by_location_and_day,
    build_city_series,
    split_into_daily_responses,
    response_start_ts,
    build_hourly_archive,
)
from zonecast.schemas import TABLE_SCHEMAS
from zonecast.sources.stored import WriteId, PrepartitionedTable, StoredTable
from zonecast.sources.tables import read_source

_ARCHIVE_SCHEMA = """
    location_id STRING, obs_ts TIMESTAMP_NTZ, temp DOUBLE, precip DOUBLE,
    response_id BIGINT, versions BIGINT, fetched_at TIMESTAMP_NTZ
"""


@dataclass(frozen=True)
class CityWeather:
    """The path to the stored weather responses, and the location and period to read for the model.

    With ``source='response'``, the first valid response for exactly that period is used (default: the modelled
    quarter). With ``source='archive'``, the latest fetch of each hour is used (default: all available hours).
    """

    path: str
    location: str = CITY_LOCATION
    start: datetime | None = None
    end: datetime | None = None
    axis: str = "stretched"
    source: str = "response"

    def series(self, spark: SparkSession) -> DataFrame:
        responses = read_source(spark, self.path, "weather_responses")
        if self.source == "response":
            return build_city_series(
                responses,
                self.location,
                self.start or PERIOD_START,
                self.end or PERIOD_END,
                self.axis,
            )
        if self.source == "archive":
            return build_archive_series(
                responses,
                self.location,
                self.start or datetime.min,
                self.end or datetime.max,
            )
        raise ValueError(f"source must be 'response' or 'archive', not {self.source!r}")


class WeatherArchive:
    """Stores the most recently fetched observation for each location and hour.

    A batch rewrites only the monthly partitions it has samples for. Each row stores its fetch time,
    so an older fetch that arrives late does not overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, archive_dir: str):
        key_columns = ["location_id", "obs_ts"]
        self.hours = PrepartitionedTable(
            spark,
            f"{archive_dir}/hours",
            _ARCHIVE_SCHEMA,
            key_columns,
            format_month("obs_ts"),
        )
        quarantine_schema = f"{TABLE_SCHEMAS['weather_responses']}, reason STRING"
        self.quarantine = StoredTable(
            spark,
            f"{archive_dir}/quarantine",
            quarantine_schema,
            [],
            format_month("fetched_at"),
        )

    def load(self, responses: DataFrame, batch_id: str) -> None:
        """Merge a batch and quarantine its unusable responses. An already loaded ``batch_id`` is skipped."""
        write_id = WriteId(batch_id)
        reason_sql = (
            f"coalesce(nullif({RESPONSE_STATUS_EXPR}, 'ok'), 'off_the_hour') AS reason"
        )
        self.quarantine.append(
            responses.filter(f"NOT {USABLE_RESPONSE_FILTER}").selectExpr(
                "*", reason_sql
            ),
            write_id,
        )
        # A daily response falls within one day, so its first hour identifies the monthly partition to rewrite.
        self.hours.merge(
            split_into_daily_responses(responses).withColumn(
                "obs_ts", response_start_ts()
            ),
            self._merged,
            write_id,
        )

    def read(self) -> DataFrame:
        return self.hours.read().drop("fetched_at")

    @staticmethod
    def _merged(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        responses = archive_to_responses(existing).unionByName(incoming.drop("obs_ts"))
        # With the month as the first grouping column, the merge and the write share a single sort.
        daily_responses = repartition_by_location_and_day(responses).withColumn(
            "part", format_month("day")
        )
        return build_hourly_archive(
            daily_responses, periods=["part", "day"], versions="versions"
        )
