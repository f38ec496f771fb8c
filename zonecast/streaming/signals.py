"""Incremental alerts and forecasts for the feature rows changed by each batch of trips."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from zonecast.defaults import CUTOFF
from zonecast.functions.clock import timestamp_literal, format_month
from zonecast.functions.surge import HIGH_SURGE_DER
from zonecast.jobs.feature_store import FeatureStore
from zonecast.jobs.weather import CityWeather
from zonecast.model.forecaster import Forecaster
from zonecast.operators.enrichment import filter_scorable_rows, with_model_features
from zonecast.operators.features import with_forecast_bin
from zonecast.operators.panel import count_trips
from zonecast.operators.surges import with_surge_level
from zonecast.schemas import PANEL_KEY
from zonecast.session import staged
from zonecast.sources.stored import WriteId, StoredTable
from zonecast.streaming.job import CountingJob

FORECAST_SCHEMA = """
    zone BIGINT, time_bin TIMESTAMP_NTZ, forecast_bin TIMESTAMP_NTZ, der DOUBLE,
    lag_der_1 DOUBLE, lag_der_2 DOUBLE, prediction DOUBLE, surge_level STRING
"""
_WEATHER_SERIES_SCHEMA = "time_bin TIMESTAMP_NTZ, temp DOUBLE, precip DOUBLE"


def generate_forecasts(
    model: Forecaster, features_df: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the forecast and surge level for each row that has all nine model features."""
    return with_surge_level(
        with_forecast_bin(
            model.predict(
                filter_scorable_rows(with_model_features(features_df, weather))
            )
        )
    )


class SurgeAlerts(CountingJob):
    """Emits an alert whenever a zone crosses the surge pricing threshold in either direction."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = HIGH_SURGE_DER
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.features = FeatureStore(spark, f"{folder}/features")
        schema = "zone BIGINT, time_bin TIMESTAMP_NTZ, alert STRING, der DOUBLE, previous_der DOUBLE"
        self.result = self.table("alerts", schema, PANEL_KEY, format_month("time_bin"))

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        is_high = f"der >= {self.threshold}D"
        was_high = f"coalesce(lag_der_1 >= {self.threshold}D, false)"
        alert_expr = f"IF(({is_high}) = {was_high}, NULL, IF({is_high}, 'raise', 'clear')) AS alert"
        self.features.add(count_trips(batch_df), write_id)
        alerts_df = self.features.latest_changes().selectExpr(
            *PANEL_KEY, alert_expr, "der", "lag_der_1 AS previous_der"
        )
        self.result.upsert(alerts_df, write_id, keep="alert IS NOT NULL")


class ForecastingJob(CountingJob, ABC):
    """Keeps ``forecasts`` in sync with trip and weather data, regardless of which arrives first.

    The job stores the weather used for scoring. On startup and before each batch, it rescores the bins
    whose weather has since been added, updated or deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, weather: CityWeather, schema: str
    ):
        super().__init__(spark, folder)
        self.weather = weather
        self.features = FeatureStore(spark, f"{folder}/features")
        self.forecasts = self.table(
            "forecasts", schema, PANEL_KEY, format_month("time_bin")
        )
        self.known_weather = StoredTable(
            spark,
            f"{folder}/weather",
            _WEATHER_SERIES_SCHEMA,
            ["time_bin"],
            format_month("time_bin"),
        )

    @abstractmethod
    def forecast(self, features_df: DataFrame, weather: DataFrame) -> DataFrame:
        """Compute the ``forecasts`` rows for the given feature rows."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.features.table.parts:
            self.resume()
        return super().start(stream_df, every)

    def resume(self) -> None:
        """Act on what has happened while the job was stopped, since no new trips may come."""
        self.follow_weather()

    def follow_weather(self) -> None:
        with staged(self.weather.series(self.spark)) as weather_df:
            changed_df = (
                weather_df.union(self.known_weather.read())
                .groupBy(*weather_df.columns)
                .count()
                .filter("count = 1")
            )
            if not (months := self.known_weather.parts_of(changed_df)):
                return
            if self.features.table.parts:
                affected_df = self.features.table.read(months).join(
                    changed_df, "time_bin", "left_semi"
                )
                scored_df = affected_df.select(*PANEL_KEY).join(
                    self.forecast(affected_df, weather_df), PANEL_KEY, "left"
                )
                self.forecasts.upsert(scored_df, keep="prediction IS NOT NULL")
            # Write the weather last, so a job that stops between the two writes rescores these bins on restart.
            self.known_weather.replace(months, weather_df)

    def follow_trips(self, batch_df: DataFrame, write_id: WriteId) -> None:
        self.follow_weather()
        self.features.add(count_trips(batch_df), write_id)
        self.forecasts.upsert(
            self.forecast(self.features.latest_changes(), self.known_weather.read()),
            write_id,
        )


class ZoneForecasts(ForecastingJob):
    """Forecasts each bin at or after ``since``, rescoring it when late trips or weather change its features."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_dir: str,
        weather: CityWeather,
        since: datetime = CUTOFF,
    ):
        super().__init__(spark, folder, weather, FORECAST_SCHEMA)
        self.model = self.pinned_model(model_dir)
        self.since = since
        self.result = self.forecasts

    def forecast(self, features_df: DataFrame, weather: DataFrame) -> DataFrame:
        return generate_forecasts(
            self.model,
            features_df.filter(col("time_bin") >= timestamp_literal(self.since)),
            weather,
        )

    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        self.follow_trips(batch_df, write_id)
