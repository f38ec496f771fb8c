"""Weather queries: validate stored responses, build time series and join them to the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from zonecast.functions.clock import timestamp_literal
from zonecast.jobs.weather import WeatherArchive
from zonecast.operators import enrichment, profiles, weather
from zonecast.plans.inputs import get_city_weather_source, panel_rows
from zonecast.schemas import COUNT_COLUMNS, PANEL_KEY
from zonecast.session import new_run_folder
from zonecast.sources.tables import read_table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def build_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city-wide 15-minute weather series used by the standard model."""
    return get_city_weather_source(data_dir).series(spark)


def weather_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every response for malformed arrays, missing values and duplicate fetches."""
    return weather.audit_responses(_read_responses(spark, data_dir))


def weather_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses into samples with two timestamps: hourly, and evenly spaced over the response's range."""
    return weather.explode_samples(_read_responses(spark, data_dir)).drop("fetched_at")


def weather_archive_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Upsert the responses into a stored hourly archive, in batches ordered by fetch time."""
    archive = WeatherArchive(spark, new_run_folder(spark, "weather-archive"))
    responses_df = _read_responses(spark, data_dir)
    quantiles = [i / deliveries for i in range(1, deliveries)]
    cutoffs, max_fetched_at = responses_df.agg(
        percentile_approx("fetched_at", quantiles or [1.0]), F.max("fetched_at")
    ).first()
    for cutoff in sorted({*cutoffs, max_fetched_at}) if max_fetched_at else []:
        in_batch = col("fetched_at") <= timestamp_literal(cutoff)
        archive.load(responses_df.filter(in_batch), f"fetched by {cutoff}")
        responses_df = responses_df.filter(~in_batch)
    return archive.read()


def weather_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's hourly weather to 15-minute intervals using forward fill."""
    return weather.forward_fill(
        weather.build_hourly_archive(_read_responses(spark, data_dir))
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather coverage gaps per location. Gaps reduce the training data and need to be backfilled."""
    daily_df = weather.repartition_by_location_and_day(
        weather.split_into_daily_responses(_read_responses(spark, data_dir))
    )
    archive_df = weather.build_hourly_archive(
        daily_df, periods=["day"], versions="versions"
    )
    return weather.find_coverage_gaps(archive_df, periods=["day"])


def panel_weather_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join panel rows to hourly city weather, accounting for the UTC offset and daylight saving time."""
    enriched_df = enrichment.with_local_weather(
        panel_rows(spark, data_dir), _read_responses(spark, data_dir)
    )
    return enriched_df.selectExpr(*PANEL_KEY, "der", "weather_ts", "temp", "precip")


def panel_weather_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join panel rows to the weather at their zone's location, falling back to city-wide weather."""
    counts_df = panel_rows(spark, data_dir).selectExpr(*PANEL_KEY, *COUNT_COLUMNS)
    return enrichment.with_zone_weather(
        counts_df,
        _read_responses(spark, data_dir),
        read_table(spark, data_dir, "zones"),
    )


def rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand and imbalance in dry and rainy weather by hour of day."""
    return profiles.compute_rain_effect(
        enrichment.with_local_weather(
            panel_rows(spark, data_dir), _read_responses(spark, data_dir)
        )
    )
