"""Join weather data to the panel and build the model's design matrix.

A single location has at most 96 weather rows per day, and Spark broadcasts them while they fit under the
session's broadcast threshold. A shuffle join is also safe, since each bin matches at most one row per zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    explode,
    lit,
    sequence,
)

from zonecast.defaults import BIN_MINUTES, CITY_LOCATION, CITY_TIMEZONE
from zonecast.functions import clock
from zonecast.operators.events import with_event_count
from zonecast.operators.features import with_history, with_hour_cycle
from zonecast.operators.panel import zone_panel
from zonecast.operators.weather import build_hourly_archive
from zonecast.schemas import DEMAND_LAGS, LABEL_COLUMN, MODEL_FEATURES, PANEL_KEY
from zonecast.session import broadcast_if_small

EXTENDED_FEATURES = [*MODEL_FEATURES, *DEMAND_LAGS, "event_count"]

# Spark's size estimate ignores exploded arrays, so use a row count to decide whether to broadcast multi-location readings.
_MAX_BROADCAST_READINGS = 500_000


def with_model_features(features: DataFrame, weather: DataFrame) -> DataFrame:
    """Join the 15-minute city weather without timezone conversion and add the cyclical hour encoding."""
    return with_hour_cycle(features.join(weather, "time_bin", "left"))


def filter_scorable_rows(df: DataFrame) -> DataFrame:
    """Return rows where all nine features are non-null. The label may be null."""
    return df.dropna(subset=MODEL_FEATURES)


def build_design_matrix(df: DataFrame) -> DataFrame:
    """Select the key, split, nine ordered features and label, dropping rows with a null feature or label."""
    return df.dropna(subset=[*MODEL_FEATURES, LABEL_COLUMN]).selectExpr(
        *PANEL_KEY, "split", *MODEL_FEATURES, LABEL_COLUMN
    )


def _expand_weather_to_local_bins(responses: DataFrame, timezone: str) -> DataFrame:
    """Expand the hourly archive to one row per local ``time_bin`` within each UTC hour.

    Timezones are converted on the weather side of the joins, which is smaller by a factor of the zone count.
    At DST transitions, an ambiguous local bin maps to the earlier hour and a nonexistent one is omitted.
    """
    local_ts = convert_timezone(lit("UTC"), lit(timezone), "instant")
    instants = sequence(
        "obs_ts",
        col("obs_ts") + clock.minute_interval(60 - BIN_MINUTES),
        clock.minute_interval(BIN_MINUTES),
    )
    return (
        build_hourly_archive(responses)
        .withColumn("instant", explode(instants))
        .withColumn(
            "time_bin", clock.bin_index_to_timestamp(clock.ceil_bin_index(local_ts))
        )
        .filter(
            convert_timezone(lit(timezone), lit("UTC"), "time_bin") >= col("instant")
        )
    )


def with_local_weather(
    panel: DataFrame,
    responses: DataFrame,
    location: str = CITY_LOCATION,
    timezone: str = CITY_TIMEZONE,
) -> DataFrame:
    """Join the weather for the UTC hour containing each local bin, and add that hour as ``weather_ts``."""
    weather = _expand_weather_to_local_bins(
        responses.filter(col("location_id") == location), timezone
    )
    return panel.join(
        weather.selectExpr("time_bin", "obs_ts AS weather_ts", "temp", "precip"),
        "time_bin",
        "left",
    )


def with_zone_weather(
    panel: DataFrame,
    responses: DataFrame,
    zones: DataFrame,
    fallback_location: str = CITY_LOCATION,
    timezone: str = CITY_TIMEZONE,
) -> DataFrame:
    """Join timezone-aligned weather for each zone's location, using ``fallback_location`` where it is missing."""
    zone_locations = zones.selectExpr("zone_id AS zone", "location_id")

    def build_readings(location_responses: DataFrame, alias: str) -> DataFrame:
        archive = _expand_weather_to_local_bins(location_responses, timezone).dropna(
            subset=["temp", "precip"]
        )
        return archive.selectExpr(
            "location_id", "time_bin", f"struct(location_id, temp, precip) AS {alias}"
        )

    # Filter out locations that no zone uses before exploding their arrays.
    zone_readings = build_readings(
        responses.join(zone_locations, "location_id", "left_semi"), "own"
    )
    fallback_readings = build_readings(
        responses.filter(col("location_id") == fallback_location), "shared"
    ).drop("location_id")
    return (
        panel.join(zone_locations, "zone", "left")
        .join(
            broadcast_if_small(zone_readings, _MAX_BROADCAST_READINGS),
            ["location_id", "time_bin"],
            "left",
        )
        .join(fallback_readings, "time_bin", "left")
        .withColumn("reading", coalesce("own", "shared"))
        .selectExpr(*panel.columns, "reading.*")
    )


def build_extended_design_matrix(
    trips: DataFrame, responses: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the design matrix for the twelve-feature model, dropping rows with nulls.

    Counts supply at dropoff time, uses time-based lags and timezone-aligned weather,
    and adds demand lags and the number of active events.
    """
    panel = with_event_count(zone_panel(trips, supply_time="dropoff"), events)
    features = with_hour_cycle(
        with_local_weather(with_history(panel, offsets="time"), responses)
    )
    return features.selectExpr(*PANEL_KEY, *EXTENDED_FEATURES, LABEL_COLUMN).dropna()
