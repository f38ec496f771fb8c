"""Build and publish a forecast of each zone's next bin from trip files."""

from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.clock import format_month
from zonecast.jobs.weather import CityWeather
from zonecast.model.forecaster import DEFAULT_BOOSTING, Boosting, Forecaster
from zonecast.operators.enrichment import filter_scorable_rows, with_model_features
from zonecast.operators.features import with_forecast_bin, with_history
from zonecast.operators.panel import zone_panel
from zonecast.operators.surges import with_surge_level
from zonecast.session import checkpoint
from zonecast.sources.stored import StoredTable
from zonecast.sources.trips import TripFolder

_FORECAST_SCHEMA = """
    zone BIGINT, time_bin TIMESTAMP_NTZ, forecast_bin TIMESTAMP_NTZ, der DOUBLE,
    prediction DOUBLE, surge_level STRING, advice STRING
"""


def get_forecast_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of published forecasts, keyed by zone and forecast bin."""
    key_columns = ["zone", "forecast_bin"]
    return StoredTable(
        spark,
        f"{output_dir}/forecasts",
        _FORECAST_SCHEMA,
        key_columns,
        format_month("forecast_bin"),
    )


def publish_forecasts(
    source: TripFolder,
    weather: CityWeather,
    model_dir: str,
    output_dir: str,
    settings: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Refit on all history, save the model, and upsert and return each zone's latest forecast."""
    spark = source.spark
    source.check_columns()
    features = filter_scorable_rows(
        with_model_features(
            with_history(zone_panel(source.trips())), weather.series(spark)
        )
    )
    features = checkpoint(
        features.selectExpr(
            "*", "time_bin = max(time_bin) OVER (PARTITION BY zone) AS latest"
        )
    )

    # Every row except the latest in its zone has a following row, and therefore a label.
    model = Forecaster.fit(features.filter("NOT latest"), settings)
    model.save(model_dir)

    table = get_forecast_table(spark, output_dir)
    forecasts = with_surge_level(
        with_forecast_bin(model.predict(features.filter("latest")))
    )
    table.upsert(forecasts)
    published = table.read(table.last_written)
    return published.join(forecasts, table.key, "left_semi").select(*published.columns)
