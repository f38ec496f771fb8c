"""Ingest trip files into the standardized trip table, the panel and the validated panel."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from zonecast.defaults import PERIOD_END, PERIOD_START
from zonecast.errors import ZonecastError
from zonecast.operators.panel import with_ratios, zone_panel
from zonecast.operators.quality import aggregate_accepted_trips, validate_trips
from zonecast.schemas import COUNT_COLUMNS, PANEL_KEY
from zonecast.sources.tables import save_table
from zonecast.sources.trips import TripFolder, standardize

log = logging.getLogger(__name__)


def save_standardized_trips(source: TripFolder, output_dir: str) -> DataFrame:
    """Write both feeds to ``<output_dir>/trips``, partitioned by feed and file month."""
    source.check_columns()
    return save_table(
        source.trips(), output_dir, "trips", partition_by=["feed", "file_month"]
    )


def save_panel(
    source: TripFolder, output_dir: str, supply_time: str = "pickup"
) -> DataFrame:
    """Write the panel of all trips, without data quality filtering, to ``<output_dir>/panel``."""
    source.check_columns()
    return save_table(
        zone_panel(source.trips(), supply_time=supply_time), output_dir, "panel"
    )


def save_validated_panel(
    source: TripFolder,
    zones: DataFrame,
    output_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Write the panel of valid, deduplicated trips to ``<output_dir>/validated_panel``.

    A single pass writes accepted trip counts per zone and bin, and individual quarantined trips,
    to ``screened_trips/verdict=...``. The job fails unless their total reconciles with the input row count.
    """
    source.check_columns()
    feeds = source.feeds()
    verdict_sql = "IF(reason IS NULL, 'accepted', 'quarantined') AS verdict"
    validation_results = aggregate_accepted_trips(
        validate_trips(feeds, zones, start, end)
    ).selectExpr("*", verdict_sql)
    validation_results = save_table(
        validation_results, output_dir, "screened_trips", partition_by=["verdict"]
    )
    accepted_counts = validation_results.filter("verdict = 'accepted'").select(
        *PANEL_KEY, *COUNT_COLUMNS
    )
    panel = save_table(with_ratios(accepted_counts), output_dir, "validated_panel")

    reconciliation = (
        standardize(feeds)
        .selectExpr("1L AS received", "0L AS counted", "0L AS quarantined")
        .union(panel.selectExpr("0L", "demand", "0L"))
        .union(
            validation_results.filter("verdict = 'quarantined'").selectExpr(
                "0L", "0L", "row_count"
            )
        )
    )
    received, accepted, quarantined = (
        total or 0 for total in reconciliation.groupBy().sum().first()
    )
    log.info(
        "Of %d trips, %d are counted and %d quarantined",
        received,
        accepted,
        quarantined,
    )
    if accepted + quarantined != received:
        raise ZonecastError(
            f"{accepted} counted and {quarantined} quarantined trips do not add up to {received}"
        )
    return panel
