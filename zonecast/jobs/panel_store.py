"""The persisted panel, updated incrementally from monthly trip batches."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from zonecast import schemas
from zonecast.functions.clock import format_month
from zonecast.functions.ratios import demand_excess_ratio
from zonecast.operators.panel import count_trips, with_ratios
from zonecast.schemas import PANEL_KEY
from zonecast.session import checkpoint
from zonecast.sources.stored import WriteId, StoredTable
from zonecast.sources.trips import FEED_TABLES, Delivery, TripFolder

_SCHEMA = f"""
    {schemas.PANEL_SCHEMA}, first_delivery STRING, last_delivery STRING,
    shares ARRAY<STRUCT<feed STRING, file_month STRING, demand BIGINT, supply BIGINT>>
"""


def _explode_contributions(panel: DataFrame) -> DataFrame:
    return panel.selectExpr(*PANEL_KEY, "inline(shares)")


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    totals = contributions.groupBy(*PANEL_KEY).agg(
        expr("sum(demand) AS demand"),
        expr("sum(supply) AS supply"),
        expr("min(file_month) AS first_delivery"),
        expr("max(file_month) AS last_delivery"),
        expr("collect_list(struct(feed, file_month, demand, supply)) AS shares"),
    )
    return with_ratios(totals)


class PanelStore:
    """A panel that tracks each batch's contribution to every row.

    A merge therefore reads only the new trips and the monthly partitions they affect, and a bad
    batch can be rolled back even after its source file has been deleted or replaced.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = StoredTable(
            spark, table_dir, _SCHEMA, PANEL_KEY, format_month("time_bin")
        )

    def read(self) -> DataFrame:
        """Return the panel, with the first and last file month that contributed to each row."""
        return self.table.read().drop("shares")

    def load(
        self, source: TripFolder, batches: Sequence[Delivery], revision: int = 0
    ) -> list[Delivery]:
        """Load the batches in a single merge, and return those that were not already loaded.

        Pass a higher ``revision`` to replace a previously loaded file with a corrected one.
        """
        new_batches = [
            batch
            for batch in batches
            if not self.table.holds(WriteId(batch.file_name, revision))
        ]
        if new_batches:
            counts = count_trips(
                source.delivered(new_batches), by=["feed", "file_month"]
            )
            for batch in filter(self.is_loaded, new_batches):
                self.withdraw(batch)
            write_ids = [WriteId(batch.file_name, revision) for batch in new_batches]
            self.table.merge(
                counts,
                lambda existing, incoming: _aggregate_contributions(
                    _explode_contributions(existing).unionByName(incoming)
                ),
                *write_ids,
            )
        return new_batches

    def catch_up(self, source: TripFolder) -> list[Delivery]:
        """Load the source's new batches month by month, oldest first, and return them.

        Feed tables are not split into monthly files, so all their new months are loaded in one scan.
        """
        if source.layout == FEED_TABLES:
            return self.load(source, source.deliveries())
        batches_by_month = groupby(
            source.deliveries(), key=lambda batch: batch.file_month
        )
        return [
            batch
            for _, month_batches in batches_by_month
            for batch in self.load(source, list(month_batches))
        ]

    def is_loaded(self, batch: Delivery) -> bool:
        """Return whether any revision of the batch has been loaded and not since rolled back."""
        return not self.table.holds(self._withdrawal(batch))

    def withdraw(self, batch: Delivery) -> DataFrame:
        """Roll back a batch and return the changed rows. The result is empty if the batch was not loaded."""
        was_loaded = self.is_loaded(batch)
        changed_rows = checkpoint(
            self.table.read(None if was_loaded else [])
            .selectExpr(
                *PANEL_KEY,
                "demand AS old_demand",
                "supply AS old_supply",
                "inline(shares)",
            )
            .filter(batch.condition)
            .withColumns(
                {
                    "demand": expr("old_demand - demand"),
                    "supply": expr("old_supply - supply"),
                }
            )
            .withColumn("action", expr("IF(demand + supply = 0, 'delete', 'update')"))
            .selectExpr(
                *PANEL_KEY, "action", "old_demand", "old_supply", "demand", "supply"
            )
            .withColumn("der", when(col("action") == "update", demand_excess_ratio()))
        )
        if was_loaded:
            months = self.table.parts_of(changed_rows)
            remaining = _explode_contributions(self.table.read(months)).filter(
                ~batch.condition
            )
            self.table.replace(
                months, _aggregate_contributions(remaining), self._withdrawal(batch)
            )
        return changed_rows

    def _withdrawal(self, batch: Delivery) -> WriteId:
        return WriteId(
            f"withdrawn {batch.file_name}", self.table.latest_number(batch.file_name)
        )
