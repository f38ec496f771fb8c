"""Base classes for the streaming jobs.

Trips and requests can arrive weeks late, and a faulty clock can date one years ahead. A watermark would
drop late records and be advanced by future-dated ones, while state without a watermark is unbounded.
The jobs therefore keep their state in stored tables: each micro-batch is aggregated and merged into the
affected month or day partitions. Each table records its last committed batch, so a batch replayed after
a restart is applied exactly once, even if only some of the job's tables had committed it.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonecast.errors import MissingInputError
from zonecast.model.forecaster import Forecaster
from zonecast.sources import files
from zonecast.sources.stored import WriteId, StoredTable


class StreamJob(ABC):
    """Base streaming job. Its folder holds its tables and checkpoint, which must be kept or deleted together."""

    result: StoredTable
    # Spark cannot prune columns through ``foreachBatch``, so each job declares the ones ``apply`` needs.
    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[StoredTable] = []

    @abstractmethod
    def apply(self, batch_df: DataFrame, write_id: WriteId) -> None:
        """Apply one micro-batch to the job's tables."""

    def read(self) -> DataFrame:
        """Return the job's current result."""
        return self.result.read()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 minute'), or ``availableNow`` if omitted."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        if any(table.version for table in self._tables) and not files.exists(
            self.spark, checkpoint_dir
        ):
            raise MissingInputError(
                f"{checkpoint_dir} is gone, so rows would be counted twice; use a new folder"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.select(*self.columns)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, WriteId("batch", batch_id)
                )
            )
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def table(
        self,
        name: str,
        schema: str,
        key: list[str],
        partition_expr: Column,
        table_cls: type = StoredTable,
    ) -> StoredTable:
        """Open a table in the job's folder and register it with the job."""
        self._tables.append(
            table_cls(self.spark, f"{self.folder}/{name}", schema, key, partition_expr)
        )
        return self._tables[-1]

    def pinned_model(self, model_dir: str) -> Forecaster:
        """Load the model pinned on the job's first run, even if the original has since been replaced."""
        pinned_dir = f"{self.folder}/model"
        if Forecaster.is_saved(self.spark, pinned_dir):
            return Forecaster.load(self.spark, pinned_dir)
        model = Forecaster.load(self.spark, model_dir)
        model.save(pinned_dir, copied_from=model_dir)
        return model


class CountingJob(StreamJob, ABC):
    """A job that reads only the trip columns needed to build the panel."""

    columns = ("pickup_ts", "pickup_zone", "dropoff_zone")
