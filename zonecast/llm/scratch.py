"""Intermediate tables materialized in the shared folder to truncate lineage and survive executor loss.

An aggregate that is joined back to its source rows is written here first. Otherwise the join would inherit the
aggregate's partitioning, and adaptive query execution could not split a skewed key.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from zonecast.session import get_shared_folder
from zonecast.sources.files import FolderAllocator

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as an action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Scratch:
    """Context manager for temporary tables. All except those written by ``result`` are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = f"{get_shared_folder(spark)}/zonecast"
        self._folders = FolderAllocator(spark, self._parent)
        self._tables: dict[str, DataFrame] = {}
        self._results: set[str] = set()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folders.remove_all_but(self._results)

    def table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        name = self._folders.new_name()
        self._tables[name] = self._write(df, name, partition_by)
        return self._tables[name]

    def result(self, df: DataFrame) -> DataFrame:
        name = self._folders.new_name()
        materialized_df = self._write(df, name, ())
        self._results.add(name)
        return materialized_df

    def drop(self, table: DataFrame) -> None:
        """Delete a temporary table before the context exits."""
        self._tables = {
            name: other for name, other in self._tables.items() if other is not table
        }
        self._folders.remove_all_but(self._results | set(self._tables))

    def _write(
        self, df: DataFrame, name: str, partition_by: Sequence[str]
    ) -> DataFrame:
        path = f"{self._parent}/{name}"
        # Rows can be large, so use small row groups to bound reader and writer memory.
        writer = df.write.option("parquet.block.size", 16 * 2**20)
        with freeing_shuffles(self._spark):
            writer.parquet(path, partitionBy=list(partition_by), compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)
