"""Discover, validate and standardize the files of the two trip feeds."""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from zonecast import schemas
from zonecast.errors import MissingColumnError, MissingInputError
from zonecast.sources import files
from zonecast.sources.tables import BATCH_BYTES, stream_files

# Supported folder layouts for a feed: one file per month, or one table with a file_month column.
MONTHLY_FILES = "{feed}_tripdata_*.parquet"
FEED_TABLES = "{feed}_trips.parquet"

# Sentinel values returned for a column that is missing from a file.
_MISSING_TIME_SENTINEL = "TIMESTAMP_NTZ '0001-02-03 04:05:06.070809'"
_MISSING_ZONE_SENTINEL = "-9191919191919191919L"
_MISSING_COLUMN_ERROR = "Trip file %s lacks the column %s"


class Feed(NamedTuple):
    name: str
    schema: str
    pickup_column: str
    dropoff_column: str

    @property
    def required_columns(self) -> list[str]:
        return [self.pickup_column, self.dropoff_column, "pulocationid", "dolocationid"]


YELLOW = Feed(
    "yellow",
    schemas.YELLOW_TRIPS_SCHEMA,
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
)
FHVHV = Feed("fhvhv", schemas.FHVHV_TRIPS_SCHEMA, "pickup_datetime", "dropoff_datetime")
FEEDS = (YELLOW, FHVHV)


class Delivery(NamedTuple):
    """Identifies the trips from one monthly file of one feed."""

    feed: str
    file_month: str

    @property
    def file_name(self) -> str:
        return MONTHLY_FILES.format(feed=self.feed).replace("*", self.file_month)

    @property
    def condition(self) -> Column:
        """Predicate matching the rows in this batch."""
        return (col("feed") == self.feed) & (col("file_month") == self.file_month)


def common_column_exprs(feed: Feed) -> list[str]:
    """Return SQL expressions that map a feed's columns to the common schema."""
    return [
        f"'{feed.name}' AS feed",
        "file_month",
        f"{feed.pickup_column} AS pickup_ts",
        f"{feed.dropoff_column} AS dropoff_ts",
        "pulocationid AS pickup_zone",
        "dolocationid AS dropoff_zone",
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def standardize(feed_dfs: dict[Feed, DataFrame]) -> DataFrame:
    """Union all feeds under the common schema without cleaning or dropping rows."""
    return union_all(
        df.selectExpr(*common_column_exprs(feed)) for feed, df in feed_dfs.items()
    )


def _require_columns(spark: SparkSession, feed_paths: dict[Feed, list[str]]) -> None:
    """Check Parquet footers for required columns on the executors, collecting only the first invalid file."""
    files_df = union_all(
        files.list_leaf_files(spark, paths).withColumn(
            "required", lit(feed.required_columns)
        )
        for feed, paths in feed_paths.items()
    )
    checked_df = files.with_parquet_columns(files_df).selectExpr(
        "uri", "array_except(required, columns) AS lacking"
    )
    if (
        invalid_file := checked_df.filter("array_size(lacking) > 0")
        .orderBy("uri")
        .first()
    ):
        raise MissingColumnError(
            _MISSING_COLUMN_ERROR % (invalid_file.uri, ", ".join(invalid_file.lacking))
        )


def _read_with_column_check(
    feed: Feed, read: Callable[[StructType], DataFrame]
) -> DataFrame:
    """Build a batch or streaming scan that fails if a file is missing a required timestamp or zone column.

    Spark normally reads a missing column as null. Defaulting it to a sentinel that no real trip can have
    lets the scan distinguish a missing column from an all-null one.
    """
    sentinels = dict(
        zip(
            feed.required_columns,
            (
                _MISSING_TIME_SENTINEL,
                _MISSING_TIME_SENTINEL,
                _MISSING_ZONE_SENTINEL,
                _MISSING_ZONE_SENTINEL,
            ),
        )
    )
    schema = StructType.fromDDL(feed.schema)
    for name, default in sentinels.items():
        schema[name].metadata = {"EXISTS_DEFAULT": default}

    def raise_if_missing(names: Iterable[str], else_expr: str) -> Column:
        error = f"raise_error(printf('{_MISSING_COLUMN_ERROR}', _metadata.file_path, '{{}}'))"
        cases = " ".join(
            f"WHEN {name} = {sentinels[name]} THEN {error.format(name)}"
            for name in names
        )
        return expr(f"CASE {cases} ELSE {else_expr} END")

    # Few jobs use the dropoff time, so check it in the projection, where Spark can prune it if unused.
    dropoff = feed.dropoff_column
    df = read(schema).filter(
        raise_if_missing((name for name in sentinels if name != dropoff), "true")
    )
    columns = {name: col(name) for name in df.columns} | {
        dropoff: raise_if_missing([dropoff], dropoff)
    }
    # Clear the metadata so the sentinel defaults do not propagate to downstream tables.
    return df.select(
        *(column.alias(name, metadata={}) for name, column in columns.items())
    )


@dataclass(frozen=True)
class TripFolder:
    """A folder of trip data. Each matching path may be a Parquet file or a directory of part files."""

    spark: SparkSession
    folder: str
    layout: str = MONTHLY_FILES

    def find(self) -> dict[Feed, list[files.FileEntry]]:
        """List files by feed, omitting feeds with no files. Raise if neither feed has any."""
        feed_files = {
            feed: files.glob(self.spark, f"{self.folder}/{self._pattern(feed)}")
            for feed in FEEDS
        }
        if not any(feed_files.values()):
            raise MissingInputError(
                f"No trip files in {self.folder} match {' or '.join(map(self._pattern, FEEDS))}"
            )
        return {feed: entries for feed, entries in feed_files.items() if entries}

    def feeds(self) -> dict[Feed, DataFrame]:
        """Read each feed with its own schema, widening 32-bit IDs and ignoring extra columns."""
        return {
            feed: self._with_month(self._read(feed, paths))
            for feed, paths in self._paths().items()
        }

    def feed(self, feed: Feed) -> DataFrame:
        """Read a single required feed. Raise if it has no files."""
        df = self.feeds().get(feed)
        if df is None:
            raise MissingInputError(f"No {feed.name} trip files in {self.folder}")
        return df

    def trips(self) -> DataFrame:
        return standardize(self.feeds())

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Return the streaming equivalent of ``trips``, which picks up new files as they arrive."""
        return standardize(
            {feed: self._with_month(self._stream(feed, batch_bytes)) for feed in FEEDS}
        )

    def deliveries(self) -> list[Delivery]:
        """List the monthly batches in the folder, oldest first."""
        if self.layout == FEED_TABLES:
            feed_months = self.trips().select("feed", "file_month").distinct().collect()
        else:
            names = [
                entry.name for entries in self.find().values() for entry in entries
            ]
            feed_months = [
                name.removesuffix(".parquet").split("_tripdata_", 1) for name in names
            ]
        return sorted(
            (Delivery(*pair) for pair in feed_months),
            key=lambda b: (b.file_month, b.feed),
        )

    def delivered(self, batches: Sequence[Delivery]) -> DataFrame:
        """Validate required columns and read the trips in the given monthly batches.

        With monthly files, only the requested files are opened. Feed tables are scanned with a month filter.
        """
        if self.layout == FEED_TABLES:
            self.check_columns()
            return self.trips().filter(
                reduce(operator.or_, (batch.condition for batch in batches))
            )
        feed_paths = {
            feed: [
                f"{self.folder}/{b.file_name}" for b in batches if b.feed == feed.name
            ]
            for feed in FEEDS
        }
        feed_paths = {feed: paths for feed, paths in feed_paths.items() if paths}
        _require_columns(self.spark, feed_paths)
        return standardize(
            {
                feed: self._with_month(self._read(feed, paths))
                for feed, paths in feed_paths.items()
            }
        )

    def check_columns(self) -> None:
        """Fail fast if any file is missing a timestamp or zone column. Use before overwriting a job's output."""
        _require_columns(self.spark, self._paths())

    def fingerprint(self) -> str:
        """Return a digest that changes when a trip file at any depth is added, removed or rewritten."""
        files_df = files.list_leaf_files(
            self.spark, [path for paths in self._paths().values() for path in paths]
        )
        return files_df.selectExpr(
            "concat_ws('-', count(*), hex(bit_xor(xxhash64(uri, size, modified))))"
        ).first()[0]

    def _paths(self) -> dict[Feed, list[str]]:
        return {
            feed: [entry.path for entry in entries]
            for feed, entries in self.find().items()
        }

    def _read(self, feed: Feed, paths: list[str]) -> DataFrame:
        return _read_with_column_check(
            feed, lambda schema: self.spark.read.schema(schema).parquet(*paths)
        )

    def _stream(self, feed: Feed, batch_bytes: int) -> DataFrame:
        pattern = self._pattern(feed)
        return _read_with_column_check(
            feed,
            lambda schema: stream_files(
                self.spark, self.folder, pattern, schema, batch_bytes
            ),
        )

    def _pattern(self, feed: Feed) -> str:
        return self.layout.format(feed=feed.name)

    def _with_month(self, df: DataFrame) -> DataFrame:
        if self.layout == FEED_TABLES:
            return df
        suffix_expr = "substring_index(_metadata.file_path, '_tripdata_', -1)"
        return df.withColumn(
            "file_month", expr(f"substring_index({suffix_expr}, '.parquet', 1)")
        )
