"""A Parquet table with atomic, idempotent writes, so incremental jobs can safely restart and retry.

The table is partitioned by month or day. Each write saves the affected partitions to a new directory,
then commits a small manifest listing the current directories and the writes applied so far.
Readers see the previous snapshot until the commit, and retries of a committed write are skipped.
A table supports only one writer at a time.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct
from pyspark.sql.types import StructType

from zonecast.errors import MissingInputError
from zonecast.session import create_local_dataframe, staged
from zonecast.sources import files

# Compact a partition once appends have spread it across this many directories.
MAX_FOLDERS_PER_PART = 32
# A writer deletes directories it created once they have been unreferenced for this many versions.
VERSIONS_KEPT = 20


class WriteId(NamedTuple):
    """Idempotency key for a write: its source and an increasing sequence number within that source."""

    source: str
    number: int = 0


def _manifest_path(path: str, version: int) -> str:
    return f"{path}/versions/{version:012d}.json"


def _latest_manifest(spark: SparkSession, path: str) -> dict | None:
    """Return the latest manifest, if any. Versions are contiguous, so a binary search avoids listing them."""

    def is_unwritten(version: int) -> bool:
        return not files.exists(spark, _manifest_path(path, version))

    upper_bound = 1
    while not is_unwritten(upper_bound):
        upper_bound *= 8
    latest_version = bisect_left(range(1, upper_bound), True, key=is_unwritten)
    return (
        files.read_json_record(spark, _manifest_path(path, latest_version))
        if latest_version
        else None
    )


def _read_partitions(
    spark: SparkSession, path: str, manifest: dict, parts: Iterable[str]
) -> DataFrame:
    paths = [
        f"{path}/data/{folder}/part={part}"
        for part in parts
        for folder in manifest["folders"].get(part, [])
    ]
    if not paths:
        return create_local_dataframe(spark, [], manifest["schema"])
    return spark.read.schema(manifest["schema"]).parquet(*paths)


def _read(
    spark: SparkSession, path: str, manifest: dict, parts: Iterable[str]
) -> DataFrame:
    rows = _read_partitions(spark, path, manifest, parts)
    if key := manifest.get("revised_by"):
        return (
            rows.groupBy(*key)
            .agg(max_by(struct("*"), "revision").alias("latest"))
            .select("latest.*")
        )
    return rows


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the table at ``path``. Safe to call while a job is writing to it."""
    manifest = _latest_manifest(spark, path)
    if manifest is None:
        raise MissingInputError(f"There is no stored table in {path}")
    return _read(spark, path, manifest, manifest["folders"])


class StoredTable:
    """A versioned Parquet table with primary key ``key``, partitioned by ``partition_expr``.

    Rows with the same key must map to the same partition. Files are sorted by ``order``, so filters
    on those columns can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_expr: Column,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._columns = StructType.fromDDL(schema).names
        self._part = partition_expr
        self._order = order
        self._own_folders = files.FolderAllocator(spark, f"{path}/data")
        self._recently_used: deque[set[str]] = deque(maxlen=VERSIONS_KEPT)
        empty_manifest = {
            "version": 0,
            "schema": schema,
            "folders": {},
            "applied": {},
            "last_written": [],
        }
        self._manifest = _latest_manifest(spark, path) or empty_manifest

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def parts(self) -> list[str]:
        return sorted(self._manifest["folders"])

    @property
    def last_written(self) -> list[str]:
        """The partitions written by the latest commit."""
        return self._manifest["last_written"]

    def latest_number(self, source: str) -> int:
        """Return the latest sequence number committed from ``source``, or -1 if there is none."""
        return self._manifest["applied"].get(source, -1)

    def holds(self, *write_ids: WriteId) -> bool:
        """Return whether at least one write ID is given and all of them have been committed."""
        return bool(write_ids) and all(
            self.latest_number(w.source) >= w.number for w in write_ids
        )

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows from the given partitions, or from all partitions by default."""
        return _read(
            self.spark,
            self.path,
            self._manifest,
            self.parts if parts is None else parts,
        )

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``. There is at most one per calendar day."""
        return sorted(row[0] for row in rows.select(self._part).distinct().collect())

    def replace(
        self, parts: Sequence[str], rows: DataFrame, *write_ids: WriteId
    ) -> None:
        """Overwrite the given partitions with ``rows``, ignoring rows that belong to other partitions."""
        if not self.holds(*write_ids):
            partition_filter = (
                expr(f"part IN ({', '.join(map(repr, parts))})")
                if parts
                else lit(False)
            )
            self._commit(
                self._with_part(rows).filter(partition_filter), parts, write_ids
            )

    def append(self, rows: DataFrame, *write_ids: WriteId) -> None:
        """Append ``rows`` without checking for duplicate keys, and compact fragmented partitions."""
        if not self.holds(*write_ids):
            parts_to_compact = [
                p
                for p, folders in self._manifest["folders"].items()
                if len(folders) >= MAX_FOLDERS_PER_PART
            ]
            if parts_to_compact:
                rows = self.read(parts_to_compact).union(
                    rows.selectExpr(*self._columns)
                )
            self._commit(self._with_part(rows), parts_to_compact, write_ids)

    def merge(
        self,
        rows: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
        *write_ids: WriteId,
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``merge_func(existing_df, rows)``."""
        if not self.parts:
            self.append(merge_func(self.read(), rows), *write_ids)
        elif not self.holds(*write_ids):
            with staged(rows) as incoming_df:
                parts = self.parts_of(incoming_df)
                self._commit(
                    self._with_part(merge_func(self.read(parts), incoming_df)),
                    parts,
                    write_ids,
                )

    def upsert(self, rows: DataFrame, *write_ids: WriteId, keep: str = "true") -> None:
        """Upsert rows by key. Incoming rows that fail the ``keep`` predicate are treated as deletes."""

        def apply_upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.join(incoming_df, self.key, "left_anti")
            return unmatched_df.unionByName(
                incoming_df.filter(keep).selectExpr(*self._columns)
            )

        self.merge(rows, apply_upsert, *write_ids)

    def insert_missing(self, rows: DataFrame, *write_ids: WriteId) -> None:
        """Append rows whose keys are not already in the table, scanning only the affected partitions."""
        if not self.parts:
            self.append(rows, *write_ids)
        elif not self.holds(*write_ids):
            with staged(rows) as incoming_df:
                self.append(
                    incoming_df.join(
                        self.read(self.parts_of(incoming_df)), self.key, "left_anti"
                    ),
                    *write_ids,
                )

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories. They are safe to delete when the table has no readers or writers."""
        referenced_folders = self._folders_in_use()
        return [
            entry.path
            for entry in files.glob(self.spark, f"{self.path}/data/*")
            if entry.name not in referenced_folders
        ]

    def _folders_in_use(self) -> set[str]:
        return {
            folder for names in self._manifest["folders"].values() for folder in names
        }

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", self._part)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        # Rebalancing produces one file per small partition and splits large partitions across tasks.
        return rows.hint("rebalance", "part")

    def _commit(
        self,
        rows: DataFrame,
        replaced_parts: Sequence[str],
        write_ids: Sequence[WriteId],
    ) -> None:
        folder_name = self._own_folders.new_name()
        output_dir = f"{self.path}/data/{folder_name}"
        balanced_df = self._balanced(rows.selectExpr(*self._columns, "part"))
        balanced_df.sortWithinPartitions("part", *self._order).write.partitionBy(
            "part"
        ).parquet(output_dir)
        written_parts = [
            entry.name.removeprefix("part=")
            for entry in files.glob(self.spark, f"{output_dir}/part=*")
        ]

        folders = {
            part: names
            for part, names in self._manifest["folders"].items()
            if part not in replaced_parts
        }
        for part in written_parts:
            folders[part] = [*folders.get(part, []), folder_name]
        manifest = self._manifest | {
            "version": self.version + 1,
            "folders": folders,
            "applied": self._manifest["applied"] | dict(write_ids),
            "last_written": written_parts,
        }
        files.publish_record(
            self.spark, _manifest_path(self.path, manifest["version"]), manifest
        )
        self._manifest = manifest

        self._recently_used.append(self._folders_in_use())
        self._own_folders.remove_all_but(set().union(*self._recently_used))


class PrepartitionedTable(StoredTable):
    """A table that skips rebalancing on write, for input already evenly distributed by a shuffle.

    Each task writes one file per table partition in its input. The input may include a precomputed
    ``part`` column; if it is already sorted by that column, the sort is skipped too.
    """

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows if "part" in rows.columns else super()._with_part(rows)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        return rows


class RevisedTable(StoredTable):
    """A merge-on-read table that writes only changed rows, for sparse updates to large partitions.

    Changed rows are appended with a higher ``revision``, and reads return the latest revision per key.
    Superseded rows are removed when ``append`` compacts their partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_expr: Column,
    ):
        super().__init__(spark, path, f"{schema}, revision BIGINT", key, partition_expr)
        self._manifest |= {
            "schema": f"{schema}, revision BIGINT",
            "revised_by": self.key,
        }

    def all_revisions(self, parts: Iterable[str]) -> DataFrame:
        """Read both current and superseded rows from the given partitions, without a shuffle."""
        return _read_partitions(self.spark, self.path, self._manifest, parts)

    def revise(self, rows: DataFrame, *write_ids: WriteId) -> None:
        """Upsert rows by key, appending them as a new revision."""
        self.append(
            rows.withColumn("revision", lit(self.version + 1).cast("long")), *write_ids
        )
