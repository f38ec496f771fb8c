"""Spark session setup, the shared scratch directory and session-dependent helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonecast.errors import ZonecastError
from zonecast.sources.files import FolderAllocator


def build_session(
    app_name: str = "zonecast", settings: dict | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a Python call site for every column expression slows down plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ZonecastError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="zonecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for a run under the shared directory."""
    return f"{get_shared_folder(spark)}/zonecast/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint a join input with narrow rows, and broadcast it if it has at most ``max_rows`` rows.

    If the input is larger or the session has broadcasts disabled, hint a sort-merge join instead.
    Adaptive query execution can then split skewed partitions on the other side.
    """
    df = checkpoint(df)
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return df.hint(
        "broadcast" if broadcast_enabled and df.count() <= max_rows else "merge"
    )


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``checkpoint``, but delete the staged copy on exit, so it is safe to use in every micro-batch."""
    spark = df.sparkSession
    parent = f"{get_shared_folder(spark)}/zonecast"
    allocator = FolderAllocator(spark, parent)
    path = f"{parent}/{allocator.new_name()}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        allocator.remove_all_but(set())


def run_in_parallel(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small parameter or summary DataFrame as a local relation, which needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(c) for c in columns], struct_type.names), struct_type
    )
