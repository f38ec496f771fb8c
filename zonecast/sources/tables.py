"""Plain Parquet tables: inputs in a data directory, and outputs that are overwritten on each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonecast.errors import MissingInputError
from zonecast.schemas import TABLE_SCHEMAS
from zonecast.sources import files

# Approximate input size limit per micro-batch when a stream is processing a backlog.
BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_source(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an input table from ``path``: JSON Lines for a ``.json`` or ``.jsonl`` suffix, otherwise Parquet."""
    is_json = path.rstrip("/").endswith((".json", ".jsonl"))
    return (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        .format("json" if is_json else "parquet")
        .load(path)
    )


def stream_files(
    spark: SparkSession,
    input_dir: str,
    pattern: str,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files in ``input_dir`` that match ``pattern`` or are inside a matching directory."""
    if not files.exists(spark, input_dir):
        raise MissingInputError(f"There is no folder {input_dir} to read a stream from")
    # By default Spark would skip a file that arrives with a modification time over a week old.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The braces turn even a literal name into a glob, so the path can be a single file or not exist yet.
    return reader.parquet(f"{input_dir}/{{{pattern}}}")


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the table as a stream that picks up new files as they are added."""
    return stream_files(
        spark, data_dir, f"{table_name}.parquet", TABLE_SCHEMAS[table_name], batch_bytes
    )


def save_table(
    df: DataFrame, output_dir: str, table_name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``<output_dir>/<table_name>`` with ``df`` as Snappy-compressed Parquet, and read it back."""
    path = f"{output_dir}/{table_name}"
    files.check_safe_to_overwrite(
        df.sparkSession, path, r"part-.*\.parquet|\w+=.*|_COMPLETE\.json"
    )
    df.write.parquet(
        path, mode="overwrite", partitionBy=list(partition_by), compression="snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)
