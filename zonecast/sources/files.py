"""List and rename files, and read and write small JSON records, on any file system Spark supports."""

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from zonecast.errors import ZonecastError


class FileEntry(NamedTuple):
    """A file or directory in a file system listing."""

    path: str

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI, which resolves identically on every node."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories that match ``pattern``, sorted by path."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        hadoop_fs.globStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM to fetch the listing in one Py4J call instead of several per file.
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        if paths
        else ""
    )
    return sorted(FileEntry(path) for path in joined_paths.split("\0") if path)


def list_leaf_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list each data file's ``uri``, ``size`` and ``modified`` time without opening it."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "_metadata.file_path AS uri", "length AS size", "modificationTime AS modified"
    )


def with_parquet_columns(files_df: DataFrame) -> DataFrame:
    """Add the lowercase column names for each ``uri``, read from its Parquet footer on the executors.

    ``columns`` is null if PyArrow cannot open the file system.
    """

    def read_footers(uris: pa.Array) -> pa.Array:
        def read_column_names(uri: str) -> list[str] | None:
            try:
                arrow_fs, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            except (pa.ArrowException, OSError):
                return None
            return [
                name.lower() for name in pq.read_schema(path, filesystem=arrow_fs).names
            ]

        return pa.array(map(read_column_names, uris.to_pylist()), pa.list_(pa.string()))

    return files_df.withColumn(
        "columns", arrow_udf(read_footers, "array<string>").asNondeterministic()("uri")
    )


def check_safe_to_overwrite(
    spark: SparkSession, output_dir: str, output_pattern: str
) -> None:
    """Raise if ``output_dir`` has entries other than ``output_pattern`` matches, markers or temporary files."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, output_dir)
    for entry in glob(
        spark, output_dir if hadoop_fs.isFile(hadoop_path) else f"{output_dir}/*"
    ):
        if not re.fullmatch(
            rf"{output_pattern}|_SUCCESS|_temporary|_draft-\w+", entry.name
        ):
            raise ZonecastError(
                f"{output_dir} is not replaced, because {entry.path} is not this job's output"
            )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    hadoop_fs, target_path = _resolve_hadoop_path(spark, target)
    hadoop_fs.mkdirs(target_path.getParent())
    if hadoop_fs.exists(target_path):
        raise FileExistsError(target)
    if not hadoop_fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON record at ``path``, or return None if the file does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    stream = hadoop_fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def publish_record(spark: SparkSession, path: str, record: dict) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(record, sort_keys=True).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class FolderAllocator:
    """Allocates unique directory names under ``parent`` and limits cleanup to those directories."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._names: set[str] = set()

    def new_name(self) -> str:
        name = uuid.uuid4().hex
        self._names.add(name)
        return name

    def remove_all_but(self, retained_names: set[str]) -> None:
        for name in self._names - retained_names:
            hadoop_fs, hadoop_path = _resolve_hadoop_path(
                self._spark, f"{self._parent}/{name}"
            )
            hadoop_fs.delete(hadoop_path, True)
            self._names.remove(name)
