"""Write pages to WARC archives and read them back, recovering from corrupt data.

Tasks stream the files through PyArrow's file systems, so directories must be on storage that all executors
can access: a shared mount, HDFS, S3 or GCS.
"""

import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha1,
    sha2,
    struct,
    udf,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.errors import ZonecastError
from zonecast.llm.rows import id_to_rank, text_or_empty
from zonecast.llm.scratch import Scratch
from zonecast.llm.warc_format import (
    CorruptRange,
    SalvageReader,
    base32_digest,
    encode_record,
)
from zonecast.sources import files

PAGE_ID_FIELD = "Page-ID"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 3
_SLICE_ROWS = 256
_BUFFER_BYTES = 4 * 2**20
_ENTRIES_SCHEMA = (
    "path string, offset long, length long, record_type string, headers map<string, string>, payload binary,"
    "fault string, inflated_offset long, inflated_length long"
)


def _record_id(digest: bytes) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"


def _member(page: dict, warc_date: str) -> bytes:
    refers_to = page["original"]
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _record_id(page["record"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base32_digest(page['sha1'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to),
        }
    block = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + (
        b"" if refers_to else page["payload"]
    )
    return zlib.compress(encode_record(headers, block), _GZIP_LEVEL, wbits=31)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_from: int = 0,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the files with their sizes.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the row with the lowest id becomes a response
    and the others become revisits of it. ``output_dir`` must not exist. Each file is written atomically, and
    a retried task overwrites its own file.

    Null html becomes an empty payload, and a null URL becomes ``about:blank``. Null ids sort last. Rows that
    tie for the lowest id are all responses, and rows equal in all three columns share a record id. Other
    columns are ignored. Empty input writes no files.
    """
    spark = pages.sparkSession
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    if files.exists(spark, output_dir):
        raise ZonecastError(
            f"{output_dir} exists already, and archives are only written to a new folder"
        )
    output_dir = files.make_folder(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _SLICE_ROWS)
            for batch in batches
            for start in range(0, len(batch), _SLICE_ROWS)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        if first_row := next(rows, None):
            filesystem, directory = fs.FileSystem.from_uri(output_dir)
            filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
            temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as archive:
                sizes = [
                    archive.write(_member(row, warc_date))
                    for row in chain([first_row], rows)
                ]
            filesystem.move(temp_path, f"{directory}/{filename}")
            yield pa.record_batch(
                {
                    "path": [f"{output_dir}/{filename}"],
                    "records": [len(sizes)],
                    "bytes": [sum(sizes)],
                }
            )

    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        id_to_rank("page_id").alias("rank"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        # Deduplicate payloads by SHA-256, because SHA-1 collisions can be crafted.
        unhex(sha2(payload, 256)).alias("content"),
    ).withColumn("record", unhex(sha1(concat_ws(" ", "rank", "url", F.hex("content")))))
    originals = hashed_pages.groupBy("content").agg(
        F.min(struct("rank", "record")).alias("first")
    )
    is_revisit = (col("rank") > col("first.rank")) & (
        octet_length("payload") >= revisit_from
    )
    with Scratch(spark) as scratch:
        records = hashed_pages.join(scratch.table(originals), "content", "left").select(
            *("page_id", "url", "payload", "record"),
            unhex(sha1("payload")).alias("sha1"),
            when(is_revisit, col("first.record")).alias("original"),
        )
        return scratch.result(
            records.mapInArrow(write_partition, "path string, records long, bytes long")
        )


def read_archives(
    spark: SparkSession, input_dir: str, max_bytes: int = 2**30
) -> DataFrame:
    """Read the records and corrupt byte ranges of all ``.warc`` and ``.warc.gz`` files under ``input_dir``.

    Every row has a ``path``, ``offset`` and ``length``. A record has a ``record_type``, ``headers`` keyed by
    lowercase name and a ``payload``. A corrupt range has its first error in ``fault``, so ``fault IS NOT NULL``
    selects the quarantine log; one inside a valid gzip member also has ``inflated_offset`` and ``inflated_length``.
    Each file is streamed by one task regardless of size; a member that decompresses to more than ``max_bytes``
    is reported as a corrupt range. An empty file or directory produces no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRIES_SCHEMA))

    def read_entries(path: str) -> Iterator[dict]:
        filesystem, file_path = fs.FileSystem.from_uri(path)
        with io.BufferedReader(
            filesystem.open_input_file(file_path), _BUFFER_BYTES
        ) as archive:
            for entry in SalvageReader(archive, max_bytes):
                location = {
                    "path": path,
                    "offset": entry.offset,
                    "length": entry.length,
                }
                if isinstance(entry, CorruptRange):
                    yield location | entry._asdict()
                else:
                    content = {"headers": entry.headers, "payload": entry.payload}
                    yield location | content | {
                        "record_type": entry.headers["warc-type"]
                    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (
            entry
            for batch in batches
            for path in batch[0].to_pylist()
            for entry in read_entries(path)
        ):
            buffer.append(entry)
            buffered_bytes += len(entry.get("payload", b"")) + 1024
            if buffered_bytes > _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(input_dir)
        .select("_metadata.file_path")
        .mapInArrow(read_partition, _ENTRIES_SCHEMA)
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 of a payload, as used in WARC headers."""
    return udf(base32_digest, "string", useArrow=True)(unhex(sha1(payload)))


def build_page_index(entries: DataFrame) -> DataFrame:
    """Return the page id, full payload size and digest, and ``refers_to`` for each response and revisit.

    Size and digest are computed from the payload that was read. A revisit takes them from the response it
    refers to, and they are null if that response is missing.
    """
    headers = col("headers")
    with Scratch(entries.sparkSession) as scratch:
        pages = scratch.result(
            entries.where("record_type IN ('response', 'revisit')").select(
                headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
                "record_type",
                coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                    "response"
                ),
                octet_length("payload").cast("long").alias("payload_bytes"),
                payload_digest("payload").alias("payload_digest"),
            )
        )
        responses = pages.where("record_type = 'response'")
        originals = responses.selectExpr(
            "response", "payload_bytes", "payload_digest", "page_id AS refers_to"
        )
        originals = scratch.result(originals.dropDuplicates(["response"]))
    revisits = pages.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    revisits = revisits.join(originals, "response", "left")
    index = responses.unionByName(revisits, allowMissingColumns=True)
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
