"""WARC read, write and recovery tests using synthetic pages and deliberately corrupted archives."""

import gzip
import io
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import make_documents_df, generate_text
from zonecast.errors import ZonecastError
from zonecast.llm import queries, queries_sql
from zonecast.llm.warc import build_page_index, read_archives, write_archives
from zonecast.llm.warc_format import CorruptRange, Record, SalvageReader, encode_record

BLOCKS = [
    generate_text(i, 20 * i).encode() + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08" * (i % 2)
    for i in range(6)
]


def record(record_id: int, block: bytes) -> bytes:
    return encode_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:x:{record_id}>",
            "WARC-Date": "2025",
        },
        block,
    )


def salvage_records(data: bytes, max_bytes: int = 2**20) -> list:
    return list(SalvageReader(io.BytesIO(data), max_bytes))


def make_pages_df(spark, html_pages: list[str]):
    pages_df = make_documents_df(spark, list(enumerate(html_pages))).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    return pages_df.withColumn("url", lit("http://example.com/"))


@settings(max_examples=400, deadline=None)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=30))
def test_intact_records_are_recovered_and_corrupt_ranges_cover_remaining_bytes(
    compressed, offset_fraction, num_removed, inserted_bytes
):
    members = [
        gzip.compress(record(*pair)) if compressed else record(*pair)
        for pair in enumerate(BLOCKS)
    ]
    original = b"".join(members)
    start = int(offset_fraction * len(original))
    corrupted = original[:start] + inserted_bytes + original[start + num_removed :]
    entries = salvage_records(corrupted)
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    assert (
        {block for member, block in zip(members, BLOCKS) if member in corrupted}
        <= set(blocks)
        <= set(BLOCKS)
    )
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [0, *end_offsets] == [*(entry.offset for entry in entries), len(corrupted)]


def test_reports_reason_for_each_validation_failure():
    valid_record = record(1, b"sound")
    corrupt_inputs = {
        "bad digest": valid_record.replace(b"sound", b"found"),
        "bad length": valid_record.replace(b"Length: 5", b"Length: 4"),
        "bad header": valid_record.replace(b"WARC-Date", b"WARC-Late") + bytes(50_000),
        "cut off": valid_record.replace(b"Length: 5", b"Length: 5000"),
        "bad gzip member": gzip.compress(valid_record)[:-8] + bytes(8),
        "too large": gzip.compress(record(2, bytes(2**21))),
    }
    for reason, data in corrupt_inputs.items():
        corrupt_range, recovered = salvage_records(data + valid_record)
        assert (
            corrupt_range == CorruptRange(0, len(data), reason)
            and recovered.block == b"sound"
        )


def test_treats_nested_record_as_content_and_reads_multiple_records_per_member():
    inner = record(1, b"inner")
    assert [
        entry.block
        for entry in salvage_records(gzip.compress(record(2, inner) + inner))
    ] == [inner, b"inner"]


def test_skips_only_corrupt_record_in_valid_gzip_member():
    first, second, third = (record(i, b"text %d" % i) for i in range(3))
    member = gzip.compress(first + second.replace(b"text", b"test") + third)
    before, corrupt_range, after = salvage_records(member)
    assert (before.block, after.block) == (b"text 0", b"text 2")
    assert corrupt_range == CorruptRange(
        0, len(member), "bad digest", len(first), len(second)
    )


@pytest.mark.parametrize("level", [0, 9])
@pytest.mark.parametrize("followed", [False, True])
def test_reads_single_member_archive_up_to_truncation(level, followed):
    blocks = [generate_text(i, 300).encode() for i in range(40)]
    records = [record(*pair) for pair in enumerate(blocks)]
    member = gzip.compress(b"".join(records), level)
    truncated = member[: len(member) // 2]
    decompressed = zlib.decompressobj(wbits=31).decompress(truncated)
    expected = [
        block
        for block, record_bytes in zip(blocks, records)
        if record_bytes + b"W" in decompressed
    ]
    entries = salvage_records(
        truncated + gzip.compress(record(99, b"later")) * followed
    )
    assert len(expected) > 15
    assert [
        entry.block for entry in entries if isinstance(entry, Record)
    ] == expected + [b"later"] * followed
    assert [entry[:2] for entry in entries if isinstance(entry, CorruptRange)] == [
        (0, len(truncated))
    ]


def test_corrupt_gzip_member_yields_only_records_with_digest():
    record_without_digest = record(1, b"unsigned").replace(
        b"WARC-Block-Digest", b"Remark"
    )
    member = gzip.compress(
        record_without_digest + record(2, b"signed") + record(3, b"last")
    )[:-8] + bytes(8)
    recovered, corrupt_range = salvage_records(member)
    assert recovered.block == b"signed" and corrupt_range == CorruptRange(
        0, len(member), "bad gzip member"
    )


def test_read_archives_recovers_later_pages_and_quarantines_corrupt_ranges(
    spark, tmp_path
):
    archive_dir = str(tmp_path / "my crawl")
    html_pages = [generate_text(i, 200) for i in range(30)]
    manifest_df = write_archives(make_pages_df(spark, html_pages), archive_dir)
    assert manifest_df.agg(F.sum("records")).first()[0] == 30
    archive = max(
        Path(archive_dir).glob("*.warc.gz"), key=lambda path: path.stat().st_size
    )
    data = archive.read_bytes()
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    archive.write_bytes(data[:100] + bytes(20) + data[120:])
    (archive.parent / "empty.warc").touch()
    entries_df = read_archives(spark, archive_dir)
    lost_record = salvage_records(data)[0]
    assert collect_sorted_rows(
        entries_df.filter("fault IS NOT NULL"), "offset", "length"
    ) == [(0, lost_record.length)]
    recovered = {
        html
        for (html,) in collect_sorted_rows(
            entries_df.filter("fault IS NULL"), "string(payload)"
        )
    }
    assert recovered == set(html_pages) - {lost_record.payload.decode()}
    with pytest.raises(ZonecastError, match="exists already"):
        write_archives(make_pages_df(spark, html_pages), archive_dir)


def test_small_payloads_skip_deduplication_and_empty_input_returns_no_rows(
    spark, tmp_path
):
    write_archives(
        make_pages_df(spark, ["abc", "abc", "abcd", "abcd"]),
        f"{tmp_path}/some",
        revisit_from=4,
    )
    index_df = build_page_index(read_archives(spark, f"{tmp_path}/some"))
    expected = [(0, 3, None), (1, 3, None), (2, 4, None), (3, 4, 2)]
    assert (
        collect_sorted_rows(index_df, "page_id", "payload_bytes", "refers_to")
        == expected
    )
    assert write_archives(make_pages_df(spark, []), f"{tmp_path}/none").count() == 0
    assert build_page_index(read_archives(spark, f"{tmp_path}/none")).count() == 0


def test_archived_pages_query_matches_sql_with_edge_cases(spark, corpus_dir):
    assert_same_rows(
        queries.archived_pages(spark, corpus_dir),
        run_sql(corpus_dir, queries_sql.ARCHIVED_PAGES),
    )
