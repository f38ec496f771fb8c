"""WARC (ISO 28500) record serialisation, and a reader that recovers valid records from corrupt archives.

An archive is a sequence of gzip members or uncompressed records. The reader validates the member CRC, header
syntax, required fields, content length, trailing blank lines and block digest. After a failure it scans for
the next valid member or version line, and reports the skipped bytes as a corrupt range.
It scans the content of a member in the same way, since a whole archive may be compressed as a single member.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
_PARTIAL_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*+[^\n]*"
)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DOUBLE_CRLF = b"\r\n\r\n"
_CHUNK, _LONGEST_HEADER = 2**14, 2**24


class Record(NamedTuple):
    """A valid record, with the byte range of its member in the file and lowercase header names."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range that belongs to no valid record, and its first validation error.

    For corruption between the records of a valid gzip member, ``offset`` and ``length`` locate the member,
    and the ``inflated_*`` fields locate the range within the decompressed content.
    """

    offset: int
    length: int
    fault: str
    inflated_offset: int | None = None
    inflated_length: int | None = None


class _CorruptionError(Exception):
    """A validation failure. ``inflated`` holds any member content decompressed before the failure."""

    def __init__(self, reason: str, inflated: BinaryIO | None = None):
        super().__init__(reason)
        self.inflated = inflated


def base32_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def encode_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise an uncompressed record, adding its length and block digest. Headers set to None are omitted."""
    headers = headers | {
        "WARC-Block-Digest": f"sha1:{base32_digest(hashlib.sha1(block).digest())}"
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF
    )


def _parse_block_digest(headers: dict[str, str]) -> tuple[str, str] | None:
    """Return the block digest's algorithm and value, or None if it is missing or unsupported."""
    algorithm, _, value = headers.get("warc-block-digest", "").lower().partition(":")
    return (
        (algorithm, value.rstrip("="))
        if algorithm in ("md5", "sha1", "sha256", "sha512")
        else None
    )


def _digest_matches(algorithm: str, expected: str, block: bytes) -> bool:
    digest = hashlib.new(algorithm, block).digest()
    return expected in (digest.hex(), base32_digest(digest).lower().rstrip("="))


class SalvageReader:
    """Iterates over the records and corrupt ranges of a seekable file, holding one member in memory at a time.

    Gzip members, uncompressed records and corrupt ranges cover the file without overlap. A member or record
    larger than ``max_bytes`` is reported as a corrupt range. So is a corrupt member, but the records before its
    last are recovered if they have a valid block digest; they get the member's offset and a length of 0.
    """

    def __init__(self, file: BinaryIO, max_bytes: int, inflated: bool = False):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._most_bytes = max_bytes
        self._inflated = inflated

    def __iter__(self) -> Iterator[Record | CorruptRange]:
        position = 0
        corrupt_start = 0
        first_error = None
        recovered_ids = set()
        while position < self._size:
            try:
                entries, error = self._entries(position, recovered_ids), None
            except _CorruptionError as exc:
                entries, error = self._rescue(position, exc.inflated), str(exc)
                recovered_ids.update(
                    record.headers["warc-record-id"] for record in entries
                )
            if entries:
                if first_error:
                    yield CorruptRange(
                        corrupt_start, position - corrupt_start, first_error
                    )
                yield from entries
                position = corrupt_start = position + entries[0].length
                first_error = None
            if error:
                position = self._next_start(position + 1)
                first_error = first_error or error
        if first_error:
            yield CorruptRange(corrupt_start, self._size - corrupt_start, first_error)

    def _entries(
        self, offset: int, recovered_ids: set[str]
    ) -> list[Record | CorruptRange]:
        if not self._inflated and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            return self._member(offset)
        record = self._plain(offset)
        # Gzip stores incompressible data verbatim, so the scan can find a record that was already recovered.
        if record.headers["warc-record-id"] in recovered_ids:
            raise _CorruptionError("repeated record")
        return [record]

    def _rescue(self, offset: int, inflated: BinaryIO | None) -> list[Record]:
        entries = (
            list(SalvageReader(inflated, self._most_bytes, inflated=True))
            if inflated
            else []
        )
        records = (entry for entry in entries[:-1] if isinstance(entry, Record))
        return [
            record._replace(offset=offset, length=0)
            for record in records
            if _parse_block_digest(record.headers)
        ]

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(length)

    def _next_start(self, offset: int) -> int:
        for start in range(offset, self._size, _CHUNK):
            if match := _RECORD_START_PATTERN.search(
                self._read(start, _CHUNK + len(b"WARC/1.1\r\n"))
            ):
                return start + match.start()
        return self._size

    def _plain(self, offset: int) -> Record:
        head = self._read(offset, _CHUNK)
        if (
            len(head) == _CHUNK
            and _DOUBLE_CRLF not in head
            and _PARTIAL_HEADER_PATTERN.fullmatch(head)
        ):
            head = self._read(offset, _LONGEST_HEADER)
        if not (header_match := _HEADER_PATTERN.match(head)):
            raise _CorruptionError("bad header")
        lines = re.sub(
            r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace")
        ).split("\r\n")[:-1]
        fields = [
            (name.lower(), value.strip(" \t"))
            for name, _, value in (line.partition(":") for line in lines)
        ]
        # A truncated header runs into the next one, which shows up as duplicate required fields.
        if sorted(name for name, _ in fields if name in _REQUIRED_HEADERS) != sorted(
            _REQUIRED_HEADERS
        ):
            raise _CorruptionError("bad header")
        headers = dict(fields)
        block_start = offset + header_match.end()
        if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
            raise _CorruptionError("bad length")
        length = int(headers["content-length"])
        if block_start + length + len(_DOUBLE_CRLF) > self._size:
            raise _CorruptionError("cut off")
        if self._read(block_start + length, len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise _CorruptionError("bad length")
        if length > self._most_bytes:
            raise _CorruptionError("too large")
        block = self._read(block_start, length)
        if (digest := _parse_block_digest(headers)) and not _digest_matches(
            *digest, block
        ):
            raise _CorruptionError("bad digest")
        return Record(
            offset, header_match.end() + length + len(_DOUBLE_CRLF), headers, block
        )

    def _member(self, offset: int) -> list[Record | CorruptRange]:
        decompressor, content, end = zlib.decompressobj(wbits=31), io.BytesIO(), offset
        while not decompressor.eof:
            if not (chunk := self._read(end, _CHUNK)):
                raise _CorruptionError("cut off", content)
            snapshot = decompressor.copy()
            try:
                content.write(decompressor.decompress(chunk))
            except zlib.error as exc:
                # A failed call returns no partial output, so replay the chunk byte by byte up to the error.
                with suppress(zlib.error):
                    content.writelines(
                        snapshot.decompress(bytes([byte])) for byte in chunk
                    )
                raise _CorruptionError("bad gzip member", content) from exc
            if content.tell() > self._most_bytes:
                raise _CorruptionError("too large")
            end += len(chunk) - len(decompressor.unused_data)

        entries = list(SalvageReader(content, self._most_bytes, inflated=True))
        if all(isinstance(entry, CorruptRange) for entry in entries):
            raise _CorruptionError(entries[0].fault if entries else "bad header")
        return [
            (
                CorruptRange(
                    offset, end - offset, entry.fault, entry.offset, entry.length
                )
                if isinstance(entry, CorruptRange)
                else Record(offset, end - offset, entry.headers, entry.block)
            )
            for entry in entries
        ]
