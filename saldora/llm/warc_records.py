"""Serialize WARC 1.1 (ISO 28500) records and recover valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_VERSION_LINE_BYTES = len(_VERSION_LINES[0])
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_LONGEST_HEADER = 1 << 20
_LONGEST_RECORD = 1 << 29
_READ_STEP, _WINDOW_BYTES = 8192, 8 << 20


@dataclass(frozen=True)
class Record:
    """A validated record and its byte range in the file. Field names are lowercase."""

    start: int
    end: int
    fields: Mapping[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A skipped byte range and the first validation error found in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    pass


class _WindowedReader:
    """Random-access reader for a seekable file that buffers only a window around the last read."""

    def __init__(self, file: BinaryIO, width: int) -> None:
        self._file, self._width = file, width
        self._start, self._held = 0, b""
        self.size = file.seek(0, io.SEEK_END)

    def read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        if start >= end:
            return b""
        if start < self._start or end > self._start + len(self._held):
            # Also buffer some preceding bytes, since a record's terminator is checked before its block is read.
            self._start = self._file.seek(max(start - self._width // 16, 0))
            self._held = self._file.read(max(end - self._start, self._width))
        return self._held[start - self._start : end - self._start]

    def find(self, markers: tuple[bytes, ...], start: int, end: int) -> int | None:
        """Return the offset of the first marker in the range. Markers must be no longer than a version line."""
        for position in range(start, min(end, self.size), _READ_STEP):
            chunk = self.read(
                position, min(_READ_STEP + _VERSION_LINE_BYTES, end - position)
            )
            if offsets := [
                offset for offset in map(chunk.find, markers) if offset >= 0
            ]:
                return position + min(offsets)
        return None


def format_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding the block's length and digest."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def compress_gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, wbits=_GZIP_WBITS)


def recover_records(
    archive: bytes | BinaryIO,
    longest_member: int = _LONGEST_RECORD,
    window: int = _WINDOW_BYTES,
) -> Iterator[Record | Gap]:
    """Yield every valid record in a plain or gzipped archive, and the gaps between them.

    After a validation error, scanning resumes at the next gzip header or version line. All bytes up to the next
    valid record form a single gap, so records and gaps together cover the file. Items found inside a gzip
    member all report that member's byte range.

    A seekable file may be of any size: only ``window`` bytes and the current member or record are kept in memory.
    A member or record larger than ``longest_member`` bytes is reported as a gap, so that an invalid length or a
    gzip bomb cannot exhaust memory.
    """
    file = io.BytesIO(archive) if isinstance(archive, bytes) else archive
    return _scan_records(_WindowedReader(file, window), longest_member, longest_member)


def _scan_records(
    reader: _WindowedReader, longest_member: int, longest_block: int
) -> Iterator[Record | Gap]:
    position, gap = 0, None
    while position < reader.size:
        try:
            items = _read_gzip_member(reader, position, longest_member) or [
                _read_record(reader, position, longest_block)
            ]
        except _CorruptRecordError as error:
            gap = gap or Gap(position, reader.size, str(error))
            position = (
                reader.find((_GZIP_MAGIC, *_VERSION_LINES), position + 1, reader.size)
                or reader.size
            )
        else:
            if gap:
                yield replace(gap, end=position)
            yield from items
            position, gap = items[-1].end, None
    if gap:
        yield gap


def _read_gzip_member(
    reader: _WindowedReader, start: int, max_bytes: int
) -> list[Record | Gap]:
    if reader.read(start, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return []
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    position = start
    while not decompressor.eof:
        if not (chunk := reader.read(position, _READ_STEP)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("oversized gzip member")
        position += len(chunk)
    member_reader = _WindowedReader(io.BytesIO(content), _WINDOW_BYTES)
    items = list(
        _scan_records(member_reader, longest_member=0, longest_block=max_bytes)
    ) or [Gap(0, 0, "empty gzip member")]
    end = position - len(decompressor.unused_data)
    # A single zero byte after a member is padding. A longer run may be the remains of an overwritten record.
    padding = reader.read(end, 2) in (b"\0", b"\0" + _GZIP_MAGIC[:1])
    return [replace(item, start=start, end=end + padding) for item in items]


def _read_record(reader: _WindowedReader, start: int, max_bytes: int) -> Record:
    if reader.read(start, _VERSION_LINE_BYTES) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    header_start = start + _VERSION_LINE_BYTES
    header_end = reader.find((_BLANK_LINE,), start, start + _LONGEST_HEADER)
    if header_end is None:
        raise _CorruptRecordError("unterminated header")
    fields = _fields(reader.read(header_start, header_end - header_start))
    block_start = header_end + len(_BLANK_LINE)
    length = int(fields["content-length"])
    block_end = block_start + length
    if reader.read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    if length > max_bytes:
        raise _CorruptRecordError("oversized record")
    block = payload = reader.read(block_start, length)
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if not _digest_matches(fields.get("warc-block-digest"), block):
        raise _CorruptRecordError("wrong block digest")
    if "warc-block-digest" not in fields and fields["warc-type"] != "revisit":
        if not _digest_matches(fields.get("warc-payload-digest"), payload):
            raise _CorruptRecordError("wrong payload digest")
    return Record(start, block_end + len(_BLANK_LINE), fields, payload)


def _fields(header: bytes) -> dict[str, str]:
    lines = [
        line.partition(":")
        for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\r\n"
        )
    ]
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    # A truncated header runs into the next record's header, which shows up as a version line or a duplicate field.
    names = [name.lower() for name, _, _ in lines]
    if not all(colon for _, colon, _ in lines) or any(
        names.count(name) != 1 for name in _REQUIRED_FIELDS
    ):
        raise _CorruptRecordError("malformed header")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    return fields


def _digest_matches(digest_field: str | None, content: bytes) -> bool:
    """Verify a hex or base32 digest. Return True if the digest is missing or its algorithm is unknown."""
    algorithm, _, expected = (digest_field or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
