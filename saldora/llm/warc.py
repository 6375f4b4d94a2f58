"""Write pages to WARC archives and read them back, recovering valid records from corrupt files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saldora.llm.text import batch_by_size, limit_arrow_batches, text_or_empty
from saldora.llm.warc_records import (
    Gap,
    Record,
    format_digest,
    compress_gzip_member,
    serialize_record,
    recover_records,
)
from saldora.operators.skew import lookup_join, materialize_lookup

RESPONSE = "response"
REVISIT = "revisit"
QUARANTINED = "quarantined"

_PAGE_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HEADER_BYTES, _OUTPUT_BATCH_BYTES = 1000, 8 << 20
_ENTRY_SCHEMA = """archive string, start bigint, end bigint, record_type string, reason string, record_id string,
    page_id bigint, url string, captured_at string, refers_to_record string, payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_dedup_bytes: int = 100,
    records_per_archive: int = 20_000,
) -> None:
    """Append a record to ``output_dir`` for each row of ``page_id``, ``url`` and ``html``, one gzip member per record.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_dedup_bytes`` are
    deduplicated: the page with the smallest id gets the response record and the others get revisit records.
    Duplicate rows each get a record, a row with a null id is always a response, and a missing URL becomes
    ``about:blank``.

    Files are written through Spark's commit protocol, so a failed task leaves no partial output. They use Spark's
    ``part-*`` file names regardless of their content.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    originals, is_small = materialize_lookup(
        payloads.where(F.length("payload") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(
            page for batch in batches for page in batch.to_pylist()
        ):
            yield pa.record_batch(
                {
                    "line": [
                        _encode_as_line(_build_page_record(date=date, **page))
                        for page in rows
                    ]
                }
            )

    lines = lookup_join(payloads, originals, ["digest"], small=is_small).mapInArrow(
        serialize_pages, "line binary"
    )
    writer = lines.select(F.col("line").cast("string")).write.mode("append")
    writer.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, compression="none", lineSep="\0"
    )


def open_with_arrow(uri: str) -> BinaryIO:
    """Open a file that Spark has listed on a shared mount, HDFS, S3, Google Cloud Storage or Azure."""
    filesystem, path = FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), _URI_SAFE_CHARS)
    )
    return filesystem.open_input_file(path)


def read_archives(
    spark: SparkSession,
    path: str,
    max_in_memory_bytes: int = 64 << 20,
    open_archive: Callable[[str], BinaryIO] = open_with_arrow,
) -> DataFrame:
    """Read the archives under ``path``, returning one row per valid record and one per corrupt byte range (gap).

    A record is valid if its gzip checksum, header, length and digest are correct. Gaps have ``record_type``
    ``quarantined`` and a ``reason``. Every row includes its ``archive`` and its ``start`` and ``end`` byte offsets.

    Spark loads files of up to ``max_in_memory_bytes`` whole. Larger files are opened by URI with ``open_archive``
    and streamed within the task, so memory use does not grow with file size. Both paths produce the same rows.
    """
    limit_arrow_batches(spark)
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, uri, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_archive(uri.as_py())
            ) as file:
                for rows in _batch_rows(
                    _to_entry(item) | {"archive": archive.as_py()}
                    for item in recover_records(file)
                ):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("uri", F.col("_metadata.file_path"))
    )
    small_files = files.where(F.col("length") <= max_in_memory_bytes).select(
        "path", "uri", "content"
    )
    large_files = files.where(F.col("length") > max_in_memory_bytes).select(
        "path", "uri"
    )
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        parse_archives, schema
    )


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the archive, byte range and reason for each quarantined gap in the output of ``read_archives``."""
    return entries.where(F.col("record_type") == QUARANTINED).select(
        "archive", "start", "end", "reason"
    )


def build_archive_index(entries: DataFrame) -> DataFrame:
    """Index the output of ``read_archives``, replacing ``payload`` with ``payload_bytes`` and resolving revisits.

    A revisit gets the payload size of its original response, and that response's page id as ``refers_to``. Both are
    null if the response is missing. Gaps are kept, so the index also serves as a log of unreadable data.
    """
    index, _ = materialize_lookup(
        entries.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    referenced_ids = (
        index.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    originals, is_small = materialize_lookup(
        index.where(F.col("record_type") == RESPONSE)
        .groupBy("record_id")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("original_bytes"),
        )
        .join(referenced_ids, "record_id", "semi")
        .withColumnRenamed("record_id", "refers_to_record")
    )
    is_revisit = F.col("record_type") == REVISIT
    revisits = lookup_join(
        index.where(is_revisit).drop("payload_bytes"),
        originals,
        ["refers_to_record"],
        small=is_small,
    )
    resolved = revisits.withColumnRenamed("original_bytes", "payload_bytes")
    return index.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    return batch_by_size(
        rows,
        lambda row: len(row.get("payload", b"")) + _HEADER_BYTES,
        _OUTPUT_BATCH_BYTES,
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    is_revisit = None not in (page_id, original) and page_id != original
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        _PAGE_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _encode_as_line(record: bytes) -> bytes:
    """Gzip the record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. For records of 16 MiB or more that
    byte is nonzero, so the line separator becomes padding, which gzip readers skip.
    """
    return compress_gzip_member(record).removesuffix(b"\0")


def _to_entry(item: Record | Gap) -> dict:
    byte_range = {"start": item.start, "end": item.end}
    if isinstance(item, Gap):
        return byte_range | {"record_type": QUARANTINED, "reason": item.reason}
    fields = item.fields
    raw_page_id = item.fields.get(_PAGE_FIELD.lower(), "")
    is_bigint = (
        re.fullmatch(r"-?[0-9]{1,19}", raw_page_id)
        and -(2**63) <= int(raw_page_id) < 2**63
    )
    is_revisit = fields["warc-type"] == REVISIT
    return byte_range | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": int(raw_page_id) if is_bigint else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": (
            fields.get("warc-payload-digest")
            if is_revisit
            else format_digest(item.payload)
        ),
        "payload": item.payload,
    }
