"""Streaming ingestion of feed files from a landing directory.

A landing directory holds the files of one feed. Each file must be written atomically, under a path that ends
in its delivery and file number, such as ``7/ft_posting_f-12.csv``. Files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldora.functions.dates import timestamp_ntz_lit
from saldora.functions.encodings import LATIN_1
from saldora.ingest.feeds import (
    LOAD_TIMESTAMP_COLUMN,
    LINEAGE_FIELDS,
    POSTING_FEED,
    Feed,
)
from saldora.ingest.files import FeedFiles
from saldora.ingest.quarantine import QUARANTINE, ValidatedLines
from saldora.model.tables import BIGINT, POSTINGS, Field, Table
from saldora.operators.keyed import filter_by_keys, deduplicate, union_by_name
from saldora.runlog.recorder import utc_now
from saldora.sources.text_lines import number_lines, extract_path_numbers, stream_lines
from saldora.sources.warehouse import Warehouse
from saldora.streaming.batches import start_stream

_BATCH_NO_FIELD = Field("batch_no", BIGINT)

# Each micro-batch writes its own partition, so a replay overwrites its rows instead of duplicating them.
LANDED_POSTINGS = Table(
    "ds",
    "ft_posting_landed_f",
    (*LINEAGE_FIELDS, *POSTINGS.fields, _BATCH_NO_FIELD),
    key=("delivery", "file_no", "line_no"),
    partition_by=("batch_no",),
)
LANDED_QUARANTINE = Table(
    "raw",
    "landed_quarantine",
    (*QUARANTINE.fields, _BATCH_NO_FIELD),
    QUARANTINE.key,
    partition_by=("feed", "batch_no"),
)


def ingest_postings(
    warehouse: Warehouse,
    landing_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    fallback: str = LATIN_1,
) -> StreamingQuery:
    """Append the valid lines of posting files exactly once and quarantine the invalid ones."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> int:
        validated = _validate_and_quarantine(
            warehouse, POSTING_FEED, batch_df, batch_no, fallback
        )
        postings = validated.good.withColumn(
            LOAD_TIMESTAMP_COLUMN, timestamp_ntz_lit(utc_now())
        )
        return sum(
            warehouse.replace_partitions(
                LANDED_POSTINGS, postings, [(batch_no,)]
            ).values()
        )

    lines = stream_lines(warehouse.spark, landing_dir, files_per_batch)
    return start_stream(
        lines, warehouse, LANDED_POSTINGS, process_batch, trigger_interval
    )


def merge_files(
    warehouse: Warehouse,
    feed: Feed,
    landing_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    fallback: str = LATIN_1,
) -> StreamingQuery:
    """Upsert the valid lines of a keyed feed, such as accounts, into its table and quarantine the invalid ones.

    For each key, keep the first line of the highest delivery. Existing rows retain their lineage columns and are
    ranked together with incoming rows, so the merge is idempotent and independent of arrival order.
    """
    table = feed.merged_table
    if not table.key:
        raise ValueError(f"{feed.name} has no key to merge by")

    def process_batch(batch_df: DataFrame, batch_no: int) -> int:
        validated = _validate_and_quarantine(
            warehouse, feed, batch_df, batch_no, fallback
        )
        existing = filter_by_keys(
            warehouse.read(table),
            validated.good.select(*table.key),
            small=validated.few,
        )
        candidates = union_by_name([existing, validated.good]).selectExpr(
            *table.columns, "(delivery IS NULL, -delivery) AS age"
        )
        return warehouse.patch(
            table, deduplicate(candidates, table.key, ["age", "file_no", "line_no"])
        )["row_count"]

    lines = stream_lines(warehouse.spark, landing_dir, files_per_batch)
    return start_stream(lines, warehouse, table, process_batch, trigger_interval)


def _validate_and_quarantine(
    warehouse: Warehouse, feed: Feed, batch_df: DataFrame, batch_no: int, fallback: str
) -> ValidatedLines:
    """Parse a micro-batch's lines into the feed's schema and write the invalid ones to the quarantine table."""
    lines = number_lines(
        batch_df,
        F.lit(feed.name).alias("feed"),
        *extract_path_numbers("delivery", "file_no"),
    )
    parsed = FeedFiles.from_lines(lines, fallback).typed(feed)
    validated = ValidatedLines.store(parsed.withColumn("batch_no", F.lit(batch_no)))
    warehouse.replace_partitions(
        LANDED_QUARANTINE, validated.bad, [(feed.name, batch_no)]
    )
    return validated
