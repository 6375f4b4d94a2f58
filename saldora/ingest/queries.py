"""Predefined ingest queries over ``feed_lines``, the archive of received files.

Load queries replay the archived deliveries in order into a temporary warehouse and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.functions.encodings import LATIN_1, WINDOWS_1251
from saldora.ingest import feeds
from saldora.ingest.feeds import (
    FEED_LINES,
    KEYED_FEEDS,
    LINE_KEY,
    LOAD_TIMESTAMP_COLUMN,
    Feed,
)
from saldora.ingest.files import Delivery, FeedFiles, decode_lines
from saldora.ingest.merge import MergeResult, merge_delivery, merge_feed
from saldora.ingest.profiling import (
    build_constraint_report,
    detect_header_drift,
    preview_reload,
)
from saldora.ingest.quarantine import QUARANTINE, validate_files
from saldora.model.tables import SNAPSHOTS
from saldora.operators.keyed import upsert
from saldora.session import run_concurrently
from saldora.sources.ledger import Ledger, from_records, read_table
from saldora.sources.warehouse import Warehouse


def read_archived_files(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> FeedFiles:
    """Read the archived files for one feed, or for all feeds if none is given."""
    lines = read_table(spark, data_dir, FEED_LINES)
    return FeedFiles.from_lines(
        lines if feed is None else lines.filter(F.col("feed") == feed.name)
    )


def read_archived_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Return all deliveries in the order they were sent. Their loads share a single scan of the archive."""
    return read_archived_files(spark, data_dir).split().deliveries()


def csv_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of every data line as a string, with its column name and with null markers as null."""
    return read_archived_files(spark, data_dir).cells()


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every line twice: with the default fallback encoding and with the Cyrillic one."""
    lines = decode_lines(
        read_table(spark, data_dir, FEED_LINES),
        {"": LATIN_1, "cyrillic_": WINDOWS_1251},
    )
    return lines.selectExpr(
        *LINE_KEY, "encoding", "text AS line_text", "cyrillic_encoding", "cyrillic_text"
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all lines that would fail a load, and list them with their reject reasons."""
    warehouse = Warehouse.temporary(spark)
    validate_files(warehouse, read_archived_files(spark, data_dir))
    return warehouse.read(QUARANTINE).select(*LINE_KEY, "reason")


def feed_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type, not-null, length and key constraint violations per delivery and feed."""
    return build_constraint_report(read_archived_files(spark, data_dir))


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, unknown and duplicate columns in each file's header."""
    return detect_header_drift(read_archived_files(spark, data_dir))


def feed_reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery's full load would succeed, and how many rows it would add, change and remove."""
    return preview_reload(
        read_archived_files(spark, data_dir), Ledger.from_parquet(spark, data_dir)
    )


def upsert_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the balance feed of every delivery into the snapshots, and return each row with its upsert action."""
    warehouse = Warehouse.temporary(spark)
    original = read_table(spark, data_dir, SNAPSHOTS)
    warehouse.replace(SNAPSHOTS, original)
    for delivery in read_archived_files(
        spark, data_dir, feeds.BALANCE_FEED
    ).deliveries():
        merge_feed(warehouse, feeds.BALANCE_FEED, delivery)
    updates = warehouse.read(feeds.BALANCE_FEED.merged_table).filter(
        "delivery IS NOT NULL"
    )
    return upsert(original, updates, SNAPSHOTS.key)


def upsert_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery into copies of the five keyed tables, and return merge metrics per delivery and feed."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_parquet(spark, data_dir)
    run_concurrently(
        spark,
        lambda feed: warehouse.replace(feed.table, ledger.read(feed.table)),
        KEYED_FEEDS,
    )
    summary = [
        (delivery.number, *result)
        for delivery in read_archived_deliveries(spark, data_dir)
        for result in merge_delivery(warehouse, delivery)
    ]
    counts_ddl = ", ".join(f"{name} bigint" for name in MergeResult._fields[1:])
    return from_records(spark, summary, f"delivery bigint, feed string, {counts_ddl}")
