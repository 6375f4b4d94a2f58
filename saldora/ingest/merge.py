"""Upsert a feed's valid lines into its table by key. Rows are never deleted."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import functions as F

from saldora.ingest.feeds import KEYED_FEEDS, Feed
from saldora.ingest.files import Delivery
from saldora.ingest.load import describe, open_delivery
from saldora.ingest.quarantine import QUARANTINE, ValidatedLines
from saldora.operators.keyed import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    filter_by_keys,
    deduplicate,
    upsert,
)
from saldora.runlog.recorder import MERGED_FROM, logged_run
from saldora.session import run_concurrently
from saldora.sources.scratch import scratch_scope
from saldora.sources.warehouse import Warehouse


class MergeResult(NamedTuple):
    """Merge metrics for one feed. The five counts before ``table_rows`` sum to the number of data lines."""

    feed: str
    bad_lines: int
    repeats: int
    inserted: int
    updated: int
    unchanged: int
    table_rows: int


def merge_feed(warehouse: Warehouse, feed: Feed, source: str | Delivery) -> MergeResult:
    """Merge one feed from a folder of CSV files, or from a delivery that is already open.

    Invalid lines are quarantined and do not fail the merge. The first valid line for each key replaces the entire
    existing row. Only these rows are written, and they are committed atomically, so an interrupted merge loses
    no data and can be rerun.
    """
    if not feed.table.key:
        raise ValueError(f"{feed.name} has no key to merge by")
    with logged_run(
        warehouse, feed.table, f"{MERGED_FROM}{describe(source)}"
    ) as run, scratch_scope():
        result = _merge(warehouse, feed, open_delivery(warehouse, source, [feed]))
        run.rows = result.inserted + result.updated + result.unchanged
    return result


def merge_delivery(
    warehouse: Warehouse, source: str | Delivery, feeds: Sequence[Feed] = KEYED_FEEDS
) -> list[MergeResult]:
    """Merge all keyed feeds of a delivery. The feeds are independent, so they run concurrently."""
    return run_concurrently(
        warehouse.spark, lambda feed: merge_feed(warehouse, feed, source), feeds
    )


def _merge(warehouse: Warehouse, feed: Feed, delivery: Delivery) -> MergeResult:
    table = feed.merged_table
    if not delivery.has_data(feed):
        return MergeResult(feed.name, 0, 0, 0, 0, 0, warehouse.read(table).count())
    lines = ValidatedLines.store(delivery.typed(feed))
    invalid_count = sum(
        warehouse.replace_partitions(
            QUARANTINE, lines.bad, [(feed.name, delivery.number)]
        ).values()
    )
    updates = deduplicate(
        lines.good.selectExpr(*table.columns), table.key, ["file_no", "line_no"]
    )
    matched_rows = filter_by_keys(
        warehouse.read(table), lines.good.select(*table.key), small=lines.few
    )
    merged = upsert(matched_rows, updates, table.key, compared=feed.table.value_columns)
    action_metrics = {
        action: F.expr(f"count_if(action = '{action}')")
        for action in (INSERTED, UPDATED, UNCHANGED)
    }
    counts = warehouse.patch(table, merged, **action_metrics)
    duplicate_count = lines.good_count - counts.pop("row_count")
    return MergeResult(
        feed.name,
        invalid_count,
        duplicate_count,
        **counts,
        table_rows=warehouse.read(table).count(),
    )
