"""Quarantine invalid lines with their raw bytes and reject reason, so that the sender can be told what to fix."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.ingest.feeds import FEED_LINES, FEEDS, LINE_KEY, Feed
from saldora.ingest.files import FeedFiles
from saldora.model.tables import TEXT, Field, Table
from saldora.operators.keyed import union_by_name
from saldora.operators.skew import max_broadcast_rows
from saldora.operators.staging import materialize_with_metrics
from saldora.runlog.recorder import logged_run
from saldora.sources.warehouse import Warehouse

# Revalidating a delivery overwrites its previously quarantined lines.
QUARANTINE = Table(
    "raw",
    "feed_quarantine",
    (*FEED_LINES.fields, Field("file_name", TEXT), Field("reason", TEXT)),
    key=LINE_KEY,
    partition_by=("feed", "delivery"),
)


@dataclass(frozen=True)
class ValidatedLines:
    """Typed lines split into valid and invalid. They are materialized first, so the text is parsed only once."""

    good: DataFrame
    bad: DataFrame
    good_count: int

    @classmethod
    def store(cls, typed_lines: DataFrame) -> ValidatedLines:
        pruned = typed_lines.withColumn(
            "line_bytes", F.expr("if(reason IS NULL, NULL, line_bytes)")
        )
        materialized, metrics = materialize_with_metrics(
            pruned, good=F.expr("count_if(reason IS NULL)")
        )
        return cls(
            good_lines(materialized),
            filter_invalid_lines(materialized),
            metrics["good"],
        )

    @property
    def few(self) -> bool:
        """Whether there are few enough valid lines to broadcast their keys."""
        return self.good_count <= max_broadcast_rows(self.good.sparkSession)


def good_lines(typed_lines: DataFrame) -> DataFrame:
    return typed_lines.filter("reason IS NULL")


def filter_invalid_lines(typed_lines: DataFrame) -> DataFrame:
    return typed_lines.filter("reason IS NOT NULL")


def validate_files(
    warehouse: Warehouse, files: FeedFiles, feeds: Sequence[Feed] = FEEDS
) -> int:
    """Validate files without loading them. Quarantine the invalid lines and return their count."""
    with logged_run(warehouse, QUARANTINE, "screening of feed files") as run:
        invalid = union_by_name(
            filter_invalid_lines(files.typed(feed)).selectExpr(*QUARANTINE.columns)
            for feed in feeds
        )
        partitions = [
            (feed.name, delivery.number)
            for delivery in files.deliveries()
            for feed in feeds
        ]
        run.rows = sum(
            warehouse.replace_partitions(QUARANTINE, invalid, partitions).values()
        )
    return run.rows
