"""Compaction of the small files created by appends. Table contents are unchanged."""

from __future__ import annotations

import math
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import functions as F

from saldora.model.tables import LOG_EVENTS, Table
from saldora.operators.sizing import bounded_task_size
from saldora.sources.folders import DataFolder, in_parts, part_label_sql
from saldora.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20


class CompactedPart(NamedTuple):
    part: str
    files_before: int
    files_after: int
    bytes_after: int


class CompactionMismatchError(Exception):
    """Raised when a rewritten partition does not match the original. The original is left in place."""


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactedPart]:
    """Merge a table's patches, rewrite its fragmented partitions and return file statistics for every partition.

    A partition is fragmented if it would fit into one fewer file at half the target size. It is first written to a
    staging copy, which replaces the original only if their row counts and checksums match. Compaction is
    idempotent, and an interrupted run neither loses nor duplicates rows.

    Like every writer, it requires exclusive access to the table. It is therefore not logged, since the run log
    is one of the tables it compacts.
    """
    warehouse.fold_patches(table)
    folder = (
        warehouse.journal(table)
        if table == LOG_EVENTS
        else warehouse.data_folder(table)
    )
    folder.finish_swap()
    stats_before = stats_after = folder.file_sizes()
    fragmented = [
        partition
        for partition, (file_count, size) in stats_before.items()
        if file_count > 1 + 2 * size / target_bytes
    ]

    def estimate_file_counts(stats: dict[str, tuple[int, int]]) -> dict[str, int]:
        return {
            partition: max(math.ceil(stats[partition][1] / target_bytes), 1)
            for partition in fragmented
            if partition in stats
        }

    if fragmented:
        with bounded_task_size(
            warehouse.spark, folder.read().filter(in_parts(table, fragmented)).count()
        ):
            folder.write_copy(estimate_file_counts(stats_before))
            # Large files compress better than small ones, so derive the final file counts from the staging copy.
            target_file_counts = estimate_file_counts(folder.copy.file_sizes())
            if _compute_checksums(folder.copy, fragmented) != _compute_checksums(
                folder, fragmented
            ):
                raise CompactionMismatchError(
                    f"{table.qualified_name} changed while it was being compacted"
                )
            folder.swap(target_file_counts)
        stats_after = folder.file_sizes()
    return [
        CompactedPart(partition, stats_before[partition][0], *stats_after[partition])
        for partition in sorted(stats_after)
    ]


def _compute_checksums(folder: DataFolder, partitions: Collection[str]) -> set[tuple]:
    """Return each partition's row count and sum of row hashes. The hash distinguishes nulls in different columns."""
    table = folder.table
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns)).cast(
        "decimal(38, 0)"
    )
    df = folder.read().filter(in_parts(table, partitions))
    return set(
        map(
            tuple,
            df.groupBy(F.expr(part_label_sql(table)))
            .agg(F.count("*"), F.sum(row_hash))
            .collect(),
        )
    )
