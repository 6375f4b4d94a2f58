"""Parquet tables under one root folder, written so that a failed or interrupted job leaves existing data intact.

There are five write modes:

* ``replace`` overwrites a whole table. New rows are staged in a folder that no recent release uses, can be
  validated there, and are published by committing a small manifest.
* ``replace_partitions`` rewrites selected dates or periods using Spark's dynamic partition overwrite, which
  replaces the old files only after all new ones are written.
* ``patch`` upserts into a keyed table by storing only the changed rows. Patches are merged on read and
  periodically compacted into the partitions with the highest share of changes.
* ``append`` adds rows in new files.
* ``append_records`` adds a few rows to a journal (an append-only table) such as the run log.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.functions.dates import in_dates
from saldora.model.tables import Table
from saldora.operators.keyed import filter_by_keys, deduplicate, union_by_name
from saldora.operators.skew import max_broadcast_rows
from saldora.operators.staging import observe
from saldora.sources.files import HadoopFileSystem
from saldora.sources.folders import DataFolder, in_parts, part_label_sql
from saldora.sources.ledger import Ledger, conform_to_schema
from saldora.sources.releases import Patch, Release, ReleaseChain
from saldora.sources.scratch import create_scratch_folder

# Folders are reused round-robin, so a reader stays valid through three more overwrites of its table.
_RETAINED_GENERATIONS = 4
_MAX_PATCHES = 8
_RETAINED_PATCHES = 3 * _MAX_PATCHES
# Compact a partition once its patches reach this fraction of its rows, which caps write amplification at 5x.
_PATCH_COMPACTION_RATIO = 0.2


@dataclass(frozen=True)
class StagedWrite:
    """New table contents that are written but not yet visible to readers."""

    table: Table
    generation: int
    rows: DataFrame
    row_count: int
    metrics: Mapping[str, Any]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._chains: dict[str, ReleaseChain] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space, kept until the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def ledger(self, opening_date: date | None = None) -> Ledger:
        return Ledger(self.read, opening_date)

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        release = self.release(table)
        return self._patched(
            table, self._generation(table, release.generation).read(), release.patches
        )

    def read_days(self, table: Table, days: Iterable[date]) -> DataFrame:
        """Read the given days of a date-partitioned table without listing the files of other partitions."""
        release, days = self.release(table), sorted(set(days))
        base_df = self._generation(table, release.generation).read(
            [(day,) for day in days]
        )
        if not release.patches:
            return base_df
        return self._patched(table, base_df, release.patches).filter(
            in_dates(*table.partition_by, days)
        )

    def create_views(self, *tables: Table) -> None:
        """Register each table's current rows as a temporary view, named without the layer prefix."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def data_folder(self, table: Table) -> DataFolder:
        """Return the folder of the table's current base files, which excludes patches."""
        return self._generation(table, self.release(table).generation)

    def location(self, table: Table) -> str:
        return self.data_folder(table).path

    def release(self, table: Table) -> Release:
        return self._chain(table).latest()

    def stage(self, table: Table, rows: DataFrame, **metrics: Column) -> StagedWrite:
        """Stage the table's next generation, collecting aggregate ``metrics`` over ``rows`` in the same pass."""
        generation = self.release(table).generation + 1
        folder = self._generation(table, generation)
        observed_df, observation = observe(
            _cluster_by_partition(table, rows), row_count=F.count("*"), **metrics
        )
        folder.write(conform_to_schema(observed_df, table), "overwrite")
        metric_values = observation.get
        return StagedWrite(
            table,
            generation,
            folder.read(),
            metric_values.pop("row_count"),
            metric_values,
        )

    def publish(self, staged: StagedWrite, label: str | None = None) -> None:
        """Make a staged write the table's current contents. The label is committed atomically with it."""
        self._chain(staged.table).add(
            label=label, generation=staged.generation, patches=()
        )

    def replace(self, table: Table, rows: DataFrame, label: str | None = None) -> int:
        """Overwrite the table and return the row count. ``rows`` may be derived from the table itself."""
        staged = self.stage(table, rows)
        self.publish(staged, label)
        return staged.row_count

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence[tuple],
        *,
        clustered: bool = False,
    ) -> dict[tuple, int]:
        """Overwrite exactly the given partitions with ``rows`` and return the row count of each.

        A partition that receives no rows is truncated. A row for any other partition fails the write. Set
        ``clustered`` to skip the shuffle when each task already holds only a few partitions.
        """
        labels = {partition: "/".join(map(str, partition)) for partition in partitions}
        if not labels:
            return {}
        folder = self.data_folder(table)
        clustered_df = (
            rows
            if clustered or len(labels) == 1
            else _cluster_by_partition(table, rows)
        )
        row_counts = _overwrite_partitions(folder, clustered_df, list(labels.values()))
        for partition, label in labels.items():
            if label not in row_counts:
                folder.clear(partition)
        if patches := self.release(table).patches:
            self._merge_patches(
                table,
                self._patch_rows(table, patches).filter(
                    ~in_parts(table, labels.values())
                ),
            )
        return {
            partition: row_counts.get(label, 0) for partition, label in labels.items()
        }

    def replace_days(
        self,
        table: Table,
        rows: DataFrame,
        days: Iterable[date],
        *,
        clustered: bool = False,
    ) -> dict[date, int]:
        """Overwrite the given days of a date-partitioned table; see ``replace_partitions``."""
        row_counts = self.replace_partitions(
            table, rows, [(day,) for day in days], clustered=clustered
        )
        return {day: count for (day,), count in row_counts.items()}

    def patch(
        self, table: Table, rows: DataFrame, label: str | None = None, **metrics: Column
    ) -> dict[str, Any]:
        """Atomically upsert rows by key, without rewriting any other row.

        Keys must be unique and non-null. Returns the ``row_count`` of ``rows`` and their aggregate ``metrics``.
        """
        new_patches, metric_values = self._write_patch(table, rows, **metrics)
        patches = self.release(table).patches + new_patches
        self._chain(table).add(label=label, patches=patches)
        if patches and self.release(table).number - patches[0].number >= _MAX_PATCHES:
            self.fold_patches(table, _PATCH_COMPACTION_RATIO)
        return metric_values

    def fold_patches(self, table: Table, min_ratio: float = 0.0) -> None:
        """Compact partitions whose patch-to-base row ratio is at least ``min_ratio``, and merge the other patches."""
        release = self.release(table)
        if not release.patches:
            return
        patch_df = self._patch_rows(table, release.patches)
        # Safe to collect: there is only one count per date or period partition.
        patch_counts = {
            tuple(row[:-1]): row[-1]
            for row in patch_df.groupBy(*table.partition_by).count().collect()
        }
        base_df = self.data_folder(table).read(
            list(patch_counts) if table.partition_by else None
        )
        base_counts = {
            tuple(row[:-1]): row[-1]
            for row in base_df.groupBy(*table.partition_by).count().collect()
        }
        to_compact = [
            partition
            for partition, count in patch_counts.items()
            if count >= min_ratio * base_counts.get(partition, 0)
        ]
        if not to_compact:
            self._merge_patches(table, patch_df)
        elif table.partition_by:
            labels = ["/".join(map(str, partition)) for partition in to_compact]
            merged_df = self._patched(table, base_df, release.patches).filter(
                in_parts(table, labels)
            )
            self.replace_partitions(table, merged_df, to_compact)
        else:
            self.replace(table, self.read(table), release.label)

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows to a table that has no key and return the number written."""
        observed_df, observation = observe(
            _cluster_by_partition(table, rows), row_count=F.count("*")
        )
        self.data_folder(table).write(conform_to_schema(observed_df, table), "append")
        return observation.get["row_count"]

    def journal(self, journal: Table) -> DataFolder:
        return DataFolder(self.spark, self._files, journal, self._home(journal), "json")

    def append_records(
        self, journal: Table, records: Iterable[Mapping[str, Any]]
    ) -> None:
        """Append a few records to a journal as one JSON file, without starting a Spark job."""
        json_lines = "".join(
            f"{json.dumps(record, default=lambda value: value.isoformat())}\n"
            for record in records
        )
        folder = self.journal(journal)
        folder.finish_swap()
        self._files.create_text(f"{folder.path}/{uuid.uuid4().hex}.json", json_lines)

    def append_rows(self, journal: Table, rows: DataFrame) -> None:
        """Append a DataFrame of any size to a journal."""
        self.journal(journal).write(rows.select(journal.columns), "append")

    def read_journal(self, journal: Table) -> DataFrame:
        return self.journal(journal).read()

    def journal_folder(self, journal: Table) -> str:
        return self.journal(journal).path

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location. It is stored with the tables because the two must move together."""
        return f"{self.root}/streams/{name}"

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _chain(self, table: Table) -> ReleaseChain:
        return self._chains.setdefault(
            table.qualified_name,
            ReleaseChain(self._files, f"{self._home(table)}/releases"),
        )

    def _generation(self, table: Table, generation: int) -> DataFolder:
        return DataFolder(
            self.spark,
            self._files,
            table,
            f"{self._home(table)}/rows-{generation % _RETAINED_GENERATIONS}",
        )

    def _patch_folder(self, table: Table, release_number: int) -> str:
        return f"{self._home(table)}/patch-{release_number % _RETAINED_PATCHES}"

    def _write_patch(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> tuple[tuple[Patch, ...], dict]:
        """Write the next release's patch. Return it in a tuple (empty if there are no rows), along with the metrics."""
        release_number = self.release(table).number + 1
        observed_df, observation = observe(rows, row_count=F.count("*"), **metrics)
        conform_to_schema(observed_df, table).write.mode("overwrite").parquet(
            self._patch_folder(table, release_number)
        )
        metric_values = observation.get
        return (
            (Patch(release_number, metric_values["row_count"]),)
            if metric_values["row_count"]
            else ()
        ), metric_values

    def _merge_patches(self, table: Table, rows: DataFrame) -> None:
        self._chain(table).add(patches=self._write_patch(table, rows)[0])

    def _patch_rows(self, table: Table, patches: Sequence[Patch]) -> DataFrame:
        """Return the latest row for each key in the patches."""
        versions_df = self._patch_versions(table, patches)
        return (
            deduplicate(versions_df, table.key, ["age"])
            if len(patches) > 1
            else versions_df
        ).select(table.columns)

    def _patch_versions(self, table: Table, patches: Sequence[Patch]) -> DataFrame:
        folders = {
            -patch.number: self._patch_folder(table, patch.number) for patch in patches
        }
        reader = self.spark.read.schema(table.schema)
        return union_by_name(
            reader.parquet(folder).withColumn("age", F.lit(age))
            for age, folder in folders.items()
        )

    def _patched(
        self, table: Table, base_df: DataFrame, patches: Sequence[Patch]
    ) -> DataFrame:
        if not patches:
            return base_df
        is_small = sum(patch.row_count for patch in patches) <= max_broadcast_rows(
            self.spark
        )
        keys_df = self._patch_versions(table, patches).select(*table.key)
        return union_by_name(
            [
                filter_by_keys(base_df, keys_df, "anti", small=is_small),
                self._patch_rows(table, patches),
            ]
        )


def _cluster_by_partition(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Large partitions are split across tasks."""
    return rows.hint("rebalance", *table.partition_by) if table.partition_by else rows


def _overwrite_partitions(
    folder: DataFolder, rows: DataFrame, labels: Sequence[str]
) -> dict[str, int]:
    """Overwrite the labelled partitions, counting rows per partition in the same pass. Fail on rows outside them."""
    table = folder.table
    label_sql = part_label_sql(folder.table)
    # The frequent-items sketch is exact here because its capacity covers every partition.
    row_counts = F.expr(f"approx_top_k({label_sql}, {len(labels)}, {len(labels) + 8})")
    observed_df, observation = observe(
        rows, counts=row_counts.cast("array<struct<label: string, size: bigint>>")
    )
    # Predicates are not pushed down past an observation, so this filter sees only the rows being written.
    partition_error = F.expr(
        f"raise_error(concat('{table.name} was given a row for ', {label_sql}))"
    )
    validated_df = observed_df.filter(
        F.when(in_parts(table, labels), True).otherwise(partition_error)
    )
    folder.write(
        conform_to_schema(validated_df, table), "overwrite", only_its_partitions=True
    )
    return dict(observation.get["counts"])
