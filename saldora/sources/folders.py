"""Read, write and compact a table's data files. An unpartitioned table counts as one partition labelled ``all``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.model.tables import BALANCES, TURNOVER, Table
from saldora.sources.files import HadoopFileSystem
from saldora.sources.ledger import empty_table

WHOLE_TABLE_LABEL = "all"

_SWAP_PLAN_FILE = "_SWAP"
# Every rerun rewrites the daily marts, so they use a codec that compresses their amounts better.
_CODECS = {TURNOVER.qualified_name: "zstd", BALANCES.qualified_name: "zstd"}


def part_label_sql(table: Table) -> str:
    """Return the SQL expression for a row's partition label."""
    columns = ", ".join(table.partition_by) or repr(WHOLE_TABLE_LABEL)
    return columns if len(table.partition_by) < 2 else f"concat_ws('/', {columns})"


def in_parts(table: Table, labels: Iterable[str]) -> Column:
    return F.expr(f"{part_label_sql(table)} IN ({', '.join(map(repr, labels))})")


@dataclass(frozen=True)
class DataFolder:
    """A table's data folder, whose partitions can be swapped for a validated staging copy of the same rows.

    Once the swap is committed, the copy is authoritative for those partitions. Readers use it, and the next writer
    completes the swap first. A swap can therefore be interrupted at any point without losing or duplicating rows.
    """

    spark: SparkSession
    files: HadoopFileSystem
    table: Table
    path: str
    file_format: str = "parquet"

    @property
    def copy(self) -> DataFolder:
        return replace(self, path=f"{self.path}-swap")

    def read(self, partitions: Sequence[tuple] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the files of the others."""
        folders = (
            [self.path]
            if partitions is None
            else map(self._partition_folder, partitions)
        )
        if existing_folders := [
            folder for folder in folders if self.files.exists(folder)
        ]:
            reader = self.spark.read.option("basePath", self.path)
            df = reader.load(
                existing_folders, self.file_format, self.table.schema
            ).selectExpr(*self.table.columns)
        else:
            df = empty_table(self.spark, self.table)
        if pending_swap := self._swap_plan():
            return df.filter(~in_parts(self.table, pending_swap)).unionByName(
                self.copy.read(partitions)
            )
        return df

    def has_partition(self, partition: tuple) -> bool:
        return self.files.exists(self._partition_folder(partition))

    def file_sizes(self) -> dict[str, tuple[int, int]]:
        """Return the file count and total bytes of each partition that has data files."""
        if not self.files.exists(self.path):
            return {}
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        partition_values = (
            F.regexp_extract("path", f".*/{name}=([^/]*)/", 1)
            for name in self.table.partition_by
        )
        label_col = (
            F.concat_ws("/", *partition_values)
            if self.table.partition_by
            else F.lit(WHOLE_TABLE_LABEL)
        )
        sizes_df = files_df.groupBy(label_col.alias("part")).agg(
            F.count("*"), F.sum("length")
        )
        return {
            label: (file_count, total_bytes)
            for label, file_count, total_bytes in sizes_df.collect()
        }

    def write(
        self, df: DataFrame, mode: str, *, only_its_partitions: bool = False
    ) -> None:
        self.finish_swap()
        self._write(df, mode, only_its_partitions)

    def clear(self, partition: tuple) -> None:
        if self.has_partition(partition):
            empty_df = empty_table(self.spark, self.table).drop(
                *self.table.partition_by
            )
            empty_df.write.save(
                self._partition_folder(partition), self.file_format, "overwrite"
            )

    def write_copy(self, files_per_partition: dict[str, int]) -> None:
        """Write a staging copy of the given partitions, each compacted to at most its target file count."""
        self.copy.write(self._packed(files_per_partition), "overwrite")

    def swap(self, files_per_partition: dict[str, int]) -> None:
        """Commit the staging copy and overwrite the given partitions from it, within their target file counts."""
        self.files.create_text(
            f"{self.copy.path}/{_SWAP_PLAN_FILE}", json.dumps(files_per_partition)
        )
        self.finish_swap()

    def finish_swap(self) -> None:
        if files_per_partition := self._swap_plan():
            self._write(
                self.copy._packed(files_per_partition),
                "overwrite",
                only_its_partitions=True,
            )
            self.files.create_text(f"{self.copy.path}/{_SWAP_PLAN_FILE}-done", "")
            self.copy.write(empty_table(self.spark, self.table), "overwrite")

    def _swap_plan(self) -> dict[str, int]:
        plan_path = f"{self.copy.path}/{_SWAP_PLAN_FILE}"
        is_pending = self.files.exists(plan_path) and not self.files.exists(
            f"{plan_path}-done"
        )
        return json.loads(self.files.read_text(plan_path)) if is_pending else {}

    def _packed(self, files_per_partition: dict[str, int]) -> DataFrame:
        """Repartition the given partitions to one task per output file, so that file size bounds task memory."""
        df = self.read().filter(in_parts(self.table, files_per_partition))
        label_col = F.expr(part_label_sql(self.table)).cast("string")

        def lookup_by_label(values: Iterable[int]) -> Column:
            return F.from_json(
                F.lit(json.dumps(dict(zip(files_per_partition, values)))),
                "map<string, int>",
            )[label_col]

        file_counts = files_per_partition.values()
        # Salting with the Spark partition ID spreads duplicate rows and, unlike a random salt, is stable on retry.
        bucket = F.pmod(
            F.xxhash64(F.spark_partition_id(), *df.columns),
            lookup_by_label(file_counts),
        ).cast("int")
        bucketed_df = df.withColumn(
            "_file", lookup_by_label(accumulate(file_counts, initial=0)) + bucket
        )
        return bucketed_df.repartitionById(sum(file_counts), "_file").drop("_file")

    def _write(self, df: DataFrame, mode: str, only_its_partitions: bool) -> None:
        codec = _CODECS.get(self.table.qualified_name)
        df.write.options(
            **({"compression": codec} if codec else {}),
            partitionOverwriteMode="dynamic" if only_its_partitions else "static",
            timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        ).save(self.path, self.file_format, mode, list(self.table.partition_by))

    def _partition_folder(self, partition: tuple) -> str:
        segments = (
            f"{name}={value}"
            for name, value in zip(self.table.partition_by, partition, strict=True)
        )
        return "/".join([self.path, *segments])
