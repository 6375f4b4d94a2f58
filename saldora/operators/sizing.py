"""Bound the task size of large jobs, regardless of the session's shuffle partition count.

Spark sizes tasks by compressed bytes, but a ledger row takes about six times as much space in a sort or a hash table.
Spark can also coalesce shuffle partitions but cannot split those of an aggregation, so with a fixed partition count
each partition grows with the data.
"""

from __future__ import annotations

import re
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from saldora.operators.skew import (
    shuffle_partitions,
    max_task_rows,
    sort_partition_count,
)
from saldora.operators.staging import materialize
from saldora.session import override_shared_settings

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MAX_BYTES_BY_SETTING = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
# A task that aggregates, joins and sorts holds several copies of its rows in memory.
_COPIES_PER_TASK = 4


def bounded_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager in which jobs over about ``row_count`` rows use more tasks instead of larger ones."""
    if row_count <= max_task_rows(spark):
        return nullcontext()
    limits = {
        name: min(max_bytes, _parse_byte_size(spark.conf.get(name, str(max_bytes))))
        for name, max_bytes in _MAX_BYTES_BY_SETTING.items()
    }
    configured_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) or shuffle_partitions(spark)
    )
    required_partitions = sort_partition_count(spark, row_count * _COPIES_PER_TASK)
    return override_shared_settings(
        spark,
        limits
        | {
            _INITIAL_PARTITIONS_SETTING: max(configured_partitions, required_partitions)
        },
    )


def materialize_if_large(df: DataFrame, row_count: int) -> DataFrame:
    """Materialize ``df`` under ``bounded_task_size`` if its input ``row_count`` exceeds ``max_task_rows``."""
    if row_count <= max_task_rows(df.sparkSession):
        return df
    with bounded_task_size(df.sparkSession, row_count):
        return materialize(df)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
