"""Running totals over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.operators.skew import join_on
from saldora.operators.staging import materialize


def with_window_totals(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Add a cumulative sum within each group, including the current row, for each expression in ``totals``.

    Rows are sorted ascending by ``order``, nulls first, with ties in arbitrary order. Each group is sorted
    by a single task, so use this only for groups that are known to be small.
    """
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )


def with_running_totals(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Like ``with_window_totals``, for groups of any size. ``group_by`` may be empty; its columns must not be null.

    Rows are range-partitioned evenly and cumulative sums are computed within each partition. A group that
    spans partitions then has its total from the preceding partitions added as an offset.
    """
    # Range boundaries are sampled, so materialize the result to give both passes the same partitioning.
    # The source partition ID breaks ties, which lets a boundary fall between identical rows.
    partitioned = materialize(
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*group_by, *order, "_source")
        .select(*rows.columns, F.spark_partition_id().alias("_slice"))
    )
    partition_keys = [*group_by, "_slice"]
    local_totals = with_window_totals(partitioned, partition_keys, order, **totals)
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {
        f"_carried_{name}": F.sum(name)
        .over(preceding_window)
        .cast(local_totals.schema[name].dataType)
        for name in totals
    }
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns(offset_columns)
        .dropna("all", subset=list(offset_columns))
        .drop(*totals)
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    return (
        join_on(local_totals, F.broadcast(offsets), partition_keys)
        .withColumns(
            {
                name: F.expr(
                    f"coalesce({name} + _carried_{name}, {name}, _carried_{name})"
                )
                for name in totals
            }
        )
        .drop("_slice", *offset_columns)
    )
