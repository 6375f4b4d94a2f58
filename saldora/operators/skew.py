"""Skew-resistant joins and explodes for data where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.operators.staging import materialize_with_metrics

BROADCAST_ROWS_SETTING = "spark.saldora.broadcastRows"
SLICE_ROWS_SETTING = "spark.saldora.sliceRows"
TASK_ROWS_SETTING = "spark.saldora.taskRows"

# This many keys take less than a megabyte, so they are broadcast regardless of the lookup broadcast limit.
_MAX_BROADCAST_HOT_KEYS = 10_000
# Sampling this many rows per salt bucket estimates a hot key's row count to within a few percent.
_SAMPLE_ROWS_PER_SLICE = 1000
_MIN_ROWS_PER_TASK = 10_000


class HotKeys(NamedTuple):
    """The keys with too many rows for one task, each with the number of salt buckets (``_slices``) it needs.

    The counts affect how rows are distributed but never the join result, so they may be estimates. They
    are materialized because both sides of a join must see the same values.
    """

    rows: DataFrame
    size: int

    @classmethod
    def from_counts(
        cls, df: DataFrame, keys: Sequence[str], row_count: Column
    ) -> HotKeys:
        """Find the hot keys, given that each row of ``df`` represents ``row_count`` rows of its key."""
        bucket_count = F.ceil(F.sum(row_count) / max_slice_rows(df.sparkSession)).alias(
            "_slices"
        )
        non_null_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        hot_keys = non_null_df.groupBy(*keys).agg(bucket_count).filter("_slices > 1")
        materialized, metrics = materialize_with_metrics(hot_keys, size=F.count("*"))
        return cls(materialized, metrics["size"])

    @classmethod
    def estimate(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        fraction = hot_key_sample_fraction(df.sparkSession)
        return cls.from_counts(
            df.select(*keys).sample(fraction, seed=0), keys, F.lit(1 / fraction)
        )


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming about 100 bytes per row."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "1000000"))


def max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "500000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows, across all keys, that a single task should sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "2000000"))


def hot_key_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to estimate the row counts of hot keys."""
    return min(_SAMPLE_ROWS_PER_SLICE / max_slice_rows(spark), 1.0)


def fits_broadcast(df: DataFrame, growth: int = 1) -> bool:
    """Check whether ``growth`` times the row count of ``df`` fits the broadcast limit, without a full count."""
    limit = max_broadcast_rows(df.sparkSession) // growth
    return df.select(F.lit(1)).offset(limit).isEmpty()


def materialize_lookup(df: DataFrame, width: int = 1) -> tuple[DataFrame, bool]:
    """Materialize ``df`` for ``lookup_join`` and return it with its ``small`` flag. Each row counts as ``width`` rows."""
    materialized, metrics = materialize_with_metrics(df, size=F.count("*"))
    return materialized, metrics["size"] * width <= max_broadcast_rows(df.sparkSession)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join on same-named key columns and an optional extra condition, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    predicates = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(right_keys), reduce(and_, predicates), how
    ).drop(*right_keys.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    *,
    small: bool,
    count_keys_in: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner or left join a possibly skewed fact table to a lookup table with few rows per key.

    ``small`` is the result of a size check such as ``fits_broadcast``. A small lookup is broadcast.
    Otherwise the fact rows of each hot key are salted and only those keys' lookup rows are replicated,
    once per salt bucket, so that the shuffle stays balanced.

    Unless the ``hot`` keys are given, detecting them takes a pass over the key columns. When chaining lookups,
    pass the chain's input DataFrame as ``count_keys_in``, or that pass would recompute the earlier joins.
    """
    if small:
        return join_on(facts, F.broadcast(lookup), keys, how, condition)
    hot = hot or HotKeys.estimate(
        facts if count_keys_in is None else count_keys_in, keys
    )
    if not hot.size:
        return join_on(facts, lookup, keys, how, condition)
    salted_facts = add_salt(facts, keys, hot)
    replicated_lookup = replicate_for_salts(lookup, keys, hot)
    return join_on(
        salted_facts, replicated_lookup, [*keys, "_slice"], how, condition
    ).drop("_slice")


def with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Add ``_slices``, the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    hot_keys = hot.rows.toDF(*keys, "_slices")
    # With too many hot keys to broadcast, fall back to a shuffle join and let AQE split the skewed partitions.
    if hot.size <= max(max_broadcast_rows(df.sparkSession), _MAX_BROADCAST_HOT_KEYS):
        hot_keys = F.broadcast(hot_keys)
    return df.join(hot_keys, list(keys), "left").select(
        *df.columns, F.expr("coalesce(_slices, 1) AS _slices")
    )


def add_salt(facts: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    """Assign each row to one salt bucket (``_slice``) of its key."""
    bucket_count = F.col("_slices")
    # Hashing the partition ID spreads identical rows and, unlike a random salt, is stable across task retries.
    salt = F.when(
        bucket_count > 1,
        F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), bucket_count),
    ).otherwise(0)
    return with_salt_bucket_count(facts, keys, hot).select(
        *facts.columns, salt.alias("_slice")
    )


def replicate_for_salts(
    lookup: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Replicate each row once per salt bucket (``_slice``) of its key."""
    salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    return with_salt_bucket_count(lookup, keys, hot).select(
        *lookup.columns, salts.alias("_slice")
    )


def explode_range(
    df: DataFrame, start_column: str, end_column: str, output_column: str
) -> DataFrame:
    """Emit one row per integer from ``start_column`` to ``end_column`` inclusive, splitting long ranges across tasks."""
    chunk_size = max_slice_rows(df.sparkSession)
    chunks = df.withColumn(
        "_chunk",
        F.explode(
            F.sequence(start_column, end_column, F.lit(chunk_size).cast("bigint"))
        ),
    )
    # An explicit partition count stops AQE from coalescing the few small chunk rows back into one task.
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    chunk_values = F.sequence(
        "_chunk", F.least(end_column, F.col("_chunk") + (chunk_size - 1))
    )
    return repartitioned.withColumn(output_column, F.explode(chunk_values)).drop(
        "_chunk", start_column, end_column
    )


def repartition_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition rows that are expensive to process but so few that their scan would leave most cores idle."""
    spark = df.sparkSession
    num_partitions = partition_count_for(spark, row_count)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1
        and row_count < default_parallelism(spark) * max_slice_rows(spark)
        else df
    )


def partition_count_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for ``row_count`` rows, for use where AQE cannot adjust it afterwards."""
    count_by_cores = min(default_parallelism(spark), row_count // _MIN_ROWS_PER_TASK)
    count_by_size = min(
        shuffle_partitions(spark), math.ceil(row_count / max_slice_rows(spark))
    )
    return max(count_by_cores, count_by_size, 1)


def sort_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed to sort ``row_count`` rows with at most ``max_task_rows`` in each."""
    return max(math.ceil(row_count / max_task_rows(spark)), 1)


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
