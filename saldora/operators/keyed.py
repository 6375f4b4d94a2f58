"""Operators on keyed DataFrames: deduplication, key filtering, upserts and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, with the number of duplicates removed as ``repeats_dropped``.

    Uses an aggregation rather than a window, so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    return (
        df.groupBy(*key)
        .agg(
            F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("_first"),
            F.count("*").alias("_rows"),
        )
        .selectExpr(*key, "_first.*", "_rows - 1 AS repeats_dropped")
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*key).count().filter("count > 1")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "semi", *, small: bool
) -> DataFrame:
    """Return the rows whose key is in ``keys_df`` or, with ``how="anti"``, those whose key is not.

    If a size check has found the keys to be ``small``, they are broadcast to avoid shuffling ``df``.
    """
    return df.join(
        F.broadcast(keys_df) if small else keys_df, keys_df.columns, how
    ).select(df.columns)


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``updates`` into ``existing``, replacing matched rows in full and inserting rows with new keys.

    Both sides must have at most one row per key. The added ``action`` column records the outcome for each row:
    inserted, updated, unchanged (the update equals the existing row in the ``compared`` columns, by default
    all) or kept (there was no update).
    """
    value_columns = [name for name in existing.columns if name not in key]
    values = F.struct(*value_columns)
    old = F.col("_old")
    new = F.col("_new")
    is_unchanged = F.expr(
        " AND ".join(
            f"_old.{name} <=> _new.{name}" for name in compared or value_columns
        )
    )
    action = (
        F.when(new.isNull(), KEPT)
        .when(old.isNull(), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        existing.select(*key, values.alias("_old"))
        .join(updates.select(*key, values.alias("_new")), list(key), "full")
        .select(*key, F.coalesce(new, old).alias("_row"), action.alias("action"))
        .select(
            *(name if name in key else f"_row.{name}" for name in existing.columns),
            "action",
        )
    )
