"""Tests that skew-aware operators match their standard equivalents and keep partitions balanced."""

from __future__ import annotations

from itertools import accumulate, groupby
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from saldora.operators.keyed import filter_by_keys, deduplicate, upsert
from saldora.operators.running import with_running_totals
from saldora.operators.skew import (
    BROADCAST_ROWS_SETTING,
    SLICE_ROWS_SETTING,
    HotKeys,
    explode_range,
    fits_broadcast,
    lookup_join,
)
from saldora.operators.staging import IterationCheckpoint
from saldora.session import override_settings
from tests.support import collect_sorted_rows


@pytest.fixture
def fixed_partitions(spark):
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        SLICE_ROWS_SETTING: 100,
    }
    with override_settings(spark, settings):
        yield


def get_max_partition_share(df):
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.struct("*"))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("small", [True, False])
@pytest.mark.usefixtures("as_if_huge")
def test_lookup_join_matches_standard_join(spark, how, small):
    facts_df = spark.range(900).selectExpr(
        "if(id < 500, 1, nullif(id % 13, 5)) AS key", "id % 4 AS size"
    )
    lookup_df = spark.range(20).selectExpr("id DIV 2 AS key", "id % 3 AS least_size")
    joined_df = lookup_join(
        facts_df, lookup_df, ["key"], how, F.expr("size >= least_size"), small=small
    )
    expected_df = facts_df.join(
        lookup_df.withColumnRenamed("key", "other"),
        F.expr("key = other AND size >= least_size"),
        how,
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        expected_df.drop("other")
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(spark):
    facts_df = spark.range(0, 20_000, 1, 64).selectExpr("if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id AS value")
    assert (
        get_max_partition_share(lookup_join(facts_df, lookup_df, ["key"], small=False))
        < 0.12
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_lookup_join_with_estimated_hot_keys_preserves_all_rows(spark):
    facts_df = spark.range(0, 600_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "id AS value")
    with override_settings(spark, {SLICE_ROWS_SETTING: 5000}):
        joined_df = lookup_join(facts_df, lookup_df, ["key"], "inner", small=False)
        assert (
            joined_df.agg(F.count("*"), F.sum("id")).first()
            == facts_df.agg(F.count("*"), F.sum("id")).first()
        )
        assert get_max_partition_share(joined_df) < 0.08


def test_fits_broadcast_respects_row_limit(spark):
    with override_settings(spark, {BROADCAST_ROWS_SETTING: 100}):
        assert fits_broadcast(spark.range(100)) and fits_broadcast(
            spark.range(50), growth=2
        )
        assert not fits_broadcast(spark.range(101)) and not fits_broadcast(
            spark.range(51), growth=2
        )


@pytest.mark.usefixtures("fixed_partitions")
def test_explode_range_spreads_long_range_across_partitions(spark):
    ranges_df = spark.sql(
        "SELECT * FROM VALUES ('a', 1L, 20000L), ('b', 7L, 7L) AS ranges(key, first, last)"
    )
    exploded_df = explode_range(ranges_df, "first", "last", "number")
    assert collect_sorted_rows(exploded_df) == [
        *(("a", number) for number in range(1, 20_001)),
        ("b", 7),
    ]
    assert get_max_partition_share(exploded_df) < 0.12


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.usefixtures("fixed_partitions")
def test_running_totals_match_sequential_cumulative_sum(spark, group):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 3, id % 7) AS key", "hash(id) AS place", "id % 11 - 5 AS value"
    )
    expected = []
    sorted_rows = sorted(df.collect(), key=lambda row: (group and row.key, row.place))
    for _, group_rows in groupby(sorted_rows, lambda row: group and row.key):
        group_rows = list(group_rows)
        expected += [
            (*row, total)
            for row, total in zip(
                group_rows, accumulate(row.value for row in group_rows)
            )
        ]
    assert collect_sorted_rows(
        with_running_totals(df, group, ["place"], total=F.col("value"))
    ) == sorted(expected)


@pytest.mark.usefixtures("fixed_partitions")
def test_running_totals_spread_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 20_000, 1, 64).selectExpr(
        "id * 0 AS key", "id * 0 AS place"
    )
    numbered_df = with_running_totals(
        duplicates_df, ["key"], ["place"], number=F.lit(1)
    )
    assert collect_sorted_rows(numbered_df, "number") == [
        (number,) for number in range(1, 20_001)
    ]
    assert get_max_partition_share(numbered_df) < 0.2


def test_deduplicate_keeps_entire_first_row_including_nulls(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 2, 'late'), (1, 1, NULL), (2, 5, 'only') AS rows(key, place, value)"
    )
    assert collect_sorted_rows(deduplicate(df, ["key"], ["place"])) == [
        (1, 1, None, 1),
        (2, 5, "only", 0),
    ]


def test_upsert_uses_null_safe_equality(spark):
    target_df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (2, NULL), (3, 'c') AS rows(key, value)"
    )
    updates_df = spark.sql(
        "SELECT * FROM VALUES (2, NULL), (3, NULL), (4, 'd') AS rows(key, value)"
    )
    assert collect_sorted_rows(upsert(target_df, updates_df, ["key"])) == [
        (1, "a", "kept"),
        (2, None, "unchanged"),
        (3, None, "updated"),
        (4, "d", "inserted"),
    ]


@pytest.mark.parametrize("small", [True, False])
def test_filter_by_keys_limits_upsert_to_matched_rows(spark, small):
    target_df = spark.range(1000).selectExpr("id AS key", "'old' AS value")
    updates_df = spark.range(998, 1001).selectExpr("id AS key", "'new' AS value")
    matched_df, unmatched_df = (
        filter_by_keys(target_df, updates_df.select("key"), how, small=small)
        for how in ("semi", "anti")
    )
    merged_df = (
        upsert(matched_df, updates_df, ["key"]).drop("action").union(unmatched_df)
    )
    assert matched_df.count() == 2 and collect_sorted_rows(merged_df) == [
        (key, "old" if key < 998 else "new") for key in range(1001)
    ]


def test_all_hot_keys_are_salted_when_too_many_to_broadcast(spark):
    facts_df = spark.range(36_000).selectExpr("id % 12000 AS key", "id")
    with override_settings(spark, {BROADCAST_ROWS_SETTING: 0, SLICE_ROWS_SETTING: 2}):
        hot_keys = HotKeys.estimate(facts_df, ["key"])
        joined_df = lookup_join(
            facts_df,
            spark.range(12_000).toDF("key"),
            ["key"],
            "inner",
            small=False,
            hot=hot_keys,
        )
    assert hot_keys.size == 12_000 and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(facts_df)


def test_iteration_checkpoint_retains_only_latest_step(spark):
    checkpoint = IterationCheckpoint()
    first_df, _ = checkpoint.store(spark.range(3), size=F.count("*"))
    first_files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    second_df, metrics = checkpoint.store(first_df.filter("id > 0"), size=F.count("*"))
    assert (collect_sorted_rows(second_df), metrics) == (
        [(1,), (2,)],
        {"size": 2},
    ) and not any(map(Path.exists, first_files))
