"""Tests that task count scales with data volume while task size stays bounded and results are unaffected."""

from __future__ import annotations

import re

import pytest

from saldora.learning.anomalies import score_postings
from saldora.model.tables import POSTINGS
from saldora.operators.sizing import bounded_task_size
from saldora.operators.skew import TASK_ROWS_SETTING
from saldora.session import override_settings
from tests.support import Stop, assert_same_rows, jan, create_ledger, make_posting
from tests.writes import (
    INITIAL_PARTITION_NUM_KEY,
    MAX_PARTITION_BYTES_KEY,
    get_query_plan,
)


def test_scoring_sizes_partitions_to_fit_joined_profiles(spark):
    ledger = create_ledger(
        spark,
        {
            POSTINGS: [
                make_posting(jan(1 + n % 9), n % 7, n % 11, 1 + n) for n in range(60)
            ]
        },
    )
    expected = score_postings(ledger).collect()
    with override_settings(spark, {TASK_ROWS_SETTING: 40}):
        scores_df = score_postings(ledger)
    assert re.findall(
        r"Exchange hashpartitioning\(credit_account_rk.*, (\d+)\)",
        get_query_plan(scores_df),
    ) == ["12"]
    assert_same_rows(scores_df.collect(), expected)


def test_keeps_smaller_session_split_size_and_restores_settings_on_failure(spark):
    with override_settings(spark, {MAX_PARTITION_BYTES_KEY: "1MB"}):
        with pytest.raises(Stop), bounded_task_size(spark, 100_000_000):
            assert (
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
                spark.conf.get(INITIAL_PARTITION_NUM_KEY),
            ) == (str(1 << 20), "200")
            raise Stop
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(INITIAL_PARTITION_NUM_KEY, None),
        ) == ("1MB", None)


def test_task_size_settings_persist_until_last_overlapping_job_exits(spark):
    first_context = bounded_task_size(spark, 100_000_000)
    first_context.__enter__()
    with bounded_task_size(spark, 10_000_000):
        first_context.__exit__(None, None, None)
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(INITIAL_PARTITION_NUM_KEY),
        ) == (str(16 << 20), "200")
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY, None),
        spark.conf.get(INITIAL_PARTITION_NUM_KEY, None),
    ) == (None, None)
