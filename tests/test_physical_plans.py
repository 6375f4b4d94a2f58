"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from saldora import Ledger
from saldora.analytics import balances, currencies, sketches
from saldora.controls import audit, postings, reconciliation
from saldora.learning.anomalies import score_postings
from saldora.marts.balances import (
    balance_spans,
    clustered_daily_balances,
    own_currency_spans,
)
from saldora.marts.legs import journal
from saldora.marts.turnover import daily_turnover
from saldora.model.tables import POSTINGS
from saldora.reports import ledger_sheets
from saldora.session import override_settings
from tests.support import JANUARY, SMALL_BANK_DATA, create_df, jan, get_sample_dir


@pytest.fixture
def ledger(spark):
    return Ledger.from_parquet(spark, get_sample_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_turnover_scans_postings_once_with_predicate_pushdown_and_column_pruning(
    ledger, plan_of
):
    plan = plan_of(daily_turnover(ledger, JANUARY), "formatted")
    [scan] = [node for node in plan.split("\n\n") if "ft_posting_f" in node]
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01)" in scan
        and "LessThanOrEqual(oper_date,2018-01-31)" in scan
    )
    assert "loaded_at" not in scan


def test_nightly_job_prunes_postings_to_one_partition(spark, warehouse, plan_of):
    warehouse.replace(POSTINGS, create_df(spark, POSTINGS, SMALL_BANK_DATA[POSTINGS]))
    plan = plan_of(daily_turnover(warehouse.ledger(), [jan(2)]), "formatted")
    assert re.search(
        r"PartitionFilters: .*oper_date#\d+ >= 2018-01-02.*oper_date#\d+ <= 2018-01-02",
        plan,
    )


def test_small_dimensions_are_broadcast_with_auto_broadcast_disabled(
    spark, ledger, plan_of
):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(journal(ledger))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_legs_are_partially_aggregated_before_shuffle(ledger, plan_of):
    pre_shuffle_plan = (
        plan_of(daily_turnover(ledger, JANUARY))
        .split("ft_posting_f")[0]
        .split("Exchange hashpartitioning")[-1]
    )
    assert "partial_sum" in pre_shuffle_plan and "Join" not in pre_shuffle_plan


def test_balances_plan_has_no_join(ledger, plan_of):
    assert "Join" not in plan_of(own_currency_spans(ledger, JANUARY))


def test_largest_balances_apply_window_group_limit_before_shuffle(ledger, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(ledger_sheets.largest_balances(ledger, JANUARY)),
    )


def test_daily_balances_are_not_shuffled_after_explode(ledger, plan_of):
    plan = plan_of(clustered_daily_balances(balance_spans(ledger, JANUARY), JANUARY))
    post_explode_plan, _ = plan.split("Generate explode(sequence(valid_from")
    assert "Exchange" not in post_explode_plan


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("calculation", "most_passes"),
    [
        (sketches.estimate_active_accounts, 1),
        (audit.compute_benford_distribution, 1),
        (reconciliation.check_daily_double_entry, 1),
        (sketches.estimate_amount_quantiles, 2),
        (ledger_sheets.monthly_correspondence, 2),
        (score_postings, 2),
        (audit.sample_monetary_units, 3),
    ],
)
def test_postings_scan_count_is_bounded_without_coalesce(
    monkeypatch, ledger, plan_of, calculation, most_passes
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(plan_of(writer._df, "formatted"))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(plan_of(calculation(ledger), "formatted"))
    assert 0 < "".join(plans).count(
        "ft_posting_f"
    ) <= most_passes and "Coalesce" not in "".join(plans)
