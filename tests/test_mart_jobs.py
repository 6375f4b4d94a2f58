"""Tests for the jobs that write marts and reports: reruns, failure recovery and restatements."""

from __future__ import annotations

import pytest

from saldora import Period
from saldora.marts.jobs import load_opening_balances, refresh_balances, refresh_turnover
from saldora.marts.rates import RateMatch
from saldora.marts.views import ComputedMarts
from saldora.model.tables import BALANCES, CHART, LOG_EVENTS, POSTINGS, RATES, TURNOVER
from saldora.plans.catch_up import catch_up
from saldora.runlog.freshness import find_stale_dates
from saldora.runlog.recorder import utc_now
from tests.support import (
    SMALL_BANK_DATA,
    Stop,
    list_data_files,
    jan,
    create_ledger,
    get_logged_runs,
    make_posting,
    collect_sorted_rows,
    inject_failure_once,
)

PERIOD = Period(jan(1), jan(4))


@pytest.fixture
def ledger(spark):
    return create_ledger(spark, SMALL_BANK_DATA)


def assert_marts_are_complete(warehouse, ledger):
    expected = ComputedMarts(ledger, PERIOD)
    assert collect_sorted_rows(warehouse.read(TURNOVER)) == collect_sorted_rows(
        expected.turnover(PERIOD)
    )
    assert collect_sorted_rows(warehouse.read(BALANCES)) == collect_sorted_rows(
        expected.balances([PERIOD.eve, *PERIOD])
    )


def test_nightly_jobs_match_full_period_computation(warehouse, ledger):
    load_opening_balances(warehouse, ledger, PERIOD.eve)
    for day in [*PERIOD, jan(2)]:
        refresh_turnover(warehouse, ledger, day)
        refresh_balances(warehouse, ledger, day)
    assert_marts_are_complete(warehouse, ledger)


def test_multi_day_refresh_logs_each_date_for_freshness_checks(warehouse, ledger):
    assert (
        refresh_turnover(
            warehouse, ledger, [jan(1), jan(2), jan(9)], RateMatch.INTERVAL
        )
        == 4
    )
    assert get_logged_runs(warehouse, "status", "rows_loaded", "message") == [
        ("SUCCESS", 2, "computed for 2018-01-01"),
        ("SUCCESS", 2, "computed for 2018-01-02"),
        ("SUCCESS", 0, "computed for 2018-01-09"),
    ]
    stale_df = find_stale_dates(ledger.postings, warehouse.read_journal(LOG_EVENTS))
    assert collect_sorted_rows(stale_df, "oper_date", "balances_stale") == [
        (jan(1), False),
        (jan(2), False),
        (jan(3), True),
    ]


def test_catch_up_reruns_only_stale_dates_and_recovers_from_failure(
    monkeypatch, spark, warehouse, ledger
):
    assert catch_up(warehouse, ledger, PERIOD.eve, PERIOD) == (list(PERIOD), PERIOD)
    assert catch_up(warehouse, ledger, PERIOD.eve, PERIOD) == ([], None)

    late_posting = make_posting(jan(2), 1, 3, 5, loaded_at=utc_now())
    ledger = create_ledger(
        spark, {**SMALL_BANK_DATA, POSTINGS: [*SMALL_BANK_DATA[POSTINGS], late_posting]}
    )
    unaffected_files = {
        path
        for path in list_data_files(warehouse, TURNOVER)
        if "2018-01-02" not in str(path)
    }
    inject_failure_once(
        monkeypatch, warehouse, "replace_days", lambda table, *_: table == BALANCES
    )
    with pytest.raises(Stop):
        catch_up(warehouse, ledger, PERIOD.eve, PERIOD)
    assert catch_up(warehouse, ledger, PERIOD.eve, PERIOD) == (
        [],
        Period(jan(2), jan(4)),
    )
    assert unaffected_files < list_data_files(warehouse, TURNOVER)
    assert_marts_are_complete(warehouse, ledger)
