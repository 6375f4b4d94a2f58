"""End-to-end tests from postings to Form 101, using six accounts and three postings that can be checked by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from saldora import Period
from saldora.functions.accounts import ASSET, LIABILITY
from saldora.marts.balances import CurrencySource, opening_balances
from saldora.marts.rates import RateMatch
from saldora.marts.turnover import daily_turnover
from saldora.marts.views import ComputedMarts
from saldora.model.tables import (
    ACCOUNTS,
    CHART,
    POSTINGS,
    RATES,
    REPORT_AMOUNTS,
    TURNOVER,
)
from saldora.reports.form101 import ReportOptions, trial_balance
from tests.support import (
    JANUARY,
    SMALL_BANK_DATA,
    make_account,
    make_chart_entry,
    jan,
    create_ledger,
    make_posting,
    collect_sorted_rows,
)


@pytest.fixture
def ledger(spark):
    return create_ledger(spark, SMALL_BANK_DATA)


def collect_report_rows(ledger, *columns, **options):
    report_df = trial_balance(
        ledger, ComputedMarts(ledger, JANUARY), [JANUARY], ReportOptions(**options)
    )
    return collect_sorted_rows(report_df, "ledger_account", "characteristic", *columns)


def test_turnover_applies_exchange_rate_only_on_its_start_date(ledger):
    assert collect_sorted_rows(daily_turnover(ledger), *TURNOVER.columns) == [
        (jan(1), 1, 0, 0, 120, 120),
        (jan(1), 2, 2, 120, 0, 0),
        (jan(2), 1, 60, 60, 0, 0),
        (jan(2), 2, 0, 0, 1, 1),
        (jan(3), 3, 30, 30, 0, 0),
        (jan(3), 5, 0, 0, 30, 30),
    ]


def test_interval_match_applies_exchange_rate_after_its_start_date(ledger):
    turnover_df = daily_turnover(ledger, [jan(2)], RateMatch.INTERVAL)
    assert collect_sorted_rows(turnover_df, "account_rk", "debet_amount_rub") == [
        (1, 0),
        (2, 60),
    ]


@pytest.mark.parametrize(
    ("source", "roubles"), [(CurrencySource.ACCOUNT, 5), (CurrencySource.SNAPSHOT, 250)]
)
def test_account_opened_next_day_is_converted_only_with_snapshot_currency(
    ledger, source, roubles
):
    opening_rows = collect_sorted_rows(
        opening_balances(ledger, jan(0), source), "account_rk", "balance_out_rub"
    )
    assert opening_rows == [(1, 1000), (2, 500), (3, 70), (4, roubles), (5, 9), (6, 3)]


def test_balances_reset_after_validity_gap_and_are_unchanged_for_unknown_account_types(
    ledger,
):
    balances_df = ComputedMarts(ledger, JANUARY).balances([jan(1), jan(2), jan(31)])
    assert collect_sorted_rows(balances_df) == [
        *[
            (jan(1), 1, 1120, 1120),
            (jan(1), 2, 12, 620),
            (jan(1), 3, 70, 70),
            (jan(1), 4, 5, 5),
            (jan(1), 5, 9, 9),
        ],
        *[
            (jan(2), 1, 1060, 1060),
            (jan(2), 2, 11, 619),
            (jan(2), 4, 5, 5),
            (jan(2), 5, 9, 9),
        ],
        *[(jan(31), 1, 1060, 1060), (jan(31), 2, 11, 619), (jan(31), 3, 30, 30)],
        *[(jan(31), 4, 5, 5), (jan(31), 5, 9, 9)],
    ]


def test_report_counts_each_balance_once(ledger):
    assert collect_report_rows(ledger, *REPORT_AMOUNTS) == [
        ("30102", ASSET, 1000, 0, 1000, 120, 0, 120, 60, 0, 60, 1060, 0, 1060),
        ("30111", LIABILITY, 70, 500, 570, 0, 1, 1, 30, 120, 150, 30, 619, 649),
        ("30114", ASSET, 0, 5, 5, 0, 0, 0, 0, 0, 0, 0, 5, 5),
    ]


def test_fanout_counts_balances_once_per_turnover_day(ledger):
    assert collect_report_rows(
        ledger, *REPORT_AMOUNTS, "excess_in", "excess_out", balance_fanout=True
    ) == [
        (
            "30102",
            ASSET,
            2000,
            0,
            2000,
            120,
            0,
            120,
            60,
            0,
            60,
            2120,
            0,
            2120,
            1000,
            1060,
        ),
        (
            "30111",
            LIABILITY,
            70,
            1000,
            1070,
            0,
            1,
            1,
            30,
            120,
            150,
            30,
            1238,
            1268,
            500,
            619,
        ),
        ("30114", ASSET, 0, 5, 5, 0, 0, 0, 0, 0, 0, 0, 5, 5, 0, 0),
    ]


def test_rouble_codes_are_configurable(ledger):
    rows = collect_report_rows(
        ledger, "balance_in_rub", "balance_in_val", rouble_codes=("643",)
    )
    assert rows[1] == ("30111", LIABILITY, 0, 570)


def test_overlapping_account_and_chart_versions_are_deduplicated(spark):
    rows_by_table = {
        ACCOUNTS: [make_account(1), make_account(1, start=jan(-5))],
        CHART: [
            make_chart_entry(30102, "Б"),
            make_chart_entry(30102, "В", jan(10)),
            make_chart_entry(30102, "Г", jan(40)),
        ],
        POSTINGS: [make_posting(jan(3), 1, 9, 10)],
    }
    assert collect_report_rows(
        create_ledger(spark, rows_by_table, jan(0)), "chapter", "turn_deb_total"
    ) == [("30102", ASSET, "В", 10)]


def test_conversion_is_exact_and_rounds_half_away_from_zero(spark):
    rows_by_table = {
        ACCOUNTS: [make_account(1), make_account(2)],
        RATES: [(jan(1), None, 1, "0.5", None)],
        POSTINGS: [
            make_posting(
                jan(1), 1, 2, "999999999999999.00000001", credit_amount="-0.00000001"
            )
        ],
    }
    ledger = create_ledger(spark, rows_by_table)
    turnover_rows = collect_sorted_rows(
        daily_turnover(ledger), "account_rk", "debet_amount_rub", "credit_amount_rub"
    )
    assert turnover_rows == [
        (1, Decimal("499999999999999.50000001"), 0),
        (2, 0, Decimal("-0.00000001")),
    ]


def test_turnover_sum_raises_on_decimal_overflow(spark):
    ledger = create_ledger(
        spark, {POSTINGS: [make_posting(jan(1), 1, 2, 9 * 10**14)] * 2}
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        daily_turnover(ledger).collect()


@pytest.mark.parametrize(
    ("report_date", "period"),
    [
        (date(2018, 2, 1), JANUARY),
        (date(2018, 2, 15), Period(jan(1), date(2018, 2, 14))),
        (date(2018, 1, 1), Period(date(2017, 12, 1), jan(0))),
        (date(2020, 3, 31), Period(date(2020, 2, 1), date(2020, 3, 30))),
    ],
)
def test_report_period(report_date, period):
    assert Period.for_report_date(report_date) == period
