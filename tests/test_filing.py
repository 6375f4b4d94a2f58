"""Tests for rounding to thousands, amendments, and the account lists that explain reconciliation breaks."""

from __future__ import annotations
from itertools import product

from saldora import Period
from saldora.controls.reconciliation import find_stranded_balances
from saldora.functions.accounts import ASSET, LIABILITY
from saldora.model.tables import (
    ACCOUNTS,
    CHART,
    FORM101,
    MEASURES,
    REPORT_TOTALS,
    SNAPSHOTS,
)
from saldora.reports.filing import find_amendments, round_to_thousands
from tests.support import (
    SMALL_BANK_DATA,
    make_account,
    create_df,
    jan,
    create_ledger,
    collect_sorted_rows,
)


def make_report_row(ledger_account, characteristic, rub, val=(0, 0, 0, 0)):
    parts = {"rub": rub, "val": val, "total": [a + b for a, b in zip(rub, val)]}
    amounts = {
        f"{measure}_{part}": parts[part][index]
        for part in parts
        for index, measure in enumerate(MEASURES)
    }
    return {
        "ledger_account": ledger_account,
        "characteristic": characteristic,
        **amounts,
    }


def test_balanced_rows_stay_balanced_after_rounding(spark):
    report_rows = [
        make_report_row("1", ASSET, (400, 400, 0, 800)),
        make_report_row("2", ASSET, (500, 500, 0, 1000), (-500, 0, 500, -1000)),
        make_report_row("3", LIABILITY, (400, 0, 400, 800)),
        make_report_row("4", ASSET, (400, 400, 0, 9000)),
        make_report_row("5", "A", (1400, 700, 0, 1400)),
        make_report_row("6", ASSET, (400, 0, 0, 400), (600, 700, 0, 1300)),
        make_report_row("7", ASSET, (-500, 1000, 0, 500)),
    ]
    rounded_df = round_to_thousands(create_df(spark, FORM101, report_rows))
    assert collect_sorted_rows(
        rounded_df, "ledger_account", *REPORT_TOTALS, "figures_adjusted"
    ) == [
        ("1", 0, 1, 0, 1, 1),
        ("2", 0, 0, 0, 0, 2),
        ("3", 0, 0, 1, 1, 1),
        ("4", 0, 0, 0, 9, 0),
        ("5", 1, 1, 0, 1, 0),
        ("6", 1, 0, 0, 1, 1),
        ("7", -1, 1, 0, 0, 1),
    ]


def test_rounding_error_is_below_one_thousand_and_preserves_zeros(spark):
    amounts = (-1500, -500, 0, 1, 499, 500, 1000, 2600)
    exact_rows = [
        (opening, debit, credit, opening + debit - credit)
        for opening, debit, credit in product(amounts, repeat=3)
    ]
    report_df = create_df(
        spark,
        FORM101,
        [
            make_report_row(f"{index:03}", ASSET, row)
            for index, row in enumerate(exact_rows)
        ],
    )
    for row, (_, *rounded) in zip(
        exact_rows,
        collect_sorted_rows(
            round_to_thousands(report_df), "ledger_account", *REPORT_TOTALS
        ),
        strict=True,
    ):
        assert all(
            abs(thousands * 1000 - amount) < 1000
            for thousands, amount in zip(rounded, row)
        )
        assert rounded[0] + rounded[1] - rounded[2] == rounded[3]


def test_amendments_list_changed_amounts_and_deleted_rows(spark):
    filed_rows = [
        make_report_row("1", ASSET, (5, 0, 0, 5)),
        make_report_row("2", ASSET, (7, 0, 0, 7)),
    ]
    current_rows = [make_report_row("1", ASSET, (5, 2, 0, 7))]
    amendments_df = find_amendments(
        create_df(spark, FORM101, filed_rows), create_df(spark, FORM101, current_rows)
    )
    assert collect_sorted_rows(
        amendments_df.filter("ledger_account = '1'"),
        "measure",
        "old_value",
        "new_value",
        "difference",
    ) == [
        ("balance_out_rub", 5, 7, 2),
        ("balance_out_total", 5, 7, 2),
        ("turn_deb_rub", 0, 2, 2),
        ("turn_deb_total", 0, 2, 2),
    ]
    deletions = collect_sorted_rows(
        amendments_df.filter("ledger_account = '2'"), "new_value", "difference"
    )
    assert deletions == [(None, -7)] * 4 + [(None, 0)] * 8


def test_finds_stranded_balances_for_version_gap_and_unknown_account(spark):
    stranded_df = find_stranded_balances(
        create_ledger(spark, SMALL_BANK_DATA), Period(jan(1), jan(5))
    )
    assert collect_sorted_rows(stranded_df) == [
        (3, jan(1), jan(3), 70, 70),
        (6, jan(0), None, 3, 3),
    ]
