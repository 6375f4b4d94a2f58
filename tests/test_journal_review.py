"""Hand-calculated test cases for account statements, monetary unit sampling and Benford analysis."""

from __future__ import annotations

from datetime import datetime

import pytest

from saldora.analytics.statements import find_intraday_overdrafts, build_statements
from saldora.controls.audit import compute_benford_distribution, sample_monetary_units
from saldora.model.tables import ACCOUNTS, POSTINGS, SNAPSHOTS
from tests.support import (
    JANUARY,
    make_account,
    jan,
    create_ledger,
    make_posting,
    collect_sorted_rows,
)


def create_ledger_with_postings(spark, postings):
    return create_ledger(
        spark,
        {
            ACCOUNTS: [make_account(1)],
            SNAPSHOTS: [(jan(0), 1, 1, 10)],
            POSTINGS: postings,
        },
    )


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_postings_on_high_volume_day_get_separate_entries(spark):
    ledger = create_ledger_with_postings(
        spark,
        [
            make_posting(jan(1), 1, 2, 5),
            *[make_posting(jan(2), 2, 1, 2)] * 300,
            make_posting(jan(3), 1, 2, None),
        ],
    )
    entries = collect_sorted_rows(
        build_statements(ledger, JANUARY), "entry_no", "balance_after"
    )
    assert entries == list(enumerate([*range(15, -586, -2), -585], start=1))


def make_posting_at(day, hour, amount):
    return make_posting(jan(day), 1, 2, amount, loaded_at=datetime(2018, 1, day, hour))


def test_overdraft_is_intraday_only_if_repaid_same_day(spark):
    ledger = create_ledger_with_postings(
        spark,
        [
            make_posting_at(1, 9, -10),
            make_posting_at(2, 9, -3),
            make_posting_at(2, 10, -4),
            make_posting_at(2, 11, 7),
            make_posting_at(3, 9, -1),
        ],
    )
    assert collect_sorted_rows(find_intraday_overdrafts(ledger, JANUARY)) == [
        (1, jan(2), -7, 2, 2, 0)
    ]


def test_negative_opening_balance_that_only_rises_is_not_intraday_overdraft(spark):
    assert find_intraday_overdrafts(
        create_ledger_with_postings(
            spark,
            [
                make_posting_at(1, 9, -30),
                make_posting_at(2, 9, 15),
                make_posting_at(2, 10, 15),
            ],
        ),
        JANUARY,
    ).isEmpty()


def test_sampling_selects_first_duplicate_to_reach_interval_midpoint(spark):
    postings = [
        *[make_posting(jan(1), 1, 2, 5)] * 10,
        make_posting(jan(2), 1, 3, 50),
        make_posting(jan(1), 1, 4, -9),
    ]
    sample_df = sample_monetary_units(
        create_ledger_with_postings(spark, postings), draws=5
    )
    assert collect_sorted_rows(
        sample_df, "draw", "credit_account_rk", "cumulative_rub"
    ) == [
        (1, 2, 10),
        (2, 2, 30),
        (3, 2, 50),
        (4, 3, 100),
        (5, 3, 100),
    ]


def test_benford_first_digit_ignores_signs_and_leading_zeros(spark):
    amounts = [100, "-0.019", "0.00000009", "999999999999999.9", 0, None]
    distribution_df = compute_benford_distribution(
        create_ledger_with_postings(
            spark, [make_posting(jan(1), 1, 2, amount) for amount in amounts]
        )
    )
    assert collect_sorted_rows(distribution_df, "digit", "share") == [
        (digit, 0.5 if digit in (1, 9) else 0) for digit in range(1, 10)
    ]
