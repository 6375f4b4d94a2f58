"""Tests for date arithmetic on reporting periods."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from saldora import Period
from tests.support import jan


@pytest.mark.parametrize(
    ("report_date", "first", "last"),
    [
        (date(2018, 1, 1), date(2017, 12, 1), date(2017, 12, 31)),
        (date(2018, 2, 15), date(2018, 1, 1), date(2018, 2, 14)),
        (date(2020, 3, 1), date(2020, 2, 1), date(2020, 2, 29)),
        (date(2018, 3, 31), date(2018, 2, 1), date(2018, 3, 30)),
    ],
)
def test_period_spans_previous_month_start_to_day_before_report_date(
    report_date, first, last
):
    assert Period.for_report_date(report_date) == Period(first, last)


def test_months_and_bounds():
    period = Period(jan(20), jan(61))
    assert period.months() == [
        Period(jan(20), jan(31)),
        Period(jan(32), jan(59)),
        Period(jan(60), jan(61)),
    ]
    assert (period.eve, period.closed_at) == (jan(19), datetime(2018, 3, 3))


def test_period_cannot_end_before_it_starts():
    with pytest.raises(ValueError, match="before it starts"):
        Period(jan(2), jan(1))


@given(st.integers(0, 40), st.lists(st.integers(-5, 50)))
def test_split_periods_cover_each_day_exactly_once(length, split_days):
    period = Period(jan(1), jan(1 + length))
    assert [
        day
        for subperiod in period.split_after(map(jan, split_days))
        for day in subperiod
    ] == list(period)
