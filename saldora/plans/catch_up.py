"""Incremental refresh of the daily marts, recomputing only the dates that the run log shows to be stale."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import functions as F

from saldora.functions.dates import in_period
from saldora.marts.balances import CurrencySource, has_snapshot
from saldora.marts.jobs import load_opening_balances, refresh_balances, refresh_turnover
from saldora.marts.rates import RateMatch
from saldora.model.periods import Period
from saldora.plans.backfill import check_opens_before
from saldora.runlog.history import MartHistory
from saldora.sources.ledger import Ledger
from saldora.sources.warehouse import Warehouse


class Reruns(NamedTuple):
    turnover_days: list[date]
    balance_days: Period | None


def catch_up(
    warehouse: Warehouse,
    ledger: Ledger,
    opening_date: date,
    period: Period,
    *,
    rate_match: RateMatch = RateMatch.EXACT,
    currency_from: CurrencySource = CurrencySource.ACCOUNT,
) -> Reruns:
    """Recompute only the stale dates of the turnover and balance marts for a period, and return those dates.

    A date's turnover is stale unless it was computed after its postings arrived and after the last reload of
    postings, accounts or rates; a date that no longer has postings is cleared. Balances are stale from the first
    date that was not computed after both its turnover and the previous day's balances. Staleness is derived from
    the run log, so the same call populates empty marts, picks up a reload and resumes an interrupted catch-up.
    """
    check_opens_before(opening_date, period)
    history = MartHistory.of(warehouse)
    period = history.reaching_back(period, opening_date)
    opening_missing = opening_date not in history.balance_days(opening_date)
    # A later delivery may not include the original snapshot. In that case, keep the stored opening balances.
    if opening_missing or (
        history.opening_is_outdated(opening_date) and has_snapshot(ledger, opening_date)
    ):
        load_opening_balances(warehouse, ledger, opening_date, currency_from)

    postings = ledger.postings.filter(in_period("oper_date", period))
    last_loaded_by_date = dict(
        postings.groupBy("oper_date").agg(F.max("loaded_at")).collect()
    )
    turnover_days = history.outdated_turnover(period, last_loaded_by_date)
    refresh_turnover(warehouse, ledger, turnover_days, rate_match)

    balance_days = MartHistory.of(warehouse).outdated_balances(period)
    if balance_days:
        refresh_balances(warehouse, ledger, balance_days)
    return Reruns(turnover_days, balance_days)
