"""Read access to the two daily marts for reports: from storage, or computed on the fly for ad hoc queries."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame

from saldora.functions.dates import in_dates
from saldora.marts.balances import daily_balances, prior_day_balances, roll_forward
from saldora.marts.turnover import daily_turnover
from saldora.model.periods import Period
from saldora.model.tables import BALANCES, TURNOVER
from saldora.sources.ledger import Ledger
from saldora.sources.warehouse import Warehouse


class Marts(Protocol):
    def turnover(self, days: Collection[date]) -> DataFrame: ...

    def balances(self, days: Collection[date]) -> DataFrame: ...


@dataclass(frozen=True)
class StoredMarts:
    warehouse: Warehouse

    def turnover(self, days: Collection[date]) -> DataFrame:
        return self.warehouse.read_days(TURNOVER, days)

    def balances(self, days: Collection[date]) -> DataFrame:
        return self.warehouse.read_days(BALANCES, days)


@dataclass(frozen=True)
class ComputedMarts:
    """Computes the rows that a backfill from the ledger's opening date would write for ``period`` and the prior day."""

    ledger: Ledger
    period: Period

    def turnover(self, days: Collection[date]) -> DataFrame:
        return self._turnover.filter(in_dates("on_date", days))

    def balances(self, days: Collection[date]) -> DataFrame:
        opening = prior_day_balances(self.ledger, self.period)
        balances = daily_balances(
            roll_forward(self.ledger, opening, self._turnover, self.period), days
        )
        return balances.unionByName(opening) if self.period.eve in days else balances

    @cached_property
    def _turnover(self) -> DataFrame:
        return daily_turnover(self.ledger, self.period).drop("rate")
