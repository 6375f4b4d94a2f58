"""Jobs that write the daily marts. Each overwrites only the given dates, so reruns are idempotent."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame

from saldora.marts.balances import (
    CurrencySource,
    clustered_daily_balances,
    has_snapshot,
    opening_balances,
    count_opening_job_rows,
    roll_forward,
)
from saldora.marts.rates import RateMatch
from saldora.marts.turnover import daily_sums, count_turnover_job_rows, with_rouble_sums
from saldora.marts.views import StoredMarts
from saldora.model.periods import Period
from saldora.model.tables import ACCOUNTS, BALANCES, TURNOVER, Table
from saldora.operators.sizing import bounded_task_size
from saldora.runlog.recorder import COMPUTED_FOR, OPENED_ON, logged_run, logged_runs
from saldora.sources.ledger import Ledger, MissingSnapshotError
from saldora.sources.warehouse import Warehouse


def load_opening_balances(
    warehouse: Warehouse,
    ledger: Ledger,
    opening_date: date,
    currency_source: CurrencySource = CurrencySource.ACCOUNT,
) -> int:
    """Load the source snapshot for one date into the balance mart and return its row count.

    If the snapshot is missing, raises ``MissingSnapshotError`` rather than clearing that date's stored balances.
    """
    with logged_run(warehouse, BALANCES, f"{OPENED_ON}{opening_date}") as run:
        if warehouse.data_folder(BALANCES).has_partition(
            (opening_date,)
        ) and not has_snapshot(ledger, opening_date):
            raise MissingSnapshotError(
                f"there is no snapshot to replace the stored balances of {opening_date}"
            )
        with bounded_task_size(
            warehouse.spark,
            count_opening_job_rows(ledger, opening_date, currency_source),
        ):
            balances = opening_balances(ledger, opening_date, currency_source)
            run.rows = warehouse.replace_days(BALANCES, balances, [opening_date])[
                opening_date
            ]
    return run.rows


def refresh_turnover(
    warehouse: Warehouse,
    ledger: Ledger,
    days: date | Collection[date],
    rate_match: RateMatch = RateMatch.EXACT,
) -> int:
    """Recompute turnover for one day, a period or any set of days, and return the number of rows written."""
    days = [days] if isinstance(days, date) else sorted(set(days))

    def compute_turnover() -> DataFrame:
        write_scope.enter_context(
            bounded_task_size(warehouse.spark, count_turnover_job_rows(ledger, days))
        )
        return with_rouble_sums(
            daily_sums(ledger.postings, days), ledger, days, rate_match
        )

    with ExitStack() as write_scope:
        return write_mart_days(warehouse, TURNOVER, days, compute_turnover)


def refresh_balances(warehouse: Warehouse, ledger: Ledger, days: date | Period) -> int:
    """Roll the stored balances forward over one day or a period, and return the number of rows written.

    Later days are not updated. If they exist, they are stale until they are also refreshed.
    """
    period = Period.of_day(days) if isinstance(days, date) else days
    marts = StoredMarts(warehouse)

    def compute_balances() -> DataFrame:
        write_scope.enter_context(
            bounded_task_size(warehouse.spark, ledger.row_count(ACCOUNTS) * len(period))
        )
        spans = roll_forward(
            ledger, marts.balances([period.eve]), marts.turnover(period), period
        )
        return clustered_daily_balances(spans, period, ledger.row_count(ACCOUNTS))

    with ExitStack() as write_scope:
        return write_mart_days(
            warehouse, BALANCES, period, compute_balances, clustered=True
        )


def write_mart_days(
    warehouse: Warehouse,
    mart: Table,
    days: Collection[date],
    compute: Callable[[], DataFrame],
    clustered: bool = False,
) -> int:
    """Write all days in one pass, but log one run per day so that the run log tracks freshness by date."""
    if not days:
        return 0
    with logged_runs(warehouse, mart, [f"{COMPUTED_FOR}{day}" for day in days]) as runs:
        counts = warehouse.replace_days(mart, compute(), days, clustered=clustered)
        for run, day in zip(runs, days):
            run.rows = counts[day]
    return sum(counts.values())
