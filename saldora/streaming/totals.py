"""Incremental updates of turnover, balances and report columns from a stream of postings.

Each micro-batch reopens the ledger, so it uses the most recently loaded accounts and rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldora.functions.accounts import signed_movement
from saldora.functions.dates import day, month_start
from saldora.functions.money import coalesce_zero, sum_columns
from saldora.marts.balances import own_currency_prior_day_balances
from saldora.marts.dimensions import (
    account_intervals,
    chart_ledger_accounts,
    with_account_attributes,
    with_leg_account_attributes,
)
from saldora.marts.legs import explode_posting_legs, with_rouble_value
from saldora.marts.turnover import daily_sums, with_rouble_sums
from saldora.model.periods import Period
from saldora.model.tables import (
    BIGINT,
    DATE,
    MONEY,
    REPORT_AMOUNTS,
    TEXT,
    TURNOVER,
    Field,
    Table,
)
from saldora.operators.keyed import filter_by_keys, union_by_name
from saldora.operators.skew import join_on, materialize_lookup
from saldora.operators.versions import with_island_start
from saldora.reports.form101 import split_by_currency
from saldora.sources.ledger import Ledger, distinct_days
from saldora.sources.warehouse import Warehouse
from saldora.streaming.batches import apply_patch_idempotently, start_stream

# Incremental consumers can filter on ``changed_in_batch``, which is null for opening balances.
CURRENT_BALANCES = Table(
    "dm",
    "dm_current_balance_f",
    (
        Field("account_rk", BIGINT),
        Field("since_date", DATE),
        Field("legs", BIGINT),
        Field("balance_out", MONEY),
        Field("changed_in_batch", BIGINT),
    ),
    key=("account_rk",),
)

LEDGER_TURNOVER = Table(
    "dm",
    "dm_ledger_turnover_f",
    (
        Field("from_date", DATE),
        Field("ledger_account", TEXT),
        Field("characteristic", TEXT),
        *(Field(name, MONEY) for name in REPORT_AMOUNTS if name.startswith("turn_")),
    ),
    key=("from_date", "ledger_account", "characteristic"),
)


def stream_turnover(
    warehouse: Warehouse,
    ledger: Ledger,
    postings: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Add streamed postings to the turnover mart, writing only the affected rows.

    Rouble values are recomputed from the updated sums, so they are rounded once, as in the nightly job.
    """

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        deltas, is_small = materialize_lookup(daily_sums(batch_df))
        days = distinct_days(deltas, "on_date")
        existing = filter_by_keys(
            warehouse.read_days(TURNOVER, days),
            deltas.select(*TURNOVER.key),
            small=is_small,
        )
        sums = (
            union_by_name([existing, deltas])
            .groupBy(*TURNOVER.key)
            .agg(*sum_columns("credit_amount", "debet_amount"))
        )
        return with_rouble_sums(sums, ledger.reopened(), days)

    def process_batch(batch_df: DataFrame, batch_no: int) -> int:
        return apply_patch_idempotently(
            warehouse, TURNOVER, batch_no, lambda: compute_updates(batch_df)
        )

    return start_stream(postings, warehouse, TURNOVER, process_batch, trigger_interval)


def stream_balances(
    warehouse: Warehouse,
    ledger: Ledger,
    postings: DataFrame,
    period: Period,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the balance, in account currency, of every account that is open on the period's last day.

    A balance accumulates from ``since_date``, the start of the account's latest contiguous range of open days.
    """
    if not warehouse.release(CURRENT_BALANCES).number:
        warehouse.replace(CURRENT_BALANCES, _initial_balances(ledger, period))

    def compute_updates(batch_df: DataFrame, batch_no: int) -> DataFrame:
        deltas, is_small = materialize_lookup(
            _daily_balance_changes(ledger.reopened(), batch_df, period)
        )
        existing = filter_by_keys(
            warehouse.read(CURRENT_BALANCES),
            deltas.select("account_rk"),
            small=is_small,
        )
        return (
            join_on(
                existing,
                deltas,
                ["account_rk"],
                "inner",
                F.expr("on_date >= since_date"),
            )
            .groupBy("account_rk", "since_date")
            .agg(
                F.expr("max(legs) + sum(new_legs) AS legs"),
                F.expr("max(balance_out) + sum(moved) AS balance_out"),
            )
            .withColumn("changed_in_batch", F.lit(batch_no))
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> int:
        return apply_patch_idempotently(
            warehouse,
            CURRENT_BALANCES,
            batch_no,
            lambda: compute_updates(batch_df, batch_no),
        )

    return start_stream(
        postings, warehouse, CURRENT_BALANCES, process_batch, trigger_interval
    )


def stream_ledger_turnover(
    warehouse: Warehouse,
    ledger: Ledger,
    postings: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the month-to-date turnover columns of Form 101. Each leg is converted and rounded individually."""

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        deltas, is_small = materialize_lookup(
            _ledger_turnover(ledger.reopened(), batch_df)
        )
        existing = filter_by_keys(
            warehouse.read(LEDGER_TURNOVER),
            deltas.select(*LEDGER_TURNOVER.key),
            small=is_small,
        )
        return (
            union_by_name([existing, deltas])
            .groupBy(*LEDGER_TURNOVER.key)
            .agg(*sum_columns(*LEDGER_TURNOVER.value_columns))
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> int:
        return apply_patch_idempotently(
            warehouse, LEDGER_TURNOVER, batch_no, lambda: compute_updates(batch_df)
        )

    return start_stream(
        postings, warehouse, LEDGER_TURNOVER, process_batch, trigger_interval
    )


def _initial_balances(ledger: Ledger, period: Period) -> DataFrame:
    intervals = with_island_start(account_intervals(ledger, [], period), "account_rk")
    open_accounts = intervals.filter(F.col("valid_to") == day(period.last)).selectExpr(
        "account_rk", "run_start AS since_date"
    )
    opening_balances = own_currency_prior_day_balances(ledger, period)
    joined = join_on(
        open_accounts,
        opening_balances,
        ["account_rk"],
        "left",
        F.col("since_date") == day(period.first),
    )
    return joined.withColumns(
        {
            "legs": F.lit(0),
            "balance_out": coalesce_zero("balance_out"),
            "changed_in_batch": F.lit(None),
        }
    )


def _daily_balance_changes(
    ledger: Ledger, postings: DataFrame, period: Period
) -> DataFrame:
    """Return the leg count (``new_legs``) and net balance change (``moved``) per open account and day in the period."""
    return with_account_attributes(
        daily_sums(postings, period), ledger, ["char_type"], "inner", period
    ).select(
        "account_rk",
        "on_date",
        F.col("legs").alias("new_legs"),
        signed_movement("debet_amount - credit_amount").alias("moved"),
    )


def _ledger_turnover(ledger: Ledger, postings: DataFrame) -> DataFrame:
    """Aggregate turnover per month and report row, classifying accounts as of month end."""
    legs = with_rouble_value(
        with_leg_account_attributes(
            explode_posting_legs(postings), ledger, ["currency_rk"]
        ),
        ledger,
    )
    monthly_turnover = legs.groupBy(
        "account_rk", F.last_day("oper_date").alias("on_date")
    ).agg(
        F.expr("sum(if(is_debit, amount_rub, NULL)) AS turn_deb"),
        F.expr("sum(if(is_debit, NULL, amount_rub)) AS turn_cre"),
    )
    classified = with_account_attributes(
        monthly_turnover,
        ledger,
        ["ledger_account", "char_type", "currency_code"],
        "inner",
    )
    accounts = classified.withColumns(
        {"from_date": month_start("on_date"), "characteristic": F.col("char_type")}
    )
    report_rows = split_by_currency(
        accounts, LEDGER_TURNOVER.key, ["turn_deb", "turn_cre"]
    )
    return report_rows.join(chart_ledger_accounts(ledger), "ledger_account")
