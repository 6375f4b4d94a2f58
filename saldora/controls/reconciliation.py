"""Reconciliation checks for postings, balances and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.accounts import is_rouble, signed_movement
from saldora.functions.dates import day
from saldora.functions.money import (
    convert_to_roubles,
    to_money,
    coalesce_zero,
    sum_columns,
)
from saldora.marts.balances import balance_spans, prior_day_balances
from saldora.marts.dimensions import (
    with_account_attributes,
    with_leg_account_attributes,
)
from saldora.marts.rates import last_known_rates
from saldora.marts.turnover import daily_sums, ledger_daily_sums, with_rouble_sums
from saldora.model.periods import Period
from saldora.operators.keyed import union_by_name
from saldora.operators.skew import join_on
from saldora.operators.staging import materialize
from saldora.operators.versions import interval_contains
from saldora.sources.ledger import Ledger, date_bounds

# SQL for each class's posting count per date and account pair. A posting belongs to the first matching class.
POSTING_CLASSES = {
    "missing_amount": "postings - complete",
    "no_version": "if(debet_currency_rk IS NULL OR credit_currency_rk IS NULL, complete, 0)",
    "cross_currency": "if(debet_currency_rk != credit_currency_rk, complete, 0)",
    "unequal": "if(debet_currency_rk = credit_currency_rk, complete - equal, 0)",
    "balanced": "if(debet_currency_rk = credit_currency_rk, equal, 0)",
}


def check_daily_double_entry(ledger: Ledger) -> DataFrame:
    """Compare daily rouble debits and credits, and count the postings that cannot balance by reason.

    Postings are scanned once and pre-aggregated by date and account pair; counts and totals both reuse the result.
    """
    account_pairs_df = materialize(
        ledger.postings.groupBy(
            "oper_date", "debet_account_rk", "credit_account_rk"
        ).agg(
            F.count("*").alias("postings"),
            F.expr("count(debet_amount, credit_amount) AS complete"),
            F.expr("count_if(debet_amount = credit_amount) AS equal"),
            *(
                F.sum(amount_col).alias(amount_col)
                for amount_col in ("debet_amount", "credit_amount")
            ),
        )
    )
    class_counts_df = (
        with_leg_account_attributes(
            account_pairs_df, ledger, ["currency_rk"], prefixes=("debet_", "credit_")
        )
        .groupBy("oper_date")
        .agg(
            F.sum("postings").alias("postings"),
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in POSTING_CLASSES.items()
            ),
        )
    )
    daily_totals_df = (
        with_rouble_sums(daily_sums(account_pairs_df), ledger)
        .groupBy(F.col("on_date").alias("oper_date"))
        .agg(*sum_columns(debet_rub="debet_amount_rub", credit_rub="credit_amount_rub"))
    )
    return class_counts_df.join(daily_totals_df, "oper_date").withColumn(
        "imbalance_rub", to_money("debet_rub - credit_rub")
    )


def find_snapshot_mismatches(ledger: Ledger) -> DataFrame:
    """Find snapshots that do not equal the account's previous snapshot plus the postings in between.

    Daily movements and snapshots are unioned and ordered by date within each account. The net movement
    between two snapshots is then the difference of a running sum, which avoids a range join.
    """
    snapshot_period = date_bounds(ledger.snapshots, "on_date")
    movements_df = with_account_attributes(
        ledger_daily_sums(ledger, snapshot_period),
        ledger,
        ["char_type"],
        "inner",
        snapshot_period,
    ).select(
        "account_rk",
        "on_date",
        signed_movement("debet_amount - credit_amount").alias("movement"),
    )
    snapshots_df = ledger.snapshots.select(
        "account_rk", "on_date", coalesce_zero("balance_out").alias("reported")
    )
    account_window = Window.partitionBy("account_rk").orderBy(
        "on_date", F.asc_nulls_first("reported")
    )
    net_movement = F.col("moved") - F.lag("moved").over(account_window)
    return (
        union_by_name([movements_df, snapshots_df])
        .withColumn(
            "moved",
            F.sum(coalesce_zero("movement")).over(
                account_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("reported IS NOT NULL")
        .select(
            "account_rk",
            "on_date",
            F.lag("on_date").over(account_window).alias("prev_date"),
            to_money(F.lag("reported").over(account_window) + net_movement).alias(
                "expected"
            ),
            "reported",
        )
        .withColumn("difference", to_money("reported - expected"))
        .filter("difference != 0")
    )


def find_stranded_balances(ledger: Ledger, period: Period) -> DataFrame:
    """Find non-zero balances that are not carried forward because the account has no valid version the next day.

    ``last_date`` is the last day with that balance and may be the day before the period. ``reopened_on`` is
    the account's next open day in the period, when its balance restarts from zero.
    """
    opening_df = prior_day_balances(ledger, period).selectExpr(
        "*", "on_date AS valid_from", "on_date AS valid_to"
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("account_rk").orderBy("valid_from")
    )
    return (
        union_by_name([opening_df, balance_spans(ledger, period)])
        .withColumn("reopened_on", next_valid_from)
        .filter(F.col("valid_to") < day(period.last))
        .filter(
            "reopened_on IS DISTINCT FROM valid_to + 1 AND (balance_out != 0 OR balance_out_rub != 0)"
        )
        .selectExpr(
            "account_rk",
            "valid_to AS last_date",
            "reopened_on",
            "balance_out",
            "balance_out_rub",
        )
    )


def find_rate_gaps(ledger: Ledger) -> DataFrame:
    """Find days on which foreign-currency turnover was converted at 1, with the error against the last known rate."""
    foreign_turnover_df = (
        with_account_attributes(
            ledger_daily_sums(ledger), ledger, ["currency_rk", "currency_code"], "inner"
        )
        .filter(~is_rouble())
        .groupBy("on_date", "currency_rk")
        .agg(
            F.count("*").alias("accounts"),
            *sum_columns(gross_amount="credit_amount + debet_amount"),
        )
    )
    return (
        join_on(
            foreign_turnover_df,
            last_known_rates(ledger),
            ["currency_rk"],
            "left",
            interval_contains("on_date"),
        )
        .filter("valid_from IS DISTINCT FROM on_date")
        .select(
            *foreign_turnover_df.columns,
            F.col("rate").alias("last_rate"),
            F.col("valid_from").alias("last_rate_date"),
            convert_to_roubles("gross_amount", "rate - 1").alias("misstated_rub"),
        )
    )
