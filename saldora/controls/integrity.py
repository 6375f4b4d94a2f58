"""Integrity checks for detail-layer errors that key and type constraints cannot prevent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.marts import dimensions
from saldora.marts.legs import explode_posting_legs
from saldora.model import tables
from saldora.operators.keyed import union_by_name
from saldora.operators.skew import join_on
from saldora.operators.versions import find_interval_errors
from saldora.sources.ledger import Ledger

VERSIONED_TABLES = {
    tables.ACCOUNTS: dimensions.ACCOUNT_VERSIONS,
    tables.CURRENCIES: dimensions.CURRENCY_VERSIONS,
    tables.RATES: dimensions.RATE_VERSIONS,
    tables.CHART: dimensions.CHART_VERSIONS,
}


def find_version_interval_errors(ledger: Ledger) -> DataFrame:
    """Find overlaps, gaps and inverted validity intervals in the four versioned dimensions."""
    return union_by_name(
        find_interval_errors(ledger.read(table), versioning).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, versioning in VERSIONED_TABLES.items()
    )


def find_orphan_references(ledger: Ledger) -> DataFrame:
    """Count orphaned posting legs, balances and account versions by problem and account, with first and last dates.

    Orphaned rows are excluded from the report or left without currency conversion.
    """
    known_accounts_df = ledger.accounts.select(
        "account_rk", F.lit(True).alias("known")
    ).distinct()
    daily_leg_counts_df = (
        explode_posting_legs(ledger.postings).groupBy("account_rk", "oper_date").count()
    )
    is_valid_version = dimensions.ACCOUNT_VERSIONS.valid_on("oper_date")
    unmatched_legs_df = join_on(
        daily_leg_counts_df, ledger.accounts, ["account_rk"], "anti", is_valid_version
    ).join(known_accounts_df, "account_rk", "left")
    leg_problem = F.when(F.col("known"), "leg_outside_validity").otherwise(
        "leg_unknown_account"
    )
    versions_df = dimensions.account_versions(ledger)
    chart_df = ledger.broadcast_if_small(
        dimensions.chart_ledger_accounts(ledger), tables.CHART
    )
    currencies_df = ledger.broadcast_if_small(
        ledger.currencies.select("currency_rk"), tables.CURRENCIES
    )

    def to_violations(
        df: DataFrame, problem: Column | str, date_col: str, count: Column | int = 1
    ) -> DataFrame:
        return df.select(
            F.lit(problem).alias("problem"),
            "account_rk",
            F.col(date_col).alias("dated"),
            F.lit(count).alias("cases"),
        )

    violation_dfs = [
        to_violations(unmatched_legs_df, leg_problem, "oper_date", F.col("count")),
        to_violations(
            ledger.snapshots.join(known_accounts_df, "account_rk", "anti"),
            "balance_unknown_account",
            "on_date",
        ),
        to_violations(
            versions_df.join(chart_df, "ledger_account", "anti"),
            "version_unknown_ledger",
            "data_actual_date",
        ),
        to_violations(
            versions_df.join(currencies_df, "currency_rk", "anti"),
            "version_unknown_currency",
            "data_actual_date",
        ),
    ]
    return (
        union_by_name(violation_dfs)
        .groupBy("problem", "account_rk")
        .agg(
            F.sum("cases").alias("cases"),
            F.min("dated").alias("first_date"),
            F.max("dated").alias("last_date"),
        )
    )
