"""Predefined report queries over a directory of Parquet tables.

Queries that correspond to a job backfill a temporary warehouse and return the stored output. The rest are
analytical queries that compute only the mart data they need.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldora.marts.views import ComputedMarts
from saldora.model.defaults import MONTH, QUARTER, REPORT_DATE, REPORT_DATES
from saldora.model.periods import Period
from saldora.model.tables import BRANCH_REPORTS, FORM101, FORM101_COPY
from saldora.reports import filing, ledger_sheets, summaries
from saldora.reports.form101 import (
    PERIOD_COLUMNS,
    DEFAULT_OPTIONS,
    ReportOptions,
    account_sheet,
    sort_by_ledger_account,
    trial_balance,
)
from saldora.sources.ledger import Ledger, read_table
from saldora.sources.scratch import create_scratch_folder
from saldora.sources.warehouse import Warehouse


def form101_fanout(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Reproduce the legacy Form 101, which counted balances once per turnover day, and report the overstatement."""
    return _monthly_reports(
        Ledger.from_parquet(spark, data_dir), period, ReportOptions(balance_fanout=True)
    )


def form101_active_accounts(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Build Form 101 over all accounts open at any point in the month, including closed accounts' turnover."""
    return _monthly_reports(
        Ledger.from_parquet(spark, data_dir), period, ReportOptions(include_closed=True)
    )


def form101_stats(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Count the rows in a monthly report, in total and with non-zero balances or turnover."""
    return summaries.report_stats(
        _monthly_reports(Ledger.from_parquet(spark, data_dir), month), month
    )


def form101_preview(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Return the first ten rows of a monthly report, with their totals."""
    return summaries.report_preview(
        _monthly_reports(Ledger.from_parquet(spark, data_dir), month), month
    )


def form101_hierarchy_rollup(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Roll up a monthly report to subtotals at each level of the chart of accounts."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return summaries.hierarchy_rollup(_monthly_reports(ledger, month), ledger, month)


def form101_thousands(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Build Form 101 in whole thousands of roubles, rounding so that balanced rows stay balanced."""
    return filing.round_to_thousands(
        _monthly_reports(Ledger.from_parquet(spark, data_dir), period)
    )


def account_period_sheet(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the report at account level, including accounts that are not in the chart of accounts."""
    ledger = Ledger.from_parquet(spark, data_dir)
    return account_sheet(ledger, ComputedMarts(ledger, period), [period]).drop(
        *PERIOD_COLUMNS, "closed"
    )


def daily_trial_balance(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the daily trial balance by ledger account."""
    return ledger_sheets.trial_balance_by_day(
        Ledger.from_parquet(spark, data_dir), period
    )


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly posting totals for each pair of debit and credit ledger accounts."""
    return ledger_sheets.monthly_correspondence(Ledger.from_parquet(spark, data_dir))


def top_accounts_per_ledger(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the ten largest closing balances per ledger account, with their share of its total."""
    return ledger_sheets.largest_balances(Ledger.from_parquet(spark, data_dir), period)


def _monthly_reports(
    ledger: Ledger, period: Period, options: ReportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    return trial_balance(
        ledger, ComputedMarts(ledger, period), period.months(), options
    )
