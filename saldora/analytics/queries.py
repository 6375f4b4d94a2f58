"""Predefined analytics queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldora.analytics import balances, currencies, flows, sketches
from saldora.analytics.interest import compute_accrued_interest
from saldora.analytics.spikes import detect_turnover_spikes
from saldora.analytics.statements import find_intraday_overdrafts, build_statements
from saldora.model.defaults import QUARTER
from saldora.model.periods import Period
from saldora.model.tables import INTEREST_RATES
from saldora.sources.ledger import Ledger, read_table


def account_statement(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return each account's sequentially numbered entries with a running balance."""
    return build_statements(Ledger.from_parquet(spark, data_dir), period)


def intraday_overdrafts(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the days on which an account's balance went negative and recovered before the close."""
    return find_intraday_overdrafts(Ledger.from_parquet(spark, data_dir), period)


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the average, minimum and maximum daily balance per account and month, used for interest and reserves."""
    return balances.compute_monthly_balance_stats(
        Ledger.from_parquet(spark, data_dir), period
    )


def interest_accrual(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the monthly interest accrued on each account's closing balances at its ledger account's tiered rates."""
    return compute_accrued_interest(
        Ledger.from_parquet(spark, data_dir),
        read_table(spark, data_dir, INTEREST_RATES),
        period,
    )


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return each account's runs of consecutive days with a negative closing balance."""
    return balances.find_overdraft_periods(Ledger.from_parquet(spark, data_dir), period)


def balance_aging(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return each positive closing balance split into aging buckets."""
    return balances.compute_balance_aging(Ledger.from_parquet(spark, data_dir), period)


def dormant_accounts(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return open accounts with no postings for 60 days, along with their balances."""
    return balances.find_dormant_accounts(Ledger.from_parquet(spark, data_dir), period)


def currency_position(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return the daily open position in each foreign currency."""
    return currencies.compute_open_positions(
        Ledger.from_parquet(spark, data_dir), period
    )


def fx_revaluation(
    spark: SparkSession, data_dir: str, period: Period = QUARTER
) -> DataFrame:
    """Return foreign currency balances at month-end rates and the difference from their rouble book value."""
    return currencies.compute_month_end_revaluation(
        Ledger.from_parquet(spark, data_dir), period
    )


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account's turnover is far above its rolling baseline."""
    return detect_turnover_spikes(Ledger.from_parquet(spark, data_dir).postings)


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-account transfer cycles within one business day."""
    return flows.find_same_day_cycles(Ledger.from_parquet(spark, data_dir).postings)


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the payment graph."""
    return flows.find_account_components(Ledger.from_parquet(spark, data_dir).postings)


def fund_flow_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts reachable from unknown accounts, with the earliest arrival date and minimum hop count."""
    return flows.trace_unknown_funds(Ledger.from_parquet(spark, data_dir))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's PageRank in the payment graph."""
    return flows.compute_account_pagerank(Ledger.from_parquet(spark, data_dir).postings)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct account and counterparty counts per ledger account, monthly and all-time."""
    return sketches.estimate_active_accounts(Ledger.from_parquet(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of amounts per currency and month, for review thresholds."""
    return sketches.estimate_amount_quantiles(Ledger.from_parquet(spark, data_dir))


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most active accounts with their approximate leg counts."""
    return sketches.estimate_frequent_accounts(
        Ledger.from_parquet(spark, data_dir).postings
    )
