"""Predefined mart queries over a directory of Parquet tables. Queries that write use a temporary warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.functions.money import to_money
from saldora.marts.balances import CurrencySource, opening_balances
from saldora.marts.dimensions import account_history, open_accounts
from saldora.marts.jobs import load_opening_balances, refresh_balances, refresh_turnover
from saldora.marts.legs import journal
from saldora.marts.rates import RateMatch
from saldora.marts.turnover import daily_turnover
from saldora.model.defaults import BUSINESS_DAY, MONTH, OPENING_DATE
from saldora.model.periods import ONE_DAY
from saldora.model.tables import BALANCES, TURNOVER
from saldora.sources.ledger import Ledger
from saldora.sources.warehouse import Warehouse


def opening_balance(
    spark: SparkSession, data_dir: str, opening_date: date = OPENING_DATE
) -> DataFrame:
    """Initialize the balance mart from the source snapshot for one date and return the mart."""
    warehouse = Warehouse.temporary(spark)
    load_opening_balances(warehouse, Ledger.from_parquet(spark, data_dir), opening_date)
    return warehouse.read(BALANCES)


def opening_balance_snapshot_currency(
    spark: SparkSession, data_dir: str, opening_date: date = OPENING_DATE
) -> DataFrame:
    """Return opening balances converted by snapshot currency, and the difference from using the account currency."""
    ledger = Ledger.from_parquet(spark, data_dir)
    by_account_currency = opening_balances(ledger, opening_date).selectExpr(
        "account_rk", "balance_out_rub AS by_account_rub"
    )
    return (
        opening_balances(ledger, opening_date, CurrencySource.SNAPSHOT)
        .join(by_account_currency, "account_rk")
        .select(
            *BALANCES.columns,
            to_money(F.expr("balance_out_rub - by_account_rub")).alias(
                "difference_rub"
            ),
        )
    )


def account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the turnover mart for every date with postings and return it."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_parquet(spark, data_dir)
    refresh_turnover(warehouse, ledger, ledger.posting_days())
    return warehouse.read(TURNOVER)


def account_turnover_day(
    spark: SparkSession, data_dir: str, on_date: date = BUSINESS_DAY
) -> DataFrame:
    """Run the nightly turnover job for one date and return that date's stored rows."""
    warehouse = Warehouse.temporary(spark)
    refresh_turnover(warehouse, Ledger.from_parquet(spark, data_dir), on_date)
    return warehouse.read_days(TURNOVER, [on_date])


def account_turnover_interval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover converted at the rate valid on each day, so that weekends do not default to a rate of 1."""
    return daily_turnover(
        Ledger.from_parquet(spark, data_dir), rate_match=RateMatch.INTERVAL
    )


def account_balance_day(
    spark: SparkSession, data_dir: str, opening_date: date = OPENING_DATE
) -> DataFrame:
    """Run the nightly jobs for the day after the opening date and return that day's stored balances."""
    warehouse = Warehouse.temporary(spark)
    ledger = Ledger.from_parquet(spark, data_dir)
    on_date = opening_date + ONE_DAY
    load_opening_balances(warehouse, ledger, opening_date)
    refresh_turnover(warehouse, ledger, on_date)
    refresh_balances(warehouse, ledger, on_date)
    return warehouse.read_days(BALANCES, [on_date])


def accounts_as_of(
    spark: SparkSession, data_dir: str, on_date: date = MONTH.last
) -> DataFrame:
    """Return the accounts open on a date, with ledger account, chapter, currency class and ISO currency code."""
    return open_accounts(Ledger.from_parquet(spark, data_dir), on_date)


def account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account history with overlaps resolved and adjacent unchanged versions merged."""
    return account_history(Ledger.from_parquet(spark, data_dir))


def posting_legs_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal: both legs of every posting with currency, rate, rouble value and signed amount."""
    return journal(Ledger.from_parquet(spark, data_dir))
