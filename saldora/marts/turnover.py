"""Daily turnover: credit and debit totals per account.

Legs are aggregated before any join. Partial aggregation handles even the hottest account, and the result
has one row per account and day, so downstream joins and windows by account are not skewed.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.functions.dates import in_dates
from saldora.functions.money import convert_to_roubles, sum_columns
from saldora.marts.dimensions import with_account_attributes
from saldora.marts.legs import explode_posting_legs
from saldora.marts.rates import RateMatch, daily_rates, with_rate
from saldora.model.periods import Period
from saldora.model.tables import ACCOUNTS
from saldora.operators.sizing import materialize_if_large
from saldora.sources.ledger import Ledger


def count_postings(ledger: Ledger, days: Collection[date] | None = None) -> int:
    """Count the postings on the given days, or on all days, to size the jobs that aggregate them."""
    return _filter_by_days(ledger.postings, days).count()


def count_turnover_job_rows(
    ledger: Ledger, days: Collection[date] | None = None
) -> int:
    """Return the larger of the posting and account version counts, to size jobs that sum and convert turnover."""
    return max(count_postings(ledger, days), ledger.row_count(ACCOUNTS))


def daily_sums(postings: DataFrame, days: Collection[date] | None = None) -> DataFrame:
    """Aggregate postings by account and day into a ``legs`` count and credit and debit sums in the account currency."""
    return (
        explode_posting_legs(_filter_by_days(postings, days))
        .groupBy(F.expr("oper_date AS on_date"), "account_rk")
        .agg(
            F.expr("count(*) AS legs"),
            *sum_columns(
                credit_amount="if(is_debit, NULL, amount)",
                debet_amount="if(is_debit, amount, NULL)",
            ),
        )
    )


def ledger_daily_sums(
    ledger: Ledger, days: Collection[date] | None = None
) -> DataFrame:
    """Compute ``daily_sums`` for a ledger's postings, keeping task size bounded regardless of input volume."""
    return materialize_if_large(
        daily_sums(ledger.postings, days), count_postings(ledger, days)
    )


def with_rouble_sums(
    sums: DataFrame,
    ledger: Ledger,
    days: Collection[date] | None = None,
    rate_match: RateMatch = RateMatch.EXACT,
) -> DataFrame:
    """Convert daily sums to turnover rows, including the ``rate`` used. Unknown accounts are kept with a rate of 1."""
    with_currency = with_account_attributes(
        sums, ledger, ["currency_rk"], period=Period.spanning(days) if days else None
    )
    return with_rate(with_currency, daily_rates(ledger, days, rate_match)).select(
        "on_date",
        "account_rk",
        "credit_amount",
        convert_to_roubles("credit_amount").alias("credit_amount_rub"),
        "debet_amount",
        convert_to_roubles("debet_amount").alias("debet_amount_rub"),
        "rate",
    )


def daily_turnover(
    ledger: Ledger,
    days: Collection[date] | None = None,
    rate_match: RateMatch = RateMatch.EXACT,
) -> DataFrame:
    """Compute turnover rows for the given days, or for all days. Accounts with no postings on a day have no row."""
    turnover = with_rouble_sums(
        daily_sums(ledger.postings, days), ledger, days, rate_match
    )
    return materialize_if_large(turnover, count_turnover_job_rows(ledger, days))


def _filter_by_days(postings: DataFrame, days: Collection[date] | None) -> DataFrame:
    return postings if days is None else postings.filter(in_dates("oper_date", days))
