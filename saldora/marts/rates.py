"""Exchange rates in roubles per unit, by currency and day.

Most accounts use the same currency, so a shuffle by currency would be heavily skewed. The rates table grows
only with the number of days, so it is broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.dates import in_dates, day
from saldora.functions.money import rate_or_one
from saldora.marts.dimensions import RATE_VERSIONS
from saldora.model.tables import RATES
from saldora.operators.versions import expand_to_days, build_timeline
from saldora.sources.ledger import Ledger


class RateMatch(StrEnum):
    """Which days a quoted rate applies to."""

    # Only its start date, as in the filed reports. Foreign currency amounts then convert at a rate of 1 on weekends.
    EXACT = "exact"
    # Every day in its validity interval.
    INTERVAL = "interval"


def daily_rates(
    ledger: Ledger,
    days: Collection[date] | None = None,
    rate_match: RateMatch = RateMatch.EXACT,
) -> DataFrame:
    """Return ``rate`` per ``currency_rk`` and ``on_date``, for the given days or for all days with postings."""
    rates = ledger.rates.withColumnRenamed("reduced_cource", "rate")
    if RateMatch(rate_match) is RateMatch.INTERVAL:
        return _expand_to_daily_rates(
            ledger,
            build_timeline(rates, RATE_VERSIONS, ["rate"]),
            ledger.posting_days() if days is None else days,
        )
    exact_rates = rates.selectExpr("currency_rk", "rate", "data_actual_date AS on_date")
    return ledger.broadcast_if_small(
        exact_rates if days is None else exact_rates.filter(in_dates("on_date", days)),
        RATES,
    )


def with_rate(df: DataFrame, rates: DataFrame, date_col: str = "on_date") -> DataFrame:
    """Add the ``rate`` for each row's currency and date, defaulting to 1 if there is none."""
    joined = df.join(
        rates.withColumnRenamed("on_date", date_col), ["currency_rk", date_col], "left"
    )
    return joined.withColumn("rate", rate_or_one("rate"))


def last_known_rates(ledger: Ledger) -> DataFrame:
    """Return intervals that forward-fill each ``rate`` until the currency's next quote, ignoring its end date."""
    next_start = F.lead("data_actual_date").over(
        Window.partitionBy("currency_rk").orderBy("data_actual_date")
    )
    return ledger.rates.filter("reduced_cource IS NOT NULL").select(
        "currency_rk",
        F.col("reduced_cource").alias("rate"),
        F.col("data_actual_date").alias("valid_from"),
        F.coalesce(F.date_sub(next_start, 1), day(date.max)).alias("valid_to"),
    )


def last_known_daily_rates(ledger: Ledger, days: Collection[date]) -> DataFrame:
    """Return the most recently quoted ``rate`` per ``currency_rk`` and ``on_date``."""
    return _expand_to_daily_rates(ledger, last_known_rates(ledger), days)


def _expand_to_daily_rates(
    ledger: Ledger, intervals: DataFrame, days: Collection[date]
) -> DataFrame:
    return ledger.broadcast_if_small(
        expand_to_days(intervals, days), RATES, growth=max(len(days), 1)
    )
