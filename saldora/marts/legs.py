"""Posting legs: the debit and credit sides of each posting as separate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.functions.accounts import signed_movement
from saldora.functions.money import convert_to_roubles
from saldora.marts.dimensions import with_leg_account_attributes
from saldora.marts.rates import daily_rates, with_rate
from saldora.sources.ledger import Ledger

CREDIT, DEBIT = "credit", "debet"

# A leg's net debit amount: positive for debits, negative for credits.
NET_DEBIT_SQL = "if(is_debit, amount, -amount)"


def explode_posting_legs(postings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each posting into two legs in one scan: ``is_debit``, ``account_rk``, ``other_account_rk``, ``amount``."""
    return postings.selectExpr(
        "*", "explode(array(false, true)) AS is_debit"
    ).selectExpr(
        "oper_date",
        "is_debit",
        "if(is_debit, debet_account_rk, credit_account_rk) AS account_rk",
        "if(is_debit, credit_account_rk, debet_account_rk) AS other_account_rk",
        "if(is_debit, debet_amount, credit_amount) AS amount",
        *passthrough_cols,
    )


def side_name() -> Column:
    return F.when(F.col("is_debit"), DEBIT).otherwise(CREDIT)


def with_rouble_value(legs: DataFrame, ledger: Ledger, prefix: str = "") -> DataFrame:
    """Add ``rate`` and ``amount_rub`` from ``amount`` and ``currency_rk``. ``prefix`` applies to all four columns."""
    legs_with_rate = with_rate(
        legs.withColumnRenamed(f"{prefix}currency_rk", "currency_rk"),
        daily_rates(ledger),
        "oper_date",
    )
    converted = legs_with_rate.withColumn(
        f"{prefix}amount_rub", convert_to_roubles(f"{prefix}amount")
    )
    return converted.withColumnsRenamed(
        {"currency_rk": f"{prefix}currency_rk", "rate": f"{prefix}rate"}
    )


def journal(ledger: Ledger) -> DataFrame:
    """Return every leg with its account currency as of the posting date, rate, rouble value and signed amount."""
    legs = with_leg_account_attributes(
        explode_posting_legs(ledger.postings), ledger, ["currency_rk", "char_type"]
    )
    return with_rouble_value(legs, ledger).select(
        "oper_date",
        side_name().alias("side"),
        "account_rk",
        "other_account_rk",
        "amount",
        "currency_rk",
        "rate",
        "amount_rub",
        F.when(F.isnotnull("amount"), signed_movement(NET_DEBIT_SQL)).alias(
            "signed_amount"
        ),
    )
