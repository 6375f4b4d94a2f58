"""Foreign currency exposure: open positions and revaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.functions.accounts import ASSET, LIABILITY, is_rouble
from saldora.functions.money import convert_to_roubles, to_money, sum_columns
from saldora.marts.balances import balance_spans, own_currency_spans
from saldora.marts.dimensions import with_currency_iso_code
from saldora.marts.rates import last_known_daily_rates
from saldora.model.periods import Period
from saldora.operators.versions import expand_to_days
from saldora.sources.ledger import Ledger

_CURRENCY_KEYS = ["currency_rk", "currency_code"]


def compute_open_positions(ledger: Ledger, period: Period) -> DataFrame:
    """Compute assets minus liabilities per day and foreign currency, also in roubles at the last known rate."""
    spans_df = (
        own_currency_spans(ledger, period, _CURRENCY_KEYS)
        .filter(~is_rouble() & F.col("char_type").isin(ASSET, LIABILITY))
        .groupBy("currency_rk", "char_type", "valid_from", "valid_to")
        .agg(*sum_columns("balance_out"))
    )
    positions_df = (
        expand_to_days(spans_df, period)
        .groupBy("on_date", "currency_rk")
        .agg(
            *sum_columns(
                assets=f"if(char_type = '{ASSET}', balance_out, 0)",
                liabilities=f"if(char_type = '{LIABILITY}', balance_out, 0)",
            )
        )
        .withColumn("net_position", to_money("assets - liabilities"))
    )
    with_rates_df = positions_df.join(
        last_known_daily_rates(ledger, period), ["on_date", "currency_rk"], "left"
    )
    return with_currency_iso_code(with_rates_df, ledger).select(
        "on_date",
        "currency_rk",
        "code_iso_char",
        "assets",
        "liabilities",
        "net_position",
        convert_to_roubles("net_position").alias("net_position_rub"),
    )


def compute_month_end_revaluation(ledger: Ledger, period: Period) -> DataFrame:
    """Revalue foreign currency balances at each month end's last known rate and compare them with book value.

    Book value is the mart's rouble balance, which is never revalued.
    """
    month_ends = period.month_ends()
    balances_df = expand_to_days(
        balance_spans(ledger, period, _CURRENCY_KEYS).filter(~is_rouble()), month_ends
    )
    return balances_df.join(
        last_known_daily_rates(ledger, month_ends), ["on_date", "currency_rk"], "left"
    ).select(
        "on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        F.col("balance_out_rub").alias("book_rub"),
        "rate",
        convert_to_roubles("balance_out").alias("market_rub"),
        to_money(convert_to_roubles("balance_out") - F.col("balance_out_rub")).alias(
            "revaluation_rub"
        ),
    )
