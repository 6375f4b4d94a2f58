"""Management reports by ledger account that accompany Form 101."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.accounts import ledger_or_unknown
from saldora.functions.dates import month_start
from saldora.functions.money import sum_columns
from saldora.marts.balances import balance_spans
from saldora.marts.dimensions import chart_ledger_accounts, with_leg_account_attributes
from saldora.marts.legs import with_rouble_value
from saldora.model.periods import Period
from saldora.operators.staging import materialize
from saldora.operators.versions import expand_to_days
from saldora.sources.ledger import Ledger


def trial_balance_by_day(ledger: Ledger, period: Period) -> DataFrame:
    """Compute the rouble trial balance for each day in the period.

    Balance spans with the same dates are pre-aggregated per report row before being exploded into days.
    Turnover is attributed to the first day of a span; on its other days, opening and closing balances are equal.
    """
    group_columns = ["ledger_account", "characteristic"]
    amount_columns = [
        "balance_out_rub",
        "movement_rub",
        "debet_amount_rub",
        "credit_amount_rub",
    ]
    spans = (
        balance_spans(ledger, period, ["ledger_account"])
        .withColumnRenamed("char_type", "characteristic")
        .groupBy(*group_columns, "valid_from", "valid_to")
        .agg(F.count("*").alias("accounts"), *sum_columns(*amount_columns))
    )
    daily_totals = (
        spans.withColumn("on_date", F.explode(F.sequence("valid_from", "valid_to")))
        .groupBy("on_date", *group_columns)
        .agg(
            F.sum("accounts").alias("accounts"),
            *sum_columns(
                balance_in_total="balance_out_rub - if(on_date = valid_from, movement_rub, 0)",
                turn_deb_total="if(on_date = valid_from, debet_amount_rub, 0)",
                turn_cre_total="if(on_date = valid_from, credit_amount_rub, 0)",
                balance_out_total="balance_out_rub",
            ),
        )
    )
    return daily_totals.join(chart_ledger_accounts(ledger), "ledger_account").select(
        daily_totals.columns
    )


def monthly_correspondence(ledger: Ledger) -> DataFrame:
    """Aggregate posting counts and rouble amounts by month, debit ledger account and credit ledger account."""
    prefixes = ("debet_", "credit_")
    postings = ledger.postings.drop("loaded_at")
    postings = with_leg_account_attributes(
        postings, ledger, ["ledger_account", "currency_rk"], prefixes=prefixes
    )
    for prefix in prefixes:
        postings = with_rouble_value(postings, ledger, prefix)
    return postings.groupBy(
        month_start("oper_date").alias("month"),
        *(
            ledger_or_unknown(f"{prefix}ledger_account").alias(f"{prefix}ledger")
            for prefix in prefixes
        ),
    ).agg(
        F.count("*").alias("postings"),
        *sum_columns(debet_rub="debet_amount_rub", credit_rub="credit_amount_rub"),
    )


def largest_balances(ledger: Ledger, period: Period, top_n: int = 10) -> DataFrame:
    """Return the top N closing balances per ledger account by absolute rouble value, with their share of its total."""
    balances = materialize(
        expand_to_days(balance_spans(ledger, period, ["ledger_account"]), [period.last])
        .filter("balance_out_rub != 0")
        .select("ledger_account", "account_rk", "balance_out_rub")
    )
    abs_balance = F.abs("balance_out_rub")
    # Spark applies the rank limit in each task before the shuffle, so a large ledger account does not cause skew.
    position = F.row_number().over(
        Window.partitionBy("ledger_account").orderBy(abs_balance.desc(), "account_rk")
    )
    top_balances = balances.withColumn("position", position).filter(
        F.col("position") <= top_n
    )
    totals = balances.groupBy("ledger_account").agg(
        F.sum(abs_balance).cast("double").alias("ledger_size")
    )
    share = abs_balance.cast("double") / F.col("ledger_size")
    return top_balances.join(totals, "ledger_account").select(
        "ledger_account",
        "position",
        "account_rk",
        "balance_out_rub",
        share.alias("share"),
    )
