"""Interest accrual on closing balances at tiered, versioned rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.functions.dates import date_array_lit
from saldora.functions.money import to_money, multiply_by_count, sum_columns
from saldora.marts.balances import own_currency_spans
from saldora.model.periods import Period
from saldora.operators.skew import lookup_join, materialize_lookup
from saldora.operators.staging import materialize
from saldora.operators.versions import Versioning, merge_adjacent
from saldora.sources.ledger import Ledger

DAYS_PER_YEAR = 365

_PRODUCT_KEY_EXPR = (
    "struct(string(ledger_account) AS ledger_account, currency_rk) AS product"
)


def compute_accrued_interest(
    ledger: Ledger, rates_df: DataFrame, period: Period
) -> DataFrame:
    """Compute open ``days``, ``rated_days`` (open days with a rate) and ``interest`` per account, month and currency.

    A positive closing balance accrues on its full amount at the annual rate of the highest tier it reaches,
    using an Actual/365 day count. Interest is rounded per day and never compounded. Days with no applicable
    tier or rate accrue nothing.

    Neither join side is exploded to one row per account and day. Balances and tiers are both constant over
    date ranges, so the interest for each overlap is the daily amount times the number of days.
    """
    schedules_df, is_broadcastable = materialize_lookup(
        _build_rate_schedules(rates_df, period), width=3
    )
    spans_df = own_currency_spans(
        ledger, period, ["ledger_account", "currency_rk"]
    ).selectExpr(
        "account_rk",
        "currency_rk",
        _PRODUCT_KEY_EXPR,
        "valid_from",
        "valid_to",
        "balance_out",
    )
    overlap_condition = F.expr("priced_from <= valid_to AND valid_from <= priced_to")
    months_expr = "explode(sequence(trunc(first, 'month'), trunc(last, 'month'), INTERVAL 1 MONTH))"
    eligible_tiers_expr = (
        "filter(tiers, tier -> balance_out > 0 AND tier.tier_from <= balance_out)"
    )
    return (
        lookup_join(
            spans_df if is_broadcastable else materialize(spans_df),
            schedules_df,
            ["product"],
            "left",
            overlap_condition,
            small=is_broadcastable,
        )
        .selectExpr(
            "*",
            "greatest(valid_from, priced_from) AS first",
            "least(valid_to, priced_to) AS last",
        )
        .selectExpr(
            "*",
            f"{months_expr} AS month",
            f"array_max({eligible_tiers_expr}).annual_rate AS rate",
        )
        .withColumn(
            "days",
            F.expr(
                "datediff(least(last, last_day(month)), greatest(first, month)) + 1"
            ),
        )
        .withColumn("daily", to_money(f"balance_out * rate / {DAYS_PER_YEAR}BD"))
        .withColumn("interest", multiply_by_count("daily", "days"))
        .groupBy("account_rk", "month", "currency_rk")
        .agg(
            F.sum("days").alias("days"),
            F.expr("sum(if(rate IS NULL, 0, days)) AS rated_days"),
            *sum_columns("interest"),
        )
    )


def _build_rate_schedules(rates_df: DataFrame, period: Period) -> DataFrame:
    """Build date ranges covering the whole period for each ``product`` with rates, with the effective ``tiers``."""
    is_valid = Versioning("product").valid_on("on_date")
    daily_tiers_df = (
        rates_df.selectExpr("*", _PRODUCT_KEY_EXPR)
        .withColumn("on_date", F.explode(date_array_lit(period)))
        .groupBy("product", "on_date")
        .agg(
            F.collect_list(
                F.when(
                    is_valid, F.struct("data_actual_date", "tier_from", "annual_rate")
                )
            ).alias("valid"),
            F.max(F.when(is_valid, F.col("data_actual_date"))).alias("latest_start"),
        )
        .selectExpr(
            "product",
            "on_date AS valid_from",
            "on_date AS valid_to",
            "sort_array(filter(valid, tier -> tier.data_actual_date = latest_start)) AS tiers",
        )
    )
    return merge_adjacent(daily_tiers_df, "product", ["tiers"]).toDF(
        "product", "priced_from", "priced_to", "tiers"
    )
