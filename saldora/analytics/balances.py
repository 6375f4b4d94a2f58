"""Account balance analytics over a period, computed from balance spans (date ranges) rather than daily rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.dates import day, date_array_lit
from saldora.functions.money import to_money, sum_columns
from saldora.marts.balances import balance_spans, own_currency_spans
from saldora.marts.legs import explode_posting_legs
from saldora.model.periods import Period
from saldora.model.tables import POSTINGS
from saldora.operators.versions import expand_to_days, with_island_start
from saldora.sources.ledger import Ledger

# Aging buckets, each mapped to its maximum age in days (inclusive).
AGE_BANDS = {"age_0_7": 7, "age_8_30": 30, "age_31_89": 89}


def compute_monthly_balance_stats(ledger: Ledger, period: Period) -> DataFrame:
    """Compute the average, minimum and maximum daily balance per account and month, over the days it was open."""
    group_cols = ["account_rk", "month"]
    spans_df = (
        balance_spans(ledger, period)
        .withColumn(
            "month",
            F.explode(
                date_array_lit(month.first.replace(day=1) for month in period.months())
            ),
        )
        .withColumns(
            {
                "valid_from": F.greatest("valid_from", "month"),
                "valid_to": F.least("valid_to", F.last_day("month")),
            }
        )
        .filter("valid_from <= valid_to")
    )

    def day_weighted_avg(balance_col: str) -> Column:
        # Cast to narrow decimal types so the division retains enough scale to round correctly.
        weighted_sum = F.sum(
            F.col(balance_col) * _span_days().cast("decimal(2, 0)")
        ).cast("decimal(25, 8)")
        return to_money(weighted_sum / F.sum(_span_days()).cast("decimal(2, 0)"))

    return (
        _with_min_balance_date(spans_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(_span_days()).alias("days"),
            day_weighted_avg("balance_out").alias("avg_balance"),
            day_weighted_avg("balance_out_rub").alias("avg_balance_rub"),
            F.min("balance_out").alias("min_balance"),
            F.max("balance_out").alias("max_balance"),
            F.min("lowest_date").alias("min_date"),
        )
    )


def find_overdraft_periods(ledger: Ledger, period: Period) -> DataFrame:
    """Find each account's runs of consecutive days with a negative closing balance, and each run's minimum."""
    group_cols = ["account_rk", "run_start"]
    spans_df = with_island_start(
        own_currency_spans(ledger, period).filter("balance_out < 0"), "account_rk"
    )
    return (
        _with_min_balance_date(spans_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.max("valid_to").alias("to_date"),
            F.sum(_span_days()).alias("days"),
            F.min("balance_out").alias("lowest_balance"),
            F.min("lowest_date").alias("lowest_date"),
            (F.max("valid_to") == day(period.last)).alias("ongoing"),
        )
        .withColumnRenamed("run_start", "from_date")
    )


def compute_balance_aging(ledger: Ledger, period: Period) -> DataFrame:
    """Split each positive closing balance into aging buckets on a FIFO basis.

    Under FIFO the remaining balance consists of the most recent inflows, so the amount up to a given age is
    the sum of the inflows within that age, capped at the closing balance.
    """
    inflow_exprs = {
        band: f"if(age <= {max_age} AND movement > 0, movement, NULL)"
        for band, max_age in AGE_BANDS.items()
    }
    accounts_df = (
        own_currency_spans(ledger, period)
        .withColumn("age", F.datediff(day(period.last), "valid_from"))
        .withColumn("is_last", F.col("valid_to") == day(period.last))
        .groupBy("account_rk")
        .agg(*sum_columns(balance_out="if(is_last, balance_out, NULL)", **inflow_exprs))
        .filter("balance_out > 0")
    )
    cumulative_exprs = [
        "0",
        *(f"least({band}, balance_out)" for band in AGE_BANDS),
        "balance_out",
    ]
    band_bounds = zip([*AGE_BANDS, "older"], cumulative_exprs, cumulative_exprs[1:])
    return accounts_df.withColumns(
        {band: to_money(f"{upper} - {lower}") for band, lower, upper in band_bounds}
    )


def find_dormant_accounts(
    ledger: Ledger, period: Period, idle_days: int = 60
) -> DataFrame:
    """Find accounts open on the period's last day with no postings in the ``idle_days`` days ending on that day."""
    idle_since = period.last - timedelta(days=idle_days - 1)
    last_postings_df = (
        explode_posting_legs(
            ledger.postings.filter(F.col("oper_date") <= day(period.last))
        )
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_posting_date"))
    )
    open_dates_df = ledger.accounts.groupBy("account_rk").agg(
        F.min("data_actual_date").alias("opened_on")
    )
    # Dormant accounts have no postings in the idle window, so their balances only need the earlier postings.
    pre_idle_ledger = ledger.replacing(
        {POSTINGS: ledger.postings.filter(F.col("oper_date") < day(idle_since))}
    )
    return (
        expand_to_days(balance_spans(pre_idle_ledger, period), [period.last])
        .join(last_postings_df, "account_rk", "left")
        .filter(
            F.isnull("last_posting_date")
            | (F.col("last_posting_date") < day(idle_since))
        )
        .join(open_dates_df, "account_rk")
        .select(
            "account_rk",
            "opened_on",
            "last_posting_date",
            "balance_out",
            "balance_out_rub",
        )
    )


def _span_days() -> Column:
    return F.expr("datediff(valid_to, valid_from) + 1")


def _with_min_balance_date(spans_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``lowest_date``: the start date for spans at their group's minimum balance, null otherwise."""
    is_min_balance = F.col("balance_out") == F.min("balance_out").over(
        Window.partitionBy(*group_cols)
    )
    return spans_df.withColumn(
        "lowest_date", F.when(is_min_balance, F.col("valid_from"))
    )
