"""Spike detection on daily account turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.money import to_money, sum_columns
from saldora.marts.legs import explode_posting_legs


def detect_turnover_spikes(
    postings: DataFrame,
    lookback_days: int = 30,
    min_active_days: int = 5,
    factor: int = 10,
) -> DataFrame:
    """Find days whose gross turnover exceeds ``factor`` times the account's mean over its recent active days.

    Gross turnover is the sum of the absolute amounts of all legs, in the account's currency.
    """
    baseline_window = (
        Window.partitionBy("account_rk")
        .orderBy(F.unix_date("on_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_days = F.col("baseline_days")
    baseline_total = F.col("baseline_total")
    return (
        explode_posting_legs(postings)
        .groupBy("account_rk", F.col("oper_date").alias("on_date"))
        .agg(*sum_columns(gross="abs(amount)"))
        .withColumn("baseline_days", F.count("*").over(baseline_window))
        .withColumn("baseline_total", to_money(F.sum("gross").over(baseline_window)))
        .filter((baseline_days >= min_active_days) & (baseline_total > 0))
        .filter(F.col("gross") * baseline_days.cast("int") > baseline_total * factor)
    )
