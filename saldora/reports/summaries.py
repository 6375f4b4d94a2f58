"""Summary views of a computed Form 101 report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.dates import day
from saldora.functions.money import sum_columns
from saldora.model.periods import Period
from saldora.model.tables import REPORT_TOTALS
from saldora.reports.form101 import (
    PERIOD_COLUMNS,
    sort_by_ledger_account,
    filter_to_period,
    with_chart_attributes,
)
from saldora.sources.ledger import Ledger

CHART_LEVELS = ("chapter", "section_number", "ledger1_account", "ledger_account")


def report_stats(report: DataFrame, period: Period) -> DataFrame:
    """Return a single row with the period's total row count and counts of rows with non-zero balances or turnover."""
    return filter_to_period(report, period).agg(
        day(period.first).alias("from_date"),
        day(period.last).alias("to_date"),
        F.count("*").alias("total_records"),
        F.expr("count_if(balance_in_total != 0)").alias("with_balance_in"),
        F.expr("count_if(turn_deb_total != 0 OR turn_cre_total != 0)").alias(
            "with_turnover"
        ),
        F.expr("count_if(balance_out_total != 0)").alias("with_balance_out"),
    )


def report_preview(report: DataFrame, period: Period, limit: int = 10) -> DataFrame:
    """Return the period's first ``limit`` rows in ledger account order, with a row number and the four totals."""
    position = F.row_number().over(
        Window.partitionBy(*PERIOD_COLUMNS).orderBy("ledger_account", "characteristic")
    )
    first_rows = sort_by_ledger_account(filter_to_period(report, period)).limit(limit)
    return first_rows.select(
        position.alias("position"),
        "chapter",
        "ledger_account",
        "characteristic",
        *REPORT_TOTALS,
    )


def hierarchy_rollup(report: DataFrame, ledger: Ledger, period: Period) -> DataFrame:
    """Compute subtotals per account type at each chart of accounts level, from grand total (0) to ledger account (4).

    ``path`` is the slash-separated hierarchy path, with ``?`` in place of null levels.
    """
    with_hierarchy = with_chart_attributes(
        filter_to_period(report, period).drop("chapter"),
        ledger,
        [period],
        CHART_LEVELS[:-1],
    )
    path_segments = F.array(
        *(F.coalesce(F.col(level).cast("string"), F.lit("?")) for level in CHART_LEVELS)
    )
    return (
        with_hierarchy.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(len(CHART_LEVELS))))
        )
        .groupBy(
            "level",
            F.array_join(F.slice(path_segments, 1, "level"), "/").alias("path"),
            "characteristic",
        )
        .agg(F.count("*").alias("report_rows"), *sum_columns(*REPORT_TOTALS))
    )
