"""Row counts for checking the completeness of a load or backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.functions.dates import date_array_lit
from saldora.marts.views import Marts
from saldora.model.periods import Period
from saldora.model.tables import DETAIL_TABLES
from saldora.operators.keyed import union_by_name
from saldora.sources.ledger import Ledger


def count_table_rows(ledger: Ledger) -> DataFrame:
    """Return the row count of each detail table, plus a ``total`` row."""
    counts_df = union_by_name(
        ledger.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in DETAIL_TABLES
    )
    return (
        counts_df.rollup("table_name")
        .agg(F.sum("row_count").alias("row_count"))
        .fillna("total", "table_name")
    )


def count_rows_per_date(marts: Marts, period: Period) -> DataFrame:
    """Return each daily mart's row count for every date in the period, with 0 for dates that have no rows."""
    turnover_df = marts.turnover(period)
    balances_df = marts.balances(period)
    calendar_df = turnover_df.sparkSession.range(1).select(
        F.explode(date_array_lit(period)).alias("on_date")
    )
    combined_df = union_by_name(
        [
            calendar_df,
            turnover_df.selectExpr("on_date", "1 AS turnover"),
            balances_df.selectExpr("on_date", "1 AS balance"),
        ]
    )
    return combined_df.groupBy("on_date").agg(
        F.count("turnover").alias("turnover_rows"),
        F.count("balance").alias("balance_rows"),
    )
