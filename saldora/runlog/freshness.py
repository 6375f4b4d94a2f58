"""Freshness checks that detect business dates with unprocessed or late-arriving postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.marts.legs import explode_posting_legs
from saldora.model.tables import TURNOVER, Table
from saldora.operators.skew import lookup_join, materialize_lookup
from saldora.runlog.recorder import COMPUTED_FOR, SUCCESS


def find_stale_dates(postings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each business date's last successful turnover run time and the number of postings loaded since.

    Each day's balances depend on the previous day's, so they are stale from the first date with missed postings onward.
    """
    turnover_runs, is_small = materialize_lookup(last_run_times(events, TURNOVER))
    flagged = lookup_join(
        postings, turnover_runs, ["oper_date"], small=is_small
    ).withColumn("missed", F.expr("last_run_at IS NULL OR loaded_at > last_run_at"))
    missed_by_date = (
        explode_posting_legs(flagged, "last_run_at", "missed")
        .groupBy("oper_date", "last_run_at")
        .agg(
            F.expr("count_if(missed AND is_debit) AS missed_postings"),
            F.expr("count(DISTINCT if(missed, account_rk, NULL)) AS missed_accounts"),
        )
    )
    return missed_by_date.withColumn(
        "balances_stale", F.max("missed_postings").over(Window.orderBy("oper_date")) > 0
    )


def last_run_times(events: DataFrame, mart: Table) -> DataFrame:
    """Return the time of a daily mart's latest successful run (``last_run_at``) for each ``oper_date``."""
    run_date = F.regexp_extract(
        "message", rf"^{COMPUTED_FOR}(\d{{4}}-\d\d-\d\d)\z", 1
    ).try_cast("date")
    return (
        events.filter(F.col("status") == SUCCESS)
        .filter(F.col("table_name").rlike(rf"(?i)^\Q{mart.qualified_name}\E\z"))
        .groupBy(run_date.alias("oper_date"))
        .agg(F.max("logged_at").alias("last_run_at"))
    )
