"""Predefined run log queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldora.model.tables import LOG_EVENTS, POSTINGS, RUN_LOG
from saldora.runlog.freshness import find_stale_dates
from saldora.runlog.summary import health_by_target, refresh_run_log, runs_from_events
from saldora.sources.ledger import read_table
from saldora.sources.warehouse import Warehouse


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per run: target table, final status, timestamps, row count and message."""
    warehouse = Warehouse.temporary(spark)
    refresh_run_log(warehouse, read_table(spark, data_dir, LOG_EVENTS))
    return warehouse.read(RUN_LOG)


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts by status, rows loaded, durations and the longest failure streak per target table."""
    return health_by_target(runs_from_events(read_table(spark, data_dir, LOG_EVENTS)))


def stale_turnover_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which business dates need a rerun because postings arrived after their last successful run."""
    return find_stale_dates(
        read_table(spark, data_dir, POSTINGS), read_table(spark, data_dir, LOG_EVENTS)
    )
