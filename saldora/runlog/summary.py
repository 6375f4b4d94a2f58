"""Aggregation of log events into one row per run, and of runs into health metrics per target table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.model.tables import LOG_EVENTS, RUN_LOG
from saldora.operators.running import with_running_totals
from saldora.operators.staging import materialize
from saldora.runlog.recorder import FAILED, STARTED, SUCCESS
from saldora.sources.warehouse import Warehouse


def runs_from_events(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per run, tolerating out-of-order and duplicate events.

    The latest SUCCESS or FAILED event sets the final status, with FAILED taking precedence on timestamp ties.
    A run with neither remains STARTED. Events with a null timestamp or any other status are ignored.
    """
    is_started = F.col("status") == STARTED
    terminal_event = F.struct(
        "logged_at",
        (F.col("status") == FAILED).alias("failed"),
        "rows_loaded",
        "message",
        "status",
    )
    return (
        events.filter(
            F.isnotnull("logged_at") & F.col("status").isin(STARTED, SUCCESS, FAILED)
        )
        .groupBy("run_id")
        .agg(
            F.min("table_name").alias("table_name"),
            F.min(F.when(is_started, F.col("logged_at"))).alias("start_time"),
            F.max(F.when(~is_started, terminal_event)).alias("closing"),
            F.max("logged_at").alias("last_event_at"),
        )
        .select(
            "run_id",
            "table_name",
            F.coalesce("closing.status", F.lit(STARTED)).alias("status"),
            "closing.rows_loaded",
            "start_time",
            F.col("closing.logged_at").alias("end_time"),
            "closing.message",
            "last_event_at",
        )
    )


def refresh_run_log(warehouse: Warehouse, events: DataFrame | None = None) -> int:
    """Rebuild the run log table from ``events``, defaulting to the warehouse's own event log."""
    events = warehouse.read_journal(LOG_EVENTS) if events is None else events
    return warehouse.replace(RUN_LOG, runs_from_events(events))


def health_by_target(runs: DataFrame) -> DataFrame:
    """Compute status counts, rows loaded, exact median and max durations, and the longest failure streak per target.

    Targets are few and may be heavily skewed, so this avoids sorting all of a target's runs in a single task.
    """
    duration_micros = F.expr("timestampdiff(MICROSECOND, start_time, end_time)")
    runs = materialize(
        runs.select(
            F.coalesce(F.lower("table_name"), F.lit("unknown")).alias("target"),
            "run_id",
            "status",
            "rows_loaded",
            "end_time",
            F.when(
                _has_status(SUCCESS) & (duration_micros >= 0), duration_micros / 1e6
            ).alias("seconds"),
        )
    )
    totals = runs.groupBy("target").agg(
        F.count_if(_has_status(SUCCESS)).alias("succeeded"),
        F.count_if(_has_status(FAILED)).alias("failed"),
        F.count_if(_has_status(STARTED)).alias("unfinished"),
        F.coalesce(
            F.sum(F.when(_has_status(SUCCESS), F.col("rows_loaded"))), F.lit(0)
        ).alias("rows_loaded"),
        F.max("seconds").alias("max_seconds"),
    )
    return (
        totals.join(_median_duration_seconds(runs), "target", "left")
        .join(_failure_streaks(runs), "target", "left")
        .selectExpr(
            "target",
            "succeeded",
            "failed",
            "unfinished",
            "rows_loaded",
            "median_seconds",
            "max_seconds",
            "coalesce(longest_failure_streak, 0) AS longest_failure_streak",
        )
    )


def _has_status(status: str) -> Column:
    return F.col("status") == status


def _median_duration_seconds(runs: DataFrame) -> DataFrame:
    """Compute each target's exact median duration by averaging the one or two middle values of its histogram."""
    histogram = (
        runs.dropna(subset="seconds")
        .groupBy("target", "seconds")
        .agg(F.count("*").alias("runs"))
    )
    run_counts = histogram.groupBy("target").agg(F.sum("runs").alias("all_runs"))
    return (
        with_running_totals(
            histogram, ["target"], ["seconds"], runs_so_far=F.col("runs")
        )
        .join(run_counts, "target")
        .filter("all_runs BETWEEN 2 * (runs_so_far - runs) AND 2 * runs_so_far")
        .groupBy("target")
        .agg(F.avg("seconds").alias("median_seconds"))
    )


def _failure_streaks(runs: DataFrame) -> DataFrame:
    """Compute each target's longest failure streak by grouping failures on the running count of successes."""
    finished_runs = runs.filter(~_has_status(STARTED)).select(
        "target", "end_time", "run_id", "status"
    )
    return (
        with_running_totals(
            finished_runs,
            ["target"],
            ["end_time", "run_id"],
            successes=_has_status(SUCCESS).cast("int"),
        )
        .filter(_has_status(FAILED))
        .groupBy("target", "successes")
        .count()
        .groupBy("target")
        .agg(F.max("count").alias("longest_failure_streak"))
    )
