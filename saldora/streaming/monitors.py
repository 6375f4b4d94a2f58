"""Streaming monitors for late-arriving postings and for failed or long-running job runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldora.functions.dates import timestamp_ntz_lit, month_start
from saldora.model.tables import BIGINT, DATE, INT, TEXT, TIMESTAMP, Field, Table
from saldora.operators.keyed import upsert
from saldora.operators.skew import default_parallelism, shuffle_partitions
from saldora.runlog.recorder import FAILED
from saldora.runlog.summary import runs_from_events
from saldora.sources.warehouse import Warehouse
from saldora.streaming.batches import start_stream

HOURLY_ARRIVALS = Table(
    "logs",
    "posting_arrivals",
    (
        Field("hour_start", TIMESTAMP),
        Field("postings", BIGINT),
        Field("late_postings", BIGINT),
        Field("closed_month_postings", BIGINT),
        Field("max_lag_days", INT),
        Field("rerun_from", DATE),
    ),
    key=("hour_start",),
)

# Runs updated by the latest micro-batch, plus earlier runs that are still in progress or have an alert.
WATCHED_RUNS = Table(
    "work",
    "watched_runs",
    (
        Field("run_id", BIGINT),
        Field("status", TEXT),
        *(
            Field(name, TIMESTAMP)
            for name in ("start_time", "end_time", "last_event_at")
        ),
    ),
    key=("run_id",),
)

RUN_ALERTS = Table(
    "logs",
    "run_alerts",
    (
        Field("run_id", BIGINT),
        Field("alert", TEXT),
        Field("start_time", TIMESTAMP),
        Field("end_time", TIMESTAMP),
    ),
    key=("run_id",),
)


def hourly_arrivals(postings: DataFrame) -> DataFrame:
    """Count back-dated postings per load hour and find the date from which the marts must be rerun."""
    load_date = F.col("loaded_at").cast("date")
    lag_days = F.datediff(load_date, "oper_date")
    return postings.groupBy(
        F.window("loaded_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("postings"),
        F.count_if(lag_days > 0).alias("late_postings"),
        F.count_if(F.col("oper_date") < month_start(load_date)).alias(
            "closed_month_postings"
        ),
        F.max(lag_days).alias("max_lag_days"),
        F.min(F.when(lag_days > 0, F.col("oper_date"))).alias("rerun_from"),
    )


def monitor_arrivals(
    warehouse: Warehouse, postings: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert ``hourly_arrivals`` into the warehouse. The state is one small row per hour, and each micro-batch
    emits the full totals of the hours it updated, so the write is idempotent."""

    def process_batch(updated_hours: DataFrame, _batch_no: int) -> int:
        merged = upsert(
            warehouse.read(HOURLY_ARRIVALS), updated_hours, HOURLY_ARRIVALS.key
        )
        return warehouse.replace(HOURLY_ARRIVALS, merged)

    return start_stream(
        hourly_arrivals(postings),
        warehouse,
        HOURLY_ARRIVALS,
        process_batch,
        trigger_interval,
        state_partitions=4,
    )


def watch_runs(
    warehouse: Warehouse,
    events: DataFrame,
    trigger_interval: str | None = None,
    timeout: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain an alert for every run that failed, has no start event, or exceeded ``timeout``, finished or not.

    A streaming aggregation reduces events, in any order, to one small state row per run and emits the updated
    runs, whose alerts are then updated or cleared. The latest event time in the log serves as the current time.
    Runs that succeeded within the timeout are pruned from the stored table, so the cost of a micro-batch does not
    grow with the log. There is no watermark, so the state store retains every run and is kept on disk.
    """

    def process_batch(updated_runs: DataFrame, _batch_no: int) -> int:
        unresolved_runs = warehouse.read(WATCHED_RUNS).filter(
            _classify_alert(datetime.max, timeout).isNotNull()
        )
        runs = upsert(unresolved_runs, updated_runs, WATCHED_RUNS.key)
        staged = warehouse.stage(WATCHED_RUNS, runs, latest=F.max("last_event_at"))
        max_event_time = staged.metrics["latest"] or datetime.min
        if previous_max_event_time := warehouse.release(WATCHED_RUNS).label:
            max_event_time = max(
                max_event_time, datetime.fromisoformat(previous_max_event_time)
            )
        warehouse.publish(staged, max_event_time.isoformat())
        alerts = staged.rows.withColumn(
            "alert", _classify_alert(max_event_time, timeout)
        ).dropna(subset="alert")
        return warehouse.replace(RUN_ALERTS, alerts)

    # Messages can be long and do not affect alerts, so exclude them from the state.
    runs = runs_from_events(events.withColumn("message", F.lit(""))).select(
        WATCHED_RUNS.columns
    )
    num_partitions = min(
        default_parallelism(warehouse.spark), shuffle_partitions(warehouse.spark)
    )
    # Disable run logging: when reading the warehouse's own log, each logged micro-batch would trigger another.
    return start_stream(
        runs,
        warehouse,
        RUN_ALERTS,
        process_batch,
        trigger_interval,
        logged=False,
        state_partitions=num_partitions,
        state_on_disk=True,
    )


def _classify_alert(as_of: datetime, timeout: timedelta) -> Column:
    deadline = F.col("start_time") + F.lit(timeout)
    return (
        F.when(F.col("status") == FAILED, "failed")
        .when(F.isnull("start_time"), "no_start")
        .when(F.col("end_time") > deadline, "overran")
        .when(F.isnull("end_time") & (timestamp_ntz_lit(as_of) > deadline), "hung")
    )
