"""Spark session defaults, temporary config overrides and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

_shared_settings_lock = Lock()
# Per session: the ExitStack that restores its shared settings, and a reference count of active contexts.
_shared_settings_by_session: dict[SparkSession, tuple[ExitStack, int]] = {}

SESSION_DEFAULTS = {
    # Numeric overflow in an amount must fail the job instead of producing null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # A month-end close generates more classes than the default codegen cache holds, and reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("saldora").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def override_shared_settings(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    """Thread-safe ``override_settings`` for concurrent jobs. The last context to exit reverts all overrides."""
    with _shared_settings_lock:
        restore_stack, ref_count = _shared_settings_by_session.get(
            spark, (ExitStack(), 0)
        )
        restore_stack.enter_context(override_settings(spark, overrides))
        _shared_settings_by_session[spark] = restore_stack, ref_count + 1
    try:
        yield
    finally:
        with _shared_settings_lock:
            restore_stack, ref_count = _shared_settings_by_session.pop(spark)
            if ref_count > 1:
                _shared_settings_by_session[spark] = restore_stack, ref_count - 1
            else:
                restore_stack.close()


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a job and its arguments to a thread pool. Waits for all jobs on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so that small jobs use the cores that a large one leaves idle."""
    with background_jobs(spark) as submit:
        futures = [submit(job, item) for item in items]
        return [future.result() for future in futures]
