"""Run event logging. The log is append-only, so a failure is recorded even though the run's writes are rolled back."""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from saldora.model.tables import LOG_EVENTS, Table
from saldora.sources.warehouse import Warehouse

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Message prefixes for daily mart runs, followed by the business date.
COMPUTED_FOR = "computed for "
OPENED_ON = "opened on "
# Message prefixes for runs that may have changed any row of their table, followed by the source.
LOADED_FROM = "load from "
MERGED_FROM = "merge from "
STREAM_BATCH = "stream batch "


@dataclass
class Run:
    """A run in progress. The job sets ``rows`` and may update ``message`` before it finishes."""

    message: str
    rows: int | None = None
    run_id: int = field(default_factory=lambda: secrets.randbits(63))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used for log and load timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@contextmanager
def logged_runs(
    warehouse: Warehouse, table: Table, messages: Sequence[str]
) -> Iterator[list[Run]]:
    """Log one run per message for work processed in a single batch, such as the dates in a range.

    STARTED is written on entry and SUCCESS on exit. Exceptions are logged as FAILED and re-raised.
    """
    runs = [Run(message) for message in messages]

    def write_events(status: str, error_suffix: str = "") -> None:
        common_fields = {
            "table_name": table.qualified_name,
            "status": status,
            "logged_at": utc_now(),
        }
        warehouse.append_records(
            LOG_EVENTS,
            [
                {
                    "run_id": run.run_id,
                    **common_fields,
                    "rows_loaded": run.rows,
                    "message": run.message + error_suffix,
                }
                for run in runs
            ],
        )

    write_events(STARTED)
    try:
        yield runs
    except BaseException as error:
        for run in runs:
            run.rows = 0
        write_events(FAILED, f" failed: {type(error).__name__}: {error}")
        raise
    write_events(SUCCESS)


@contextmanager
def logged_run(warehouse: Warehouse, table: Table, message: str) -> Iterator[Run]:
    with logged_runs(warehouse, table, [message]) as (run,):
        yield run
