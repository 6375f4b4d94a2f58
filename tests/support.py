"""Shared test helpers for building small tables from Python rows and comparing query results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from saldora import Ledger, Period, Warehouse
from saldora.functions.accounts import ASSET, LIABILITY
from saldora.model import tables
from saldora.model.tables import Table
from saldora.operators.skew import BROADCAST_ROWS_SETTING, SLICE_ROWS_SETTING
from saldora.runlog.summary import runs_from_events

OPEN_END_DATE = date(2050, 12, 31)

# Force the large-table code paths on small data: disable broadcast joins and split skewed keys.
LARGE_TABLE_CONF = {
    BROADCAST_ROWS_SETTING: 0,
    SLICE_ROWS_SETTING: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_SQL_TO_SPARK_TYPE = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def jan(day: int) -> date:
    """Return the given day of January 2018, rolling over so that 0 is 2017-12-31 and 32 is 2018-02-01."""
    return date(2017, 12, 31) + timedelta(days=day)


def make_posting(
    oper_date: date,
    debit_key: int,
    credit_key: int,
    amount=1,
    credit_amount=...,
    loaded_at: datetime | None = None,
) -> tuple:
    credit_amount = amount if credit_amount is ... else credit_amount
    return (
        oper_date,
        credit_key,
        debit_key,
        credit_amount,
        amount,
        loaded_at or datetime.combine(oper_date, time(12)),
    )


def make_account(
    key: int,
    start=jan(-30),
    end=OPEN_END_DATE,
    kind=ASSET,
    ledger="30102",
    currency=1,
    code="643",
) -> tuple:
    return (start, end, key, f"{ledger}{code}{key:012}", kind, currency, code)


def make_chart_entry(
    ledger: int,
    chapter: str | None = ASSET,
    start=date(2010, 1, 1),
    end=None,
    **extra_fields,
) -> dict:
    return {
        "ledger_account": ledger,
        "chapter": chapter,
        "start_date": start,
        "end_date": end,
        **extra_fields,
    }


JANUARY = Period(jan(1), jan(31))

# Account 3 has a validity gap on 2 January, 4 opens on 1 January, 5 uses a Latin "A" as its type
# and 6 is missing from the accounts table.
SMALL_BANK_DATA = {
    tables.ACCOUNTS: [
        make_account(1),
        make_account(2, kind=LIABILITY, ledger="30111", currency=2, code="840"),
        make_account(3, jan(1), jan(1), LIABILITY, "30111", code="810"),
        make_account(3, jan(3), OPEN_END_DATE, LIABILITY, "30111", code="810"),
        make_account(4, jan(1), ledger="30114", currency=2, code="840"),
        make_account(5, kind="A", ledger="99999"),
    ],
    tables.SNAPSHOTS: [
        (jan(0), key, currency, balance)
        for key, currency, balance in [
            (1, 1, 1000),
            (2, 2, 10),
            (3, 1, 70),
            (4, 2, 5),
            (5, 1, 9),
            (6, 1, 3),
        ]
    ],
    tables.RATES: [(jan(0), jan(0), 2, 50, "840"), (jan(1), jan(31), 2, 60, "840")],
    tables.CHART: [
        make_chart_entry(30102),
        make_chart_entry(30111),
        make_chart_entry(30114),
    ],
    tables.POSTINGS: [
        make_posting(jan(1), 1, 2, 120, 2),
        make_posting(jan(2), 2, 1, 1, 60),
        make_posting(jan(3), 5, 3, 30),
    ],
}


def create_arrow_table(table: Table, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in column order or dicts with a subset of the columns.

    Values for decimal columns may be numbers or strings.
    """
    decimal_columns = {
        field.name for field in table.fields if isinstance(field.type, DecimalType)
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    typed_records = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in r.items()
        }
        for r in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(table.schema))


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def create_ledger(
    spark: SparkSession,
    rows_by_table: Mapping[Table, Iterable],
    opening_date: date | None = None,
) -> Ledger:
    return Ledger(
        lambda table: create_df(spark, table, rows_by_table.get(table, ())),
        opening_date,
    )


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    return _sort_rows(df.select(*columns or "*").collect())


def get_logged_runs(warehouse: Warehouse, *columns: str) -> list[tuple]:
    """Return the selected columns for each logged run, ordered by start time."""
    runs_df = runs_from_events(warehouse.read_journal(tables.LOG_EVENTS)).orderBy(
        "start_time", "message"
    )
    return [tuple(row) for row in runs_df.select(*columns).collect()]


class Stop(Exception):
    """Raised to simulate a crash at a specific point."""


def inject_failure_once(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    method_name: str,
    predicate: Callable[..., bool],
) -> None:
    """Patch a method to raise ``Stop`` instead of running, the first time its arguments satisfy ``predicate``."""
    original = getattr(target, method_name)
    failure_pending = [True]

    def fail_once(*args, **kwargs):
        if failure_pending and predicate(*args):
            failure_pending.clear()
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, fail_once)


def list_data_files(warehouse: Warehouse, table: Table) -> set[Path]:
    return set(Path(warehouse.location(table)).rglob("*.parquet"))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = _sort_rows((actual_counts - expected_counts).elements())
    missing = _sort_rows((expected_counts - actual_counts).elements())
    all_close = len(unexpected) == len(missing) and all(
        all(map(_is_close, a, b)) for a, b in zip(unexpected, missing)
    )
    assert (
        all_close
    ), f"{len(unexpected)} surplus rows, as {unexpected[:3]}; {len(missing)} missing, as {missing[:3]}"


def _to_hashable(row: Sequence) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
        if both_floats
        else left == right
    )
