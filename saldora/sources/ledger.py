"""Storage-independent read access to the detail-layer tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saldora.functions.dates import day
from saldora.model import tables
from saldora.model.defaults import OPENING_DATE
from saldora.model.periods import Period
from saldora.model.tables import Table
from saldora.operators.skew import max_broadcast_rows, fits_broadcast


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<table name>.parquet`` with the table's declared schema."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({f.name} AS {f.type.simpleString()}) AS {f.name}"
            for f in table.fields
        )
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    columns = [
        f"CAST(NULL AS {field.type.simpleString()}) AS {field.name}"
        for field in table.fields
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def from_records(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side records, such as a job summary. Arrow avoids starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    rows = [dict(zip(spark_schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct dates in ascending order. Dates have low cardinality, so collecting is safe."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def date_bounds(df: DataFrame, column: str) -> Period | None:
    """Return the period from a column's minimum date to its maximum, or None if it has no dates."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    return None if min_date is None else Period(min_date, max_date)


class MissingSnapshotError(Exception):
    """Raised when a missing source snapshot would make balances start from zero or cause stored ones to be lost."""


class Ledger:
    """The six detail tables. Each is loaded lazily and stays pinned to its state at first access.

    Balances are rolled forward from the source snapshot of ``opening_date``; see ``opening_date_for``.
    """

    def __init__(
        self, reader: Callable[[Table], DataFrame], opening_date: date | None = None
    ) -> None:
        self.read = cache(reader)
        self.opening_date = opening_date
        self._size_checks: dict[tuple[Table, int], bool] = {}
        self._row_counts: dict[Table, int] = {}

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        data_dir: str,
        opening_date: date | None = OPENING_DATE,
    ) -> Ledger:
        return cls(lambda table: read_table(spark, data_dir, table), opening_date)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str = "ds", opening_date: date | None = None
    ) -> Ledger:
        """Create a ledger from tables or views registered in the Spark catalog, in any format."""
        return cls(
            lambda table: conform_to_schema(
                spark.table(f"{database}.{table.name}"), table
            ),
            opening_date,
        )

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Ledger:
        """Return a copy of the ledger with some tables overridden, for example with point-in-time postings."""
        return Ledger(
            lambda table: overrides[table] if table in overrides else self.read(table),
            self.opening_date,
        )

    def reopened(self) -> Ledger:
        """Return a new ledger that reads the current table state. Long-running jobs use one per unit of work."""
        return Ledger(self.read.__wrapped__, self.opening_date)

    def opening_date_for(self, period: Period) -> date:
        """Return ``opening_date`` if it precedes the period, otherwise the latest snapshot date that does."""
        if self.opening_date and self.opening_date < period.first:
            return self.opening_date
        if snapshot_range := date_bounds(
            self.snapshots.where(F.col("on_date") < day(period.first)), "on_date"
        ):
            return snapshot_range.last
        raise MissingSnapshotError(
            f"there is no snapshot before {period.first} to open the balances from"
        )

    def row_count(self, table: Table) -> int:
        """Return a table's row count. The result is cached."""
        if table not in self._row_counts:
            self._row_counts[table] = self.read(table).count()
        return self._row_counts[table]

    def is_small(self, table: Table, growth: int = 1) -> bool:
        """Return whether ``growth`` times the table's row count fits the broadcast limit. The result is cached."""
        if (table, growth) not in self._size_checks:
            self._size_checks[table, growth] = fits_broadcast(self.read(table), growth)
        return self._size_checks[table, growth]

    def broadcast_if_small(
        self, df: DataFrame, table: Table, growth: int = 1
    ) -> DataFrame:
        """Add a broadcast hint to ``df``, which is derived from ``table`` with at most ``growth`` rows per source row.

        If it could exceed the broadcast limit, no hint is added and Spark picks the join from its runtime size.
        """
        return df.hint("broadcast") if self.is_small(table, growth) else df

    def shuffle_if_large(
        self, df: DataFrame, table: Table, growth: int = 1
    ) -> DataFrame:
        """Hint a sort-merge join for ``df`` if ``growth`` times its source table's rows exceeds the broadcast limit.

        Spark estimates size from the table's compressed files, so it could otherwise broadcast millions of rows.
        """
        return (
            df.hint("merge")
            if self.row_count(table) * growth > max_broadcast_rows(df.sparkSession)
            else df
        )

    @property
    def postings(self) -> DataFrame:
        return self.read(tables.POSTINGS)

    @property
    def snapshots(self) -> DataFrame:
        """Closing balances as reported by the source system."""
        return self.read(tables.SNAPSHOTS)

    @property
    def accounts(self) -> DataFrame:
        return self.read(tables.ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.read(tables.CURRENCIES)

    @property
    def rates(self) -> DataFrame:
        return self.read(tables.RATES)

    @property
    def chart(self) -> DataFrame:
        return self.read(tables.CHART)

    def posting_days(self) -> list[date]:
        return distinct_days(self.postings, "oper_date")
