"""Date expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldora.model.periods import Period


def day(value: date) -> Column:
    """Return a date literal without any time zone conversion."""
    return F.expr(f"DATE '{value}'")


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, the type used for load and log timestamps."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def date_array_lit(dates: Iterable[date]) -> Column:
    return F.expr(f"CAST(array({_format_date_literals(dates)}) AS array<date>)")


def in_period(column: str, period: Period) -> Column:
    return F.expr(
        f"{column} >= DATE '{period.first}' AND {column} <= DATE '{period.last}'"
    )


def in_dates(column: str, dates: Iterable[date]) -> Column:
    """Return a predicate for the given dates that supports partition and Parquet row group pruning."""
    if isinstance(dates, Period):
        return in_period(column, dates)
    unique_dates = sorted(set(dates))
    if not unique_dates:
        return F.lit(False)
    bounding_period = Period.spanning(unique_dates)
    if len(bounding_period) == len(unique_dates):
        return in_period(column, bounding_period)
    return F.expr(f"{column} IN ({_format_date_literals(unique_dates)})")


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month, which serves as the month key."""
    return F.trunc(column, "month")


def is_weekend(column: Column | str) -> Column:
    return F.weekday(column) >= 5


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{value}'" for value in sorted(set(dates)))
