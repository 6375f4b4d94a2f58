"""Operators for slowly changing dimensions (SCD Type 2) and other rows with date validity intervals.

A version is valid from its start date to its end date, inclusive; a null end date is open-ended. Versions of an
entity have distinct start dates but may overlap, nest or leave gaps. The *effective* version on a date is the
valid one with the latest start date. Windows partitioned by entity are safe at any scale, since an entity has
at most one version per day.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.dates import day, date_array_lit
from saldora.model.periods import Period

# Start with the version's own interval, then fill the remaining uncovered dates from each enclosing version.
_EFFECTIVE_INTERVALS_SQL = """
    aggregate(
        if(valid_to >= governs_until, array(), reverse(filter(enclosing, older -> older.valid_to > valid_to))),
        array(struct(valid_from, least(valid_to, governs_until) AS valid_to, version)),
        (done, older) -> if(
            element_at(done, -1).valid_to >= least(older.valid_to, governs_until),
            done,
            done || array(struct(
                element_at(done, -1).valid_to + 1 AS valid_from,
                least(older.valid_to, governs_until) AS valid_to,
                older.version AS version))))
"""


@dataclass(frozen=True)
class Versioning:
    """Names of the entity key and validity date columns of a versioned table."""

    key: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"

    @property
    def last_day(self) -> str:
        return f"coalesce({self.end}, DATE '{date.max}')"

    def valid_on(self, date_column: str) -> Column:
        return F.expr(f"{date_column} BETWEEN {self.start} AND {self.last_day}")


def versions_as_of(
    versions: DataFrame, versioning: Versioning, dates: Iterable[date]
) -> DataFrame:
    """Return each entity's effective version, if any, for each ``on_date`` in a small set of dates."""
    latest_first = Window.partitionBy(versioning.key, "on_date").orderBy(
        F.desc(versioning.start)
    )
    return (
        versions.withColumn("on_date", F.explode(date_array_lit(dates)))
        .filter(versioning.valid_on("on_date"))
        .withColumn("_rank", F.row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def build_timeline(
    versions: DataFrame,
    versioning: Versioning,
    attributes: Sequence[str],
    period: Period | None = None,
) -> DataFrame:
    """Build non-overlapping ``valid_from``/``valid_to`` intervals with the attributes effective in each.

    A fact matches at most one timeline row, so overlapping versions cannot cause join fan-out.
    Each version is effective until the next one starts. If it ends before that, the remaining dates
    fall back to the earlier versions that enclose it, newest first.
    """
    source_intervals = versions.selectExpr(
        versioning.key,
        f"{versioning.start} AS valid_from",
        f"{versioning.last_day} AS valid_to",
        f"struct({', '.join(attributes)}) AS version",
    ).filter("valid_from <= valid_to")
    if period is not None:
        source_intervals = source_intervals.filter(
            f"valid_from <= DATE '{period.last}' AND valid_to >= DATE '{period.first}'"
        )
        source_intervals = source_intervals.withColumn(
            "valid_to", F.least("valid_to", day(period.last))
        )
    by_start = Window.partitionBy(versioning.key).orderBy("valid_from")
    preceding_rows = by_start.rowsBetween(Window.unboundedPreceding, -1)
    # Only a version that ends after the next one can become effective again. These are rare, so the list stays small.
    fallback_version = F.expr("if(valid_to > next_end, (valid_to, version), NULL)")
    intervals = (
        source_intervals.withColumns(
            {
                "governs_until": F.expr("lead(valid_from - 1)").over(by_start),
                "next_end": F.lead("valid_to").over(by_start),
            }
        )
        .withColumn("enclosing", F.collect_list(fallback_version).over(preceding_rows))
        .selectExpr(versioning.key, f"inline({_EFFECTIVE_INTERVALS_SQL})")
        .selectExpr(versioning.key, "valid_from", "valid_to", "version.*")
    )
    return intervals if period is None else clip_to_period(intervals, period)


def interval_contains(date_column: str) -> Column:
    """Return a range join condition that is true when ``date_column`` falls within the validity interval."""
    return F.expr(f"{date_column} BETWEEN valid_from AND valid_to")


def clip_to_period(intervals: DataFrame, period: Period) -> DataFrame:
    """Clip intervals to the period, dropping those entirely outside it."""
    return intervals.withColumns(
        {
            "valid_from": F.greatest("valid_from", day(period.first)),
            "valid_to": F.least("valid_to", day(period.last)),
        }
    ).filter("valid_from <= valid_to")


def expand_to_days(intervals: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Explode each interval into one row per date in ``dates`` that it contains, stored in ``on_date``."""
    unique_dates = set(dates)
    if unique_dates and len(span := Period.spanning(unique_dates)) == len(unique_dates):
        daily = clip_to_period(intervals, span).withColumn(
            "on_date", F.explode(F.sequence("valid_from", "valid_to"))
        )
    else:
        daily = intervals.withColumn(
            "on_date", F.explode(date_array_lit(unique_dates))
        ).filter(interval_contains("on_date"))
    return daily.drop("valid_from", "valid_to")


def with_island_start(
    intervals: DataFrame, key: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Add ``run_start``, the start date of each island of an entity's contiguous intervals with equal attributes."""
    by_start = Window.partitionBy(key).orderBy("valid_from")
    expected_next = F.struct(F.expr("valid_to + 1 AS valid_from"), *attributes)
    flagged = intervals.withColumn(
        "_continues",
        F.lag(expected_next).over(by_start) == F.struct("valid_from", *attributes),
    )
    run_start = F.expr("max(if(_continues, NULL, valid_from))").over(
        by_start.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn("run_start", run_start).drop("_continues")


def merge_adjacent(
    intervals: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge adjacent intervals that have the same key and attributes."""
    return (
        with_island_start(intervals, key, attributes)
        .groupBy(key, "run_start", *attributes)
        .agg(F.max("valid_to").alias("valid_to"))
        .select(key, F.col("run_start").alias("valid_from"), "valid_to", *attributes)
    )


def find_interval_errors(versions: DataFrame, versioning: Versioning) -> DataFrame:
    """Return versions that end before they start, overlap earlier ones or follow a gap, with the affected day count."""
    start = F.col(versioning.start)
    end = F.expr(versioning.last_day)
    preceding_rows = (
        Window.partitionBy(versioning.key)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_to = F.col("_covered_to")

    def build_error(problem: str, day_count: Column) -> Column:
        return F.struct(
            F.lit(problem).alias("problem"), day_count.cast("bigint").alias("days")
        )

    interval_error = (
        F.when(end < start, build_error("inverted", F.datediff(start, end)))
        .when(
            start <= covered_to,
            build_error("overlap", F.datediff(F.least(end, covered_to), start) + 1),
        )
        .when(
            F.datediff(start, covered_to) > 1,
            build_error("gap", F.datediff(start, covered_to) - 1),
        )
    )
    return (
        versions.withColumn(
            "_covered_to", F.max(F.when(start <= end, end)).over(preceding_rows)
        )
        .withColumn("_fault", interval_error)
        .filter("_fault IS NOT NULL")
        .select(
            F.col(versioning.key).alias("entity_key"),
            start.alias("start_date"),
            F.col(versioning.end).alias("end_date"),
            "_fault.*",
        )
    )
