"""Map CSV fields to named columns when each file has its own header.

A first pass aggregates each file into one *profile* row that holds its header. Joining the profiles back lets
every task parse its lines independently, so a large file is never collected into a single partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.functions.fields import DateFormat, parse_date, parse_number, unquote
from saldora.model.tables import DATE, TEXT, Field
from saldora.operators.skew import max_broadcast_rows, lookup_join, repartition_if_small
from saldora.operators.staging import materialize_with_metrics

_QUOTED_EMPTY = '""'


@dataclass(frozen=True)
class FileProfiles:
    """One materialized row per file, with its ``data_lines`` count and any other per-file metadata."""

    rows: DataFrame
    file_key: Sequence[str]
    small: bool
    line_count: int

    @classmethod
    def store(cls, df: DataFrame, file_key: Sequence[str]) -> FileProfiles:
        # Header length is unbounded, so the broadcast size check counts one extra row per 100 characters.
        weighted_row_count = F.expr(
            "coalesce(sum(1 + length(to_json(struct(*))) / 100), 0)"
        )
        materialized, metrics = materialize_with_metrics(
            df, weight=weighted_row_count, lines=F.expr("coalesce(sum(data_lines), 0)")
        )
        return cls(
            materialized,
            file_key,
            metrics["weight"] <= max_broadcast_rows(df.sparkSession),
            metrics["lines"],
        )

    def attach(self, lines: DataFrame, *columns: Column | str) -> DataFrame:
        """Join the given profile columns onto each line by file key."""
        return lookup_join(
            lines,
            self.rows.select(*self.file_key, *columns),
            self.file_key,
            "inner",
            small=self.small,
        )

    def data_lines(self, lines: DataFrame, *columns: Column | str) -> DataFrame:
        """Like ``attach``, but keep only lines after ``header_no`` and repartition small inputs for parallel parsing."""
        joined = self.attach(
            repartition_if_small(lines, self.line_count), "header_no", *columns
        )
        return joined.filter("line_no > header_no")


@dataclass(frozen=True)
class ColumnBinding:
    """Parses each line's ``fields`` into the declared columns. Values listed in ``missing`` are read as null."""

    columns: Sequence[Field]
    date_format: DateFormat
    missing: Sequence[str]

    @property
    def misfit(self) -> str:
        """SQL predicate that is true if ``header`` contains an unknown or duplicate column name."""
        return f"size(array_intersect(header, {self._names})) < size(header)"

    @property
    def _names(self) -> str:
        return f"array({', '.join(repr(column.name) for column in self.columns)})"

    @cached_property
    def layout(self) -> list[Column]:
        """Expressions that map a file's ``header`` to the declared columns.

        ``width`` is the header's field count, ``bad_header`` flags an unknown or duplicate name, and
        ``positions`` holds the zero-based index of each column, or -1 if the file does not have it.
        """
        return [
            F.expr("size(header) AS width"),
            F.expr(f"{self.misfit} AS bad_header"),
            F.expr(
                f"transform({self._names}, name -> int(array_position(header, name)) - 1) AS positions"
            ),
        ]

    def read(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns and ``field_count`` to lines that have ``fields`` and their file's ``layout``.

        A column is null if the file does not have it, the line is too short, or the field is a null marker or
        fails to parse. A parse failure also sets ``unreadable_number`` or ``unreadable_date``.
        """
        raw_fields = (
            f"get(fields, positions[{i}]) AS {column.name}_field"
            for i, column in enumerate(self.columns)
        )
        return (
            lines.selectExpr("*", *raw_fields)
            .withColumns(self._values)
            .withColumns(self._faults)
        )

    @cached_property
    def _values(self) -> dict[str, Column]:
        # The lambda excludes this projection from whole-stage codegen, which would put all the parsing in one
        # method, too large for the JIT compiler and three times slower. Expression codegen splits it into small ones.
        field_count = F.expr("transform(array(size(fields)), size -> size)[0]")
        return {"field_count": field_count} | {
            column.name: self._value(column) for column in self.columns
        }

    def _value(self, column: Field) -> Column:
        raw_field = F.col(f"{column.name}_field")
        if column.type == TEXT:
            return F.when(F.expr(_not_in_sql(column, self.missing)), unquote(raw_field))
        return (
            parse_date(raw_field, self.date_format)
            if column.type == DATE
            else parse_number(raw_field, column.type)
        )

    @cached_property
    def _faults(self) -> dict[str, Column]:
        def has_parse_error(columns: Iterable[Field]) -> Column:
            conditions = (
                f"{c.name} IS NULL AND {_not_in_sql(c, [*self.missing, _QUOTED_EMPTY])}"
                for c in columns
            )
            return F.expr(f"({' OR '.join(['false', *conditions])}) IS TRUE")

        return {
            "unreadable_number": has_parse_error(
                column for column in self.columns if column.type not in (TEXT, DATE)
            ),
            "unreadable_date": has_parse_error(
                column for column in self.columns if column.type == DATE
            ),
        }


def exceeds_max_length(columns: Sequence[Field]) -> Column:
    """Return a predicate that is true if any string column exceeds its ``max_length``, counted in code points."""
    return F.expr(
        " OR ".join(
            [
                "false",
                *(
                    f"length({c.name}) > {c.max_length}"
                    for c in columns
                    if c.max_length
                ),
            ]
        )
    )


def select_parsed(
    lines: DataFrame, source_columns: Sequence[str], parsed_columns: Sequence[str]
) -> DataFrame:
    """Select columns so that each line is parsed only once, regardless of later filters on ``parsed_columns``.

    Catalyst pushes a filter through projections by inlining their expressions, which here would split and
    parse a line once per field reference. Wrapping the columns in a generator blocks this predicate pushdown.
    """
    return lines.selectExpr(
        *source_columns, f"inline(array(struct({', '.join(parsed_columns)})))"
    )


def _not_in_sql(column: Field, values: Sequence[str]) -> str:
    return f"{column.name}_field NOT IN ({', '.join(map(repr, values))})"
