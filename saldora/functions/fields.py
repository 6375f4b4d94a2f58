"""Expressions for parsing CSV lines into typed values.

Spark's CSV reader assumes one header and one encoding for all files, applies the schema by position and parses
``1,5`` as 15. Feeds vary from file to file and must reject such values, so lines are split and cast with
these expressions instead. A *field* is the raw text between separators, including any enclosing quotes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'
_INTEGER = "-?[0-9]+"
_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


@dataclass(frozen=True)
class DateFormat:
    """A date format with a four-digit year. Day and month have one or two digits, or exactly two if ``padded``."""

    separator: str
    day_first: bool = False
    padded: bool = False


ISO_DATE = DateFormat("-", padded=True)
YEAR_MONTH_DAY = DateFormat("-")
DAY_MONTH_YEAR = DateFormat("-", day_first=True)
DAY_MONTH_YEAR_DOTTED = DateFormat(".", day_first=True)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of fields, with a fast path for lines without quotes."""
    field_pattern = f"({_QUOTED_FIELD}|[^{separator}]*+){separator}"
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, separator)
    )


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def parse_header_names(line: Column, separator: str) -> Column:
    """Parse a header line into an array of lowercase column names. Whitespace is not trimmed."""
    return F.transform(
        split_fields(line, separator), lambda field: F.lower(unquote(field))
    )


def parse_date(field: Column, date_format: DateFormat) -> Column:
    """Parse a date, returning null if the field does not match the format or is not a valid calendar date."""
    separator = date_format.separator
    text = F.replace(field, F.lit('"'))
    part_patterns = [
        "(?!0000)[0-9]{4}",
        *2 * ["[0-9]{2}" if date_format.padded else "[0-9]{1,2}"],
    ]
    if date_format.day_first:
        part_patterns.reverse()
        month = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
        text = F.concat_ws(
            "-",
            F.substring_index(text, separator, -1),
            month,
            F.substring_index(text, separator, 1),
        )
    return F.when(
        field.rlike(_anchor_field_pattern(f"[{separator}]".join(part_patterns))),
        text.try_cast("date"),
    )


def parse_number(field: Column, number_type: DataType) -> Column:
    """Parse a number, returning null if it is malformed or overflows the type. Decimals round half away from zero."""
    text = F.replace(field, F.lit('"'))
    value = text.try_cast(number_type.simpleString())
    if not isinstance(number_type, DecimalType):
        return F.when(field.rlike(_anchor_field_pattern(_INTEGER)), value)
    # The cast rejects 0E99 as an overflow and would take minutes to round 1E-999999999; treat both as zero.
    has_exponent = field.contains("E") | field.contains("e")
    rounds_to_zero = has_exponent & (
        F.abs(text.try_cast("double")) < 10.0 ** -(number_type.scale + 1)
    )
    return F.when(
        field.rlike(_anchor_field_pattern(_DECIMAL)),
        F.when(rounds_to_zero, Decimal(0)).otherwise(value),
    )


def clean_currency_code(text: Column, artifact: str, length: int = 3) -> Column:
    """Clean a spreadsheet-exported currency code: remove ``artifact``, truncate to ``length``, map ``nan`` to null."""
    return F.nullif(
        F.substring(F.replace(text, F.lit(artifact), F.lit("")), 1, length),
        F.lit("nan"),
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _anchor_field_pattern(pattern: str) -> str:
    return rf'^(?:{pattern}|"{pattern}")\z'
