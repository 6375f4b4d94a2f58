"""Type casting and validation rules for feed lines."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.functions.fields import clean_currency_code
from saldora.ingest.feeds import NULL_FIELD_VALUES, Feed
from saldora.operators.headers import ColumnBinding, exceeds_max_length

# In priority order: an invalid line gets the first reason that applies.
REJECT_REASONS = (
    "bad_header",
    "extra_fields",
    "bad_number",
    "missing_required",
    "too_long",
)


@cache
def build_binding(feed: Feed) -> ColumnBinding:
    return ColumnBinding(feed.fields, feed.date_format, NULL_FIELD_VALUES)


def with_typed_columns(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns and ``reason``. Requires ``fields`` and the ``build_binding(feed).layout`` columns.

    An unparseable date becomes null, so it invalidates a line only if the date is required.
    """
    cleaned_codes = {
        name: clean_currency_code(F.col(name), artifact)
        for name, artifact in feed.code_repairs
    }
    return (
        build_binding(feed)
        .read(lines)
        .withColumns(cleaned_codes)
        .withColumn("reason", _reject_reason(feed))
    )


@cache
def _reject_reason(feed: Feed) -> Column:
    conditions = {
        "bad_header": F.col("bad_header"),
        "extra_fields": F.expr("field_count > width"),
        "bad_number": F.col("unreadable_number"),
        "missing_required": F.expr(
            " OR ".join(
                f"{field.name} IS NULL" for field in feed.fields if field.required
            )
        ),
        "too_long": exceeds_max_length(feed.fields),
    }
    return F.coalesce(
        *(F.when(conditions[reason], reason) for reason in REJECT_REASONS)
    )
