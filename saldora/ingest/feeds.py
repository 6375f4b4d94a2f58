"""Definitions of the six feeds. Each feed takes its columns, types and constraints from its target table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import BinaryType

from saldora.functions.fields import (
    DAY_MONTH_YEAR,
    DAY_MONTH_YEAR_DOTTED,
    YEAR_MONTH_DAY,
    DateFormat,
)
from saldora.model import tables
from saldora.model.tables import BIGINT, TEXT, Field, Table

SEPARATOR = ";"

# Strings that represent null in feed files, quoted or unquoted.
NULL_MARKERS = ("", "NaN", "nan", "NULL", "null", "N/A", "n/a", "NA", "None")
NULL_FIELD_VALUES = (*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS))

# Populated at load time; no feed supplies this column.
LOAD_TIMESTAMP_COLUMN = "loaded_at"

FILE_KEY = ("delivery", "feed", "file_no")
LINE_KEY = (*FILE_KEY, "line_no")
LINEAGE_FIELDS = (
    Field("delivery", BIGINT),
    Field("file_no", BIGINT),
    Field("line_no", BIGINT),
)

# Raw archive of received files: one row per line, with the original bytes.
FEED_LINES = Table(
    "raw",
    "feed_lines",
    (
        Field("delivery", BIGINT),
        Field("feed", TEXT),
        Field("file_no", BIGINT),
        Field("line_no", BIGINT),
        Field("line_bytes", BinaryType()),
    ),
    key=LINE_KEY,
)


@dataclass(frozen=True)
class Feed:
    """A feed's target table and parsing options.

    ``code_repairs`` pairs a column with the substring to remove from it. With ``keeps_first``, duplicate keys
    do not fail the load: the first line for each key is kept."""

    table: Table
    date_format: DateFormat = YEAR_MONTH_DAY
    code_repairs: tuple[tuple[str, str], ...] = ()
    keeps_first: bool = False

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def fields(self) -> list[Field]:
        return [
            field for field in self.table.fields if field.name != LOAD_TIMESTAMP_COLUMN
        ]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def loaded_table(self) -> Table:
        """The table written by a full load, with a count of dropped duplicates if the feed is deduplicated."""
        return (
            self.table.extended(Field("repeats_dropped", BIGINT))
            if self.keeps_first
            else self.table
        )

    @property
    def merged_table(self) -> Table:
        """The table written by merges, with source-line lineage columns that are null for rows never merged."""
        return self.table.extended(*LINEAGE_FIELDS)


ACCOUNT_FEED = Feed(tables.ACCOUNTS)
CURRENCY_FEED = Feed(
    tables.CURRENCIES, code_repairs=(("currency_code", ".0"), ("code_iso_char", "\x98"))
)
RATE_FEED = Feed(tables.RATES, keeps_first=True)
CHART_FEED = Feed(tables.CHART)
POSTING_FEED = Feed(tables.POSTINGS, DAY_MONTH_YEAR)
BALANCE_FEED = Feed(tables.SNAPSHOTS, DAY_MONTH_YEAR_DOTTED)

# In load order: dimensions before the facts that reference them.
FEEDS = (ACCOUNT_FEED, CURRENCY_FEED, RATE_FEED, CHART_FEED, POSTING_FEED, BALANCE_FEED)
KEYED_FEEDS = tuple(feed for feed in FEEDS if feed.table.key)
