"""Pre-load data quality reports on feed files: whether a load would fail and what it would change."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.controls.completeness import count_table_rows
from saldora.ingest.feeds import FEEDS, FILE_KEY, LINE_KEY, Feed
from saldora.ingest.files import FeedFiles
from saldora.ingest.load import LoadResult, Outcome, in_turn, outcome_of
from saldora.ingest.typing_rules import REJECT_REASONS
from saldora.model.tables import Field
from saldora.operators.keyed import deduplicate, union_by_name
from saldora.sources.ledger import Ledger, from_records

_LOAD_KEYS = ["delivery", "feed"]


def build_constraint_report(files: FeedFiles) -> DataFrame:
    """Count lines by validation result, and duplicate keys among valid lines, for each delivery and feed.

    ``repeated_lines`` is valid lines minus distinct keys; ``conflicting_keys`` counts keys whose lines differ.
    """
    loads = _get_known_feed_profiles(files).select(*_LOAD_KEYS)
    line_counts = union_by_name(
        [
            loads,
            *(
                _count_lines_by_reason_and_key(files.typed(feed), feed)
                for feed in FEEDS
            ),
        ]
    )

    def count_lines_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(lines) FILTER (WHERE {condition}), 0)")

    return line_counts.groupBy(*_LOAD_KEYS).agg(
        count_lines_where("true").alias("data_lines"),
        count_lines_where("reason IS NULL").alias("good_lines"),
        *(
            count_lines_where(f"reason = '{reason}'").alias(reason)
            for reason in REJECT_REASONS
        ),
        F.expr(
            "coalesce(sum(lines - 1) FILTER (WHERE conflicting IS NOT NULL), 0)"
        ).alias("repeated_lines"),
        F.count_if("conflicting").alias("conflicting_keys"),
    )


def detect_header_drift(files: FeedFiles) -> DataFrame:
    """Compare each file's header with its feed's schema and list the missing, unknown and duplicate columns."""

    def get_schema_columns(predicate: Callable[[Field], bool]) -> Column:
        names = {
            feed.name: [field.name for field in feed.fields if predicate(field)]
            for feed in FEEDS
        }
        return F.from_json(F.lit(json.dumps(names)), "map<string, array<string>>")[
            F.col("feed")
        ]

    duplicate_names = F.expr(
        "filter(header, (name, index) -> array_position(header, name) <= index)"
    )
    drift_columns = {
        "missing_required": F.array_except(
            get_schema_columns(lambda field: field.required), "header"
        ),
        "missing_optional": F.array_except(
            get_schema_columns(lambda field: not field.required), "header"
        ),
        "unknown_columns": F.array_except(
            "header", get_schema_columns(lambda field: True)
        ),
        "repeated_columns": F.array_distinct(duplicate_names),
    }
    return _get_known_feed_profiles(files).select(
        *FILE_KEY,
        *(F.sort_array(names).alias(label) for label, names in drift_columns.items()),
        "data_lines",
    )


def preview_reload(
    files: FeedFiles, ledger: Ledger, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Dry-run a full load of each delivery and feed, returning its ``outcome`` and its effect on existing rows.

    Only a load with outcome LOADED changes rows. It silently drops rows missing from the delivery, so a partial
    extract shows up as a high ``removed`` count. Duplicate rates resolve to the first line. Postings have no key:
    they are matched one to one by value, so they can be added or removed but never ``changed``. Each delivery
    is compared with the current state of the tables.
    """
    outcomes = predict_load_outcomes(files, feeds)
    diffs = [
        from_records(
            files.lines.sparkSession,
            outcomes,
            "delivery bigint, feed string, outcome string",
        )
    ]
    for feed in feeds:
        accepted = [
            number
            for number, *feed_outcome in outcomes
            if feed_outcome == [feed.name, Outcome.LOADED]
        ]
        lines = files.typed(feed).filter(F.col("delivery").isin(accepted))
        diffs.append(_diff_against_stored(lines, ledger.read(feed.table), feed))
    counts = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("added", "changed", "unchanged")
    )
    return (
        union_by_name(diffs)
        .groupBy(*_LOAD_KEYS)
        .agg(F.max("outcome").alias("outcome"), *counts)
        .join(count_table_rows(ledger), F.expr("feed = table_name"))
        .withColumn(
            "unchanged",
            F.expr(f"if(outcome = '{Outcome.LOADED}', unchanged, row_count)"),
        )
        .selectExpr(
            *_LOAD_KEYS,
            "outcome",
            "added",
            "changed",
            "unchanged",
            "row_count - changed - unchanged AS removed",
        )
    )


def predict_load_outcomes(
    files: FeedFiles, feeds: Sequence[Feed] = FEEDS
) -> list[tuple[int, str, str]]:
    """Return the delivery, feed and outcome of every load, applying the loader's rules without writing a table."""
    reports = {
        (row.delivery, row.feed): row
        for row in build_constraint_report(files).collect()
    }

    def simulate_load(delivery: int, feed: Feed) -> LoadResult:
        row = reports.get((delivery, feed.name))
        counts = (
            (row.data_lines, row.data_lines - row.good_lines, row.repeated_lines)
            if row
            else (0, 0, 0)
        )
        return LoadResult(feed.name, outcome_of(feed, *counts))

    return [
        (delivery.number, result.feed, result.outcome.value)
        for delivery in files.deliveries()
        for result in in_turn(feeds, partial(simulate_load, delivery.number))
    ]


def _diff_against_stored(lines: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``added``, ``changed`` and ``unchanged`` row counts for each distinct incoming row."""
    # Wrap the columns in structs for null-safe equality, which plain columns do not provide.
    join_key = F.struct(*feed.table.key or feed.columns).alias("identity")
    row = F.struct(*feed.columns)
    if feed.table.key:
        new = deduplicate(
            lines.select(*LINE_KEY, join_key, row.alias("new")),
            [*_LOAD_KEYS, "identity"],
            LINE_KEY,
        )
        return new.join(
            stored.select(join_key, row.alias("old")), "identity", "left"
        ).selectExpr(
            *_LOAD_KEYS,
            "bigint(old IS NULL) AS added",
            "bigint(old IS NOT NULL AND old != new) AS changed",
            "bigint(old <=> new) AS unchanged",
        )
    new = lines.groupBy(*_LOAD_KEYS, join_key).agg(F.count("*").alias("delivered"))
    return (
        new.join(stored.groupBy(join_key).count(), "identity", "left")
        .withColumn("unchanged", F.expr("least(delivered, coalesce(count, 0))"))
        .selectExpr(
            *_LOAD_KEYS, "delivered - unchanged AS added", "0L AS changed", "unchanged"
        )
    )


def _get_known_feed_profiles(files: FeedFiles) -> DataFrame:
    return files.profiles.rows.filter(F.col("feed").isin([feed.name for feed in FEEDS]))


def _count_lines_by_reason_and_key(typed_lines: DataFrame, feed: Feed) -> DataFrame:
    """Count lines per reject reason and key. ``conflicting`` is set only for the keys of valid lines."""
    line_count = F.count("*").alias("lines")
    if not feed.table.key:
        return typed_lines.groupBy(*_LOAD_KEYS, "reason").agg(line_count)
    distinct_rows = typed_lines.groupBy(*_LOAD_KEYS, "reason", *feed.columns).agg(
        line_count
    )
    return (
        distinct_rows.groupBy(*_LOAD_KEYS, "reason", *feed.table.key)
        .agg(
            F.sum("lines").alias("lines"),
            F.expr("if(reason IS NULL, count(*) > 1, NULL) AS conflicting"),
        )
        .drop(*feed.table.key)
    )
