"""Tests that compare the validity interval operators with a day-by-day reference implementation."""

from __future__ import annotations

from hypothesis import example, given, settings
from hypothesis import strategies as st

from saldora import Period
from saldora.marts.dimensions import CURRENCY_VERSIONS
from saldora.model.tables import CURRENCIES
from saldora.operators.versions import (
    versions_as_of,
    find_interval_errors,
    merge_adjacent,
    expand_to_days,
    build_timeline,
)
from tests.support import create_df, jan, collect_sorted_rows

CALENDAR = Period(jan(0), jan(32))

# (entity, start) -> (end, code)
history_strategy = st.dictionaries(
    st.tuples(st.integers(1, 4), st.integers(0, 30)),
    st.tuples(st.none() | st.integers(0, 30), st.sampled_from(["a", "b", None])),
    max_size=50,
)
NESTED_INTERVALS = {(1, start): (30 - start, "ab"[start % 2]) for start in range(15)}


def create_versions_df(spark, history):
    rows = [
        (key, jan(start), None if end is None else jan(end), code, None)
        for (key, start), (end, code) in history.items()
    ]
    return create_df(spark, CURRENCIES, rows)


def reference_daily_versions(history, days):
    effective_codes = {}
    for (key, start), (end, code) in sorted(history.items()):
        effective_codes |= {
            (key, day): code
            for day in days
            if jan(start) <= day and (end is None or day <= jan(end))
        }
    return sorted((*key_and_day, code) for key_and_day, code in effective_codes.items())


def collect_daily_rows(df):
    return collect_sorted_rows(df, "currency_rk", "on_date", "currency_code")


@settings(max_examples=12, deadline=None, derandomize=True)
@given(history_strategy)
@example(NESTED_INTERVALS)
def test_as_of_lookup_and_timeline_select_valid_version_with_latest_start(
    spark, history
):
    versions_df = create_versions_df(spark, history)
    week = Period(jan(10), jan(16))
    expected = reference_daily_versions(history, CALENDAR)
    assert (
        collect_daily_rows(versions_as_of(versions_df, CURRENCY_VERSIONS, CALENDAR))
        == expected
    )
    assert (
        collect_daily_rows(
            expand_to_days(
                build_timeline(versions_df, CURRENCY_VERSIONS, ["currency_code"]),
                CALENDAR,
            )
        )
        == expected
    )
    clipped_df = build_timeline(versions_df, CURRENCY_VERSIONS, ["currency_code"], week)
    assert collect_daily_rows(
        expand_to_days(clipped_df, CALENDAR)
    ) == reference_daily_versions(history, week)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(history_strategy)
@example(NESTED_INTERVALS)
def test_merge_adjacent_preserves_daily_values_and_removes_redundant_splits(
    spark, history
):
    intervals_df = build_timeline(
        create_versions_df(spark, history), CURRENCY_VERSIONS, ["currency_code"]
    )
    merged_df = merge_adjacent(intervals_df, "currency_rk", ["currency_code"])
    assert collect_daily_rows(
        expand_to_days(merged_df, CALENDAR)
    ) == reference_daily_versions(history, CALENDAR)
    rows = collect_sorted_rows(merged_df)
    for (key, _, end, code), (next_key, next_start, _, next_code) in zip(
        rows, rows[1:]
    ):
        assert (key, code) != (next_key, next_code) or (next_start - end).days > 1


def test_timeline_handles_decades_of_daily_versions_for_one_entity(spark):
    history = {(1, 2 * start): (2 * start, "b") for start in range(1, 20_000)} | {
        (1, 0): (None, "a")
    }
    assert (
        build_timeline(
            create_versions_df(spark, history), CURRENCY_VERSIONS, ["currency_code"]
        ).count()
        == 2 * len(history) - 1
    )


def test_detects_overlaps_gaps_and_inverted_intervals(spark):
    end_by_start = {1: 10, 5: 7, 11: 12, 14: 9, 16: None, 20: 21}
    versions_df = create_versions_df(
        spark, {(1, start): (end, "a") for start, end in end_by_start.items()}
    )
    errors_df = find_interval_errors(versions_df, CURRENCY_VERSIONS)
    assert collect_sorted_rows(errors_df, "start_date", "problem", "days") == [
        (jan(5), "overlap", 3),
        (jan(14), "inverted", 5),
        (jan(16), "gap", 3),
        (jan(20), "overlap", 2),
    ]
