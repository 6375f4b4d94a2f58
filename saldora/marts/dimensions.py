"""Point-in-time lookups in the account and currency dimensions and the chart of accounts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.accounts import is_rouble, ledger_account
from saldora.functions.dates import date_array_lit
from saldora.model.periods import Period
from saldora.model.tables import ACCOUNTS, CHART, CURRENCIES
from saldora.operators.skew import (
    HotKeys,
    hot_key_sample_fraction,
    join_on,
    lookup_join,
)
from saldora.operators.staging import materialize
from saldora.operators.versions import (
    Versioning,
    interval_contains,
    versions_as_of,
    merge_adjacent,
    build_timeline,
)
from saldora.sources.ledger import Ledger, distinct_days

ACCOUNT_VERSIONS = Versioning("account_rk")
CURRENCY_VERSIONS = Versioning("currency_rk")
RATE_VERSIONS = Versioning("currency_rk")
CHART_VERSIONS = Versioning("ledger_account", "start_date", "end_date")

# Each version starts one interval and, when it ends, at most one more for an overlapping version that resumes.
_MAX_INTERVALS_PER_VERSION = 2


def account_versions(ledger: Ledger) -> DataFrame:
    """Return the account dimension with ``ledger_account`` added to each version."""
    return ledger.accounts.withColumn("ledger_account", ledger_account())


def accounts_on(ledger: Ledger, days: Iterable[date]) -> DataFrame:
    """Return the account versions valid on each given day. Intended for a small number of days."""
    return versions_as_of(account_versions(ledger), ACCOUNT_VERSIONS, days)


def account_intervals(
    ledger: Ledger, attributes: Sequence[str], period: Period | None = None
) -> DataFrame:
    return build_timeline(
        account_versions(ledger), ACCOUNT_VERSIONS, attributes, period
    )


def account_change_intervals(
    ledger: Ledger, attributes: Sequence[str], days: Sequence[date]
) -> DataFrame:
    """Return account intervals for joining to legs on ``days``.

    The join compares each leg with every interval of its account, so adjacent unchanged intervals are merged.
    """
    intervals = account_intervals(
        ledger, attributes, Period.spanning(days) if days else None
    )
    return merge_adjacent(intervals, "account_rk", attributes)


def account_history(ledger: Ledger) -> DataFrame:
    """Return the account dimension with overlaps resolved and adjacent unchanged versions merged."""
    attributes = ["account_number", "char_type", "currency_rk", "currency_code"]
    return merge_adjacent(
        account_intervals(ledger, attributes), "account_rk", attributes
    )


def with_account_attributes(
    account_days: DataFrame,
    ledger: Ledger,
    attributes: Sequence[str],
    how: str = "left",
    period: Period | None = None,
) -> DataFrame:
    """Add account attributes as of ``on_date``. Intended for inputs with few rows per account and day."""
    intervals = ledger.shuffle_if_large(
        account_intervals(ledger, attributes, period),
        ACCOUNTS,
        _MAX_INTERVALS_PER_VERSION,
    )
    return join_on(
        account_days, intervals, ["account_rk"], how, interval_contains("on_date")
    )


class LegProfile(NamedTuple):
    """Statistics from a single pass over legs: their distinct ``days`` and the ``hot`` account keys on any side."""

    days: list[date]
    hot: HotKeys

    @classmethod
    def of(cls, legs: DataFrame, prefixes: Sequence[str] = ("",)) -> LegProfile:
        account_cols = [f"{prefix}account_rk" for prefix in prefixes]
        accounts = legs.select(
            "oper_date", F.explode(F.array(*account_cols)).alias("account_rk")
        )
        # Null out the account key of unsampled legs instead of dropping them, so that every day is still counted.
        sample_fraction = hot_key_sample_fraction(legs.sparkSession)
        sampled = accounts.withColumn(
            "account_rk", F.when(F.rand(0) < sample_fraction, F.col("account_rk"))
        )
        counts = materialize(sampled.groupBy(*sampled.columns).count())
        hot_keys = HotKeys.from_counts(
            counts, ["account_rk"], F.col("count") / sample_fraction
        )
        return cls(distinct_days(counts, "oper_date"), hot_keys)


def with_leg_account_attributes(
    legs: DataFrame,
    ledger: Ledger,
    attributes: Sequence[str],
    how: str = "left",
    prefixes: Sequence[str] = ("",),
    profile: LegProfile | None = None,
) -> DataFrame:
    """Add account attributes as of ``oper_date`` to legs that may be heavily skewed by account.

    Runs one lookup per prefix, joining on ``<prefix>account_rk`` and adding ``<prefix><attribute>``. If the
    dimension is too large to broadcast, this takes an extra pass over the legs unless ``profile`` is given.
    """
    can_broadcast = ledger.is_small(ACCOUNTS, _MAX_INTERVALS_PER_VERSION)
    days, hot_keys = profile or (
        ([], None) if can_broadcast else LegProfile.of(legs, prefixes)
    )
    intervals = account_change_intervals(ledger, attributes, days)
    joined = legs
    for prefix in prefixes:
        lookup = intervals.withColumnsRenamed(
            {name: prefix + name for name in ("account_rk", *attributes)}
        )
        joined = lookup_join(
            joined,
            lookup,
            [f"{prefix}account_rk"],
            how,
            interval_contains("oper_date"),
            small=can_broadcast,
            hot=hot_keys,
        )
        joined = joined.drop("valid_from", "valid_to")
    return joined


def with_currency_iso_code(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``code_iso_char`` from the currency version valid on ``on_date``."""
    iso_codes = build_timeline(ledger.currencies, CURRENCY_VERSIONS, ["code_iso_char"])
    iso_codes = ledger.broadcast_if_small(iso_codes, CURRENCIES, growth=2)
    return join_on(
        df, iso_codes, ["currency_rk"], "left", interval_contains("on_date")
    ).drop("valid_from", "valid_to")


def chart_ledger_accounts(ledger: Ledger) -> DataFrame:
    """Return the chart's distinct ``ledger_account`` values as strings, regardless of validity dates."""
    return ledger.chart.select(F.col("ledger_account").cast("string")).distinct()


def chart_on(ledger: Ledger, days: Iterable[date]) -> DataFrame:
    """Return one chart entry per ledger account and day: the one valid on that day, or else the latest.

    Deduplicating prevents a ledger account with several versions from double-counting its accounts.
    """
    is_valid = CHART_VERSIONS.valid_on("on_date")
    rank_window = Window.partitionBy("ledger_account", "on_date").orderBy(
        is_valid.desc(), F.desc("start_date")
    )
    return (
        ledger.chart.withColumn("on_date", F.explode(date_array_lit(days)))
        .withColumn("_rank", F.row_number().over(rank_window))
        .filter("_rank = 1")
        .drop("_rank")
        .withColumn("ledger_account", F.col("ledger_account").cast("string"))
    )


def open_accounts(ledger: Ledger, on_date: date) -> DataFrame:
    """Return the accounts open on a date, enriched with chart of accounts and currency attributes."""
    chart = chart_on(ledger, [on_date]).select(
        "ledger_account",
        "chapter",
        "ledger_account_name",
        "characteristic",
        "start_date",
    )
    accounts = with_currency_iso_code(accounts_on(ledger, [on_date]), ledger)
    return accounts.join(
        ledger.broadcast_if_small(chart, CHART), "ledger_account", "left"
    ).select(
        "account_rk",
        "account_number",
        "char_type",
        "currency_code",
        "ledger_account",
        F.when(is_rouble(), "rouble").otherwise("foreign").alias("currency_class"),
        F.isnotnull("start_date").alias("in_chart"),
        "chapter",
        "ledger_account_name",
        F.expr("char_type = characteristic").alias("type_matches"),
        "code_iso_char",
    )
