"""Closing balances.

A day's balance is the previous day's balance plus the day's signed turnover. This is a running sum, so a whole
date range is computed with one window instead of a loop. The sum covers only days with events and produces
*spans*: intervals over which an account's balance is constant. Reports that can work from spans avoid
building the much larger table with one row per account and day.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.accounts import signed_movement
from saldora.functions.dates import day
from saldora.functions.money import convert_to_roubles, to_money
from saldora.marts.dimensions import account_intervals, accounts_on
from saldora.marts.rates import daily_rates, with_rate
from saldora.marts.turnover import daily_turnover, ledger_daily_sums
from saldora.model.periods import ONE_DAY, Period
from saldora.model.tables import ACCOUNTS, BALANCES, TURNOVER
from saldora.operators.keyed import union_by_name
from saldora.operators.skew import shuffle_partitions, sort_partition_count
from saldora.operators.versions import expand_to_days, with_island_start
from saldora.sources.ledger import Ledger

# Sort order of events within the same account and day.
_VERSION_STARTS, _BALANCE_OPENS, _TURNOVER_BOOKS = range(3)


class CurrencySource(StrEnum):
    """Source of the currency used to convert an opening balance."""

    # The account version valid on that date, as in the filed reports. Accounts that open later are not converted.
    ACCOUNT = "account"
    # The snapshot row itself.
    SNAPSHOT = "snapshot"


def snapshot_on(ledger: Ledger, on_date: date) -> DataFrame:
    return ledger.snapshots.filter(F.col("on_date") == day(on_date))


def has_snapshot(ledger: Ledger, on_date: date) -> bool:
    return not snapshot_on(ledger, on_date).isEmpty()


def count_opening_job_rows(
    ledger: Ledger, opening_date: date, currency_source: CurrencySource
) -> int:
    """Count the balances and account versions that ``opening_balances`` reads, to size the load job."""
    uses_account_currency = CurrencySource(currency_source) is CurrencySource.ACCOUNT
    return snapshot_on(ledger, opening_date).count() + (
        ledger.row_count(ACCOUNTS) if uses_account_currency else 0
    )


def opening_balances(
    ledger: Ledger,
    opening_date: date,
    currency_source: CurrencySource = CurrencySource.ACCOUNT,
) -> DataFrame:
    """Return the source snapshot for one date as balance mart rows, including unknown accounts."""
    balances = snapshot_on(ledger, opening_date)
    if CurrencySource(currency_source) is CurrencySource.ACCOUNT:
        currencies = accounts_on(ledger, [opening_date]).select(
            "account_rk", "currency_rk"
        )
        currencies = ledger.shuffle_if_large(currencies, ACCOUNTS)
        balances = balances.drop("currency_rk").join(currencies, "account_rk", "left")
    return with_rate(balances, daily_rates(ledger, [opening_date])).select(
        "on_date",
        "account_rk",
        "balance_out",
        convert_to_roubles("balance_out").alias("balance_out_rub"),
    )


def roll_forward(
    ledger: Ledger,
    opening: DataFrame,
    turnover: DataFrame,
    period: Period,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Compute a period's balance spans from the prior day's balances and the period's turnover.

    Each span has ``account_rk``, ``valid_from``, ``valid_to``, ``char_type``, any other requested account
    ``attributes``, and ``balance_out``. It also has the signed ``movement`` of its first day and the
    columns of that day's turnover row, if there is one. Rouble balances are included if ``opening`` has
    them; they accumulate rouble turnover and are never revalued.

    Balances exist only while an account version is valid and carry over only between consecutive days. An
    account that opens later or resumes after a gap therefore starts at 0, and turnover in the gap is ignored.
    """
    suffixes = [
        suffix for suffix in ("", "_rub") if f"balance_out{suffix}" in opening.columns
    ]
    attributes = list(dict.fromkeys(["char_type", *attributes]))
    turnover_cols = [name for name in turnover.columns if name not in TURNOVER.key]
    # Union all events into one sorted sequence per account, which needs a single shuffle and no join.
    events = union_by_name(
        [
            with_island_start(
                account_intervals(ledger, attributes, period), "account_rk"
            ).selectExpr(
                "account_rk",
                "valid_from",
                f"{_VERSION_STARTS} AS event",
                f"struct(valid_to, run_start, {', '.join(attributes)}) AS version",
            ),
            opening.selectExpr(
                "account_rk",
                f"DATE '{period.first}' AS valid_from",
                f"{_BALANCE_OPENS} AS event",
                *(f"balance_out{suffix} AS amount{suffix}" for suffix in suffixes),
            ),
            turnover.selectExpr(
                "account_rk",
                "on_date AS valid_from",
                f"{_TURNOVER_BOOKS} AS event",
                *(
                    f"debet_amount{suffix} - credit_amount{suffix} AS amount{suffix}"
                    for suffix in suffixes
                ),
                *turnover_cols,
            ),
        ]
    )
    # Spark sizes tasks by shuffle bytes, and events compress so well that one task would sort millions of rows.
    # Estimate at most about one event per account and day to pick a partition count that keeps the sorts small.
    spark = events.sparkSession
    if (
        num_partitions := sort_partition_count(
            spark, ledger.row_count(ACCOUNTS) * len(period)
        )
    ) > 1:
        events = events.repartition(
            max(num_partitions, shuffle_partitions(spark)), "account_rk"
        )

    account_window = Window.partitionBy("account_rk").orderBy("valid_from", "event")
    latest_version = F.last("version", ignorenulls=True).over(
        account_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    valid_events = (
        events.withColumns(
            {
                "version": latest_version,
                "next_event": F.lead("valid_from").over(account_window),
            }
        )
        .selectExpr("*", "version.*")
        .filter("valid_from <= valid_to")
    )

    running_window = account_window.partitionBy("account_rk", "run_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    balance_cols = {}
    for suffix in suffixes:
        movement = signed_movement(
            f"if(event = {_TURNOVER_BOOKS}, amount{suffix}, NULL)"
        )
        delta = F.coalesce(
            to_money(f"if(event = {_BALANCE_OPENS}, amount{suffix}, NULL)"), movement
        )
        balance_cols |= {
            f"balance_out{suffix}": to_money(F.sum(delta).over(running_window)),
            f"movement{suffix}": movement,
        }
    # When several events fall on the same day, only the last one produces a non-empty span.
    return (
        valid_events.withColumns(
            {
                **balance_cols,
                "valid_to": F.expr("least(valid_to, date_sub(next_event, 1))"),
            }
        )
        .filter("valid_from <= valid_to")
        .selectExpr(
            "account_rk",
            "valid_from",
            "valid_to",
            *attributes,
            *balance_cols,
            *turnover_cols,
        )
    )


def prior_day_balances(ledger: Ledger, period: Period) -> DataFrame:
    """Return balance mart rows for the day before the period, rolling the opening balances forward if older."""
    opening_date = ledger.opening_date_for(period)
    if opening_date == period.eve:
        return opening_balances(ledger, opening_date)
    return daily_balances(
        balance_spans(ledger, Period(opening_date + ONE_DAY, period.eve)), [period.eve]
    )


def own_currency_prior_day_balances(ledger: Ledger, period: Period) -> DataFrame:
    """Return only ``account_rk`` and ``balance_out`` of ``prior_day_balances``, which need no rate lookup."""
    opening_date = ledger.opening_date_for(period)
    balances = snapshot_on(ledger, opening_date)
    if opening_date < period.eve:
        balances = expand_to_days(
            own_currency_spans(ledger, Period(opening_date + ONE_DAY, period.eve)),
            [period.eve],
        )
    return balances.select("account_rk", "balance_out")


def balance_spans(
    ledger: Ledger, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute spans in the account currency and in roubles directly from the postings and the opening snapshot."""
    opening = prior_day_balances(ledger, period)
    return roll_forward(
        ledger, opening, daily_turnover(ledger, period).drop("rate"), period, attributes
    )


def own_currency_spans(
    ledger: Ledger, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute ``balance_spans`` without the rouble columns, which avoids the rate lookup joins."""
    opening = own_currency_prior_day_balances(ledger, period)
    return roll_forward(
        ledger, opening, ledger_daily_sums(ledger, period), period, attributes
    )


def daily_balances(spans: DataFrame, days: Iterable[date]) -> DataFrame:
    """Expand spans into balance mart rows for the given days."""
    return expand_to_days(spans, days).select(BALANCES.columns)


def clustered_daily_balances(
    spans: DataFrame, period: Period, max_accounts: int | None = None
) -> DataFrame:
    """Return ``daily_balances`` with only a few dates per partition, ready for a date-partitioned write.

    Spans are split into weeks and repartitioned by week and account hash bucket before being expanded to days,
    so the account-by-day table is never shuffled. The writer sorts each partition's daily rows, so buckets are
    sized by daily row count. This requires counting the accounts, unless ``max_accounts`` gives an upper bound.
    """
    if len(period) == 1:
        return daily_balances(spans, period)
    if max_accounts is None:
        max_accounts = spans.select("account_rk").distinct().count()
    num_buckets = sort_partition_count(
        spans.sparkSession, max_accounts * min(len(period), 7)
    )
    first_week = (
        f"date_sub(valid_from, datediff(valid_from, DATE '{period.first}') % 7)"
    )
    weekly_spans = spans.selectExpr(
        "*", f"explode(sequence({first_week}, valid_to, INTERVAL 7 DAYS)) AS week"
    ).selectExpr(
        "account_rk",
        "greatest(valid_from, week) AS valid_from",
        "least(valid_to, date_add(week, 6)) AS valid_to",
        *BALANCES.value_columns,
    )
    week_number = F.expr(f"datediff(valid_from, DATE '{period.first}') DIV 7")
    partition_id = (
        week_number * num_buckets + F.pmod(F.xxhash64("account_rk"), F.lit(num_buckets))
    ).cast("int")
    return daily_balances(
        weekly_spans.repartitionById(
            math.ceil(len(period) / 7) * num_buckets, partition_id
        ),
        period,
    )
