"""Account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.functions.accounts import signed_movement
from saldora.functions.dates import in_period
from saldora.functions.money import to_money, coalesce_zero, multiply_by_count
from saldora.marts.balances import own_currency_prior_day_balances, roll_forward
from saldora.marts.legs import NET_DEBIT_SQL, explode_posting_legs, side_name
from saldora.marts.turnover import ledger_daily_sums
from saldora.model.periods import Period
from saldora.operators.keyed import union_by_name
from saldora.operators.running import with_running_totals, with_window_totals
from saldora.operators.skew import (
    max_broadcast_rows,
    explode_range,
    lookup_join,
    max_slice_rows,
)
from saldora.operators.staging import materialize_with_metrics
from saldora.sources.ledger import Ledger

_ACCOUNT_DAY_KEYS = ["account_rk", "oper_date"]
_ENTRY_ORDER = ["loaded_at", "is_debit", "other_account_rk", "amount"]
_FORWARD_FILL_COLUMNS = ("opening", "sign")


def build_statements(ledger: Ledger, period: Period) -> DataFrame:
    """Build each open account's sequentially numbered entries, with a running balance in the account's currency."""
    return _build_statement_entries(ledger, period).drop("balance_before")


def find_intraday_overdrafts(ledger: Ledger, period: Period) -> DataFrame:
    """Find days on which an entry took a balance from non-negative to negative but the day closed non-negative.

    The balance mart stores only closing balances, so it does not show intraday credit. ``first_entry_no`` is the
    first such entry. Days that merely open overdrawn are excluded because the mart already shows them.
    """
    return (
        _build_statement_entries(ledger, period)
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(
            F.min("balance_after").alias("lowest_balance"),
            F.expr(
                "min(if(balance_before >= 0 AND balance_after < 0, entry_no, NULL)) AS first_entry_no"
            ),
            F.expr("count_if(balance_after < 0) AS entries_below"),
            F.max_by("balance_after", "entry_no").alias("balance_out"),
        )
        .filter("first_entry_no IS NOT NULL AND balance_out >= 0")
    )


def _build_statement_entries(ledger: Ledger, period: Period) -> DataFrame:
    """Build statement entries with the balance before and after each one.

    Work is partitioned by account and day so that no task has to process a whole account. Daily aggregates give
    each account-day a header row with its starting entry number and opening balance, so days can be computed
    independently. Skewed account-days that are still too large are split further.
    """
    spark = ledger.postings.sparkSession
    is_skewed = F.col("legs") > max_slice_rows(spark)
    headers_df, metrics = materialize_with_metrics(
        _build_day_headers(ledger, period), long_days=F.count_if(is_skewed)
    )
    legs_df = explode_posting_legs(
        ledger.postings.filter(in_period("oper_date", period)), "loaded_at"
    )
    # Headers have a null loaded_at and sort first, so running sums forward-fill their values to the day's legs.
    combined_df = union_by_name(
        [
            headers_df.drop("legs"),
            legs_df.withColumns(
                {"amount": coalesce_zero("amount"), "entries": F.lit(1)}
            ),
        ]
    )
    if metrics["long_days"]:
        skewed_keys_df = headers_df.filter(is_skewed).select(
            *_ACCOUNT_DAY_KEYS, F.lit(True).alias("is_long")
        )
        combined_df = lookup_join(
            combined_df,
            skewed_keys_df,
            _ACCOUNT_DAY_KEYS,
            small=metrics["long_days"] <= max_broadcast_rows(spark),
        )
        entries_df = union_by_name(
            [
                _with_daily_running_totals(combined_df.filter("is_long IS NULL")),
                _with_daily_running_totals_skewed(combined_df.filter("is_long")),
            ]
        )
    else:
        entries_df = _with_daily_running_totals(combined_df)
    prior_net = f"(net - {NET_DEBIT_SQL})"
    return entries_df.dropna(subset=["sign", "amount"]).select(
        "account_rk",
        "entry_no",
        "oper_date",
        side_name().alias("side"),
        "other_account_rk",
        "amount",
        to_money(
            "opening + CASE sign WHEN 1 THEN net WHEN -1 THEN -net ELSE 0 END"
        ).alias("balance_after"),
        to_money(
            f"opening + CASE sign WHEN 1 THEN {prior_net} WHEN -1 THEN -{prior_net} ELSE 0 END"
        ).alias("balance_before"),
    )


def _with_daily_running_totals(df: DataFrame) -> DataFrame:
    """Add ``entry_no`` and the day's running ``net`` debit, and forward-fill the header's ``opening`` and ``sign``."""
    forward_fill_exprs = {name: F.col(name) for name in _FORWARD_FILL_COLUMNS}
    return with_window_totals(
        df,
        _ACCOUNT_DAY_KEYS,
        _ENTRY_ORDER,
        entry_no=F.col("entries"),
        net=F.expr(NET_DEBIT_SQL),
        **forward_fill_exprs,
    )


def _with_daily_running_totals_skewed(df: DataFrame) -> DataFrame:
    """Compute the same columns as ``_with_daily_running_totals`` for account-days of any size.

    Duplicate legs are collapsed into one row for the sort, then exploded back into separate entries.
    """
    collapsed_df = with_running_totals(
        df.groupBy(*df.columns).agg(F.count("*").alias("copies")),
        _ACCOUNT_DAY_KEYS,
        _ENTRY_ORDER,
        entry_no=F.expr("entries * copies"),
        net=multiply_by_count(NET_DEBIT_SQL, "copies"),
        **{name: F.col(name) for name in _FORWARD_FILL_COLUMNS},
    )
    ranges_df = collapsed_df.withColumns(
        {"fewest": F.lit(0), "most": F.expr("copies - 1")}
    )
    return explode_range(ranges_df, "fewest", "most", "later_copies").withColumns(
        {
            "entry_no": F.expr("entry_no - later_copies"),
            "net": F.col("net") - multiply_by_count(NET_DEBIT_SQL, "later_copies"),
        }
    )


def _build_day_headers(ledger: Ledger, period: Period) -> DataFrame:
    """Build one header row per open account and day with ``legs``: the count of prior ``entries``, the
    ``opening`` balance, and the ``sign`` of a debit's effect on the balance."""
    daily_sums_df = ledger_daily_sums(ledger, period)
    active_days_df = roll_forward(
        ledger, own_currency_prior_day_balances(ledger, period), daily_sums_df, period
    ).filter("legs > 0")
    return with_window_totals(
        active_days_df, ["account_rk"], ["valid_from"], legs_so_far=F.col("legs")
    ).select(
        "account_rk",
        F.col("valid_from").alias("oper_date"),
        "legs",
        F.expr("legs_so_far - legs AS entries"),
        to_money("balance_out - movement").alias("opening"),
        signed_movement("1").cast("int").alias("sign"),
    )
