"""Accounting rules that depend on an account's number, type and currency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldora.functions.money import to_money

# Account types are Cyrillic letters. A Latin "A" looks identical but does not match ASSET.
ASSET = "\N{CYRILLIC CAPITAL LETTER A}"
LIABILITY = "\N{CYRILLIC CAPITAL LETTER PE}"

# The rouble's numeric codes, before and after redenomination.
ROUBLE_CODES = ("810", "643")

LEDGER_ACCOUNT_LENGTH = 5
UNKNOWN_LEDGER = "unknown"


def ledger_account(account_number_col: str = "account_number") -> Column:
    """Extract the chart-of-accounts code from the leading characters of an account number."""
    return F.substring(account_number_col, 1, LEDGER_ACCOUNT_LENGTH)


def ledger_or_unknown(ledger_account_col: str = "ledger_account") -> Column:
    return F.coalesce(ledger_account_col, F.lit(UNKNOWN_LEDGER))


def is_rouble(
    currency_code_col: str = "currency_code", codes: Sequence[str] = ROUBLE_CODES
) -> Column:
    return F.col(currency_code_col).isin(*codes)


def signed_movement(net_debit: str, account_type_col: str = "char_type") -> Column:
    """Return the balance change: the net debit for assets, its negation for liabilities, and 0 otherwise."""
    movement_sql = f"CASE {account_type_col} WHEN '{ASSET}' THEN {net_debit} WHEN '{LIABILITY}' THEN -({net_debit}) END"
    return to_money(f"coalesce({movement_sql}, 0)")


def expected_closing(
    opening_col: str,
    debit_col: str,
    credit_col: str,
    account_type_col: str = "characteristic",
) -> Column:
    """Compute the expected closing balance from the opening balance and turnover."""
    return to_money(
        F.col(opening_col)
        + signed_movement(f"{debit_col} - {credit_col}", account_type_col)
    )
