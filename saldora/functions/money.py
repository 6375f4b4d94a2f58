"""Exact decimal arithmetic, so that results do not depend on partitioning.

String arguments are interpreted as column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldora.model.tables import MONEY, RATE

_MONEY = MONEY.simpleString()
_RATE = RATE.simpleString()


def to_money(amount: Column | str) -> Column:
    """Cast to the ``MONEY`` type, rounding half away from zero."""
    return (
        F.expr(f"CAST({amount} AS {_MONEY})")
        if isinstance(amount, str)
        else amount.cast(_MONEY)
    )


def coalesce_zero(amount: str) -> Column:
    return F.expr(f"coalesce({amount}, 0)")


def sum_columns(*columns: str, **named_exprs: str) -> list[Column]:
    """Sum each column or named expression, aliasing the result to its name. Null sums default to 0."""
    exprs_by_alias = {name: name for name in columns} | named_exprs
    return [
        F.expr(f"CAST(coalesce(sum({expr}), 0) AS {_MONEY}) AS {alias}")
        for alias, expr in exprs_by_alias.items()
    ]


def rate_or_one(rate: str) -> Column:
    """Default a null rate to 1, cast to ``RATE`` because an integer literal would reduce the product's scale."""
    return F.expr(f"coalesce({rate}, CAST(1 AS {_RATE}))")


def convert_to_roubles(amount: str, rate: str = "rate") -> Column:
    """Convert an amount to roubles, returning null if the amount or the rate is null."""
    return to_money(f"{amount} * CAST({rate} AS {_RATE})")


def multiply_by_count(amount: str, count: str) -> Column:
    """Multiply an amount by a count, cast to decimal because a bigint would reduce the product's scale by two."""
    return to_money(f"({amount}) * CAST({count} AS decimal(14, 0))")
