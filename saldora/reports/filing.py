"""Form 101 filing: rounding to whole thousands and detecting amendments to a filed report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.functions.accounts import ASSET, LIABILITY, expected_closing
from saldora.functions.money import to_money
from saldora.model.tables import FORM101, MEASURES, REPORT_AMOUNTS
from saldora.operators.keyed import union_by_name

_CURRENCY_SUFFIXES = ("rub", "val")


def round_to_thousands(report: DataFrame) -> DataFrame:
    """Convert the report to whole thousands of roubles, rounding so that balanced rows stay balanced.

    Each amount is rounded up or down to an adjacent thousand, so zero stays zero and the error is always below
    1,000. Amounts round to the nearest thousand, half away from zero, unless that would break a row whose opening
    balance and turnover reconciled to its closing balance. In that case as few amounts as possible are rounded the
    other way, preferring turnover to balances so that opening balances match the previous month's closing balances
    wherever possible. ``figures_adjusted`` counts these adjustments. Totals are sums of the rounded components.
    """
    with_rounding = report.withColumns(
        {f"_{suffix}": _best_rounding(suffix) for suffix in _CURRENCY_SUFFIXES}
    )
    rounded = {
        f"{measure}_{suffix}": F.col(f"_{suffix}.{measure}")
        for measure in MEASURES
        for suffix in _CURRENCY_SUFFIXES
    }
    totals = {
        f"{measure}_total": F.expr(f"{measure}_rub + {measure}_val")
        for measure in MEASURES
    }
    adjusted_count = (
        sum(F.col(f"_{suffix}.adjusted") for suffix in _CURRENCY_SUFFIXES)
        .cast("bigint")
        .alias("figures_adjusted")
    )
    return (
        with_rounding.withColumns(rounded)
        .withColumns(totals)
        .select(*report.columns, adjusted_count)
    )


def find_amendments(filed: DataFrame, current: DataFrame) -> DataFrame:
    """Return the amounts that changed between the filed and current reports, each with its ``difference``."""
    combined = union_by_name(
        [
            filed.withColumn("is_new", F.lit(False)),
            current.withColumn("is_new", F.lit(True)),
        ]
    )
    return changed_amounts(combined, FORM101.key).withColumn(
        "difference", to_money("coalesce(new_value, 0) - coalesce(old_value, 0)")
    )


def changed_amounts(report_rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key and ``measure`` whose sum differs between old and new rows, as flagged by ``is_new``.

    Null amounts are treated as 0, but a key present on only one side has a null value on the other.
    """
    sums = [
        to_money(f"sum(coalesce({name}, 0)) FILTER (WHERE {condition})").alias(
            f"{side}_{name}"
        )
        for name in REPORT_AMOUNTS
        for side, condition in (("old", "NOT is_new"), ("new", "is_new"))
    ]
    stack_args = ", ".join(
        f"'{name}', old_{name}, new_{name}" for name in REPORT_AMOUNTS
    )
    return (
        report_rows.groupBy(*key_columns)
        .agg(*sums)
        .selectExpr(
            *key_columns,
            f"stack({len(REPORT_AMOUNTS)}, {stack_args}) AS (measure, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def _best_rounding(suffix: str) -> Column:
    """Select the best of the 16 ways to round a currency suffix's four amounts, encoded as one up/down bit each."""
    amount_columns = [f"{measure}_{suffix}" for measure in MEASURES]
    is_balanced = F.col("characteristic").isin(ASSET, LIABILITY) & (
        expected_closing(*amount_columns[:3]) == F.col(amount_columns[3])
    )

    def build_candidate(bitmask: Column) -> Column:
        rounded = [
            F.expr(f"({name} - pmod({name}, 1000)) DIV 1000")
            + F.expr(f"int(pmod({name}, 1000) > 0)")
            * F.getbit(bitmask, F.lit(bit_index))
            for bit_index, name in enumerate(amount_columns)
        ]
        opening, debit, credit, closing = rounded
        net_debit = F.when(
            F.col("characteristic") == ASSET, closing - opening
        ).otherwise(opening - closing)
        adjusted_flags = [
            (amount != F.expr(f"round({name}, -3) DIV 1000")).cast("int")
            for amount, name in zip(rounded, amount_columns)
        ]
        return F.struct(
            (is_balanced & (net_debit != debit - credit))
            .eqNullSafe(True)
            .alias("breaks_the_row"),
            (adjusted_flags[0] + adjusted_flags[3]).alias("balances_adjusted"),
            sum(adjusted_flags).alias("adjusted"),
            sum(
                F.abs(amount * 1000 - F.col(name))
                for amount, name in zip(rounded, amount_columns)
            ).alias("error"),
            bitmask.alias("choice"),
            *(amount.alias(measure) for amount, measure in zip(rounded, MEASURES)),
        )

    return F.array_min(
        F.transform(
            F.sequence(F.lit(0), F.lit(2 ** len(MEASURES) - 1)), build_candidate
        )
    )
