"""Audit procedures for postings: monetary unit sampling and the Benford first-digit test."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.accounts import ledger_or_unknown
from saldora.functions.money import to_money, multiply_by_count, sum_columns
from saldora.marts.dimensions import (
    with_account_attributes,
    with_leg_account_attributes,
)
from saldora.marts.legs import with_rouble_value
from saldora.operators.running import with_running_totals
from saldora.operators.staging import materialize, materialize_with_metrics
from saldora.sources.ledger import Ledger

_BLOCK_KEYS = ["oper_date", "minute"]
_ORDER_IN_BLOCK = [
    "loaded_at",
    "debet_account_rk",
    "credit_account_rk",
    "debet_amount",
    "credit_amount",
]


@dataclass(frozen=True)
class _SamplingPoints:
    """The midpoints of ``draws`` equal sampling intervals over ``total``, numbered from 1.

    Amounts are scaled by ``2 * draws`` so that points can be located by integer division without rounding errors.
    """

    total: Decimal
    draws: int

    def holders(self, df: DataFrame) -> DataFrame:
        """Return rows with a sampling point in ``(end - stretch, end]``, adding ``first`` and ``last`` draw numbers."""
        first_draw = f"{self._count_up_to('end - stretch')} + 1"
        last_draw = self._count_up_to("end")
        return df.selectExpr(
            "*", f"int({first_draw}) AS first", f"int({last_draw}) AS last"
        ).filter("first <= last")

    def steps_back(self, position: str, draw: str, step: str) -> str:
        """Return SQL for the number of whole steps between a draw's sampling point and ``position``."""
        scale = 2 * self.draws
        return f"({position} * {scale} - (2 * {draw} - 1) * {self.total:f}BD) DIV ({step} * {scale})"

    def _count_up_to(self, position: str) -> str:
        return f"(({position}) * {2 * self.draws} + {self.total:f}BD) DIV (2 * {self.total:f}BD)"


def sample_monetary_units(ledger: Ledger, draws: int = 1000) -> DataFrame:
    """Return a deterministic sample of postings, weighted by the rouble value of the debit.

    Positive values are accumulated in a fixed order, and the total is split into ``draws`` equal intervals.
    The posting at each interval's midpoint is selected, so a large posting can be drawn several times.

    To avoid a global sort, postings are aggregated into blocks by date and load minute. Only blocks that
    contain a sampling point are revalued and sorted, with identical postings collapsed into a single row.
    """
    postings_df = ledger.postings.selectExpr(
        "*", "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', loaded_at) AS minute"
    )
    blocks_df, metrics = materialize_with_metrics(
        _get_positive_rub_debits(postings_df, ledger)
        .groupBy(*_BLOCK_KEYS)
        .agg(*sum_columns(stretch="value_rub")),
        total=F.sum("stretch"),
    )
    sampling_points = _SamplingPoints(metrics["total"] or Decimal(1), draws)
    blocks_df = with_running_totals(
        blocks_df, [], _BLOCK_KEYS, end=F.col("stretch")
    ).withColumn("end", to_money("end"))
    # Safe to broadcast: there is at most one sampled block per draw.
    sampled_blocks_df = F.broadcast(
        sampling_points.holders(blocks_df).selectExpr(
            *_BLOCK_KEYS, "end - stretch AS block_start"
        )
    )

    candidates_df = materialize(
        postings_df.join(sampled_blocks_df, _BLOCK_KEYS)
        .groupBy(*postings_df.columns, "block_start")
        .count()
    )
    posting_groups_df = _get_positive_rub_debits(candidates_df, ledger).withColumn(
        "stretch", multiply_by_count("value_rub", "count")
    )
    posting_groups_df = with_running_totals(
        posting_groups_df, _BLOCK_KEYS, _ORDER_IN_BLOCK, end=F.col("stretch")
    )
    remaining_duplicates = sampling_points.steps_back("end", "draw", "value_rub")
    return (
        sampling_points.holders(
            posting_groups_df.withColumn("end", to_money("block_start + end"))
        )
        .withColumn("draw", F.explode(F.sequence("first", "last")))
        .withColumn(
            "cumulative_rub",
            to_money(
                F.col("end") - multiply_by_count("value_rub", remaining_duplicates)
            ),
        )
        .select(
            "draw",
            "oper_date",
            "debet_account_rk",
            "credit_account_rk",
            "value_rub",
            "cumulative_rub",
        )
    )


def compute_benford_distribution(ledger: Ledger) -> DataFrame:
    """Compare the first-digit distribution (1-9) of each ledger account's debits with Benford's law.

    Naturally occurring amounts start with 1 about six times as often as with 9; fabricated amounts and those
    kept under a limit do not. ``mean_deviation`` is the mean absolute deviation (MAD) between observed and
    expected shares. With a few hundred postings or more, a value above 0.015 usually warrants investigation.
    """
    debits_df = ledger.postings.filter("debet_amount != 0").select(
        F.col("oper_date").alias("on_date"),
        F.col("debet_account_rk").alias("account_rk"),
        F.expr("int(left(trim(LEADING '-0.' FROM string(debet_amount)), 1)) AS digit"),
    )
    digit_counts_df = (
        with_account_attributes(
            debits_df.groupBy(*debits_df.columns).count(), ledger, ["ledger_account"]
        )
        .groupBy(ledger_or_unknown().alias("ledger_account"))
        .agg(
            F.sum("count").alias("all_postings"),
            F.array(
                *(
                    F.expr(f"sum(if(digit = {digit}, count, 0))")
                    for digit in range(1, 10)
                )
            ).alias("counts"),
        )
    )
    shares_df = digit_counts_df.selectExpr(
        "ledger_account", "all_postings", "posexplode(counts) AS (index, postings)"
    ).selectExpr(
        "ledger_account",
        "index + 1 AS digit",
        "postings",
        "postings / all_postings AS share",
        "log10(1 + 1 / (index + 1)) AS expected_share",
    )
    deviation = F.abs(F.col("share") - F.col("expected_share"))
    return shares_df.withColumn(
        "mean_deviation", F.avg(deviation).over(Window.partitionBy("ledger_account"))
    )


def _get_positive_rub_debits(postings_df: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the debit's rouble value as ``value_rub`` and keep the postings where it is positive."""
    debits_df = with_leg_account_attributes(
        postings_df, ledger, ["currency_rk"], prefixes=["debet_"]
    )
    converted_df = with_rouble_value(debits_df, ledger, "debet_").selectExpr(
        *postings_df.columns, "debet_amount_rub AS value_rub"
    )
    return converted_df.filter("value_rub > 0")
