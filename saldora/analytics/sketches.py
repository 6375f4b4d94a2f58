"""Approximate aggregations over postings that shuffle small sketches instead of rows.

The scan retains its full parallelism. Partial sketches are merged in two stages, first by group and salt bucket
and then by group, so even with a million tasks no single task merges more than a thousand sketches per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from saldora.functions.accounts import ledger_or_unknown
from saldora.functions.dates import month_start
from saldora.marts.dimensions import (
    with_account_attributes,
    with_leg_account_attributes,
)
from saldora.marts.legs import explode_posting_legs
from saldora.operators.running import with_window_totals
from saldora.operators.skew import lookup_join, materialize_lookup
from saldora.operators.staging import materialize
from saldora.sources.ledger import Ledger

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_NUM_SALT_BUCKETS = 1000


def estimate_active_accounts(ledger: Ledger, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct accounts and counterparties per ledger account, for each month and for ``all`` time.

    Uses HyperLogLog sketches, with a standard error of 0.8% at the default precision. Legs are pre-aggregated to
    one row per account and day before the account dimension join. The all-time figure is the union of the monthly
    sketches, so the postings are scanned only once.
    """
    sketch_cols = ("active_accounts", "counterparties")
    group_cols = ["ledger_account", "month"]
    daily_df = (
        explode_posting_legs(ledger.postings)
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk")
        .agg(
            F.count("*").alias("legs"),
            F.hll_sketch_agg("other_account_rk", precision_bits).alias(
                "counterparties"
            ),
        )
    )
    enriched_df = with_account_attributes(
        daily_df, ledger, ["ledger_account"]
    ).withColumns(
        {"ledger_account": ledger_or_unknown(), "month": month_start("on_date")}
    )
    monthly_df = (
        _group_by_salt_bucket(enriched_df, group_cols)
        .agg(
            F.sum("legs").alias("legs"),
            F.hll_sketch_agg("account_rk", precision_bits).alias("active_accounts"),
            F.hll_union_agg("counterparties").alias("counterparties"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("legs").alias("legs"),
            *(F.hll_union_agg(name).alias(name) for name in sketch_cols),
        )
    )
    return (
        monthly_df.withColumn(
            "period",
            F.explode(
                F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
            ),
        )
        .groupBy("ledger_account", "period")
        .agg(
            F.sum("legs").alias("legs"),
            *(F.hll_sketch_estimate(F.hll_union_agg(n)).alias(n) for n in sketch_cols),
        )
    )


def estimate_amount_quantiles(ledger: Ledger, rank_error: float = 0.0002) -> DataFrame:
    """Estimate the median and upper percentiles of debit amounts per month and currency, without FX conversion.

    Spark's quantile sketch stores doubles, which are less precise than the decimal amounts, so its estimates
    are only used as bin boundaries. A second pass counts the rows in each bin, which gives the exact rank of
    each bin's minimum and maximum amount. The amount closest to the target rank is returned.
    """
    group_cols = ["month", "currency_rk"]
    debits_df = ledger.postings.dropna(subset="debet_amount").selectExpr(
        "oper_date", "debet_account_rk AS account_rk", "debet_amount AS amount"
    )
    enriched_df = with_leg_account_attributes(
        debits_df, ledger, ["currency_rk"], "inner"
    )
    amounts_df = materialize(
        enriched_df.select(
            month_start("oper_date").alias("month"), "currency_rk", "amount"
        )
    )
    amounts_df = amounts_df.withColumn("rough", F.col("amount").cast("double"))
    # A KLL sketch of size k has a rank error below 3.3 / k with a probability of 99%.
    sketch_size = min(math.ceil(3.3 / rank_error), 2**16 - 1)
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size)
    estimates_df, is_broadcastable = materialize_lookup(
        _group_by_salt_bucket(amounts_df, group_cols)
        .agg(F.kll_sketch_agg_double("rough", sketch_size).alias("sketch"))
        .groupBy(*group_cols)
        .agg(
            F.kll_sketch_get_quantile_double(
                merged_sketch, F.lit(list(QUANTILES.values()))
            ).alias("estimates")
        )
    )
    # An amount equal to an estimate gets its own bin; the rest are binned by the number of estimates below them.
    bin_keys = [
        F.expr("if(array_contains(estimates, rough), amount, NULL)"),
        F.expr(
            " + ".join(
                f"int(estimates[{index}] < rough)" for index in range(len(QUANTILES))
            )
        ),
    ]
    bins_df = (
        lookup_join(
            amounts_df, estimates_df, group_cols, "inner", small=is_broadcastable
        )
        .groupBy(*group_cols, *bin_keys)
        .agg(
            F.count("*").alias("size"),
            F.min("amount").alias("least"),
            F.max("amount").alias("greatest"),
        )
    )

    def amount_at_quantile(share: float) -> Column:
        target_rank = f"ceil({share} * postings)"
        nearest_edge = f"if(2 * (last_rank - {target_rank}) < size, greatest, least)"
        return F.expr(f"min(if(last_rank >= {target_rank}, {nearest_edge}, NULL))")

    return (
        with_window_totals(bins_df, group_cols, ["least"], last_rank=F.col("size"))
        .withColumn("postings", F.sum("size").over(Window.partitionBy(*group_cols)))
        .groupBy(*group_cols, "postings")
        .agg(
            F.min("least").alias("min_amount"),
            *(
                amount_at_quantile(share).alias(name)
                for name, share in QUANTILES.items()
            ),
            F.max("greatest").alias("max_amount"),
        )
    )


def estimate_frequent_accounts(postings: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: accounts with roughly ``share`` or more of a month's legs, using a frequent-items sketch.

    The sketch is sized to keep the count error below a quarter of ``share``. Filtering at three quarters of
    ``share`` therefore includes every account at or above ``share`` and excludes any below half of it.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(12 / share)
    return (
        _group_by_salt_bucket(
            explode_posting_legs(postings).withColumn(
                "month", month_start("oper_date")
            ),
            ["month"],
        )
        .agg(
            F.count("*").alias("legs"),
            F.expr(
                f"approx_top_k_accumulate(account_rk, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("month")
        .agg(
            F.sum("legs").alias("month_legs"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .withColumn("busiest", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(
            "month",
            F.inline("busiest").alias("account_rk", "legs_estimate"),
            "month_legs",
        )
        .filter(F.col("legs_estimate") >= F.col("month_legs") * (0.75 * share))
        .select("month", "account_rk", "month_legs", "legs_estimate")
    )


def _group_by_salt_bucket(df: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    """Group by ``group_cols`` and a salt bucket for the first stage of a two-stage aggregation.

    The salt is derived from the partition ID, so each task still emits only one sketch per group.
    """
    return df.withColumn("bucket", F.spark_partition_id() % _NUM_SALT_BUCKETS).groupBy(
        *group_cols, "bucket"
    )
