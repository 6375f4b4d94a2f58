"""Cluster accounts by usage profile with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.functions.dates import is_weekend
from saldora.functions.money import coalesce_zero
from saldora.marts.legs import explode_posting_legs
from saldora.operators.staging import materialize_with_metrics

# Counts and amounts span many orders of magnitude, so log-transform them before computing distances.
FEATURE_EXPRS = (
    "ln(legs)",
    "ln(counterparties)",
    "debit_share",
    "weekend_share",
    "log1p(mean_amount)",
)


def build_usage_profiles(postings: DataFrame) -> DataFrame:
    """Compute leg and counterparty counts, debit and weekend shares, and the mean amount per account."""
    counterparty_stats = (
        explode_posting_legs(postings)
        .groupBy("account_rk", "other_account_rk")
        .agg(
            F.count("*").alias("shared_legs"),
            F.count_if("is_debit").alias("debits"),
            F.count_if(is_weekend("oper_date")).alias("weekend_legs"),
            F.sum(F.abs(coalesce_zero("amount"))).alias("gross"),
        )
    )
    leg_count = F.sum("shared_legs")
    return counterparty_stats.groupBy("account_rk").agg(
        leg_count.alias("legs"),
        F.count("*").alias("counterparties"),
        (F.sum("debits") / leg_count).alias("debit_share"),
        (F.sum("weekend_legs") / leg_count).alias("weekend_share"),
        (F.sum("gross").cast("double") / leg_count).alias("mean_amount"),
    )


def segment_accounts(
    postings: DataFrame, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return the usage profiles with a ``segment`` cluster ID from 0 to ``segments`` - 1."""
    profiles, metrics = materialize_with_metrics(
        build_usage_profiles(postings),
        means=F.array(*(F.avg(F.expr(feature_expr)) for feature_expr in FEATURE_EXPRS)),
        spreads=F.array(
            *(F.stddev_pop(F.expr(feature_expr)) for feature_expr in FEATURE_EXPRS)
        ),
    )
    scaled_features = [
        (F.expr(feature_expr) - mean) / stddev
        for feature_expr, mean, stddev in zip(
            FEATURE_EXPRS, metrics["means"], metrics["spreads"]
        )
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
