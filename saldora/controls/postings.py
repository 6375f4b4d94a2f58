"""Detection of duplicate and reversed postings, both of which inflate turnover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.operators.skew import explode_range

_POSTING_MATCH_COLUMNS = [
    "debet_account_rk",
    "credit_account_rk",
    "debet_amount",
    "credit_amount",
]


def find_duplicates(postings: DataFrame) -> DataFrame:
    """Find groups of duplicate postings, ignoring the load timestamp."""
    return (
        postings.groupBy(
            "oper_date",
            "credit_account_rk",
            "debet_account_rk",
            "credit_amount",
            "debet_amount",
        )
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("loaded_at").alias("load_times"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("copies > 1")
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match the k-th posting with given accounts and amounts to its k-th reversal, in date order.

    Each pair is reported as the posting that debits the smaller account key. Instead of numbering individual
    rows, each date gets a range of sequence numbers per direction, and overlapping ranges are matched.
    Identical postings therefore stay aggregated in a single row until the final explode.
    """
    # Normalize each posting so that the smaller account key is on the debit side.
    normalized_df = (
        postings.dropna(subset=["debet_amount", "credit_amount"])
        .filter("debet_account_rk != credit_account_rk")
        .withColumn("is_mirror", F.expr("debet_account_rk > credit_account_rk"))
        .withColumns(
            {
                f"{side}_{suffix}": F.expr(
                    f"if(is_mirror, {opposite_side}_{suffix}, {side}_{suffix})"
                )
                for side, opposite_side in (("debet", "credit"), ("credit", "debet"))
                for suffix in ("account_rk", "amount")
            }
        )
    )
    match_window = Window.partitionBy(*_POSTING_MATCH_COLUMNS)
    running_window = match_window.orderBy("oper_date")

    def running_count(condition: str) -> Column:
        return F.sum(F.expr(f"if({condition}, count, 0)")).over(running_window)

    last_seq_no = F.when(F.col("is_mirror"), running_count("is_mirror")).otherwise(
        running_count("NOT is_mirror")
    )
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_both_directions = F.max("is_mirror").over(unbounded_window) & ~F.min(
        "is_mirror"
    ).over(unbounded_window)
    range_ends_df = (
        normalized_df.groupBy(*_POSTING_MATCH_COLUMNS, "oper_date", "is_mirror")
        .count()
        .withColumns({"last_no": last_seq_no, "both_ways": has_both_directions})
        .filter("both_ways")
    )
    # All pairs between two adjacent range ends have the same dates: those of the next range end in each direction.
    descending_window = match_window.orderBy(F.desc("last_no"))
    matched_ranges_df = range_ends_df.select(
        *_POSTING_MATCH_COLUMNS,
        (F.lead("last_no", default=0).over(descending_window) + 1).alias("first_no"),
        "last_no",
        F.min(F.expr("if(is_mirror, NULL, oper_date)"))
        .over(descending_window)
        .alias("oper_date"),
        F.min(F.expr("if(is_mirror, oper_date, NULL)"))
        .over(descending_window)
        .alias("mirror_date"),
    ).filter(
        "first_no <= last_no AND oper_date IS NOT NULL AND mirror_date IS NOT NULL"
    )
    return explode_range(matched_ranges_df, "first_no", "last_no", "pair_no").select(
        *_POSTING_MATCH_COLUMNS, "pair_no", "oper_date", "mirror_date"
    )
