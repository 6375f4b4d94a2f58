"""Graph analytics on postings, modelled as directed edges from the debited account to the credited account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saldora.operators import graphs
from saldora.sources.ledger import Ledger


def build_payment_edges(postings: DataFrame) -> DataFrame:
    return postings.selectExpr(
        "debet_account_rk AS source", "credit_account_rk AS target", "oper_date"
    )


def build_transfer_edges(postings: DataFrame) -> DataFrame:
    """Build edges for postings with a positive amount between two different accounts."""
    return build_payment_edges(
        postings.filter("debet_amount > 0 AND debet_account_rk != credit_account_rk")
    )


def find_account_components(postings: DataFrame) -> DataFrame:
    """Find the connected components of the payment graph. Small components are isolated from the rest of the bank."""
    return graphs.connected_components(build_payment_edges(postings)).withColumnRenamed(
        "node", "account_rk"
    )


def compute_account_pagerank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank centrality, with edges weighted by posting count."""
    return graphs.page_rank(
        build_payment_edges(postings), iterations
    ).withColumnRenamed("node", "account_rk")


def trace_unknown_funds(ledger: Ledger) -> DataFrame:
    """Find accounts reachable by transfers from accounts missing from the account dimension, at most one hop a day."""
    edges_df = build_transfer_edges(ledger.postings)
    nodes_df = edges_df.selectExpr("explode(array(source, target)) AS node").distinct()
    unknown_df = nodes_df.join(
        ledger.accounts.selectExpr("account_rk AS node"), "node", "anti"
    )
    return graphs.earliest_arrivals(edges_df, unknown_df, "oper_date").toDF(
        "account_rk", "first_reached", "fewest_hops"
    )


def find_same_day_cycles(postings: DataFrame) -> DataFrame:
    """Find three-account transfer cycles within one business day, a sign of inflated turnover."""
    cycles_df = graphs.find_directed_triangles(
        build_transfer_edges(postings), ["oper_date"]
    )
    return cycles_df.toDF(
        "oper_date", "account_a", "account_b", "account_c", "postings"
    )
