"""Graph algorithms implemented as joins and aggregations over an edge table with ``source`` and ``target`` columns.

All of them handle skew from hub nodes that account for a large share of the edges. Iterations are checkpointed
to shared scratch storage, so query plans stay short and losing an executor costs at most one iteration. Each
checkpoint deletes the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.operators.keyed import union_by_name
from saldora.operators.skew import (
    fits_broadcast,
    lookup_join,
    max_slice_rows,
    materialize_lookup,
    partition_count_for,
)
from saldora.operators.staging import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

_ENDPOINT_COLUMNS = ("source", "target")

# When enumerating triangles, nodes of at most this degree are ordered by node ID alone.
_LOW_DEGREE_THRESHOLD = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node ID) and ``component_size``, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its highest-priority
    neighbour, and the merged nodes form the next, smaller graph. Even a long chain needs only a logarithmic
    number of iterations. Priority is based on degree first, so a hub's neighbours merge into it in one iteration.
    """
    checkpoint = IterationCheckpoint()
    current_edges, _ = checkpoint.store(_to_undirected(edges), links=F.count("*"))
    contractions: list[tuple[DataFrame, bool]] = []
    for iteration in count():
        leaders, small = materialize_lookup(_select_leaders(current_edges, iteration))
        contractions.append((leaders, small))
        current_edges, metrics = checkpoint.store(
            _contract_edges(current_edges, leaders, small), links=F.count("*")
        )
        if not metrics["links"]:
            break

    labels, small = contractions.pop()
    for leaders, leaders_small in reversed(contractions):
        with_roots = lookup_join(
            leaders,
            labels.selectExpr("node AS leader", "leader AS root"),
            ["leader"],
            small=small,
        )
        labels = with_roots.selectExpr("node", "coalesce(root, leader) AS leader")
        small = leaders_small
    labels = materialize(labels)
    components, small = materialize_lookup(
        labels.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("component_size")
        )
    )
    return lookup_join(labels, components, ["leader"], "inner", small=small).drop(
        "leader"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` and its ``score`` after a fixed number of PageRank iterations from uniform scores.

    Every edge row adds 1 to the weight between its endpoints; self-loops add nothing. A sink (a node with no
    outgoing weight) distributes its score evenly across all nodes.
    """
    weights = materialize(
        edges.groupBy("source", "target").agg(
            F.expr("count_if(source != target) AS weight")
        )
    )
    out_weights = weights.selectExpr(
        "stack(2, source, weight, target, 0L) AS (node, weight)"
    )
    out_degree = F.count_if(F.col("weight") > 0)
    nodes, metrics = materialize_with_metrics(
        out_weights.groupBy("node").agg(
            F.sum("weight").alias("out_weight"), _salt_bucket_count(edges, out_degree)
        ),
        nodes=F.count("*"),
        sinks=F.expr("count_if(out_weight = 0)"),
    )
    node_count = max(metrics["nodes"], 1)
    sink_count = metrics["sinks"]
    # A node's score is ``base``, which is the same for all nodes, plus the damped ``inflow`` stored per node.
    nodes = nodes.withColumn("inflow", F.lit(0.0))
    base = 1 / node_count
    sink_inflow = 0.0
    checkpoint = IterationCheckpoint()
    with _cache_salted_edges(weights.filter("weight > 0"), nodes) as salted_edges:
        for _ in range(iterations):
            sources = nodes.select(
                "node",
                "slices",
                F.try_divide(F.col("inflow") + base, "out_weight").alias("unit"),
            )
            contributions = _join_outgoing_edges(salted_edges, sources).selectExpr(
                "target AS node", "unit * weight AS received"
            )
            base = (
                1 - damping + damping * (sink_count * base + sink_inflow)
            ) / node_count
            nodes, metrics = checkpoint.store(
                union_by_name([nodes, contributions])
                .groupBy("node")
                .agg(
                    F.max("out_weight").alias("out_weight"),
                    F.max("slices").alias("slices"),
                    (F.coalesce(F.sum("received"), F.lit(0.0)) * damping).alias(
                        "inflow"
                    ),
                ),
                sink_inflow=F.expr("coalesce(sum(if(out_weight = 0, inflow, 0)), 0)"),
            )
            sink_inflow = metrics["sink_inflow"]
    return nodes.select("node", (F.col("inflow") + base).alias("score"))


def earliest_arrivals(
    edges: DataFrame, origins: DataFrame, time_column: str
) -> DataFrame:
    """Find the nodes reachable from ``origins`` along edges whose ``time_column`` strictly increases.

    Returns ``node``, its earliest ``arrival`` and the minimum ``hops`` over all such paths, excluding the origins.
    Iteration k finds the earliest arrivals within k hops. Only nodes whose arrival improved in the previous
    iteration are expanded, so the search terminates without an iteration limit.
    """
    edges = materialize(edges.select("source", "target", time_column).distinct())
    sources = edges.groupBy(F.col("source").alias("node")).agg(
        _salt_bucket_count(edges, F.count("*"))
    )
    nodes = materialize(
        sources.join(
            origins.select("node", F.lit(0).alias("hops")), "node", "full"
        ).withColumns(
            {
                "arrival": F.lit(None).cast(edges.schema[time_column].dataType),
                "improved": F.isnotnull("hops"),
            }
        )
    )
    checkpoint = IterationCheckpoint()
    with _cache_salted_edges(edges, nodes) as salted_edges:
        for hop in count(1):
            candidate_arrivals = (
                _join_outgoing_edges(
                    salted_edges,
                    nodes.filter("improved").select("node", "slices", "arrival"),
                )
                .filter(f"arrival IS NULL OR {time_column} > arrival")
                .selectExpr("target AS node", f"{time_column} AS offer")
            )
            min_aggregates = (
                F.min(name).alias(name)
                for name in ("slices", "hops", "arrival", "offer")
            )
            nodes, metrics = checkpoint.store(
                union_by_name([nodes, candidate_arrivals])
                .groupBy("node")
                .agg(*min_aggregates)
                .withColumn(
                    "improved",
                    F.expr(
                        "coalesce(offer < arrival, offer IS NOT NULL AND hops IS NULL)"
                    ),
                )
                .selectExpr(
                    "node",
                    "slices",
                    f"if(improved, coalesce(hops, {hop}), hops) AS hops",
                    "if(improved, offer, arrival) AS arrival",
                    "improved",
                ),
                improved=F.count_if("improved"),
            )
            if not metrics["improved"]:
                break
    return nodes.filter("hops > 0").select("node", "arrival", "hops")


def find_directed_triangles(edges: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Find directed cycles ``a`` -> ``b`` -> ``c`` -> ``a`` among edges with the same ``group_by`` values.

    ``a`` is the smallest node ID, and the ``edges`` column counts the input rows on the three edges. Each triangle
    is enumerated from its lowest-degree node, and only towards nodes of higher degree. This avoids pairing up all
    of a hub's neighbours, so m distinct edges cost O(m^1.5), matching the maximum possible number of triangles.
    """
    edge_counts = materialize(
        edges.filter("source != target").groupBy(*group_by, "source", "target").count()
    )
    high_degree_nodes, small = materialize_lookup(
        edge_counts.selectExpr(*group_by, "explode(array(source, target)) AS node")
        .groupBy(*group_by, "node")
        .agg(F.count("*").alias("degree"))
        .filter(F.col("degree") > _LOW_DEGREE_THRESHOLD)
    )
    with_degrees = edge_counts
    for endpoint in _ENDPOINT_COLUMNS:
        degrees = high_degree_nodes.withColumnsRenamed(
            {"node": endpoint, "degree": f"{endpoint}_degree"}
        )
        with_degrees = lookup_join(
            with_degrees,
            degrees,
            [*group_by, endpoint],
            small=small,
            count_keys_in=edge_counts,
        )
        with_degrees = with_degrees.fillna({f"{endpoint}_degree": 1})
    is_ascending = F.expr("(source_degree, source) < (target_degree, target)")
    out_edges = with_degrees.filter(is_ascending).selectExpr(
        *group_by,
        "source AS low",
        "target AS next",
        "target_degree AS next_degree",
        "count AS leaving",
    )
    in_edges = with_degrees.filter(~is_ascending).selectExpr(
        *group_by,
        "target AS low",
        "source AS last",
        "source_degree AS last_degree",
        "count AS entering",
    )
    # An edge between two hubs can close as many paths as the smaller hub has neighbours, so salt the join key.
    paths = out_edges.join(in_edges, [*group_by, "low"]).withColumn(
        "slice",
        F.pmod(
            F.xxhash64("low"),
            _salt_bucket_count(edges, F.least("next_degree", "last_degree")),
        ),
    )
    closing_edges = with_degrees.select(
        "*", _salt_bucket_count(edges, F.least("source_degree", "target_degree"))
    ).selectExpr(
        *group_by,
        "source AS next",
        "target AS last",
        "count AS closing",
        "explode(sequence(0, slices - 1)) AS slice",
    )
    return (
        paths.join(closing_edges, [*group_by, "next", "last", "slice"])
        .withColumn(
            "cycle",
            F.expr(
                "least(array(low, next, last), array(next, last, low), array(last, low, next))"
            ),
        )
        .selectExpr(
            *group_by,
            "cycle[0] AS a",
            "cycle[1] AS b",
            "cycle[2] AS c",
            "leaving + entering + closing AS edges",
        )
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node`` with its ``leader``, the highest-priority node among itself and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    # The top byte of the priority is floor(log2(degree)); the rest is a hash that is reseeded every iteration.
    log_degree = F.floor(F.log2(F.count("*")))
    tiebreaker = F.xxhash64("neighbour", F.lit(iteration))
    priority = F.shiftleft(log_degree, 56) + F.shiftrightunsigned(tiebreaker, 8)
    priorities, small = materialize_lookup(
        adjacency.groupBy("neighbour").agg(priority.alias("priority"))
    )
    neighbours = lookup_join(adjacency, priorities, ["neighbour"], "inner", small=small)
    candidates = union_by_name(
        [neighbours, priorities.selectExpr("neighbour AS node", "*")]
    )
    return candidates.groupBy("node").agg(
        F.max_by("neighbour", "priority").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, small: bool) -> DataFrame:
    """Replace every endpoint with its leader, then drop self-loops and duplicate edges."""
    with_leaders = edges
    for endpoint in _ENDPOINT_COLUMNS:
        lookup = leaders.withColumnsRenamed(
            {"node": endpoint, "leader": f"{endpoint}_leader"}
        )
        with_leaders = lookup_join(
            with_leaders, lookup, [endpoint], "inner", small=small, count_keys_in=edges
        )
    return _to_undirected(
        with_leaders.selectExpr(
            "source_leader AS source", "target_leader AS target"
        ).filter("source != target")
    )


def _salt_bucket_count(edges: DataFrame, degree: Column) -> Column:
    """Return the number of salt buckets (``slices``) needed for a node of the given degree."""
    return F.ceil(degree / max_slice_rows(edges.sparkSession)).alias("slices")


@contextmanager
def _cache_salted_edges(edges: DataFrame, nodes: DataFrame) -> Iterator[DataFrame]:
    """Cache the edges, evenly partitioned by source and salt, so that iterations shuffle only node rows."""
    hubs = nodes.filter("slices > 1").selectExpr("node AS source", "slices")
    salted_edges = (
        lookup_join(edges, hubs, ["source"], small=fits_broadcast(hubs))
        .withColumn("slice", F.expr("pmod(xxhash64(target), coalesce(slices, 1))"))
        .drop("slices")
        .repartition(
            partition_count_for(edges.sparkSession, edges.count()), "source", "slice"
        )
        .persist()
    )
    try:
        yield salted_edges
    finally:
        salted_edges.unpersist()


def _join_outgoing_edges(salted_edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Join source nodes to their outgoing edges, replicating each node row once per salt bucket."""
    replicated = sources.filter("slices > 0").withColumn(
        "slice", F.expr("explode(sequence(0, slices - 1))")
    )
    return salted_edges.join(
        replicated.withColumnRenamed("node", "source").hint("shuffle_hash"),
        ["source", "slice"],
    )
