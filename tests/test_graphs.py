"""Tests that compare the graph algorithms with brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest
from saldora.operators import graphs
from saldora.sources.ledger import from_records
from tests.support import assert_same_rows, collect_sorted_rows


def create_edges_df(spark, edges):
    return from_records(spark, edges, "source bigint, target bigint, day int")


def generate_random_edges(seed, num_nodes, num_edges, days=1):
    """Generate random edges skewed towards hub node 0, allowing self-loops and duplicates."""
    rng = Random(seed)
    endpoints = [*[0] * (num_nodes // 2), *range(-3, num_nodes)]
    return [
        (rng.choice(endpoints), rng.choice(endpoints), rng.randrange(days))
        for _ in range(num_edges)
    ]


def reference_connected_components(edges):
    components = {}
    for source, target, _ in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def reference_page_rank(edges, iterations):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, _ in edges:
        weights[nodes.index(source), nodes.index(target)] += source != target
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return list(zip(nodes, scores.tolist()))


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_with_hub_long_chain_and_self_loop(spark):
    chain = [(node, node + 1, 0) for node in range(1000, 1600)]
    edges = [
        *generate_random_edges(1, 200, 150),
        *chain,
        (5000, 5000, 0),
        (2**62, -(2**62), 0),
    ]
    assert collect_sorted_rows(
        graphs.connected_components(create_edges_df(spark, edges))
    ) == reference_connected_components(edges)


@pytest.mark.usefixtures("as_if_huge")
def test_page_rank_with_salted_hub_and_dangling_nodes(spark):
    edges = [*generate_random_edges(2, 120, 300), (900, 900, 0)]
    assert_same_rows(
        graphs.page_rank(create_edges_df(spark, edges), 6).collect(),
        reference_page_rank(edges, 6),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_earliest_arrivals_match_brute_force(spark):
    edges = generate_random_edges(3, 60, 260, days=8)
    origins = {-1, -2}
    arrivals = {(target, day, 1) for source, target, day in edges if source in origins}
    for _ in range(8):
        arrivals |= {
            (t, day, hops + 1)
            for node, arrival_day, hops in arrivals
            for s, t, day in edges
            if s == node and day > arrival_day
        }
    expected = [
        (
            node,
            min(day for n, day, _ in arrivals if n == node),
            min(hops for n, _, hops in arrivals if n == node),
        )
        for node in sorted({node for node, _, _ in arrivals} - origins)
    ]
    origins_df = from_records(spark, [(node,) for node in origins], "node bigint")
    assert (
        collect_sorted_rows(
            graphs.earliest_arrivals(create_edges_df(spark, edges), origins_df, "day")
        )
        == expected
    )


def test_earliest_arrivals_take_min_hops_across_paths_and_allow_one_hop_per_day(spark):
    edges = [(0, 1, 1), (1, 2, 2), (0, 2, 9), (2, 3, 5), (1, 4, 1)]
    arrivals_df = graphs.earliest_arrivals(
        create_edges_df(spark, edges), spark.range(1).toDF("node"), "day"
    )
    assert collect_sorted_rows(arrivals_df) == [(1, 1, 1), (2, 2, 1), (3, 5, 3)]


@pytest.mark.usefixtures("as_if_huge")
def test_directed_triangles_match_brute_force(spark):
    edges = generate_random_edges(4, 20, 700, days=2)
    edge_counts = Counter(edges)
    expected = [
        (day, a, b, c, sum(counts))
        for day in range(2)
        for a, b, c in permutations(range(-3, 20), 3)
        if a < min(b, c)
        and all(
            counts := (
                edge_counts[a, b, day],
                edge_counts[b, c, day],
                edge_counts[c, a, day],
            )
        )
    ]
    assert (
        collect_sorted_rows(
            graphs.find_directed_triangles(create_edges_df(spark, edges), ["day"])
        )
        == expected
    )


def test_triangle_search_avoids_cross_joining_hub_neighbours(spark):
    spokes_df = spark.range(1, 200_001).selectExpr(
        "stack(2, 0L, id, id, 0L) AS (source, target)", "0 AS day"
    )
    triangles_df = graphs.find_directed_triangles(
        spokes_df.unionByName(create_edges_df(spark, [(5, 9, 0)])), ["day"]
    )
    assert collect_sorted_rows(triangles_df) == [(0, 0, 5, 9, 3)]


@pytest.mark.usefixtures("as_if_huge")
def test_triangles_sharing_hub_to_hub_edge_are_each_reported_once(spark):
    spokes = range(2, 502)
    edges = [
        (0, 1, 0),
        *((1, spoke, 0) for spoke in spokes),
        *((spoke, 0, 0) for spoke in spokes),
    ]
    assert collect_sorted_rows(
        graphs.find_directed_triangles(create_edges_df(spark, edges), ["day"])
    ) == [(0, 0, 1, spoke, 3) for spoke in spokes]


def test_empty_graph_returns_no_rows(spark):
    empty_df = create_edges_df(spark, [])
    assert (
        graphs.connected_components(empty_df).isEmpty()
        and graphs.page_rank(empty_df, 2).isEmpty()
    )
