from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from saldora.llm.queries import simhash_groups
from saldora.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from saldora.sources.ledger import from_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for parent_mask in (0, build_covering_masks(0, radius)[-1]):
        masks, free_bits = build_covering_masks(parent_mask, radius), [
            1 << bit for bit in range(64) if not parent_mask >> bit & 1
        ]
        assert all(
            any(not sum(bits) & mask for mask in masks)
            for bits in combinations(free_bits, radius)
        )


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    rng = Random(0)
    bit_flips = (rng.sample(range(0, 63, 3), rng.randint(2, 6)) for _ in range(1500))
    fingerprints = {-(2**62) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    edges = build_hamming_edges(
        from_records(
            spark,
            [(fingerprint,) for fingerprint in fingerprints],
            "fingerprint bigint",
        ),
        2,
        100,
    ).collect()
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert all(hamming_distance(*edge) <= 2 for edge in edges)
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints, expected_edges
    )


def test_query_groups_match_all_pairs_comparison(spark, tmp_path):
    words = generate_text(0, 1500).split()
    texts = [" ".join(words[start : start + 800]) for start in range(0, 240, 4)] + [
        row[1] for row in EDGE_CASE_ROWS
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(reference_simhash, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_component_ids(fingerprints, edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_id]) > 3
        for doc_id, component_id in component_ids.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert collect_sorted_rows(simhash_groups(spark, str(tmp_path))) == expected


@pytest.mark.usefixtures("as_if_huge")
def test_keeps_one_row_per_group_regardless_of_id(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    duplicates_df = spark.range(100, 200).selectExpr(
        "id AS doc_id", f"'{generate_text(1, 60)}' AS text"
    )
    deduplicated_df = drop_near_duplicates(
        edge_case_df.unionByName(duplicates_df, allowMissingColumns=True)
    )
    expected_dropped = [
        (3, ""),
        (4, EDGE_CASE_ROWS[4][1]),
        (None, generate_text(1, 60)),
    ]
    assert collect_sorted_rows(deduplicated_df) == [
        row
        for row in dict.fromkeys(collect_sorted_rows(edge_case_df))
        if row[:2] not in expected_dropped
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
