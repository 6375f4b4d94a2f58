from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from saldora.llm.fingerprints import (
    fingerprint_similarity,
    compute_weighted_fingerprints,
)
from saldora.sources.ledger import from_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows


def hash_int(value, num_bytes=8, seed=42):
    return xxhash.xxh64_intdigest(value.to_bytes(num_bytes, "little"), seed)


def reference_weighted_minhash(text, num_samples):
    weights = Counter(
        xxhash.xxh64_intdigest(word, 42)
        for word in (text or "").lower().encode().split()
    ) or {0: 1}

    def draw_sample(term, sample_index):
        bits = hash_int(term ^ hash_int(sample_index, 4))
        u = [((bits >> shift & 0xFFFF) + 0.5) / 65536 for shift in (0, 16, 32, 48)]
        r = -math.log(u[0] * u[1])
        c = -math.log(u[2] * u[3])
        beta = (hash_int(bits) >> 11) / 2**53
        t = math.floor(math.log(weights[term]) / r + beta)
        return c / (math.exp(r * (t - beta)) * math.exp(r)), hash_int(
            sample_index, 4, hash_int(t, 8, hash_int(term))
        )

    return "".join(
        f"{min(draw_sample(term, i) for term in weights)[1] % 65536:04x}"
        for i in range(num_samples)
    )


def test_pruned_fingerprints_match_reference_implementation(spark):
    texts = (
        [generate_text(seed, seed**2) for seed in range(20)]
        + [row[1] for row in EDGE_CASE_ROWS]
        + ["a B", "b a a"]
    )
    expected = [
        (doc_id, reference_weighted_minhash(text, 32))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            compute_weighted_fingerprints(create_documents_df(spark, texts), samples=32)
        )
        == expected
    )


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    texts = [
        "a " * 9 + "b",
        "a " + "b " * 9,
        "a b",
        "a a a b b b c",
        generate_text(1, 300),
        generate_text(1, 150),
        generate_text(2, 300),
    ]
    fingerprints = dict(
        compute_weighted_fingerprints(
            create_documents_df(spark, texts), samples=1000
        ).collect()
    )
    pairs = [
        (a, b, fingerprints[a], fingerprints[b])
        for a, b in combinations(range(len(texts)), 2)
    ]
    pairs_df = from_records(spark, pairs, "a int, b int, one string, other string")
    for a, b, estimate in pairs_df.select(
        "a", "b", fingerprint_similarity("one", "other")
    ).collect():
        counts_a = Counter(texts[a].split())
        counts_b = Counter(texts[b].split())
        assert estimate == pytest.approx(
            (counts_a & counts_b).total() / (counts_a | counts_b).total(), abs=0.05
        )


def test_edge_case_rows_get_one_fingerprint_per_id_without_python_udfs(spark):
    result = compute_weighted_fingerprints(create_edge_case_documents_df(spark))
    fingerprints = dict(result.collect())
    assert (
        fingerprints.keys() == {row[0] for row in EDGE_CASE_ROWS}
        and fingerprints[2] == fingerprints[3] == fingerprints[4]
    )
    assert fingerprints[1] == reference_weighted_minhash(EDGE_CASE_ROWS[0][1], 64)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert compute_weighted_fingerprints(create_documents_df(spark, [])).isEmpty()
