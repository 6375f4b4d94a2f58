"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldora.llm.crf import LinearChainCRF, fit_crf
from saldora.llm.personal_data import find_regex_spans, mask_pii, with_pii_spans
from saldora.llm.personal_examples import generate_example_lines, create_examples_df
from saldora.llm.queries import personal_data_spans
from saldora.llm.span_tagger import fit_tagger
from tests.llm.corpus import create_documents_df, create_edge_case_documents_df
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"a@.-+ (1é😀",
    "b.c",
    "1.2.",
    "256",
    "0025",
    "4111",
    "4111 1111-1111 1111",
]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(create_examples_df(spark))


def is_valid_match(pii_type, matched_text):
    digits = re.sub("[^0-9]", "", matched_text)
    luhn_sum = sum(
        map(
            int,
            "".join(
                str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
            ),
        )
    )
    if pii_type == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[pii_type]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30))
def test_regex_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    matches = [
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    assert find_regex_spans(text) == [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid_match(pii_type, match[0])
    ]


def test_long_non_matching_input_avoids_excessive_backtracking():
    assert find_regex_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1") == []


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 5, 2, 5])
    transitions = rng.normal(size=(4, 3))
    emissions = rng.normal(size=(lengths.sum(), 3))

    def find_best_path(seq_emissions):
        def score_path(path):
            return sum(
                transitions[prev, curr] + row[curr]
                for prev, curr, row in zip((-1, *path), path, seq_emissions)
            )

        return max(product(range(3), repeat=len(seq_emissions)), key=score_path)

    expected = [
        label
        for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1])
        for label in find_best_path(seq_emissions)
    ]
    assert (
        LinearChainCRF(np.empty(0), transitions).decode(emissions, lengths).tolist()
        == expected
    )


def test_crf_learns_label_sequence_from_transitions_alone():
    crf = fit_crf(
        np.zeros((60, 1), int),
        np.tile([2, 0, 1], 20),
        np.full(10, 6),
        1,
        np.ones((4, 3), bool),
    )
    assert (
        crf.decode(crf.feature_weights[[0] * 6], np.array([6])).tolist()
        == [2, 0, 1] * 2
    )


def test_tagger_accuracy_on_held_out_lines(tagger):
    texts, expected = zip(*generate_example_lines(500, seed=1))
    assert (
        np.mean(
            [
                predicted == spans
                for predicted, spans in zip(tagger.tag(texts), expected)
            ]
        )
        >= 0.95
    )


def test_masks_regex_and_tagger_spans_without_false_positives(spark, tagger):
    cases = {
        "😀 first\n\n  ask Dr. Erika Muster about it": "😀 first\n\n  ask Dr. [NAME] about it",
        "she lives at 12 Example Street now": "she lives at [ADDRESS] now",
        "call (202) 555-0143 or +1 (202) 555-0199 today": "call [LOCAL_PHONE] or [PHONE] today",
        "write to jane [at] example [dot] org please": "write to [SPELLED_EMAIL] please",
        "number 000-12-3456, card 4111 1111 1111 1111": "number [SSN], card [CARD]",
        "root@10.0.0.1 and 10.0.0.2": "[EMAIL] and [IP]",
        "Apache License, Version 2.0, of 2004-01-15": "Apache License, Version 2.0, of 2004-01-15",
    }
    masked_df = mask_pii(create_documents_df(spark, cases), tagger)
    assert [
        text for _, text in collect_sorted_rows(masked_df, "doc_id", "text")
    ] == list(cases.values())


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    edge_case_df = create_edge_case_documents_df(spark)
    assert collect_sorted_rows(mask_pii(edge_case_df, tagger)) == collect_sorted_rows(
        edge_case_df
    )
    assert with_pii_spans(edge_case_df, tagger).filter("size(spans) != 0").isEmpty()
    assert with_pii_spans(create_documents_df(spark, []), tagger).isEmpty()
    assert fit_tagger(create_examples_df(spark).limit(0)).tag(
        ["Dr. Erika Muster", ""]
    ) == [[], []]


def test_query_counts_and_hashes_regex_spans(spark, tmp_path):
    create_documents_df(
        spark, ["😀 1.2.3.4 a@b.org ask Mrs. Muster now", None]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    regex_spans = "email:10:17,ip:2:9"
    assert collect_sorted_rows(personal_data_spans(spark, str(tmp_path))) == [
        (
            0,
            1,
            1,
            0,
            0,
            hashlib.sha256(regex_spans.encode()).hexdigest(),
            f"{regex_spans},name:27:33",
        ),
        (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
