from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from saldora.llm.language_model import compute_backoff_scores
from saldora.llm.queries import leave_one_out_backoff_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_log_likelihoods(texts, corpus, order, leave_out_count):
    def tokenize(text):
        return tuple((text or "").lower().encode().split())

    ngram_sizes = range(1, order + 1)
    counts = Counter(
        words[i : i + n]
        for words in map(tokenize, corpus)
        for n in ngram_sizes
        for i in range(len(words) - n + 1)
    )
    counts[()] = sum(len(tokenize(text)) for text in corpus)

    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] - leave_out_count)
        count = counts[ngram] - leave_out_count
        return (
            count / (counts[ngram[:-1]] - leave_out_count)
            if count > 0
            else 0.4 * score_ngram(ngram[1:])
        )

    return [
        (
            len(words),
            math.fsum(
                math.log(score_ngram(words[max(end - order, 0) : end]))
                for end in range(1, len(words) + 1)
            ),
        )
        for words in map(tokenize, texts)
    ]


def test_score_matches_hand_computed_example(spark):
    corpus = create_documents_df(spark, ["a b c", "a b d", "b c"])
    (row,) = compute_backoff_scores(
        create_documents_df(spark, ["A b c d e"]), corpus
    ).collect()
    expected = 2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 * 1 / 8) * (0.4**3 / 8)
    assert (row.n_words, row.log_score, row.perplexity) == pytest.approx(
        (5, math.log(expected), expected**-0.2)
    )


def test_scores_match_brute_force_with_small_blocks_and_hot_ngram(spark):
    texts = [generate_text(seed, seed * 3, vocabulary=30) for seed in range(25)] + [
        "so it is " * 40
    ] * 5
    scores = compute_backoff_scores(
        create_documents_df(spark, texts).repartition(3), order=4, block_words=50
    )
    expected = [
        (doc_id, *score)
        for doc_id, score in enumerate(reference_log_likelihoods(texts, texts, 4, 1))
    ]
    assert_same_rows(
        collect_sorted_rows(scores, "doc_id", "n_words", "log_score"), expected
    )


def test_scores_every_edge_case_row(spark):
    texts = [row[1] for row in EDGE_CASE_ROWS]
    scores = compute_backoff_scores(create_edge_case_documents_df(spark)).collect()
    expected = [
        (row[0], *score)
        for row, score in zip(
            EDGE_CASE_ROWS, reference_log_likelihoods(texts, texts, 3, 1)
        )
    ]
    assert_same_rows([row[:3] for row in scores], expected)
    assert all((row.perplexity is None) == (row.n_words == 0) for row in scores)


def test_empty_input_returns_no_scores(spark):
    assert compute_backoff_scores(create_documents_df(spark, [])).isEmpty()
