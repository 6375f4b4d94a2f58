from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldora.llm.language_id import fit_centroids, with_language
from saldora.llm.queries import predicted_languages
from saldora.llm.text import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import collect_sorted_rows, get_sample_dir


@pytest.fixture(scope="module")
def corpus(spark):
    return read_table(spark, get_sample_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def centroids(corpus):
    return fit_centroids(corpus, sample_texts=100)


def test_classifies_held_out_documents_accurately(spark, corpus):
    predictions = (
        predicted_languages(spark, get_sample_dir("sf0.01"))
        .filter("held_out")
        .join(corpus, "doc_id")
    )
    accuracy, rejection_rate = predictions.agg(
        F.expr("avg(int(lang = lang_pred))"), F.expr("avg(int(rejected))")
    ).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.03


def test_each_language_has_multiple_unit_norm_centroids(centroids):
    assert min(Counter(centroids.languages).values()) > 1
    assert np.linalg.norm(centroids.vectors, axis=0) == pytest.approx(1, abs=1e-3)


def test_model_is_independent_of_partitioning(corpus, centroids):
    assert np.array_equal(
        fit_centroids(corpus.repartition(5), sample_texts=100).vectors,
        centroids.vectors,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Это предложение написано на другом языке",
        "これは別の言語です",
        "zzzz qqqq xxxx kkkk",
    ],
)
def test_rejects_unknown_language_but_reports_nearest(centroids, text):
    language, nearest, _, rejected = centroids.classify(text)
    assert (language, rejected) == ("und", True) and nearest in centroids.languages


@pytest.mark.parametrize("text", ["", " \n", "12 ½ _ 😀 !"])
def test_text_without_letters_is_undetermined(centroids, text):
    assert centroids.classify(text) == ("und", "und", 0, True)


def test_fits_and_classifies_edge_case_rows(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    rows = collect_sorted_rows(
        with_language(edge_case_df, fit_centroids(edge_case_df)),
        "doc_id",
        "nearest_language",
        "score",
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in rows
    )
    assert {row[:2] for row in rows if row[1] != "en"} == {
        (-(2**63), "de"),
        (2, "und"),
        (3, "und"),
        (4, "und"),
    }


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_centroids(create_documents_df(spark, []))
    assert collect_sorted_rows(
        with_language(create_documents_df(spark, ["some text"]), empty_model),
        "language",
    ) == [("und",)]
