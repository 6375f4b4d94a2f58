"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is an L2-normalised vector of hashed character 1- to 3-grams with sublinear TF-IDF weights.
Spherical k-means fits a few centroids per language to cover different registers and text lengths.
A text much farther from its nearest centroid than that cluster's members is rejected as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.llm.text import (
    limit_arrow_batches,
    map_texts,
    deterministic_uniform,
    sanitize_utf8,
    with_struct_fields,
)
from saldora.operators.staging import materialize_with_metrics

UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS = re.compile(r"[^\W\d_]+")
_MAX_LANGUAGES = 500
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class LanguageCentroids:
    """A fitted model. ``vectors`` has one column per centroid, aligned with ``languages`` and ``radii`` (cosine distances)."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: Sequence[str]
    radii: Sequence[float]

    def classify(self, text: str) -> tuple[str, str, float, bool]:
        features, weights = _tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0, True
        similarities = weights @ self.vectors[features]
        nearest_idx = int(similarities.argmax())
        nearest_language = self.languages[nearest_idx]
        similarity = min(float(similarities[nearest_idx]), 1.0)
        rejected = 1 - similarity > self.radii[nearest_idx]
        return (
            UNDETERMINED if rejected else nearest_language,
            nearest_language,
            similarity,
            rejected,
        )


def with_language(documents: DataFrame, centroids: LanguageCentroids) -> DataFrame:
    """Add ``language``, ``nearest_language``, ``score`` (cosine similarity) and ``rejected`` for each full ``text``.

    ``language`` is ``und`` for rejected texts. Texts that are null or contain no letters are rejected with score 0
    and ``und`` as the nearest language, as are all texts if the model has no centroids. Ties go to the language
    that sorts first. All rows are kept, and existing columns with these names are overwritten.
    """
    schema = "language string, nearest_language string, score double, rejected boolean"
    return with_struct_fields(
        documents,
        map_texts("text", lambda texts: map(centroids.classify, texts), schema),
    )


def fit_centroids(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_texts: int = 1000,
    rejection_ratio: float = 0.5,
) -> LanguageCentroids:
    """Fit centroids on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    Document frequencies are computed over all rows. Each language is clustered on at most ``sample_texts``
    distinct texts. A centroid's rejection threshold is ``rejection_ratio`` times the 5th percentile of its members'
    cosine similarities. More than 500 languages raise an error, since the centroids are sent to every executor.
    """
    training_df = labelled_df.select(
        "lang", sanitize_utf8("text").alias("text")
    ).filter("lang IS NOT NULL")
    idf = _compute_idf(training_df)

    def cluster_language(group: pa.Table) -> pa.Table:
        sparse_vectors = [
            (
                np.frombuffer(row["features"], np.int32),
                np.frombuffer(row["weights"], np.float32),
            )
            for row in group.sort_by("lot").to_pylist()
        ]
        vectors, member_similarities = zip(
            *_spherical_k_means(sparse_vectors, centroids_per_language)
        )
        return pa.table(
            {
                "lang": pa.repeat(group["lang"][0], len(vectors)),
                "vector": [vector.astype(np.float32).tobytes() for vector in vectors],
                "radius": [
                    1 - rejection_ratio * float(np.quantile(similarities, 0.05))
                    for similarities in member_similarities
                ],
            }
        )

    by_language = _sample_vectors(training_df, idf, sample_texts).groupBy("lang")
    centroid_rows = sorted(
        by_language.applyInArrow(
            cluster_language, "lang string, vector binary, radius double"
        ).collect()
    )
    vectors = np.array(
        [np.frombuffer(row.vector, np.float32) for row in centroid_rows]
    ).reshape(-1, _NUM_FEATURES)
    return LanguageCentroids(
        idf,
        vectors.T.copy(),
        [row.lang for row in centroid_rows],
        [row.radius for row in centroid_rows],
    )


def _count_ngrams(text: str) -> np.ndarray:
    """Count hashed character n-grams, collapsing each run of non-letters to a single space."""
    counts = np.zeros(_NUM_FEATURES, np.int64)
    if any(map(str.isalpha, text)):
        code_points = np.frombuffer(
            f" {' '.join(_LETTERS.findall(text.lower()))} ".encode("utf-32-le"),
            np.uint32,
        )
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            counts += np.bincount(
                hashes >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
            )
    return counts


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = _count_ngrams(text)
    features = np.flatnonzero(counts > 0)
    weights = (1 + np.log(counts[features], dtype=np.float32)) * idf[features]
    return features.astype(np.int32), weights / (np.linalg.norm(weights) or 1)


def _compute_idf(training_df: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for text in (value.as_py() for batch in batches for value in batch["text"]):
            doc_counts += _count_ngrams(text) > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    limit_arrow_batches(training_df.sparkSession)
    partial_counts = training_df.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, texts bigint"
    )
    doc_frequencies = np.zeros(_NUM_FEATURES)
    for feature, doc_count in partial_counts.groupBy("feature").sum("texts").collect():
        doc_frequencies[feature] = doc_count
    # Every text with a letter contains the space unigram, so the maximum frequency is the number of such texts.
    return (1 + np.log((1 + doc_frequencies.max()) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _sample_vectors(
    training_df: DataFrame, idf: np.ndarray, max_texts: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hash (``lot``) per language, as sparse ``features`` and ``weights``."""
    hashed_df = training_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "lot", deterministic_uniform("text")
    )
    text_counts, metrics = materialize_with_metrics(
        hashed_df.groupBy("lang").agg(F.approx_count_distinct("lot").alias("texts")),
        languages=F.count("*"),
    )
    if metrics["languages"] > _MAX_LANGUAGES:
        raise ValueError(
            f"{metrics['languages']} languages are more than the {_MAX_LANGUAGES} a model can hold."
        )

    def vectorize(texts: list[str]) -> list[tuple[bytes, ...]]:
        return [
            tuple(array.tobytes() for array in _tfidf_vector(text, idf))
            for text in texts
        ]

    # Duplicate texts share the same hash, so they are deduplicated map-side before the shuffle.
    candidates = (
        hashed_df.join(F.broadcast(text_counts), "lang")
        .filter(F.col("lot") * F.col("texts") < 1.5 * max_texts + 20)
        .distinct()
    )
    return (
        with_struct_fields(
            candidates, map_texts("text", vectorize, "features binary, weights binary")
        )
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter((F.col("place") <= max_texts) & (F.length("features") > 0))
        .select("lang", "lot", "features", "weights")
    )


def _spherical_k_means(
    sparse_vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return up to k centroids with their members' cosine similarities, initialising at most one cluster per 20 texts."""
    assignments = np.arange(len(sparse_vectors)) % np.clip(
        len(sparse_vectors) // 20, 1, k
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((_NUM_FEATURES, k), np.float32)
        for cluster_id, (features, weights) in zip(assignments, sparse_vectors):
            sums[features, cluster_id] += weights
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-9)
        similarities = np.array(
            [weights @ centroids[features] for features, weights in sparse_vectors]
        )
        assignments = similarities.argmax(axis=1)
    return [
        (centroids[:, cluster_id], similarities[assignments == cluster_id, cluster_id])
        for cluster_id in np.unique(assignments)
    ]
