"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, 2010), using only Spark built-in functions.

Each text is a bag of lower-cased words weighted by term frequency. For every sample, each term derives two
Gamma(2, 1) variates and one uniform variate from its hash, and the term with the lowest resulting rank is
selected. Two texts agree on a sample with probability equal to their generalised Jaccard similarity: the sum
of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.llm.text import words

# Different samples collide with probability 1/65,536, far below the sampling error.
_HEX_DIGITS_PER_SAMPLE = 4
_NUM_TOP_TERMS = 3
_ROUNDING_TOLERANCE = 1 + 1e-9


def compute_weighted_fingerprints(
    documents: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    samples: int = 64,
) -> DataFrame:
    """Return one row per key with the ``fingerprint`` of its full text, encoded as four hex digits per sample.

    Null, empty and blank texts share one fingerprint. Null is a valid key. Duplicate rows have no effect, and
    different texts with the same key are treated as their union. Only samples are shuffled, and no shuffle is
    needed if the rows are already partitioned by a subset of ``key_cols``.
    """
    key_aliases = [f"key_{index}" for index in range(len(key_cols))]
    hashed_df = documents.select(
        *key_cols, F.transform(words(F.lower(text_col)), lambda word: F.xxhash64(word))
    )
    candidates = _select_candidate_terms(
        _compute_term_weights(hashed_df.toDF(*key_aliases, "hashes"), key_aliases),
        key_aliases,
        samples,
    )
    hex_digits = F.lower(
        F.lpad(
            F.hex(F.pmod("winner", F.lit(16**_HEX_DIGITS_PER_SAMPLE))),
            _HEX_DIGITS_PER_SAMPLE,
            "0",
        )
    )
    sorted_samples = F.sort_array(F.collect_list(F.struct("sample", "digits")))
    return (
        candidates.groupBy(*key_aliases, "sample")
        .agg(F.min_by(F.xxhash64("term", "level", "sample"), "rank").alias("winner"))
        .withColumn("digits", hex_digits)
        .groupBy(*key_aliases)
        .agg(F.array_join(sorted_samples["digits"], ""))
        .toDF(*key_cols, "fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of samples on which two fingerprints agree, from 0 to 1, or null if either is null."""
    samples = [
        F.regexp_extract_all(fingerprint, F.lit("." * _HEX_DIGITS_PER_SAMPLE), 0)
        for fingerprint in (left, right)
    ]
    matches = F.zip_with(*samples, lambda x, y: x == y)
    return F.try_divide(
        F.array_size(F.array_remove(matches, False)),
        F.length(left) / _HEX_DIGITS_PER_SAMPLE,
    )


class _WeightedSample:
    """Column expressions for a weighted term's quantised ``level`` and ``rank`` under a given sample seed."""

    def __init__(self, term: Column, weight: Column, seed: Column) -> None:
        bits = F.xxhash64(term.bitwiseXOR(seed))
        u = [
            (F.shiftrightunsigned(bits, shift).bitwiseAND(0xFFFF) + 0.5) * 2.0**-16
            for shift in (0, 16, 32, 48)
        ]
        # The negative logarithm of a product of two uniform variates is Gamma(2, 1) distributed.
        exp_neg_step = u[0] * u[1]
        exp_neg_scale = u[2] * u[3]
        step = -F.log(exp_neg_step)
        scale = -F.log(exp_neg_scale)
        offset = F.shiftrightunsigned(F.xxhash64(bits), 11) * 2.0**-53
        self.level = F.when(
            weight > 1, F.floor(F.log(weight) / step + offset)
        ).otherwise(0)
        self.rank = scale * F.exp(step * (offset - self.level - 1))
        # Log-free lower bound on rank * weight: scale >= 1 - exp(-scale), and exp(step * (level - offset)) <= weight.
        self.least_weighted_rank = (1 - exp_neg_scale) * exp_neg_step


def _compute_term_weights(hashed_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each row's distinct ``terms``, their ``weights``, and ``heaviest``, the distinct weights sorted descending.

    Weights are run lengths in the sorted hash array. Spark interprets lambdas, so they are kept few and short.
    """
    hashes, ends = F.col("hashes"), F.col("ends")
    run_ends = F.filter(
        F.sequence(F.lit(1), F.size(hashes)),
        lambda end, i: ~F.get(hashes, end).eqNullSafe(hashes[i]),
    )
    starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
    weights = F.zip_with(starts, ends, lambda start, end: end - start)
    return (
        hashed_df.withColumn(
            "hashes",
            F.when(F.size(hashes) > 0, F.sort_array(hashes)).otherwise(
                F.array(F.lit(0))
            ),
        )
        .withColumn("ends", run_ends)
        .select(
            *key_cols, F.array_distinct(hashes).alias("terms"), weights.alias("weights")
        )
        .withColumn("heaviest", F.sort_array(F.array_distinct("weights"), asc=False))
    )


def _select_candidate_terms(
    weighted_df: DataFrame, key_cols: Sequence[str], samples: int
) -> DataFrame:
    """Return one row per sample and term, pruning terms whose rank provably exceeds that of a top-weighted term.

    A cheap lower bound avoids most of the logarithms, and the exact rank then filters out all but a few rows per
    sample before the aggregation. Neither filter changes which term is selected.
    """
    top_indices = range(_NUM_TOP_TERMS)
    # Texts with too few distinct weights reuse a top term. Non-nullable values avoid a null check, for which
    # Catalyst would evaluate them a second time.
    top_term_cols = {}
    for i in top_indices:
        weight = F.get("heaviest", i % F.size("heaviest"))
        term = F.get("terms", F.array_position("weights", weight).cast("int") - 1)
        top_term_cols |= {
            f"term_{i}": F.coalesce(term, F.lit(0)),
            f"weight_{i}": F.coalesce(weight, F.lit(0)),
        }
    top_term_ranks = (
        _WeightedSample(F.col(f"term_{i}"), F.col(f"weight_{i}"), F.col("seed")).rank
        for i in top_indices
    )
    candidate = _WeightedSample(F.col("term"), F.col("weight"), F.col("seed"))
    seeds = F.array(*(F.xxhash64(F.lit(sample)) for sample in range(samples)))
    return (
        weighted_df.withColumns(top_term_cols)
        .select("*", F.posexplode(seeds).alias("sample", "seed"))
        .withColumn(
            "rank_to_beat",
            F.coalesce(F.least(*top_term_ranks) * _ROUNDING_TOLERANCE, F.lit(math.inf)),
        )
        .select("*", F.posexplode_outer("terms").alias("position", "term"))
        .withColumn("weight", F.get("weights", "position"))
        .filter(
            candidate.least_weighted_rank <= F.col("rank_to_beat") * F.col("weight")
        )
        .filter(F.coalesce(candidate.rank, F.lit(0.0)) <= F.col("rank_to_beat"))
        .select(
            *key_cols,
            "sample",
            "term",
            candidate.level.alias("level"),
            candidate.rank.alias("rank"),
        )
    )
