"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.llm.text import pack_row, unpack_row, deterministic_uniform, words
from saldora.operators.running import with_running_totals
from saldora.operators.skew import lookup_join, materialize_lookup
from saldora.operators.staging import materialize, materialize_with_metrics

# A function that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

SEEDS = range(32)


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source (including null) in ``weights``, falling back to ``default``."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for pair in weights.items()
            if pair[0] is not None
            for item in pair
        )
    )
    weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
        weight_map.cast("map<string, double>")[F.col("source")]
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(default))
    )


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", F.isnull("source"))
        numbered = with_running_totals(
            with_null_flag, [], ["unnamed", "source"], number=F.lit(1)
        )
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            F.get(F.lit([*map(float, weights)]), weight_index).alias("weight"),
        )

    return assign_weights


def word_count(text: Column | str = "text") -> Column:
    return F.size(words(text)).cast("bigint")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, materialized so texts are tokenized only once."""
    return materialize(documents.select("doc_id", "source", word_count().alias("size")))


def compute_sampling_rates(
    sizes: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    most_repeats: float = 4.0,
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``rate`` from per-document ``source`` and ``size``.

    ``budget`` times the total size is allocated to the sources by weight. Each target is capped at ``most_repeats``
    times the source's size, and the excess is redistributed to the other sources until none exceeds its cap.
    Null is treated as a separate source. A source with no words or no weight gets a rate of 0.
    """
    totals = materialize(
        sizes.groupBy("source").agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
        )
    )
    sources, metrics = materialize_with_metrics(
        weighting(totals), size=F.sum("source_size")
    )
    cap = F.col("source_size") * float(most_repeats)
    weight = F.greatest("weight", F.lit(0.0))
    # Water-filling: words_per_weight never decreases, so each iteration caps at least one more source or is the last.
    total_target = budget * (metrics["size"] or 0)
    words_per_weight = 0.0
    prev_num_capped = None
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        prev_num_capped = num_capped
        words_per_weight = max(
            words_per_weight, (total_target - (capped_words or 0)) / uncapped_weight
        )
    targets = sources.select(
        "source", "source_size", F.least(weight * words_per_weight, cap).alias("target")
    )
    return targets.withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def with_sampling_rates(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the source's ``source_size``, ``target`` and ``rate``, replacing any existing columns with those names."""
    return unpack_row(_join_rates(documents, rates), "source_size", "target", "rate")


def choose_seeds(
    sizes: DataFrame, rates: DataFrame, seeds: Sequence[int] = SEEDS
) -> DataFrame:
    """Add to ``rates`` the ``seed`` whose sample is closest to each source's target, preferring the smallest on ties.

    ``sizes`` has each document's ``doc_id``, ``source`` and ``size``. When a few large documents dominate a source,
    a single sample can be far off target. Choosing among several seeds biases the inclusion probability of those
    documents; with a single seed all draws are independent. All seeds are evaluated in one pass.
    """

    def sampling_error(seed: int) -> Column:
        sampled_words = F.sum(_extra_copies(F.lit(seed)) * F.col("row.size"))
        return F.struct(
            F.abs(sampled_words - F.col("rate") % 1 * F.col("source_size")),
            F.lit(seed).alias("seed"),
        )

    best_seed = F.array_min(F.array(*map(sampling_error, seeds)))["seed"]
    return (
        _join_rates(sizes, rates)
        .groupBy("row.source", "source_size", "target", "rate")
        .agg(best_seed.alias("seed"))
    )


def resample_documents(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    ``rates`` is the output of ``choose_seeds``. The added ``copy`` column numbers a row's copies from 1 and replaces
    any existing column with that name. Sampling hashes the source's ``seed`` and ``doc_id``, so it is deterministic,
    and rows in a source with the same id (including null) get the same number of copies.
    """
    num_copies = (F.floor("rate") + _extra_copies(F.col("seed"))).cast("int")
    with_copies = _join_rates(documents, rates).select(
        "row", num_copies.alias("copies")
    )
    return unpack_row(
        with_copies.filter("copies > 0").withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ),
        "copy",
    )


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    most_repeats: float = 4.0,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Resample documents at the rates from ``compute_sampling_rates``. A null or empty text counts as zero words."""
    sizes = compute_document_sizes(documents)
    return resample_documents(
        documents,
        choose_seeds(
            sizes, compute_sampling_rates(sizes, weighting, budget, most_repeats), seeds
        ),
    )


def _extra_copies(seed: Column) -> Column:
    return (
        deterministic_uniform(seed, "row.doc_id") < F.col("rate") - F.floor("rate")
    ).cast("int")


def _join_rates(documents: DataFrame, rates: DataFrame) -> DataFrame:
    # Null-safe join key: prefixing non-null names reserves "" for the null source, which the join would otherwise drop.
    join_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")
    lookup, is_small = materialize_lookup(rates.select(join_key, "*").drop("source"))
    return lookup_join(
        pack_row(documents, join_key), lookup, ["source_key"], "inner", small=is_small
    )
