"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII and mix sources.

Each stage takes (spark, docs, sf_dir) and receives the output of the previous stage. ``sf_dir`` is the directory
containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.llm import recipe
from saldora.llm.decontamination import drop_contaminated
from saldora.llm.mixing import cycling_weights, mix_sources
from saldora.llm.personal_data import mask_pii
from saldora.llm.simhash import drop_near_duplicates
from saldora.llm.text import read_table
from saldora.llm.toxicity import drop_toxic
from saldora.operators.staging import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity lexicon. Null and empty texts are kept."""
    return drop_toxic(docs, recipe.build_toxicity_lexicon(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, recipe.load_benchmark_items(spark, sf_dir))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No documents are dropped, and null texts stay null."""
    masked_df = mask_pii(docs, recipe.fit_pii_tagger(spark))
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per occurrence of a document in the mix, numbered by ``copy``. Null is a separate source."""
    return mix_sources(
        docs,
        cycling_weights(recipe.SOURCE_WEIGHTS),
        recipe.MIX_BUDGET,
        recipe.MOST_REPEATS,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_pii),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
