"""Predefined corpus queries over a directory of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.llm import mixing, recipe
from saldora.llm.decontamination import with_contamination
from saldora.llm.language_id import fit_centroids, with_language
from saldora.llm.language_model import compute_backoff_scores
from saldora.llm.personal_data import REGEX_PII_KINDS, with_pii_spans
from saldora.llm.simhash import find_near_duplicate_groups
from saldora.llm.text import read_table
from saldora.llm.toxicity import with_toxicity
from saldora.llm.warc import build_archive_index, read_archives, write_archives
from saldora.sources.scratch import create_scratch_folder


def leave_one_out_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with leave-one-out trigram counts. Duplicates score high and gibberish scores low."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``held_out`` rows are excluded from training and can be used for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    return with_toxicity(
        documents, recipe.build_toxicity_lexicon(documents, data_dir)
    ).select(
        "doc_id",
        recipe.is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "n_matches",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results. ``held_out`` rows are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = recipe.is_language_holdout()
    return with_language(
        documents, fit_centroids(documents.filter(~is_holdout))
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        "score",
        "rejected",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with per-kind counts and a digest of the regex spans."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return with_pii_spans(
        read_table(spark, data_dir, "documents"), recipe.fit_pii_tagger(spark)
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in REGEX_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*REGEX_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target.

    Duplicate rows and rows that share an id each report only their own sampled words.
    """
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    weighting = mixing.cycling_weights(recipe.SOURCE_WEIGHTS)
    rates = mixing.compute_sampling_rates(
        sizes, weighting, recipe.MIX_BUDGET, recipe.MOST_REPEATS
    )
    resampled = mixing.resample_documents(sizes, mixing.choose_seeds(sizes, rates))
    document_key = F.struct(*sizes.columns).alias("document")
    copy_counts = resampled.groupBy(document_key).agg(F.max("copy").alias("copies"))
    sampled_words = (F.coalesce("copies", F.lit(0)) * F.col("size")).alias("taken")
    return (
        mixing.with_sampling_rates(sizes.select("*", document_key), rates)
        .join(copy_counts, "document", "left")
        .select("doc_id", "size", "source_size", "target", sampled_words, "source")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and their highest retrieval score."""
    leaks = F.filter("matches", lambda match: match["leaked"])
    return with_contamination(
        read_table(spark, data_dir, "documents"),
        recipe.load_benchmark_items(spark, data_dir),
    ).select(
        "doc_id",
        "contaminated",
        F.size(leaks).cast("bigint").alias("n_items"),
        F.concat_ws(",", leaks["item_id"].cast("array<string>")).alias("items"),
        F.coalesce(F.array_max(leaks["score"]), F.lit(0.0)).alias("score"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and return the index."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    index = build_archive_index(read_archives(spark, archive_dir))
    return index.select("page_id", "payload_bytes", digest, "record_type", "refers_to")
