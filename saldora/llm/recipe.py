"""Default corpus preparation settings, shared by the predefined queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from saldora.llm.decontamination import items_from_texts
from saldora.llm.personal_examples import create_examples_df
from saldora.llm.span_tagger import SpanTagger, fit_tagger
from saldora.llm.text import in_fold, read_table
from saldora.llm.toxicity import Lexicon, default_lexicon, learn_term_weights

STEM_LENGTHS = (4, 5, 6)
SHINGLE_WORDS, BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MOST_REPEATS = 2.0


def is_toxicity_holdout() -> Column:
    """Return a predicate for the third of the documents held out from training to evaluate the lexicon."""
    return in_fold(1, 3)


def is_language_holdout() -> Column:
    return in_fold(2, 4)


def build_toxicity_lexicon(documents: DataFrame, data_dir: str) -> Lexicon:
    """Extend the default lexicon with words and stems learned from ``documents`` and the ``labels`` table."""
    train_labels = read_table(documents.sparkSession, data_dir, "labels").filter(
        ~is_toxicity_holdout()
    )
    return default_lexicon().extended(
        learn_term_weights(documents, train_labels, stem_letters=STEM_LENGTHS)
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_from_texts(read_table(spark, data_dir, "benchmark"))


def fit_pii_tagger(spark: SparkSession) -> SpanTagger:
    return fit_tagger(create_examples_df(spark))
