"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.sources.ledger import from_records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """row score count size rate copy copies term hashes spans matches contaminated fingerprint component_id
    shared language lot source_key _slice _slices digest original a.b""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + "".join("bcdfghjkmn"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return from_records(
        spark,
        [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "web", 1),
    (1, generate_text(1, 60), "en", "web", 1),
    (2, None, None, None, None),
    (3, "", "en", "", 0),
    (4, " \t\n\x0b\x0c\r", "de", "web", 6),
    (None, generate_text(2, 40), "en", "books", None),
    (None, generate_text(1, 60), None, None, None),
    (-(2**63), "Ünïcödé 😀 TEXT\x00 ßß", "de", "web", 5),
    (2**63 - 1, "one", "en", "books", 3),
    (5, generate_text(3, 30_000), "en", "books", None),
    (6, "x" * 200_000, "en", "web", None),
]


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, blank and very long texts, a duplicate row, and conflicting column names."""
    return add_conflicting_columns(from_records(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
