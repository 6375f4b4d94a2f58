"""Tests for the corpus pipeline. All toxic text and PII are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from saldora.operators.staging import materialize
from saldora.sources.ledger import from_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    DOCUMENT_SCHEMA,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK_TEXT = generate_text(50, 40)
SEEDED_TEXTS = {
    10: f"{generate_text(10, 80)} you 1d10t, you moron",
    11: generate_text(11, 2000),
    12: f"{generate_text(11, 2000)} more",
    13: f"{generate_text(13, 200)} {BENCHMARK_TEXT}",
    14: f"{generate_text(14, 50)} mail someone@example.org now",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = from_records(
        spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    from_records(
        spark, [(10, 1), (11, None)], "doc_id bigint, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, data_dir):
    rows = EDGE_CASE_ROWS + [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in SEEDED_TEXTS.items()
    ]
    docs_df, dropped_ids = (
        add_conflicting_columns(from_records(spark, rows, DOCUMENT_SCHEMA)),
        [],
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
                )
            ]
        )
        docs_df = filtered_df
    assert dropped_ids == [[10], [None, 1, 3, 4, 12], [13], []]
    masked_text = f"{generate_text(14, 50)} mail [EMAIL] now"
    mixed_df = mix_stage(spark, docs_df, data_dir).filter("doc_id = 14")
    assert collect_sorted_rows(mixed_df, "text", "n_chars", "copy") == [
        (masked_text, len(masked_text), 1),
        (masked_text, len(masked_text), 2),
    ]


def test_empty_corpus_returns_no_rows(spark, data_dir):
    from_records(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
