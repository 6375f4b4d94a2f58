from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from saldora.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    compute_sampling_rates,
    word_count,
)
from saldora.llm.queries import source_mix
from saldora.sources.ledger import from_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import collect_sorted_rows, get_sample_dir


def test_word_count_splits_on_ascii_whitespace(spark):
    df = create_documents_df(spark, [None, "", " a\tb\nc\x0bd\x0ce\rf  ", "a b\x1cc"])
    assert collect_sorted_rows(df.select("doc_id", word_count())) == [
        (0, 0),
        (1, 0),
        (2, 6),
        (3, 1),
    ]


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = [("Z", 10), ("a", 600), ("b", 0), ("é", 250), (None, 100), (None, 40)]
    rates = compute_sampling_rates(
        from_records(spark, sizes, "source string, size bigint"),
        cycling_weights((3, 1, 2)),
        1.5,
        2,
    )
    assert collect_sorted_rows(rates, "source", "target") == [
        (None, 280),
        ("Z", 20),
        ("a", 700),
        ("b", 0),
        ("é", 500),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_sources_reach_targets_deterministically(spark):
    corpus = spark.range(3000).selectExpr(
        "id AS doc_id", "'a b' AS text", "if(id % 3 = 0, 'books', 'web') AS source"
    )
    weight_fn = named_weights({"books": 3, "web": 1})
    mixed = collect_sorted_rows(
        mix_sources(corpus, weight_fn), "source", "doc_id", "copy"
    )
    assert mixed == collect_sorted_rows(
        mix_sources(corpus.repartition(5), weight_fn), "source", "doc_id", "copy"
    )
    copy_counts = Counter((source, copy) for source, _, copy in mixed)
    expected = {
        ("books", 1): 1000,
        ("books", 2): 1000,
        ("books", 3): 250,
        ("web", 1): 750,
    }
    assert (
        copy_counts == pytest.approx(expected, abs=60)
        and copy_counts["books", 2] == 1000
    )


def test_selects_seed_closest_to_target_for_each_source(spark):
    documents = spark.range(60).selectExpr(
        "id AS doc_id", "repeat('a ', int(id * id)) AS text"
    )
    corpus = documents.withColumn("source", F.expr("string(doc_id % 3)"))

    def compute_errors(seeds):
        mixed = mix_sources(corpus, cycling_weights([1]), budget=0.5, seeds=seeds)
        target = sum(doc_id**2 for doc_id in range(60)) / 6
        return [
            abs(sampled_words - target)
            for _, sampled_words in collect_sorted_rows(
                mixed.groupBy("source").agg(F.sum(word_count()))
            )
        ]

    assert compute_errors([1, 2]) == list(
        map(min, compute_errors([1]), compute_errors([2]))
    )


def test_preserves_columns_of_edge_case_rows(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    doubled = mix_sources(
        edge_case_df, named_weights({None: 2}, default=1), budget=5, most_repeats=2
    )
    assert collect_sorted_rows(doubled.drop("copy")) == collect_sorted_rows(
        edge_case_df.union(edge_case_df)
        .filter("source IS DISTINCT FROM ''")
        .drop("copy")
    )


def test_reports_word_counts_per_row_for_duplicate_ids(spark, tmp_path):
    edge_case_df = create_edge_case_documents_df(spark)
    edge_case_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = source_mix(spark, str(tmp_path)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.taken in (0, row.size, 2 * row.size) for row in rows
    )
    mixed = (
        mix_sources(edge_case_df, cycling_weights((3, 1, 2)), 1.5, 2)
        .select(word_count())
        .collect()
    )
    assert sum(row.taken for row in rows) == sum(size for (size,) in mixed)


def test_empty_input_or_weights_produce_empty_mix(spark):
    assert mix_sources(create_documents_df(spark, []), cycling_weights([1])).isEmpty()
    assert mix_sources(create_documents_df(spark, ["a"]), named_weights({})).isEmpty()


def test_sample_corpus_mix_respects_budget_and_repeat_limit(spark):
    rows = source_mix(spark, get_sample_dir("sf0.01")).collect()
    budget = 1.5 * sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        budget
    )
    assert sum(row.taken for row in rows) == pytest.approx(budget, rel=0.05)
    assert all(
        row.taken in (0, row.size, 2 * row.size) and row.target <= 2 * row.source_size
        for row in rows
    )
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
    assert words_by_source == pytest.approx(
        {row.source: row.target for row in rows}, rel=0.03
    )
