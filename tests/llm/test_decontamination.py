from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from saldora.llm.bm25 import InvertedIndex, CollectionStats
from saldora.llm.decontamination import drop_contaminated, with_contamination
from saldora.llm.queries import benchmark_leaks
from saldora.llm.text import read_table
from saldora.sources.ledger import from_records
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows, get_sample_dir

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.1, 1), (0.3, 4), (0.5, 8), (0.8, 64), (1.0, 2)]
)
def test_block_max_wand_matches_exhaustive_scoring(threshold, block_size):
    entries = [
        generate_text(seed, 1 + seed % 40, vocabulary=300).split()
        for seed in range(150)
    ]
    queries = [
        generate_text(seed, seed % 90, vocabulary=400).split()
        for seed in range(1000, 1200)
    ] + entries[::7]
    doc_frequencies = Counter(term for entry in entries for term in set(entry))
    stats = CollectionStats(
        len(entries), np.mean(list(map(len, entries))), doc_frequencies
    )
    index = InvertedIndex(entries, stats, block_size)
    weights = list(map(stats.weights, entries))
    scores = {
        (query_id, entry_id): sum(
            term_weights[term] for term in term_weights.keys() & query
        )
        / sum(term_weights.values())
        for query_id, query in enumerate(queries)
        for entry_id, term_weights in enumerate(weights)
    }
    query_ids = np.repeat(range(len(queries)), list(map(len, queries)))
    hits = index.search(
        query_ids,
        index.term_numbers([word for query in queries for word in query]),
        threshold,
    )
    expected = {
        pair: score for pair, score in scores.items() if score >= threshold - 1e-9
    }
    actual = {(query_id, entry_id): score for query_id, entry_id, score in hits}
    assert len(hits) == len(actual) and expected and expected.keys() <= actual.keys()
    assert actual == pytest.approx(
        {pair: max(scores[pair], threshold) for pair in actual}, abs=1e-4
    )


def test_leaks_require_question_and_answer_regardless_of_sharding(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 12)
    long_item = generate_text(3, 400)
    edited_words = question.split()
    edited_words[10] = edited_words[20] = "changed"
    texts = [
        f"{generate_text(10, 9000)} {question.upper()}?\n\n{answer}.",
        f"{generate_text(11, 50)} {' '.join(edited_words)} Answer: {answer} {generate_text(12, 70)}",
        f"{generate_text(13, 33)} {long_item}",
        f"{question} {generate_text(14, 100)}",
        " ".join(sorted(f"{question} {answer}".split())),
        generate_text(15, 500),
    ]
    item_rows = [
        (1, question, answer),
        (1, question, answer),
        (2, long_item, None),
        (3, None, ""),
        (None, generate_text(4, 20), ""),
    ]
    corpus = create_documents_df(spark, texts)
    items = from_records(spark, item_rows, ITEM_SCHEMA)
    unsharded = collect_sorted_rows(
        with_contamination(corpus, items), "doc_id", "contaminated", "matches"
    )
    assert [
        [(match.item_id, match.leaked) for match in matches]
        for *_, matches in unsharded
    ] == [
        [(1, True)],
        [(1, True)],
        [(2, True)],
        [(1, False)],
        [(1, False)],
        [],
    ]
    assert (
        collect_sorted_rows(
            with_contamination(corpus, items, index_words=200),
            "doc_id",
            "contaminated",
            "matches",
        )
        == unsharded
    )


def test_detects_item_at_every_offset(spark):
    items = from_records(
        spark, [(1, generate_text(1, 60), generate_text(2, 4))], ITEM_SCHEMA
    )
    texts = [
        f"{'pad ' * offset}{generate_text(1, 60)} {generate_text(2, 4)}{' pad' * (offset % 3 * 50)}"
        for offset in range(200)
    ]
    assert drop_contaminated(create_documents_df(spark, texts), items).isEmpty()


def test_handles_edge_case_rows_and_empty_inputs(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    items = from_records(spark, [(7, generate_text(1, 60), None)], ITEM_SCHEMA)
    assert collect_sorted_rows(drop_contaminated(edge_case_df, items)) == [
        row
        for row in collect_sorted_rows(edge_case_df)
        if row[1] != generate_text(1, 60)
    ]
    assert collect_sorted_rows(
        drop_contaminated(edge_case_df, items.limit(0))
    ) == collect_sorted_rows(edge_case_df)
    assert with_contamination(create_documents_df(spark, []), items).isEmpty()


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(spark):
    data_dir = get_sample_dir("sf0.01")
    items = [
        " ".join(row.text.split())
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(row.text.split())
        for row in read_table(spark, data_dir, "documents").collect()
    }
    expected = [
        (doc_id,)
        for doc_id, text in sorted(texts.items())
        if any(item in text for item in items)
    ]
    assert (
        expected
        and collect_sorted_rows(
            benchmark_leaks(spark, data_dir).filter("contaminated"), "doc_id"
        )
        == expected
    )
