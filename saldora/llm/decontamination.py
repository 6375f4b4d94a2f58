"""Detect training documents that contain benchmark items.

Items are split into segments and indexed with BM25. Each document is split into passages two segments long with
50% overlap, so a copied segment always falls entirely within one passage. Each passage queries the index, and
every retrieved item is verified by measuring the n-gram overlap with its question and answer.

The index is sent to the executors, so the documents are never shuffled. A benchmark too large for one index is
split into shards that share their term statistics, and the documents are scanned once per shard.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.llm.bm25 import InvertedIndex, CollectionStats
from saldora.llm.text import pack_row, map_texts, unpack_row
from saldora.operators.running import with_running_totals
from saldora.operators.staging import materialize, materialize_with_metrics

_WORD = re.compile(r"\w+")
_MATCHES_SCHEMA = """array<struct<
    item_id: bigint, score: double, question_overlap: double, answer_overlap: double, leaked: boolean>>"""


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that determine whether a benchmark item has leaked.

    A passage retrieves a segment if it scores at least ``least_score``, a fraction of the segment's BM25 score
    against itself. Overlap is the fraction of question or answer words covered by n-grams of length ``run_words``
    that also occur in the document near those passages. Both overlaps must reach ``least_overlap``.
    """

    least_score: float = 0.5
    least_overlap: float = 0.5
    run_words: int = 3
    segment_words: int = 64


def items_from_texts(benchmark: DataFrame) -> DataFrame:
    """Convert ``text``-only items to completions: the first half of the words is the question, the rest the answer."""

    def split_in_half(texts: list[str]) -> Iterator[tuple[str, str]]:
        for tokens in map(_tokenize, texts):
            midpoint = math.ceil(len(tokens) / 2)
            yield " ".join(tokens[:midpoint]), " ".join(tokens[midpoint:])

    parts = map_texts("text", split_in_half, "question string, answer string")
    return benchmark.select(
        "item_id", parts["question"].alias("question"), parts["answer"].alias("answer")
    )


def with_contamination(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Search each full ``text`` for ``items`` and add the ``matches`` and a ``contaminated`` flag.

    ``items`` has ``item_id``, ``question`` and ``answer``. Each retrieved item yields one match with its best
    ``score``, both overlaps and whether it ``leaked``; any leak flags the document. Case and punctuation are
    ignored. Items missing a question or an answer are evaluated on the other part, items with no words never
    match, and duplicate items count once. Null and empty texts are clean. All rows are kept, and existing columns
    with these names are overwritten. ``index_words`` limits the words per index shard, to within one item, and
    does not affect the result.
    """
    return unpack_row(
        _search_documents(documents, items, rule, index_words),
        "contaminated",
        "matches",
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Return the rows that ``with_contamination`` does not flag, with all columns unchanged."""
    return unpack_row(
        _search_documents(documents, items, rule, index_words).filter(
            "NOT contaminated"
        )
    )


class _BenchmarkSearcher:
    """Searches one index shard. Each item is a tuple of (ID, question tokens, answer tokens)."""

    def __init__(
        self, items: Sequence[tuple], stats: CollectionStats, rule: ContaminationRule
    ) -> None:
        self._items, self._rule = items, rule
        segments = [
            _split_segments(question + answer, rule.segment_words)
            for _, question, answer in items
        ]
        self._item_of_segment = [
            item_idx
            for item_idx, item_segments in enumerate(segments)
            for _ in item_segments
        ]
        self._index = InvertedIndex(list(chain.from_iterable(segments)), stats)

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        stride = self._rule.segment_words
        documents = [_tokenize(text) for text in texts]
        lengths = np.array([len(tokens) for tokens in documents])
        passage_counts = np.maximum(-(-lengths // stride) - 1, 1)
        passage_offsets = np.cumsum(passage_counts) - passage_counts
        # Each token belongs to the passage that starts at its stride-sized chunk and to the previous passage.
        chunk_ids = (
            np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        ) // stride
        local_passage_ids = np.clip(
            [chunk_ids - 1, chunk_ids], 0, np.repeat(passage_counts - 1, lengths)
        )
        query_ids = (local_passage_ids + np.repeat(passage_offsets, lengths)).ravel()
        term_ids = np.tile(
            self._index.term_numbers(list(chain.from_iterable(documents))), 2
        )

        passage_to_doc = np.repeat(np.arange(len(texts)), passage_counts)
        candidates = defaultdict(list)
        for passage_id, segment_id, score in self._index.search(
            query_ids, term_ids, self._rule.least_score
        ):
            start = (passage_id - passage_offsets[passage_to_doc[passage_id]]) * stride
            candidates[
                passage_to_doc[passage_id], self._item_of_segment[segment_id]
            ].append((start, score))
        matches: list[list[tuple]] = [[] for _ in texts]
        for (doc_idx, item_idx), hits in candidates.items():
            matches[doc_idx].append(
                self._verified(documents[doc_idx], self._items[item_idx], *zip(*hits))
            )
        return matches

    def _verified(
        self,
        tokens: list[str],
        item: tuple,
        starts: Sequence[int],
        scores: Sequence[float],
    ) -> tuple:
        item_id, question, answer = item
        margin, spans = len(question) + len(answer), []
        for start in sorted(starts):
            span_start, span_end = (
                max(start - margin, 0),
                start + 2 * self._rule.segment_words + margin,
            )
            spans.append(
                (
                    (
                        spans.pop()[0]
                        if spans and span_start <= spans[-1][1]
                        else span_start
                    ),
                    span_end,
                )
            )
        contexts = [tokens[span_start:span_end] for span_start, span_end in spans]
        overlaps = [
            _overlap_ratio(part, contexts, self._rule.run_words) if part else None
            for part in (question, answer)
        ]
        leaked = all(
            overlap is None or overlap >= self._rule.least_overlap
            for overlap in overlaps
        )
        return item_id, max(scores), *overlaps, leaked


def _search_documents(
    documents: DataFrame, items: DataFrame, rule: ContaminationRule, index_words: int
) -> DataFrame:
    result_df = pack_row(documents, F.array().cast(_MATCHES_SCHEMA).alias("matches"))
    for shard_idx, searcher in enumerate(_build_searchers(items, rule, index_words)):
        previous_df = materialize(result_df) if shard_idx else result_df
        result_df = previous_df.withColumn(
            "matches",
            F.concat(
                "matches", map_texts("row.text", searcher.matches, _MATCHES_SCHEMA)
            ),
        )
    return result_df.withColumns(
        {
            "contaminated": F.array_contains("matches.leaked", True),
            "matches": F.sort_array("matches"),
        }
    )


def _build_searchers(
    items: DataFrame, rule: ContaminationRule, index_words: int
) -> Iterator[_BenchmarkSearcher]:
    def tokenize_column(column: str) -> Column:
        return map_texts(
            column, lambda texts: map(_tokenize, texts), "array<string>"
        ).alias(column)

    def extract_segment_terms(texts: list[str]) -> list[list[list[str]]]:
        return [
            [
                sorted(set(tokens))
                for tokens in _split_segments(text.split(), rule.segment_words)
            ]
            for text in texts
        ]

    segment_terms = map_texts(
        F.concat_ws(" ", "question", "answer"),
        extract_segment_terms,
        "array<array<string>>",
    )
    tokenized_items, metrics = materialize_with_metrics(
        items.select(
            F.col("item_id").cast("bigint"),
            tokenize_column("question"),
            tokenize_column("answer"),
        )
        .withColumns(
            {"segments": segment_terms, "size": F.size("question") + F.size("answer")}
        )
        .distinct(),
        words=F.sum("size"),
        segments=F.sum(F.size("segments")),
    )
    if not metrics["words"]:
        return
    term = F.explode(F.flatten("segments")).alias("term")
    frequencies = tokenized_items.select(term).groupBy("term").count()
    shards = [(tokenized_items, frequencies)]
    if metrics["words"] > index_words:
        frequencies = materialize(frequencies)
        items_with_offsets = materialize(
            with_running_totals(tokenized_items, [], ["item_id"], reach=F.col("size"))
        )
        shard_starts = range(1, metrics["words"] + 1, index_words)
        shard_dfs = [
            items_with_offsets.filter(
                F.col("reach").between(start, start + index_words - 1)
            )
            for start in shard_starts
        ]
        shards = [
            (shard_df, frequencies.join(shard_df.select(term), "term", "semi"))
            for shard_df in shard_dfs
        ]
    for shard_df, shard_frequencies in shards:
        if rows := [
            tuple(row)
            for row in shard_df.filter("size > 0")
            .select("item_id", "question", "answer")
            .collect()
        ]:
            mean_length = metrics["words"] / metrics["segments"]
            yield _BenchmarkSearcher(
                rows,
                CollectionStats(
                    metrics["segments"], mean_length, dict(shard_frequencies.collect())
                ),
                rule,
            )


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


def _split_segments(tokens: list[str], max_length: int) -> list[list[str]]:
    """Split the tokens into the fewest evenly sized segments of at most ``max_length`` tokens."""
    segment_count = math.ceil(len(tokens) / max_length)
    return [
        tokens[
            len(tokens) * i // segment_count : len(tokens) * (i + 1) // segment_count
        ]
        for i in range(segment_count)
    ]


def _overlap_ratio(
    tokens: list[str], passages: Sequence[list[str]], ngram_size: int
) -> float:
    n = min(ngram_size, len(tokens))

    def ngrams(sequence: list[str]) -> Iterator[tuple[str, ...]]:
        return zip(*(sequence[start:] for start in range(n)))

    passage_ngrams = set(chain.from_iterable(map(ngrams, passages)))
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams(tokens))
        if ngram in passage_ngrams
        for offset in range(n)
    }
    return len(covered) / len(tokens)
