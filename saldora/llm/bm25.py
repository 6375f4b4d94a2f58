"""A BM25 inverted index that retrieves all entries above a threshold using block-max WAND (Ding and Suel, 2011).

Scores are normalised by each entry's score against itself, so one threshold works for entries of any length.
Queries traverse their posting lists in batches, with one row of cursors per query, so numpy can vectorise the search.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_QUERY_BATCH_SIZE = 1024
# Quantise impacts to integers so that rounding errors cannot push a score above its upper bound.
_SCORE_SCALE = 1 << 20


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide statistics, shared by all index shards. ``frequencies`` holds each term's document frequency."""

    entries: int
    mean_length: float
    frequencies: Mapping[str, int]

    def weights(self, tokens: Sequence[str]) -> dict[str, float]:
        """Return each term's contribution to the entry's BM25 score when the query contains that term."""
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * len(tokens) / self.mean_length
        )
        return {
            term: math.log((self.entries + 1) / (self.frequencies[term] + 0.5))
            * (_SATURATION + 1)
            * tf
            / (tf + length_norm)
            for term, tf in Counter(tokens).items()
        }


class InvertedIndex:
    """An inverted index with entries ranked by ascending total weight.

    This order makes normalised impacts decrease along each posting list, which tightens the upper bounds.
    Postings are stored in rank order and a cursor is a posting's index, so sorting cursors sorts them by entry.
    A sentinel posting, ranked after all entries and with zero impact, terminates every list.
    """

    def __init__(
        self,
        entries: Sequence[Sequence[str]],
        stats: CollectionStats,
        block_size: int = 8,
    ) -> None:
        weights = [stats.weights(tokens) for tokens in entries]
        total_weights = [math.fsum(entry_weights.values()) for entry_weights in weights]
        self._entry_of_rank = np.argsort(total_weights, kind="stable")
        self._vocabulary = {
            term: term_id for term_id, term in enumerate(sorted(set().union(*weights)))
        }
        postings = [
            (
                rank,
                self._vocabulary[term],
                math.ceil(weight / total_weights[entry_id] * _SCORE_SCALE),
            )
            for rank, entry_id in enumerate(self._entry_of_rank)
            for term, weight in weights[entry_id].items()
        ]
        self._beyond = len(entries)
        self._end = len(postings)
        self._rank, term_ids, self._impact = np.array(
            [*postings, (self._beyond, 0, 0)], np.int64
        ).T.copy()
        self._list_key = term_ids * (self._beyond + 1)

        self._rest_max, self._block_max, self._block_last = (
            self._impact.copy(),
            self._impact.copy(),
            self._rank.copy(),
        )
        postings_by_term = np.argsort(term_ids[:-1], kind="stable")
        for posting_list in np.split(
            postings_by_term, np.cumsum(np.bincount(term_ids[:-1]))[:-1]
        ):
            self._rest_max[posting_list] = np.maximum.accumulate(
                self._impact[posting_list][::-1]
            )[::-1]
            for start in range(0, len(posting_list), block_size):
                block = posting_list[start : start + block_size]
                self._block_max[block], self._block_last[block] = (
                    self._impact[block].max(),
                    self._rank[block[-1]],
                )

        sentinel_keys = np.arange(1, len(self._vocabulary) + 1) * (self._beyond + 1) - 1
        keys = np.concatenate([(self._list_key + self._rank)[:-1], sentinel_keys])
        self._keys, self._posting_of_key = np.sort(keys), np.minimum(
            np.argsort(keys), self._end
        )

    def term_numbers(self, tokens: Sequence[str]) -> np.ndarray:
        """Return the term ID of each token, or -1 if it is out of vocabulary."""
        return np.fromiter(
            map(self._vocabulary.get, tokens, repeat(-1)), np.int64, len(tokens)
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query ID, entry ID, score) that reaches the threshold. The two ID arrays are parallel."""
        in_vocabulary = term_ids >= 0
        pairs = np.sort(query_ids[in_vocabulary] << 32 | term_ids[in_vocabulary])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        query_offsets = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        query_sizes = np.diff(query_offsets, append=len(pairs))
        list_heads = self._posting_at(
            np.arange(len(self._vocabulary)) * (self._beyond + 1)
        )
        initial_cursors = list_heads[pairs & 0xFFFFFFFF]
        min_score = max(math.ceil(threshold * _SCORE_SCALE), 1)
        # Batch queries with similar term counts to minimise cursor padding.
        size_order, hits = np.argsort(query_sizes), []
        for batch_start in range(0, len(size_order), _QUERY_BATCH_SIZE):
            batch = size_order[batch_start : batch_start + _QUERY_BATCH_SIZE]
            columns = np.arange(query_sizes[batch[-1]] + 1)
            unmasked_cursors = initial_cursors.take(
                query_offsets[batch, None] + columns, mode="clip"
            )
            cursors = np.where(
                columns < query_sizes[batch, None], unmasked_cursors, self._end
            )
            hits += self._walk(pairs[query_offsets[batch]] >> 32, cursors, min_score)
        return hits

    def _walk(
        self, query_ids: np.ndarray, cursors: np.ndarray, min_score: int
    ) -> list[tuple[int, int, float]]:
        hits = []
        while True:
            # The pivot is the first entry whose cumulative upper bound reaches the threshold; no earlier one can match.
            cursors.sort(axis=1)
            reaches_threshold = self._rest_max[cursors].cumsum(axis=1) >= min_score
            active = reaches_threshold[:, -1]
            if not active.any():
                return hits
            query_ids = query_ids[active]
            cursors = cursors[active]
            rows = np.arange(active.sum())
            ranks = self._rank[cursors]
            pivots = ranks[rows, reaches_threshold[active].argmax(axis=1)]

            # The blocks that could contain the pivot give a tighter upper bound, valid until one of them ends.
            up_to_pivot = ranks <= pivots[:, None]
            counts = up_to_pivot.sum(axis=1)
            offsets = np.cumsum(counts) - counts
            cursor_rows = np.repeat(rows, counts)
            advanced = self._seek(cursors[up_to_pivot], pivots[cursor_rows])
            is_candidate = (
                np.add.reduceat(self._block_max[advanced], offsets) >= min_score
            )
            skip_targets = np.minimum(
                np.minimum.reduceat(self._block_last[advanced], offsets) + 1,
                ranks[rows, counts],
            )

            to_score = np.flatnonzero(
                is_candidate[cursor_rows]
                & (self._rank[advanced] == pivots[cursor_rows])
            )
            scores = np.bincount(
                cursor_rows[to_score], self._impact[advanced[to_score]], len(rows)
            )
            hit_rows = np.flatnonzero(scores >= min_score)
            hit_scores = np.minimum(scores[hit_rows] / _SCORE_SCALE, 1)
            hits += zip(
                query_ids[hit_rows].tolist(),
                self._entry_of_rank[pivots[hit_rows]].tolist(),
                hit_scores.tolist(),
            )
            cursors[up_to_pivot] = self._seek(
                advanced, np.where(is_candidate, pivots + 1, skip_targets)[cursor_rows]
            )

    def _seek(self, cursors: np.ndarray, target_ranks: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first posting in its list at or after the target rank."""
        to_advance = np.flatnonzero(self._rank[cursors] < target_ranks)
        cursors[to_advance] = self._posting_at(
            self._list_key[cursors[to_advance]] + target_ranks[to_advance]
        )
        return cursors

    def _posting_at(self, keys: np.ndarray) -> np.ndarray:
        return self._posting_of_key[np.searchsorted(self._keys, keys)]
