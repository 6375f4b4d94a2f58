"""Span tagging with a conditional random field (CRF) trained on word-shape features."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.llm.crf import LinearChainCRF, fit_crf
from saldora.llm.text import sanitize_utf8

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# A token is a run of word characters or any other single character, including its leading whitespace.
_TOKEN = re.compile(r"\s*(?:\w+|\S)")
_CONTEXT_OFFSETS = range(-2, 3)
_MAX_CACHED_TOKENS = 100_000
# Cue words that often appear in or near PII. These are the model's only lexical features.
_CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "street": "street road avenue lane drive boulevard straße strasse weg platz rue calle avenida",
    "phone": "phone tel telephone call mobile fax telefon téléphone teléfono",
    "number": "ssn security",
    "domain": "com org net edu gov",
    "at": "at",
    "dot": "dot",
}
_WORD_TO_CUE = {
    word: cue for cue, cue_words in _CUES.items() for word in cue_words.split()
}
_BOUNDARY_ATTRIBUTES = ("edge", "edge", "edge")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _TokenShapeIndex(dict):
    """Cache of token to shape id. ``attributes`` maps each distinct attribute tuple to its id; 0 is a line boundary."""

    def __init__(self) -> None:
        super().__init__()
        self.attributes = {_BOUNDARY_ATTRIBUTES: 0}

    def __missing__(self, token: str) -> int:
        if len(self) >= _MAX_CACHED_TOKENS:
            self.clear()
        self[token] = self.attributes.setdefault(
            _token_attributes(token), len(self.attributes)
        )
        return self[token]


class _TokenizedLines:
    """A tokenized batch of texts, with one sequence per line."""

    def __init__(self, texts: Sequence[str], shape_index: _TokenShapeIndex) -> None:
        self.tokens: list[str] = []
        lines = []
        for text_id, text in enumerate(texts):
            offset = 0
            for line in text.split("\n"):
                if tokens := _TOKEN.findall(line.rstrip()):
                    lines.append((text_id, offset, len(tokens)))
                    self.tokens += tokens
                offset += len(line) + 1
        text_ids, offsets, self.lengths = np.array(lines, np.int64).reshape(-1, 3).T
        line_ids = np.repeat(np.arange(len(lines)), self.lengths)
        cum_chars = np.cumsum(np.fromiter(map(len, ["", *self.tokens]), np.int64))
        self.text_of = text_ids[line_ids]
        self.ends = (
            cum_chars[1:]
            + (offsets - cum_chars[np.cumsum(self.lengths) - self.lengths])[line_ids]
        )
        self._places = (
            np.arange(len(self.tokens)) + (line_ids + 1) * _CONTEXT_OFFSETS[-1]
        )
        self._padded = np.zeros(
            len(self.tokens) + (len(lines) + 1) * _CONTEXT_OFFSETS[-1], np.int64
        )
        self._padded[self._places] = np.fromiter(
            map(shape_index.__getitem__, self.tokens), np.int64
        )

    def window(self) -> Iterator[np.ndarray]:
        """Yield one array per context offset, holding the shape id at that offset from each token."""
        return (self._padded[self._places + offset] for offset in _CONTEXT_OFFSETS)

    def start(self, token_index: int) -> int:
        return int(self.ends[token_index]) - len(self.tokens[token_index].lstrip())


@dataclass(frozen=True)
class SpanTagger:
    """CRF tagger with BIO labels: 0 is outside any span, and the k-th kind uses 2k + 1 (begin) and 2k + 2 (inside)."""

    kinds: tuple[str, ...]
    attribute_numbers: dict[str, int]
    chain: LinearChainCRF

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text, in order. Spans never cross a line break."""
        lines = _TokenizedLines(texts, self._shapes)
        weights = self.chain.feature_weights[
            _feature_indices(self._shapes, self.attribute_numbers)
        ].sum(axis=2)
        emissions = sum(
            by_shape.take(shape_ids, axis=0)
            for by_shape, shape_ids in zip(weights, lines.window())
        )
        labels = np.append(self.chain.decode(emissions, lines.lengths), 0)
        is_begin = labels % 2 == 1
        last_indices = np.flatnonzero(
            (labels[:-1] > 0) & (is_begin | (labels == 0))[1:]
        )
        spans: list[list[Span]] = [[] for _ in texts]
        for first, last in zip(np.flatnonzero(is_begin), last_indices):
            span = Span(
                self.kinds[labels[first] // 2],
                lines.start(first),
                int(lines.ends[last]),
            )
            spans[lines.text_of[first]].append(span)
        return spans

    @cached_property
    def _shapes(self) -> _TokenShapeIndex:
        return _TokenShapeIndex()


def fit_tagger(
    labelled_df: DataFrame, sample_rows: int = 5000, max_text_length: int = 2000
) -> SpanTagger:
    """Train a tagger on a small DataFrame with ``text`` and ``spans`` columns.

    Samples at most ``sample_rows`` rows by hash from those with up to ``max_text_length`` characters.
    Null ``spans`` are treated as empty. A tagger trained without any spans predicts none.
    """
    rows = (
        labelled_df.select(
            sanitize_utf8("text").alias("text"), F.col("spans").cast(SPANS_SCHEMA)
        )
        .filter(F.length("text") <= max_text_length)
        .orderBy(F.xxhash64("text"), "text", "spans")
        .take(sample_rows)
    )
    return _fit_from_examples(
        [
            (text, [span for span in spans or () if span and None not in tuple(span)])
            for text, spans in rows
        ]
    )


def _fit_from_examples(examples: Sequence[tuple[str, Sequence[Span]]]) -> SpanTagger:
    spans = [
        (text_id, *span)
        for text_id, (_, text_spans) in enumerate(examples)
        for span in text_spans
    ]
    kinds = sorted({kind for _, kind, _, _ in spans})
    shape_index = _TokenShapeIndex()
    lines = _TokenizedLines([text for text, _ in examples], shape_index)
    labels = np.zeros(len(lines.tokens), np.int64)
    for text_id, kind, start, end in spans:
        token_indices = np.flatnonzero(
            (lines.text_of == text_id) & (lines.ends > start) & (lines.ends <= end)
        )
        labels[token_indices] = 2 * kinds.index(kind) + 2
        labels[token_indices[:1]] -= 1

    vocabulary = sorted(
        {attribute for attributes in shape_index.attributes for attribute in attributes}
    )
    attribute_ids = {attribute: index for index, attribute in enumerate(vocabulary, 1)}
    by_offset = zip(_feature_indices(shape_index, attribute_ids), lines.window())
    features = np.hstack([by_shape[shape_ids] for by_shape, shape_ids in by_offset])
    prev_label, next_label = np.ogrid[: 2 * len(kinds) + 2, : 2 * len(kinds) + 1]
    allowed = (
        (next_label == 0)
        | (next_label % 2 == 1)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )
    crf = fit_crf(
        features,
        labels,
        lines.lengths,
        len(_CONTEXT_OFFSETS) * (len(attribute_ids) + 1),
        allowed,
    )
    return SpanTagger(tuple(kinds), attribute_ids, crf)


def _feature_indices(
    shape_index: _TokenShapeIndex, attribute_ids: dict[str, int]
) -> np.ndarray:
    """Return the feature indices for each context offset and shape. Attributes unseen in training have zero weight."""
    ids = np.array(
        [
            [attribute_ids.get(name, 0) for name in attributes]
            for attributes in shape_index.attributes
        ]
    )
    return (
        ids + (len(attribute_ids) + 1) * np.arange(len(_CONTEXT_OFFSETS))[:, None, None]
    )


def _token_attributes(token: str) -> tuple[str, str, str]:
    word = token.lstrip()
    shape = _word_shape(word)
    length = min(len(word), 12) if shape == "9" else min(len(word), 2)
    spacing = "attached" if word == token else "apart"
    return (
        f"{shape} {spacing}",
        f"{shape} {length}",
        _WORD_TO_CUE.get(word.lower(), shape),
    )


def _word_shape(word: str) -> str:
    """Encode the first runs of uppercase, lowercase and digits, e.g. ``Xx`` or ``x9``. ASCII symbols are unchanged."""
    if word.isalpha():
        return "x" if word.islower() else "X" if word.isupper() else "Xx"
    if not (word[0].isalnum() or word[0] == "_"):
        return word if word.isascii() else "symbol"
    char_classes = (
        "9" if character.isdigit() else "X" if character.isupper() else "x"
        for character in word
    )
    return "".join(char_class for char_class, _ in groupby(char_classes))[:3]
