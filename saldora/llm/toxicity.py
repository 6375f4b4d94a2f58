"""Score toxicity as the density of weighted lexicon terms, matched in normalized text with Aho-Corasick."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.llm.folding import normalize_words, strip_accents
from saldora.llm.text import map_texts, with_struct_fields
from saldora.operators.skew import lookup_join, materialize_lookup
from saldora.operators.staging import materialize

TOXICITY_THRESHOLD = 0.7

# Common insults in English, German, French and Spanish, keyed by weight. The milder ones also have benign uses.
_INSULTS = {
    1.0: """asshole bastard bitch cretin dickhead dumbass fuck fucker idiot idiots imbecile moron morons scumbag
        arschloch dummkopf hurensohn vollidiot wichser abruti connard connasse enculé salaud salope
        cabrón gilipollas idiota imbécil pendejo""",
    0.8: "loser losers pathetic scum stupid worthless abschaum trottel crétin débile estúpido",
    0.6: "clown disgusting dumb filth garbage jerk shit trash vermin widerlich merde ordure basura mierda",
}
_INSULTING_PHRASES = {
    "kill yourself": 1.0,
    "piece of shit": 1.0,
    "go to hell": 0.8,
    "shut up": 0.6,
}
_ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "cubo de basura",
)
_MAX_TERMS = 1_000_000
_STEM_WILDCARD = "*"


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with ``weights`` from 0 to 1, plus an ``exceptions`` allowlist of phrases that void matches.

    A term ending in ``*`` is a stem: ``idiot*`` matches every word with that prefix. A word matched by several
    terms counts once, at the highest weight.

    Density is the total match weight divided by the word count plus ``padding_words``. This smoothing prevents a
    single mild word from flagging a short text. The score increases with density and reaches the 0.7 threshold
    at one full-weight match per ``words_per_match`` words.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    padding_words: int = 120
    words_per_match: int = 200

    def extended(self, weights: Mapping[str, float]) -> Lexicon:
        """Return a copy with additional terms, which override existing terms with the same normalized form."""
        merged = {
            _normalize_term(term): weight
            for terms in (self.weights, weights)
            for term, weight in terms.items()
        }
        return Lexicon(
            merged, self.exceptions, self.padding_words, self.words_per_match
        )

    def assess(self, text: str) -> tuple[float, int]:
        """Return the text's score and match count, ignoring matches inside a longer match or an exception."""
        words = normalize_words(text)
        weights, max_end = [], 0
        for _, end, weight in sorted(
            self._matches(f" {' '.join(words)} "), key=_match_sort_key
        ):
            if end > max_end and weight:
                weights.append(weight)
            max_end = max(max_end, end)
        density = math.fsum(weights) / max(len(words) + self.padding_words, 1)
        return 1 - (1 - TOXICITY_THRESHOLD) ** (density * self.words_per_match), len(
            weights
        )

    def _matches(self, normalized_text: str) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, weight)`` per match. Unaccented terms ignore accents; accented terms match exactly."""
        if len(self._automaton):
            for last_index, pattern_weights in self._automaton.iter(
                strip_accents(normalized_text)
            ):
                for pattern, weight in pattern_weights.items():
                    if pattern.isascii() or normalized_text.endswith(
                        pattern, 0, last_index + 1
                    ):
                        yield last_index + 1 - len(pattern), normalized_text.index(
                            " ", last_index
                        ), weight

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in [
            *self.weights.items(),
            *((phrase, 0.0) for phrase in self.exceptions),
        ]:
            if not (pattern := _term_pattern(term)).isspace():
                key = strip_accents(pattern)
                automaton.add_word(key, {**automaton.get(key, {}), pattern: weight})
        automaton.make_automaton()
        return automaton


def default_lexicon() -> Lexicon:
    insults = {
        word: weight for weight, words in _INSULTS.items() for word in words.split()
    }
    return Lexicon(insults | _INSULTING_PHRASES, _ALLOWED_PHRASES)


def with_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_matches`` and ``predicted`` (1 if the score is at least 0.7) for the full ``text``.

    Null and empty texts score 0. All rows are kept, and existing columns with these names are replaced.
    """
    scored = with_struct_fields(documents, _score_texts(lexicon))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the rows that score below the toxicity threshold, leaving their columns unchanged."""
    return documents.filter(_score_texts(lexicon)["score"] < TOXICITY_THRESHOLD)


def learn_term_weights(
    documents: DataFrame,
    labels: DataFrame,
    least_weight: float = 0.4,
    stem_letters: Sequence[int] = (),
) -> dict[str, float]:
    """Learn weights for terms that predict toxicity, given ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    A term's weight is a lower confidence bound on the fraction of labelled texts containing it that are toxic.
    Benign words in a heavily duplicated toxic text would score just as high. To prevent this, toxic texts are
    deduplicated, each supports only its strongest terms, and a term needs support from at least half of its
    toxic texts.

    Word prefixes of each length in ``stem_letters`` are evaluated as stems by the same rules. Stems pool evidence
    across inflected forms that are individually too rare, and match forms not seen in training.

    Rows with no id or label are ignored. An id with conflicting labels counts as toxic. Raises ``ValueError`` if
    more than a million terms qualify, since the lexicon is shipped to every executor.
    """
    doc_labels, is_small = materialize_lookup(
        labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).dropna()
    )
    labelled_df = lookup_join(
        documents.select("doc_id", "text"),
        doc_labels,
        ["doc_id"],
        "inner",
        small=is_small,
    )
    vocabulary = map_texts(
        "text",
        lambda texts: [_vocabulary(text, stem_letters) for text in texts],
        "string",
    )
    toxic_df = materialize(
        labelled_df.filter("toxic").select(vocabulary.alias("terms")).distinct()
    )
    toxic_terms = toxic_df.select(F.xxhash64("terms").alias("text_id"), "terms").select(
        "text_id", _explode_terms("terms")
    )
    frequent_terms, is_small = materialize_lookup(
        toxic_terms.groupBy("term")
        .agg(F.count("*").alias("toxic_texts"))
        .filter(
            (F.col("term") != "")
            & (_wilson_lower_bound(F.col("toxic_texts"), F.lit(0)) >= least_weight)
        )
    )
    clean_terms = labelled_df.filter("NOT toxic").select(_explode_terms(vocabulary))
    if is_small:
        clean_terms = clean_terms.join(F.broadcast(frequent_terms), "term", "semi")
    candidates, is_small = materialize_lookup(
        frequent_terms.join(clean_terms.groupBy("term").count(), "term", "left")
        .withColumn(
            "weight",
            _wilson_lower_bound(F.col("toxic_texts"), F.coalesce("count", F.lit(0))),
        )
        .filter(F.col("weight") >= least_weight)
    )
    terms = _select_reliable_terms(
        lookup_join(toxic_terms, candidates, ["term"], "inner", small=is_small)
    ).take(_MAX_TERMS + 1)
    if len(terms) > _MAX_TERMS:
        raise ValueError(
            f"More than {_MAX_TERMS} terms weigh {least_weight} or more; raise least_weight."
        )
    return dict(sorted(terms))


def _vocabulary(text: str, stem_letters: Sequence[int]) -> str:
    words = set(normalize_words(text))
    stems = {
        word[:length]
        for length in stem_letters
        for word in words
        if len(word) >= length
    }
    return " ".join(sorted([*words, *(stem + _STEM_WILDCARD for stem in stems)]))


def _select_reliable_terms(occurrences: DataFrame) -> DataFrame:
    """Return ``term`` and ``weight`` for terms with odds within 5x of the text's best in at least half their texts."""
    odds = F.col("weight") / (1 - F.col("weight"))
    return (
        occurrences.groupBy("text_id")
        .agg(
            F.max(odds).alias("best_odds"),
            F.collect_list(F.struct("term", "weight")).alias("terms"),
        )
        .select("best_odds", F.inline("terms"))
        .groupBy("term", "weight")
        .agg(F.avg((odds * 5 >= F.col("best_odds")).cast("int")).alias("support"))
        .filter("support >= 0.5")
        .drop("support")
    )


def _wilson_lower_bound(toxic_count: Column, clean_count: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 2) for the fraction of toxic texts."""
    total = (toxic_count + clean_count).cast("double")
    return (toxic_count + 2 - 2 * F.sqrt(toxic_count / total * clean_count + 1)) / (
        total + 4
    )


def _explode_terms(terms: Column | str) -> Column:
    return F.explode_outer(F.split(terms, " ")).alias("term")


def _score_texts(lexicon: Lexicon) -> Column:
    return map_texts(
        "text",
        lambda texts: map(lexicon.assess, texts),
        "score double, n_matches bigint",
    )


def _match_sort_key(match: tuple[int, int, float]) -> tuple:
    """Order matches by start offset, then longest first, then exceptions first, then highest weight first."""
    start, end, weight = match
    return start, -end, weight > 0, -weight


def _normalize_term(term: str) -> str:
    return " ".join(normalize_words(term)) + (
        _STEM_WILDCARD if term.endswith(_STEM_WILDCARD) else ""
    )


def _term_pattern(term: str) -> str:
    """Pad a term with spaces so it matches whole words only. Stems omit the trailing space to match prefixes."""
    return f" {_normalize_term(term)} ".removesuffix(f"{_STEM_WILDCARD} ")
