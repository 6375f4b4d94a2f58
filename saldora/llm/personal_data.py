"""Detect and mask PII, using regexes and checksums for fixed formats and a trained tagger for free-form ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.llm.span_tagger import SPANS_SCHEMA, Span, SpanTagger
from saldora.llm.text import map_texts


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# (*SKIP) does not change the matches. It avoids retrying a long non-matching run from each of its characters.
_PII_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}
REGEX_PII_KINDS = tuple(_PII_PATTERNS)


def find_regex_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Invalid matches are not rescanned."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def with_pii_spans(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add the PII ``spans`` (``kind``, ``start``, ``end``) found in the full ``text``, sorted by kind and start.

    Regex spans come first, followed by the tagger spans that do not overlap them. Null and empty texts have
    no spans. All rows are preserved, and any existing ``spans`` column is replaced.
    """
    return documents.withColumn(
        "spans",
        map_texts("text", lambda texts: _find_all_spans(texts, tagger), SPANS_SCHEMA),
    )


def mask_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    All rows are preserved, null texts stay null, and other columns are unchanged.
    """
    masked = map_texts(
        "text",
        lambda texts: map(_mask_spans, texts, _find_all_spans(texts, tagger)),
        "string",
    )
    return documents.withColumn("text", F.coalesce(masked, "text"))


def _find_all_spans(texts: Sequence[str], tagger: SpanTagger) -> Iterator[list[Span]]:
    kinds = [*REGEX_PII_KINDS, *tagger.kinds]
    for text, tagger_spans in zip(texts, tagger.tag(texts)):
        spans = find_regex_spans(text)
        regex_offsets = (
            {offset for span in spans for offset in range(span.start, span.end)}
            if tagger_spans
            else set()
        )
        spans += [
            span
            for span in tagger_spans
            if regex_offsets.isdisjoint(range(span.start, span.end))
        ]
        yield sorted(spans, key=lambda span: (kinds.index(span.kind), span.start))


def _mask_spans(text: str, spans: list[Span]) -> str | None:
    """Return the masked text, or None if there are no spans, to avoid sending unchanged text back to the JVM."""
    parts, masked_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= masked_end:
            parts += [text[masked_end:start], f"[{kind.upper()}]"]
        masked_end = max(masked_end, end)
    return "".join([*parts, text[masked_end:]]) if spans else None
