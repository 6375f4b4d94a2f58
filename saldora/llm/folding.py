"""Normalise obfuscated spellings used to evade word filters: homoglyphs, leetspeak and symbol substitutions."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

# Cyrillic, Greek and Latin homoglyphs of each ASCII letter.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВЬьΒβ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕΕεє",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "іІιΙıłӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥγ",
    "z": "Ζ",
}
# The digit 1 can stand for either i or l, so both letters are normalised to i.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "l": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i", "|": "i"}
# Treat symbols as letters only if the word continues after them; trailing symbols are punctuation.
_SYMBOLS_IN_WORD = re.compile(r"[@$!|](?:(?<=\w.)|(?<=[@$]))(?=[@$!|]{0,2}\w)")


class _CachedTranslationTable(dict):
    """A ``str.translate`` table that computes each character's mapping on first lookup and caches it."""

    def __init__(self, translate_char: Callable[[str], str]) -> None:
        super().__init__()
        self._rule = translate_char

    def __missing__(self, code: int) -> str:
        self[code] = self._rule(chr(code))
        return self[code]


def _fold_character(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn"):
        return ""
    if not character.isalnum():
        return " "
    ascii_letter = next(
        (
            letter
            for letter, homoglyphs in _HOMOGLYPHS.items()
            if character in homoglyphs
        ),
        None,
    )
    if ascii_letter is None and (lower := character.lower()) != character:
        return "".join(map(_fold_character, lower))
    return ascii_letter or _LEET_SUBSTITUTIONS.get(character, character)


def _strip_character_accents(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return (
        _fold_character(base)
        if marks and all(map(unicodedata.combining, marks))
        else character
    )


_FOLDED = _CachedTranslationTable(_fold_character)
_UNACCENTED = _CachedTranslationTable(_strip_character_accents)


def normalize_words(text: str) -> list[str]:
    """Split text into lower-case, deobfuscated words: ``1d10t``, ``ID!OT`` and ``ｉｄｉｏｔ`` all become ``idiot``.

    Invisible characters are dropped. Accents are preserved because they distinguish words in many languages.
    """
    substituted = _SYMBOLS_IN_WORD.sub(
        lambda match: _SYMBOL_SUBSTITUTIONS[match[0]],
        unicodedata.normalize("NFKC", text),
    )
    return substituted.translate(_FOLDED).split()


def strip_accents(normalized_text: str) -> str:
    """Remove accents from normalised text one character at a time, preserving character offsets."""
    return (
        normalized_text
        if normalized_text.isascii()
        else normalized_text.translate(_UNACCENTED)
    )
