"""Decoding of raw lines. A file that is not UTF-8 is read with a single-byte fallback encoding."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "utf-8"
LATIN_1 = "latin-1"
WINDOWS_1251 = "windows-1251"
FALLBACK_ENCODINGS = (LATIN_1, WINDOWS_1251)

# The only byte that is undefined in Windows-1251.
UNDEFINED_IN_WINDOWS_1251 = b"\x98"
_WINDOWS_1251_UPPER_HALF = bytes(range(0x80, 0x100)).replace(
    UNDEFINED_IN_WINDOWS_1251, b""
)


def detect_file_encoding(line_bytes_col: str, fallback: str = LATIN_1) -> Column:
    """Aggregate a file's lines to the first encoding that decodes them all: UTF-8, ``fallback``, then Latin-1."""
    if fallback not in FALLBACK_ENCODINGS:
        raise ValueError(
            f"fallback encoding must be one of {FALLBACK_ENCODINGS}, not {fallback!r}"
        )
    line_bytes = F.col(line_bytes_col)
    encoding = F.when(F.bool_and(F.is_valid_utf8(line_bytes.cast("string"))), UTF_8)
    if fallback == WINDOWS_1251:
        encoding = encoding.when(
            ~F.bool_or(F.contains(line_bytes, F.lit(UNDEFINED_IN_WINDOWS_1251))),
            WINDOWS_1251,
        )
    return encoding.otherwise(LATIN_1)


def decode(line_bytes: Column, encoding: Column) -> Column:
    """Decode a line. Spark has no Windows-1251 codec, so those bytes are decoded as Latin-1 and then translated."""
    latin1_text = F.decode(line_bytes, "ISO-8859-1")
    cp1251_text = F.translate(
        latin1_text,
        _WINDOWS_1251_UPPER_HALF.decode(LATIN_1),
        _WINDOWS_1251_UPPER_HALF.decode(WINDOWS_1251),
    )
    return (
        F.when(encoding == UTF_8, line_bytes.cast("string"))
        .when(encoding == LATIN_1, latin1_text)
        .otherwise(cp1251_text)
    )


def strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(codecs.BOM_UTF8.decode()), F.substr(text, F.lit(2))
    ).otherwise(text)


def strip_carriage_return(line_bytes: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    stripped = F.substr(line_bytes, F.lit(1), F.length(line_bytes) - 1)
    return F.when(F.endswith(line_bytes, F.lit(b"\r")), stripped).otherwise(line_bytes)


def is_blank(line_bytes: Column, is_utf8: Column) -> Column:
    """Check whether a line is empty, ignoring a trailing carriage return and, for UTF-8, a byte-order mark."""
    return line_bytes.isin(b"", b"\r") | (
        is_utf8 & line_bytes.isin(codecs.BOM_UTF8, codecs.BOM_UTF8 + b"\r")
    )
