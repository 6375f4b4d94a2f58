"""Tests for splitting, decoding and parsing individual fields. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from saldora.functions import fields
from saldora.functions.encodings import LATIN_1, WINDOWS_1251, decode
from saldora.model.tables import BIGINT, INT, MONEY, RATE
from saldora.sources.ledger import from_records


def assert_expression_results(spark, expression, cases):
    input_df = from_records(
        spark, [(text,) for text in cases], "text string"
    ).repartition(1)
    assert dict(input_df.select("text", expression(F.col("text"))).collect()) == cases


def test_splits_and_unquotes_fields(spark):
    long_text = 'x"' * 50_000
    cases = {
        ";a; b ;": ["", "a", " b ", ""],
        ';"a;b";"say ""hi""";""': ["", "a;b", 'say "hi"', ""],
        'a"b;"': ['a"b', '"'],
        '"' + long_text.replace('"', '""') + '";end': [long_text, "end"],
    }
    assert_expression_results(
        spark,
        lambda text: F.transform(fields.split_fields(text, ";"), fields.unquote),
        cases,
    )


def test_parses_amounts(spark):
    valid = {
        "0E-8": 0,
        "0E99": 0,
        "1E-999999999": 0,
        '"-2.5"': Decimal("-2.5"),
        "1.5e+3": 1500,
        "007": 7,
    }
    rounded = {"0.000000005": Decimal("1E-8"), "-5e-9": Decimal("-1E-8"), "4.9e-9": 0}
    invalid = [
        "1,5",
        "12 500",
        " 1",
        "1\r",
        "+1",
        "1.",
        ".5",
        "1e",
        "١٢",
        "Infinity",
        '"1',
    ]
    invalid += ["1E15", "1E999999999", "9" * 50]
    assert_expression_results(
        spark,
        lambda text: fields.parse_number(text, MONEY),
        valid | rounded | dict.fromkeys(invalid),
    )


def test_amount_rounding_matches_python_decimal_at_any_length(spark):
    rng = Random(3)

    def generate_digits():
        return "".join(rng.choices("00014599", k=rng.choice([1, 3, 9, 15, 45])))

    def compute_expected_amount(text):
        amount = Decimal(text).quantize(
            Decimal("1E-8"), ROUND_HALF_UP, Context(prec=200)
        )
        return amount if -(10**15) < amount < 10**15 else None

    texts = [
        f"{rng.choice(['', '-'])}{generate_digits()}.{generate_digits()}E{rng.randint(-50, 20)}"
        for _ in range(2000)
    ]
    assert_expression_results(
        spark,
        lambda text: fields.parse_number(text, MONEY),
        {text: compute_expected_amount(text) for text in texts},
    )


@pytest.mark.parametrize(
    ("kind", "largest", "too_large"),
    [
        (INT, 2**31 - 1, 2**31),
        (BIGINT, 2**63 - 1, 2**63),
        (RATE, Decimal("999999.99999999"), "999999.999999995"),
    ],
)
def test_numeric_overflow_returns_null(spark, kind, largest, too_large):
    assert_expression_results(
        spark,
        lambda text: fields.parse_number(text, kind),
        {str(largest): largest, str(too_large): None},
    )


def test_integers_reject_decimal_point_and_exponent(spark):
    assert_expression_results(
        spark,
        lambda text: fields.parse_number(text, BIGINT),
        {"-012": -12, "12.0": None, "1e3": None, "-": None},
    )


@pytest.mark.parametrize(
    ("date_format", "good", "bad"),
    [
        (
            fields.DAY_MONTH_YEAR_DOTTED,
            ["1.2.2018", '"01.02.2018"'],
            ["31.02.2018", "1-2-2018", "1.2.18", "1.2.0000"],
        ),
        (
            fields.DAY_MONTH_YEAR,
            ["1-2-2018", "01-02-2018"],
            ["2018-02-01", "29-2-1900", "001-2-2018"],
        ),
        (
            fields.YEAR_MONTH_DAY,
            ["2018-2-1", "2018-02-01"],
            ["2018-02-01 ", "2018-02-01T10", "2018-02", "2018-13-1"],
        ),
        (fields.ISO_DATE, ["2018-02-01"], ["2018-2-1"]),
    ],
)
def test_parses_dates(spark, date_format, good, bad):
    cases = dict.fromkeys(good, date(2018, 2, 1)) | dict.fromkeys(bad)
    assert_expression_results(
        spark, lambda text: fields.parse_date(text, date_format), cases
    )


def test_cleans_currency_codes(spark):
    cases = {
        "840.0": "840",
        "036": "036",
        "6779": "677",
        "nano": None,
        "NaN.0": "NaN",
        "1.0.02": "12",
    }
    assert_expression_results(
        spark, lambda text: fields.clean_currency_code(text, ".0"), cases
    )


@pytest.mark.parametrize("encoding", [LATIN_1, WINDOWS_1251])
def test_decode_matches_python_codec(spark, encoding):
    content = bytes(range(256)).replace(b"\x98", b"")
    assert spark.range(1).select(decode(F.lit(content), F.lit(encoding))).first()[
        0
    ] == content.decode(encoding)
