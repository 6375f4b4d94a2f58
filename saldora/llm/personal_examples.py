"""Labelled starter training data for the PII tagger. All names and numbers are synthetic.

If you have your own annotated text, pass it to ``fit_tagger``, either alone or combined with these examples.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from saldora.llm.span_tagger import SPANS_SCHEMA, Span

# Template syntax: # is a digit, ~ a lowercase word, ^ a capitalised word, % an uppercase word, * a hexadecimal key
# and & a run of one random symbol. {a|b} is a random choice, and angle brackets mark the PII span.
_TEMPLATES = {
    "name": (
        "{Mr|Mrs|Ms|Dr|Prof|Sr|Sra}{.|} <^ ^>",
        "{Mr|Mrs|Ms|Dr}{.|} <^>",
        "{Herr|Frau|Madame|Monsieur|Señora} <^{ ^|}>",
    ),
    "address": (
        "<{#|##|###|####} ^{ ^|} {Street|Road|Avenue|Lane|Drive|Boulevard}>",
        "<{#|##} {rue|avenue|boulevard} ^{ ^|}>",
        "<{Calle|Avenida} ^ {#|##}>",
        "<^ {Straße|Weg|Platz} {#|##}>",
    ),
    "local_phone": (
        "{phone |tel: |call |||}<(###) ###-####>",
        "{phone: |Tel. |fax |||}<{###-###-####|###.###.####}>",
        "{phone|Tel.|mobile:|Telefon} <{### ### ####|0## ########|0### ### ###|###-####}>",
    ),
    "ssn": ("{SSN |SSN: |social security |||}<###-##-####>",),
    "spelled_email": (
        "<~{|##} {[at]|(at)} ~ {[dot]|(dot)|dot} {com|org|net|edu}>",
        "<~{|##} {at|AT} ~ {dot|DOT} {com|org|net|gov}>",
        "<~{[at]|(at)}~.{com|org|net}>",
    ),
}
_PROSE_TEMPLATES = ("~",) * 12 + (
    "~,",
    "~.",
    "~. ^",
    "^",
    "^ ^",
    "^ ^ ^",
    "%",
    "% %",
    "{a|I|A}",
    "{at|At|AT}",
    "^.",
    "^, ~",
)
# Suffix appended to each prose word in a line: usually empty, otherwise a menu separator or spam-like symbols.
_STYLES = ("",) * 6 + (" |", "&", "&")
_HARD_NEGATIVE_TEMPLATES = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "{version|Version} #.#{|.|.#}",
    "{#|##|###|####}",
    "####-####",
    "pages ###-###",
    "(####)",
    "(###)",
    "$#,###.##",
    "###,###,###",
    "{##|####} ^ ^",
    "^ {#|##}",
    "% %-% #.#.",
    "################",
    "#### #### #### ####",
    "{#|##|###}.{#|##|###}.{#|##|###}.{#|##|###}",
    "ISBN ###-#-##-######-#",
    '~ = "*"',
    "~.##@~#.~.{com|org}",
    "{https://|www.}~.{com|net}/~",
    "~ at ~ ~ ~",
    "% AT % %",
    "at ~ at ~",
    "{at at at at|At At At At}",
    "~ at ~.",
    "at ~. ^",
    "at ~, ~",
    "the {street|road|drive|dot|phone|call|net|security|miss}",
    "(~)",
    "[~]",
    "~-~",
    "~: ^",
    "^'s",
    "~? ^",
    "~ – ~",
)


def generate_example_lines(
    count: int = 1500, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate labelled lines of prose and hard negatives, about half of which contain one PII span."""
    rng, lines = Random(seed), []
    for _ in range(count):
        kind = rng.choice(sorted(_TEMPLATES))
        style, length = rng.choice(_STYLES), rng.choice((0, 1, 2, 4, 8, 24))
        fragments = [word + style for word in rng.choices(_PROSE_TEMPLATES, k=length)]
        fragments += rng.choices(_HARD_NEGATIVE_TEMPLATES, k=rng.randint(0, 1))
        fragments.append(
            rng.choice(
                _TEMPLATES[kind] if rng.random() < 0.5 else _HARD_NEGATIVE_TEMPLATES
            )
        )
        rng.shuffle(fragments)
        annotated = _render_template(
            " ".join(fragment + "{||||||,|.}" for fragment in fragments), rng
        )
        spans = [
            Span(kind, match.start(), match.end() - 2)
            for match in re.finditer("<.*>", annotated)
        ]
        lines.append((re.sub("[<>]", "", annotated), spans))
    return lines


def create_examples_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        generate_example_lines(), f"text string, spans {SPANS_SCHEMA}"
    )


def _render_template(template: str, rng: Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        digit = rng.choice(string.digits)
        hex_key = rng.randbytes(8).hex()
        symbols = rng.choice("!#$%&*+=?@~") * rng.randint(1, 3)
        return {
            "#": digit,
            "~": word,
            "^": word.title(),
            "%": word.upper(),
            "*": hex_key,
            "&": symbols,
        }[placeholder[0]]

    resolved_template = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(r"[#~^%*&]", fill_placeholder, resolved_template)
