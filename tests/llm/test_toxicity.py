"""Tests for toxicity scoring. The insults in these texts are synthetic test data."""

from __future__ import annotations

from collections import Counter

import pytest

from saldora.llm.queries import toxicity_scores
from saldora.llm.text import read_table
from saldora.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    default_lexicon,
    drop_toxic,
    learn_term_weights,
    with_toxicity,
)
from saldora.sources.ledger import from_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows, get_sample_dir

LEXICON = default_lexicon()
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "word",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "idiot$$$",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id​iot",
        "ídïot",
        "@$$h0le",
    ],
)
def test_obfuscated_spellings_score_same_as_plain_word(word):
    assert (
        LEXICON.assess(f"you {word}")
        == LEXICON.assess("you idiot")
        > (TOXICITY_THRESHOLD, 0)
    )


@pytest.mark.parametrize(
    "text",
    ["", "an oxymoron", "Scunthorpe scumble", "the trash can", "TAKE OUT the tr4sh."],
)
def test_ignores_substrings_and_allowlisted_phrases(text):
    assert LEXICON.assess(text) == (0, 0)


def test_allowlist_exempts_only_matched_span_and_phrases_count_once():
    assert LEXICON.assess("trash can, you trash trash")[1] == 2
    assert LEXICON.assess("a piece of shit")[1] == 1


def test_score_normalizes_term_weights_by_text_length():
    lexicon = Lexicon({"bad": 1.0, "meh": 0.5}, padding_words=0, words_per_match=4)
    assert (
        lexicon.assess("bad a b c")[0]
        == lexicon.assess("meh meh b c")[0]
        == pytest.approx(TOXICITY_THRESHOLD)
    )
    assert lexicon.assess("bad a b c d e f g")[0] == pytest.approx(1 - 0.3**0.5)
    assert Lexicon({}).assess("bad") == (0, 0)


def test_accented_term_matches_only_accented_text():
    assert [
        Lexicon({"débile": 1.0}).assess(text)[1]
        for text in ("DÉBILE", "débile", "debile")
    ] == [1, 1, 0]


def test_stem_matches_any_suffix_once_unless_allowlisted():
    lexicon = Lexicon(
        {"zorp*": 0.5, "*": 1.0}, ("zorpal", "zorped egg"), 0, 1
    ).extended({"Z0RPI*": 1.0, "zorps": 0.2})
    assert lexicon.assess("z0rping") == (pytest.approx(TOXICITY_THRESHOLD), 1)
    assert (
        lexicon.assess("zorp")
        == lexicon.assess("zorps")
        == (pytest.approx(1 - 0.3**0.5), 1)
    )
    assert lexicon.assess("zor unzorp zorpal zorped egg") == (0, 0)


def test_learns_stem_weight_from_rare_word_forms(spark):
    toxic_texts = [
        f"{generate_text(seed, 30)} zorp{suffix}"
        for seed, suffix in enumerate("abcdefghjkmn")
    ]
    docs_df = create_documents_df(
        spark, toxic_texts + [generate_text(seed, 60) for seed in range(100, 200)]
    )
    labels_df = from_records(
        spark,
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(toxic_texts) + 100)
        ],
        LABEL_SCHEMA,
    )
    assert learn_term_weights(docs_df, labels_df) == {}
    assert learn_term_weights(docs_df, labels_df, stem_letters=(4, 5)) == {
        "zorp*": pytest.approx(12 / 16)
    }


@pytest.mark.usefixtures("as_if_huge")
def test_learns_toxic_term_but_not_cooccurring_terms_in_near_duplicates(spark):
    toxic_texts = [f"{generate_text(seed, 30)} zorp" for seed in range(20)] + [
        f"zorp teapot {'x' * n}" for n in range(1, 60)
    ]
    clean_texts = [generate_text(seed, 60) for seed in range(100, 300)] + [
        f"teapot {'y' * n}" for n in range(15)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    weights = learn_term_weights(
        create_documents_df(spark, toxic_texts + clean_texts),
        from_records(spark, [*labels, (None, 1), (0, None)], LABEL_SCHEMA),
    )
    assert list(weights) == ["zorp"] and weights["zorp"] == pytest.approx(79 / 83)


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = create_edge_case_documents_df(spark)
    empty_labels_df = from_records(spark, [], LABEL_SCHEMA)
    assert (
        learn_term_weights(edge_case_df, empty_labels_df)
        == learn_term_weights(
            edge_case_df, from_records(spark, [(1, 1), (2, 1), (3, 0)], LABEL_SCHEMA)
        )
        == {}
    )
    assert collect_sorted_rows(
        with_toxicity(edge_case_df, LEXICON), "score", "predicted"
    ) == [(0, 0)] * len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        drop_toxic(edge_case_df, LEXICON)
    ) == collect_sorted_rows(edge_case_df)
    assert with_toxicity(create_documents_df(spark, []), LEXICON).isEmpty()


def test_recall_and_false_positive_rate_on_held_out_labels(spark):
    data_dir = get_sample_dir("sf0.1")
    predictions_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        collect_sorted_rows(predictions_df, "toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]
    )
