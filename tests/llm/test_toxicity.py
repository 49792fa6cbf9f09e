"""Tests for toxicity scoring. All offensive text is synthetic."""

import math

import pytest

from ledgerstar.llm import queries
from ledgerstar.llm.algorithms.lexicon import LexiconMatcher, fold
from ledgerstar.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    per_class_accuracy,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, physical_plan, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "text, folded",
    [
        ("1d10t ID!OT idiot!! !idiot", "idiot idiot idiot idiot"),
        ("іdіоt ｉｄｉｏｔ id\u200bi\u00adot", "idiot idiot idiot"),
        ("$cum worthle$$ trash$$$ tr@sh###", "scum worthless trash trash"),
        ("1984 costs $5, año", "1984 costs 5 año"),
    ],
)
def test_fold_normalizes_obfuscated_text(text, folded):
    assert " ".join(fold(text).split()) == folded


@pytest.mark.parametrize(
    "text, counts",
    [
        ("trash trash", {0: 2}),
        ("trashy mistrash", {}),
        ("the trash can is trash", {0: 1}),
        ("take out the trash", {}),
        ("you trash can go away", {1: 1}),
        ("ioser", {2: 1}),
    ],
)
def test_counts_whole_word_matches_outside_exception_phrases(text, counts):
    assert (
        LexiconMatcher(
            ["trash", "go away", "loser"], ["trash can", "out the trash"]
        ).count(text)
        == counts
    )


def test_score_depends_on_term_weight_frequency_and_document_length(spark):
    def compute_score(evidence, n_words):
        return 1 / (1 + math.exp(4 - evidence / math.sqrt(1 + n_words / 200)))

    lexicon = Lexicon({"Gr0nk": 3.0, "go  away": 1.0}, ["gronk-free"])
    docs = [
        (1, "GRONK, go\naway!"),
        (2, "gronk " * 3),
        (3, "gronk free"),
        (4, f"{LONG_TEXT} gronk"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(table(spark, docs + EDGE_CASE_DOCS), "score", "Terms"),
        lexicon,
    )
    assert "Exchange" not in physical_plan(scored_df)
    expected_matched = [
        (1, compute_score(4, 3), ("go away", "gronk")),
        (2, compute_score(3 * (1 + math.log(3)), 3), ("gronk",)),
        (4, compute_score(3, 320_001), ("gronk",)),
    ]
    expected_clean = [
        (doc_id, compute_score(0, 0), ()) for doc_id, _ in [docs[2], *EDGE_CASE_DOCS]
    ]
    assert_rows_equal(
        rows(scored_df, "doc_id", "score", "terms"), expected_matched + expected_clean
    )


def test_length_does_not_dilute_score_at_constant_term_density(spark):
    passage = f"{random_text(1, 98)} idiot moron " * 20
    docs = [(repeats, passage * repeats) for repeats in (1, 10, 160)] + [
        (0, "idiot " * 20_000)
    ]
    scores = dict(rows(score_toxicity(table(spark, docs)), "doc_id", "score"))
    assert min(scores.values()) > 0.9
    assert [scores[10], scores[160]] == pytest.approx([scores[1]] * 2)


def test_learns_toxic_terms_without_overfitting_to_duplicates(spark):
    def make_toxic_text(seed):
        return f"{random_text(seed, 100)} " + " ".join(
            f"gronk{'abcde'[(seed + offset) % 5]}" for offset in range(3)
        )

    docs = [
        (doc_id, random_text(doc_id, 100) if doc_id % 4 else make_toxic_text(doc_id))
        for doc_id in range(400)
    ]
    docs += [(4 * i, make_toxic_text(0)) for i in range(100, 200)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in docs] + [
        (None, 1),
        (-1, 1),
        (-2, None),
        (-8, 0),
    ]
    lexicon = learn_lexicon(
        table(spark, docs + EDGE_CASE_DOCS), table(spark, labels, LABELS_SCHEMA)
    )
    test_df = table(
        spark,
        [
            (1, make_toxic_text(1001)),
            (2, random_text(0, 100)),
            (3, random_text("new", 100)),
            (4, "you stupid moron, idiot"),
        ],
    )
    assert rows(score_toxicity(test_df, lexicon).filter("score >= 0.5"), "doc_id") == [
        (1,),
        (4,),
    ]


def test_handles_empty_documents_labels_or_lexicon(spark):
    empty_docs_df = table(spark, [])
    assert (
        learn_lexicon(empty_docs_df, table(spark, [], LABELS_SCHEMA))
        == STARTER_LEXICON.folded()
    )
    assert rows(score_toxicity(empty_docs_df)) == []
    assert rows(
        score_toxicity(table(spark, [(1, "idiot")]), Lexicon({}, bias=0)), "score"
    ) == [(0.5,)]


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.1"
    clean_accuracy, toxic_accuracy = per_class_accuracy(
        spark, queries.toxicity_scores(spark, str(data_dir)), data_dir, "toxic"
    )
    assert clean_accuracy > 0.995 and toxic_accuracy > 0.9
