import random
import zlib

import duckdb
import numpy as np
import pytest

from ledgerstar.llm import queries, queries_sql
from ledgerstar.llm.algorithms.boosting import BoostingParams, fit_forest, sigmoid
from ledgerstar.llm.labels import sample_training_examples
from ledgerstar.llm.quality_classifier import score_quality, train_classifier
from ledgerstar.llm.quality_rules import apply_rules, train_rules
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    per_class_accuracy,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, connect_duckdb, physical_plan, rows

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_spam_text(seed) -> str:
    return random_text(seed, 80).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (doc_id, random_text(doc_id, 80) if doc_id % 3 else make_spam_text(doc_id))
        for doc_id in range(150)
    ] + EDGE_CASE_DOCS
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + [
        (None, 1),
        (-1, 0),
        (-2, None),
        (-6, 1),
        (-6, 0),
    ]
    return table(spark, docs), table(spark, labels, LABELS_SCHEMA)


def test_forest_learns_interaction_and_vectorized_scores_match_tree_traversal():
    features = np.random.default_rng(0).random((6000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    forest = fit_forest(features[:3000], labels[:3000])
    scores = forest.probabilities(features[3000:])
    assert np.mean((scores > 0.5) == labels[3000:]) > 0.97

    def get_leaf_value(node, sample):
        while forest.left[node] != node:
            node = forest.left[node] + (
                sample[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    expected_logits = [
        forest.bias + sum(get_leaf_value(root, sample) for root in forest.roots)
        for sample in features[-50:]
    ]
    assert scores[-50:] == pytest.approx(sigmoid(np.array(expected_logits)))


@pytest.mark.parametrize("trends, is_monotonic", [([1, -1, 0], True), (None, False)])
def test_monotonic_constraints_hold_on_non_monotonic_labels(trends, is_monotonic):
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = rng.random(3000) < sigmoid(
        3 * (features[:, 0] - features[:, 1]) + np.sin(15 * features).sum(axis=1)
    )
    forest = fit_forest(features, labels.astype(int), BoostingParams(trees=30), trends)
    shifted_features = features + rng.random((3000, 3)) * [0.2, -0.2, 0]
    score_deltas = forest.probabilities(shifted_features) - forest.probabilities(
        features
    )
    assert score_deltas.max() > 0.1 and (score_deltas.min() >= -1e-12) == is_monotonic


def test_training_sample_is_capped_and_excludes_holdout(spark):
    docs_df = table(spark, [(doc_id, str(doc_id)) for doc_id in range(2000)] * 2)
    labels_df = table(spark, [(doc_id, 1) for doc_id in range(2000)] * 2, LABELS_SCHEMA)
    sampled = [
        text
        for text, _ in rows(
            sample_training_examples(docs_df, labels_df, "quality", 100)
        )
    ]
    assert len(set(sampled)) == len(sampled) == 100 and all(
        zlib.crc32(text.encode()) % 5 for text in sampled
    )


def test_edge_case_rows_are_scored_from_text_only(spark, examples):
    docs_df = with_conflicting_columns(
        table(
            spark,
            [(1, random_text("new", 70)), (2, make_spam_text("new")), *EDGE_CASE_DOCS],
        ),
        "SCORE",
        "label",
    )
    scored_df = score_quality(docs_df, train_classifier(*examples))
    assert "Exchange" not in physical_plan(scored_df) and scored_df.columns[2:] == [
        "label",
        "odd.`name",
        "score",
    ]
    results = rows(scored_df, "doc_id", "score")
    scores = dict(results)
    assert len(results) == len(EDGE_CASE_DOCS) + 2 and all(
        0 <= score <= 1 for _, score in results
    )
    assert scores[1] > 0.9 > 0.1 > scores[2] and scores[-1] == scores[-2] == scores[-3]


def test_counts_match_sql_and_both_base_and_learned_rules_apply(spark, examples):
    parts = ["a", "b", "é#", "<|>", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    docs = [
        (doc_id, "".join(random.Random(doc_id).choices(parts, k=doc_id)))
        for doc_id in range(10, 300)
    ] + EDGE_CASE_DOCS
    half_repeated = f"{random_text(3, 15)} {random_text(4, 30)} {random_text(3, 15)}"
    docs += [
        (1, random_text(1, 50)),
        (2, random_text(1, 49)),
        (3, half_repeated),
        (4, f"{random_text(3, 30)} " * 2),
        (5, make_spam_text(5)),
    ]
    result = apply_rules(
        with_conflicting_columns(table(spark, docs), "kept", "n_words"),
        train_rules(*examples),
    )
    result = result.select(*COUNT_COLUMNS, "kept").toArrow()
    connection = duckdb.connect()
    connection.register("documents", table(spark, docs).toArrow())
    assert_matches_sql(
        result.drop_columns("kept"), connection, queries_sql.QUALITY_COUNTS
    )
    verdicts = {
        row["doc_id"]: (row["base_failed"], row["kept"]) for row in result.to_pylist()
    }
    passed = (False, True)
    failed_base = (True, False)
    failed_learned = (False, False)
    assert [verdicts[doc_id] for doc_id in (1, 2, 3, 4, 5, -1)] == [
        passed,
        failed_base,
        passed,
        failed_base,
        failed_learned,
        failed_base,
    ]


def test_handles_empty_documents_or_labels(spark):
    empty_docs_df = table(spark, [])
    empty_labels_df = table(spark, [], LABELS_SCHEMA)
    docs_df = table(spark, [(1, make_spam_text(1))])
    forest = train_classifier(docs_df, empty_labels_df)
    assert rows(score_quality(docs_df, forest), "score") == [(0.5,)]
    assert rows(
        apply_rules(docs_df, train_rules(empty_docs_df, empty_labels_df)), "kept"
    ) == [(True,)]
    assert (
        rows(score_quality(empty_docs_df, forest))
        == rows(apply_rules(empty_docs_df, forest))
        == []
    )


def test_rejects_trend_for_unknown_feature(examples):
    with pytest.raises(ValueError, match="beauty"):
        train_rules(*examples, trends={"beauty": 1})


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert (
        min(
            per_class_accuracy(
                spark, queries.quality_scores(spark, str(data_dir)), data_dir, "quality"
            )
        )
        > 0.97
    )


def test_sample_verdicts_agree_with_sql_and_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, str(sample_dir)).toArrow()
    connection = connect_duckdb(sample_dir)
    assert_matches_sql(
        verdicts.select(COUNT_COLUMNS), connection, queries_sql.QUALITY_COUNTS
    )
    connection.register("verdicts", verdicts)
    accuracy_sql = "SELECT avg((kept::INT = quality)::INT) FROM verdicts JOIN labels USING (doc_id) WHERE NOT base_failed"
    assert connection.sql(accuracy_sql).fetchall()[0][0] > 0.97
