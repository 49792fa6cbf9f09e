import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerstar.llm.algorithms.alignment import is_within_edit_distance
from ledgerstar.llm.algorithms.order_minhash import shingle_sequences, sketches
from ledgerstar.llm.components import connected_components
from ledgerstar.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def edit_distance(left, right) -> int:
    row = range(len(right) + 1)
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def apply_random_edits(words: list[str], seed, num_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng.random(), 1)
    return words


def signature_similarity(left: str, right: str, num_hashes: int = 2000) -> float:
    left_signature, right_signature = sketches(
        shingle_sequences(pa.array([left, right]), 5), num_hashes, 3
    )
    return np.mean(left_signature == right_signature)


@settings(deadline=None, database=None, max_examples=500)
@given(SEQUENCES, SEQUENCES)
def test_banded_edit_distance_matches_full_matrix(left, right):
    distance = edit_distance(left, right)
    for limit in range(27):
        assert is_within_edit_distance(np.array(left), np.array(right), limit) == (
            distance <= limit
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    blocks = [random_text(seed, 200) for seed in range(6)]
    text = " ".join(blocks)
    assert signature_similarity(text, text.upper().replace(" ", "\n ")) == 1
    assert signature_similarity(
        text, f"{text} {random_text('tail', 300)}"
    ) == pytest.approx(0.8**3, abs=0.05)
    assert signature_similarity(text, " ".join(reversed(blocks))) < 0.06
    assert signature_similarity(text, f"{text} {text}") == pytest.approx(
        0.5**3, abs=0.04
    )


def test_pairs_at_the_threshold_become_candidates():
    def apply_worst_case_edits(words):
        return [f"new{i}" if i % 25 == 12 else word for i, word in enumerate(words)]

    is_candidate = [
        signature_similarity(
            random_text(seed, 204),
            " ".join(apply_worst_case_edits(random_words(seed, 204))),
            20,
        )
        > 0
        for seed in range(500)
    ]
    assert np.mean(is_candidate) > 0.99


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    labels = reference_connected_components(range(400), edges)
    result_df = connected_components(table(spark, edges, "a bigint, b bigint"))
    assert_rows_equal(
        rows(result_df),
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_duplicate_classes_match_all_pairs_comparison(spark, large_data_plans):
    dense_cluster = [
        apply_random_edits(random_words("crowd", 60), seed, seed % 5)
        for seed in range(70)
    ]
    chain = [
        random_words("chain", 100)[start : start + 60] for start in range(0, 30, 3)
    ]
    boilerplate = [
        random_words("licence", 45) + random_words(seed, 20) for seed in range(40)
    ]
    texts = (
        dense_cluster
        + chain
        + boilerplate
        + [apply_random_edits(text, 1, 1) for text in boilerplate[:10]]
    )
    shingles = [list(zip(*(text[shift:] for shift in range(5)))) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(shingles), 2)
        if len(set(left) & set(right)) > 41
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    labels = reference_connected_components(range(len(texts)), edges)
    class_sizes = np.bincount(list(labels.values()))
    result_df = near_duplicate_classes(
        table(spark, enumerate(map(" ".join, texts))),
        SimilarityConfig(tile_shingles=300),
    )
    assert_rows_equal(
        rows(result_df),
        [
            (doc_id, label, int(class_sizes[label]), doc_id != label)
            for doc_id, label in labels.items()
        ],
    )


def test_keeps_one_row_per_duplicate_class_for_edge_case_docs(spark):
    duplicates = [
        (1, f"new {LONG_TEXT}"),
        (2, "ONE"),
        (None, "one"),
        (3, random_text("null id", 60)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCS + duplicates),
        "key",
        "_key",
        "place",
        "node",
        "digest",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        rows(deduplicated_df, "doc_id", "key"),
        [(doc_id, "theirs") for doc_id in (None, 3, -3, -4, -5, -6, -7, -7, -8)],
    )


def test_handles_empty_input(spark):
    assert rows(near_duplicate_classes(table(spark, []))) == []
