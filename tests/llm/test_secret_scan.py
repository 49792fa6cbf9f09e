"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from itertools import product

import pytest

from ledgerstar.llm import queries, queries_sql
from ledgerstar.llm.algorithms.state_merging import infer_format
from ledgerstar.llm.secret_scan import find_secrets, learn_formats, redact_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb, rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def random_token(
    seed, prefix="", alphabet=string.ascii_letters + string.digits, length=36
) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def pattern_spans(text: str | None, whole: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            doc_id,
            f'{random_text(doc_id, 300)} token = "{random_token(doc_id, "", "0123456789ABCDEF", 40)}"',
        )
        for doc_id in range(60)
    ]
    labelled = [
        ("house", random_token(seed, "zq-", string.ascii_uppercase + string.digits, 24))
        for seed in range(80)
    ]
    labelled += [
        (None, "x"),
        ("house", None),
        ("house", "has a space"),
        ("house", "x" * 5000),
    ]
    return learn_formats(
        table(spark, docs + EDGE_CASE_DOCS),
        table(spark, labelled, "kind string, value string"),
    )


def test_state_merging_generalizes_and_preserves_prefix():
    automaton = infer_format([random_token(seed, "key_") for seed in range(200)])
    assert len(automaton.moves) < 12
    unseen_score = automaton.log_likelihood(random_token("unseen", "key_"))
    assert unseen_score == pytest.approx(-36 * math.log(62), abs=10)
    assert automaton.log_likelihood(random_token("unseen", "jaw_")) < unseen_score - 15
    assert (
        automaton.log_likelihood(random_token("unseen", "key-"))
        == automaton.log_likelihood("key_short")
        == -math.inf
    )


def test_states_with_different_suffixes_are_not_merged():
    automaton = infer_format(["+-", "/."] * 300)
    likelihoods = {
        a + b: math.exp(automaton.log_likelihood(a + b))
        for a, b in product("+-/.", repeat=2)
    }
    assert {text: p for text, p in likelihoods.items() if p} == pytest.approx(
        {"+-": 0.5, "/.": 0.5}
    )


def test_pattern_spans_match_reference_regex_search(spark, model):
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "Passwd",
        "=",
        ":",
        " ",
        '"',
        ".",
        "AKIA",
        "0123ABCD",
    ]
    parts += ["12345678", "abcdef00", "é", "\U0001f600", "x", "\n", "-"]
    docs = [
        (doc_id, "".join(random.Random(doc_id).choices(parts, k=150)))
        for doc_id in range(1500)
    ] + EDGE_CASE_DOCS
    docs.append((-9, f"{LONG_TEXT} AKIA{'Q7' * 8}"))
    results = find_secrets(
        with_conflicting_columns(table(spark, docs), "Secrets", "spans"), model
    ).collect()
    assert len(results) == len(docs) and {row.spans for row in results} == {"theirs"}
    for row in results:
        assert [
            span[:3] for span in row.secrets if span.kind != "format"
        ] == pattern_spans(row.text)
    assert {span.kind for row in results for span in row.secrets} >= PATTERNS.keys()


def test_assignment_sorts_first_among_spans_with_same_start(spark, model):
    text = f"token='{'ab12' * 5}' api_key: AKIA{'Q7' * 8}"
    (row,) = find_secrets(table(spark, [(1, text)]), model).collect()
    expected = [
        ("assign", 7, 27),
        ("hex", 7, 27),
        ("assign", 38, 58),
        ("access", 38, 58),
    ]
    assert [span[:3] for span in row.secrets] == expected


def test_learned_formats_detect_bare_tokens_without_false_positives(spark, model):
    secrets = {
        "assign": random_token("a", "", "0123456789ABCDEF", 40),
        "github": random_token("b", "ghp_"),
        "house": random_token("c", "zq-", string.ascii_uppercase + string.digits, 24),
    }
    benign_text = "internationalisation docs/getting-started/index.html AbstractSingletonProxyFactoryBeanBuilder"
    text = f"{benign_text} {' and '.join(secrets.values())}."
    (row,) = find_secrets(table(spark, [(1, text)]), model).collect()
    assert {span.format: text[span.start : span.end] for span in row.secrets} == secrets


def test_redacts_short_bare_tokens_matching_learned_format(spark):
    def make_pin(seed, length: int) -> str:
        return random_token(seed, "ZQ-", string.digits, length - 3)

    docs = [
        (
            doc_id,
            f"{random_text(doc_id, 300)} token={make_pin(doc_id, 12 + doc_id % 4)}",
        )
        for doc_id in range(80)
    ]
    test_docs = [
        (length, f"use {make_pin('new', length)}. Unquestionably")
        for length in range(12, 16)
    ]
    redacted_df = redact_secrets(
        table(spark, test_docs), learn_formats(table(spark, docs))
    )
    assert rows(redacted_df, "text") == [("use [SECRET]. Unquestionably",)] * 4


def test_detects_token_lengths_missing_from_training_sample(spark):
    def make_key(seed, length: int) -> str:
        return random_token(seed, "zq-", string.ascii_uppercase + string.digits, length)

    rare_lengths = [17, 40, 300]
    labelled = [
        ("house", make_key(seed, length))
        for seed, length in enumerate([24] * 20_000 + rare_lengths)
    ]
    format_model = learn_formats(
        table(spark, [(1, random_text(1, 3000))]),
        table(spark, labelled, "kind string, value string"),
    )
    redacted_df = redact_secrets(
        table(spark, [(length, make_key("new", length)) for length in rare_lengths]),
        format_model,
    )
    assert rows(redacted_df, "text") == [("[SECRET]",)] * 3


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark, model):
    docs = [(1, f"é password: {'ab12' * 5} and {'9' * 16}!"), *EDGE_CASE_DOCS]
    redacted_df = redact_secrets(
        with_conflicting_columns(table(spark, docs), "redacted", "n_secrets"), model
    )
    expected = [(1, "é password: [SECRET] and [SECRET]!", 2, "theirs")] + [
        (*doc, 0, "theirs") for doc in EDGE_CASE_DOCS
    ]
    assert_rows_equal(
        rows(redacted_df, "doc_id", "text", "n_secrets", "redacted"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_secrets(table(spark, []), learn_formats(table(spark, [])))) == []


def test_query_assignment_spans_include_variable_name(spark, tmp_path):
    spans_by_text = {
        f"é token='{'ab12' * 5}'": "assign:2:29,hex:9:29",
        f"AKIA{'Q7' * 8}SECRET={'z' * 12}": "access:0:26,assign:20:39",
        "password: short": "",
        None: "",
    }
    table(spark, list(enumerate(spans_by_text))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(spans_by_text.values())
    ]
    assert_rows_equal(
        rows(
            queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
        ),
        expected,
    )


def test_query_counts_and_hashes_pattern_spans(spark, sample_dir):
    result = queries.secret_spans(spark, str(sample_dir)).toArrow()
    connection = connect_duckdb(sample_dir)
    assert_matches_sql(
        result.drop_columns(["base_sha256", "spans"]),
        connection,
        queries_sql.SECRET_COUNTS,
    )
    texts = dict(connection.sql("SELECT doc_id, text FROM documents").fetchall())
    for row in result.to_pylist():
        spans = [
            ":".join(map(str, span))
            for span in pattern_spans(texts[row["doc_id"]], whole=True)
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(row["spans"].split(","))
