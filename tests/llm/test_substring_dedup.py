import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerstar.llm import queries, queries_sql
from ledgerstar.llm.algorithms.suffix_automaton import RepeatAutomaton
from ledgerstar.llm.substring_dedup import ShardingConfig, remove_repeated_passages
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    random_text,
    split_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb, rows


def brute_force_dedup(docs, window: int) -> list[tuple]:
    doc_words = [split_words(text) for _, text in docs]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(docs, doc_words, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def collect_dedup_results(deduped_df) -> list[tuple]:
    results = rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    return [(*counts, " ".join(split_words(text))) for *counts, text in results]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abcd", max_size=15),
)
def test_matching_statistics_match_naive_search(passages, text):
    def count_occurrences(substring):
        return sum(
            copies * passage.startswith(substring, i)
            for passage, copies in passages
            for i in range(len(passage))
        )

    expected = [
        max(
            (
                length
                for length in range(1, end + 1)
                if count_occurrences(text[end - length : end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(RepeatAutomaton(passages).matching_statistics(text)) == expected


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(crowd=3, lane_passages=2, broadcast_words=0),
        ShardingConfig(crowd=60, broadcast_words=2000),
    ],
)
def test_dense_repeats_match_brute_force_across_sharding_configs(
    spark, large_data_plans, sharding
):
    def make_abc_text(seed, n_words):
        return " ".join(random.Random(seed).choices("abc", k=n_words))

    docs = [(doc_id, make_abc_text(doc_id, doc_id)) for doc_id in range(80)] + [
        (80, make_abc_text(80, 2500)),
        (81, "z " * 3000),
        (82, "y " * 10),
    ]
    docs += [
        (
            doc_id,
            f"{make_abc_text(doc_id, doc_id % 7)} {random_text('hot', 20)} {random_text(doc_id, 5)}",
        )
        for doc_id in range(100, 200)
    ]
    docs += [(82, "x " * 11), *[(83, random_text("row", 15))] * 70]
    deduped_df = remove_repeated_passages(table(spark, docs), 10, sharding)
    assert Counter(collect_dedup_results(deduped_df)) == Counter(
        brute_force_dedup(docs, 10)
    )


def test_edge_case_rows_and_length_threshold(spark):
    at_threshold = random_text("enough", 35)
    below_threshold = random_text("too short", 34)
    docs = [
        (1, f"first\n\n{at_threshold}\tsecond  {below_threshold}\n"),
        (2, f"{below_threshold} other " + at_threshold.replace(" ", "\r\n")),
        (3, at_threshold.upper()),
        (4, LONG_TEXT[-400:]),
        *EDGE_CASE_DOCS,
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(
            table(spark, docs), "doc", "spans", "n_words", "origin"
        )
    )
    assert Counter(collect_dedup_results(deduped_df)) == Counter(
        brute_force_dedup(docs, 35)
    )
    assert_rows_equal(
        rows(
            deduped_df.filter("doc_id = 1"),
            "text",
            "removed.start",
            "removed.end",
            "doc",
            "spans",
        ),
        [(f"first\n\nsecond  {below_threshold}\n", (1,), (36,), "theirs", "theirs")],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(table(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.repeated_passages(spark, str(sample_dir))
    assert_matches_sql(
        result_df, connect_duckdb(sample_dir), queries_sql.REPEATED_PASSAGES
    )
