import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerstar.llm import queries
from ledgerstar.llm.algorithms.wand import BlockMaxIndex
from ledgerstar.llm.decontamination import find_leaks
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    physical_plan,
    rows,
    sql_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("threshold", [0.3, 2.0, 4.5])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    weights = rng.random((60, 90)) * (rng.random((60, 90)) < rng.random((60, 1)) ** 3)
    query_matrix = rng.random((700, 60)) < 0.3
    index = BlockMaxIndex.of(*np.nonzero(weights), weights[weights > 0], threshold)
    query_ids, terms = np.nonzero(query_matrix)
    term_ids = index.term_numbers(terms)
    hits = index.search(
        np.tile(query_ids[term_ids >= 0], 2), np.tile(term_ids[term_ids >= 0], 2)
    )
    scores = query_matrix @ weights
    expected = {
        (query, entry): scores[query, entry]
        for query, entry in zip(*np.nonzero(scores >= threshold))
    }
    assert expected and {
        (query, entry): score for query, entry, score in hits
    } == pytest.approx(expected)
    first_query_terms = term_ids[(query_ids == 0) & (term_ids >= 0)]
    assert [
        index.score(first_query_terms, entry) for entry in range(90)
    ] == pytest.approx(scores[0])


def test_common_term_is_scored_without_scanning_its_posting_list():
    entries = np.arange(1000)
    terms = np.append(np.zeros_like(entries), entries + 1)
    weights = np.repeat([0.15, 0.3], 1000)
    index = BlockMaxIndex.of(terms, np.tile(entries, 2), weights, 0.4)
    assert np.diff(index.rare_of_term).tolist() == [0] + [1] * 1000
    assert list(index.search(np.array([0, 1, 2, 2]), np.array([0, 8, 0, 8]))) == [
        (2, 7, pytest.approx(0.45))
    ]
    assert list(index.search(entries[:0], entries[:0])) == []


@pytest.mark.parametrize("shard_words", [10**6, 400, 100])
def test_detects_benchmark_items_at_any_offset(spark, shard_words):
    items = [
        (item_id, random_text(f"item {item_id}", size))
        for item_id, size in enumerate([8, 40, 64, 65, 300, 40, 40])
    ]
    edited_words = [
        word if i % 12 else "changed" for i, word in enumerate(items[1][1].split())
    ]
    contaminated_docs = [
        (
            1000 * item_id + offset,
            f"{random_text(offset, offset)} {text} {random_text(item_id, offset % 70)}",
            item_id,
        )
        for item_id, text in items[:5]
        for offset in range(0, 200, 9)
    ]
    contaminated_docs += [
        (-20, f"{LONG_TEXT} {items[1][1]}", 1),
        (-21, items[1][1].upper().replace(" ", "!!\n"), 1),
        (-22, " ".join(edited_words), 1),
        (-23, " ".join(items[4][1].split()[120:]), 4),
        (None, items[5][1], 5),
    ]
    clean_docs = [
        (-30, " ".join(sorted(items[1][1].split()))),
        (-31, " ".join(items[1][1].split()[:10])),
        *EDGE_CASE_DOCS,
    ]
    items += [
        items[1],
        (7, None),
        (8, ""),
        (9, "one"),
        (None, random_text("unused", 20)),
    ]
    contaminated_docs.append(contaminated_docs[0])
    docs_df = table(
        spark,
        [doc[:2] for doc in contaminated_docs]
        + clean_docs
        + [(-40, " ".join(text for _, text in items[:7]))],
    )
    docs_df = with_conflicting_columns(
        docs_df, "leaks", "Contaminated", "item_id", "digest"
    )
    result_df = find_leaks(
        docs_df, table(spark, items, ITEMS_SCHEMA), shard_words=shard_words
    )
    operators = re.findall(r"^\(\d+\) (\w+)", physical_plan(result_df), re.MULTILINE)
    assert (
        "Exchange" not in operators
        and operators.count("ArrowEvalPython") == 1
        and "digest" in result_df.columns
    )
    assert_rows_equal(
        rows(result_df, "doc_id", "contaminated", "leaks.item_id AS items"),
        [(doc_id, True, (item_id,)) for doc_id, _, item_id in contaminated_docs]
        + [(doc_id, False, ()) for doc_id, _ in clean_docs]
        + [(-40, True, tuple(range(7)))],
    )


def test_verifies_question_and_answer_separately(spark):
    question = random_text("question", 20)
    answer = random_text("answer", 10)
    items_df = table(
        spark,
        [(1, question, answer), (2, random_text("open", 9), None)],
        "item_id bigint, q string, a string",
    )
    docs_df = table(
        spark,
        [
            (1, f"{question}? It is: {answer}"),
            (2, question),
            (3, answer),
            (4, random_text("open", 9)),
        ],
    )
    result_df = find_leaks(docs_df, items_df, "q", "a").selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert_rows_equal(
        rows(result_df, "doc_id", "question_overlap", "answer_overlap"),
        [(1, 1.0, 1.0), (2, 1.0, 0.0), (4, 1.0, None)],
    )


@pytest.mark.parametrize("shard_words", [10**6, 150])
def test_flags_long_verbatim_match_regardless_of_overlap_ratio(spark, shard_words):
    items = [random_words("long item", 300), random_words("short item", 59)]
    spans = [(0, 20, 140), (1, 5, 29), (1, 45, 14)] + [
        (0, offset, size) for offset in range(0, 288, 7) for size in (12, 13)
    ]
    docs = [
        (
            doc_id,
            " ".join(
                ["before"] * (3 * doc_id)
                + items[item_id][offset : offset + size]
                + ["after"] * (doc_id % 3 * 50)
            ),
        )
        for doc_id, (item_id, offset, size) in enumerate(spans)
    ]
    clean_docs = [(-1, items[0][:7]), (-2, items[0][7:14])]
    clean_docs += [
        (-3, items[0][-7:] + items[1][:7]),
        (-4, items[1][-7:] + items[0][:7]),
    ]
    docs += [(doc_id, " ".join(quoted_words)) for doc_id, quoted_words in clean_docs]
    items_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    result_df = find_leaks(
        table(spark, docs), items_df, shard_words=shard_words
    ).selectExpr("doc_id", "inline(leaks)")
    expected = [
        (doc_id, item_id, True)
        for doc_id, (item_id, _, size) in enumerate(spans)
        if size >= 13
    ]
    assert_rows_equal(
        rows(result_df, "doc_id", "item_id", "score > 0 AS is_scored"), expected
    )


def test_scores_are_normalized_bm25(spark):
    items = [
        random_words("shared", 6) * 2 + random_words(item_id, 10 + 9 * item_id)
        for item_id in range(3)
    ]
    mean_length = sum(map(len, items)) / 3
    doc_freq = Counter(word for item in items for word in set(item))
    weights = {
        word: math.log(1 + (3.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
        * term_freq
        * 2.2
        / (term_freq + 1.2 * (0.25 + 0.75 * len(items[0]) / mean_length))
        for word, term_freq in Counter(items[0]).items()
    }
    quoted_words = items[0][:-4]
    result_df = find_leaks(
        table(spark, [(1, " ".join(quoted_words))]),
        table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    (leak,) = result_df.first().leaks
    assert leak.score == pytest.approx(
        sum(map(weights.get, set(quoted_words))) / sum(weights.values())
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        rows(
            find_leaks(
                table(spark, []), table(spark, [(1, random_text(1, 20))], ITEMS_SCHEMA)
            )
        )
        == []
    )
    assert rows(
        find_leaks(table(spark, [(1, "text")]), table(spark, [], ITEMS_SCHEMA)),
        "contaminated",
    ) == [(False,)]


def test_benchmark_leaks_query_flags_documents_containing_an_item(spark, sample_dir):
    normalize_expr = r"' ' || trim(regexp_replace(replace(lower(text), 'ß', 'ss'), '[^\pL\pN]+', ' ', 'g')) || ' ' AS plain"
    expected_sql = f"""
        SELECT DISTINCT doc_id FROM (SELECT doc_id, {normalize_expr} FROM documents) d, (SELECT {normalize_expr} FROM benchmark) b
        WHERE contains(d.plain, b.plain)"""
    flagged = rows(
        queries.benchmark_leaks(spark, str(sample_dir)).filter("contaminated"), "doc_id"
    )
    assert flagged and flagged == sql_rows(connect_duckdb(sample_dir), expected_sql)
