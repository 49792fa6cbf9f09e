import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerstar.llm import queries
from ledgerstar.llm.algorithms.differencing import partition_balanced
from ledgerstar.llm.packing import (
    DEFAULT_TOKENIZER,
    PackingConfig,
    pack_documents,
    plan_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import connect_duckdb, physical_plan, rows


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts, tokenizer_name: str = DEFAULT_TOKENIZER) -> list[np.ndarray]:
    encoded = Tokenizer.from_file(tokenizer_file(tokenizer_name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encoded]


def sequence_lengths(pieces) -> list[int]:
    """Return each sequence's length, asserting that its pieces are consecutive and their offsets have no gaps."""
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    assert len(sequences) == len({piece.sequence_id for piece in pieces})
    for sequence in sequences:
        assert [piece.offset for piece in sequence] == [
            0,
            *accumulate(piece.length for piece in sequence[:-1]),
        ]
    return [sum(piece.length for piece in sequence) for sequence in sequences]


def test_partition_balanced_matches_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_balanced(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(partition_balanced(sizes, 3), sizes)) == [8, 11, 11]


@pytest.mark.parametrize("windows", [1, 2, 5, 17])
def test_heap_merge_matches_naive_tuple_merge(windows):
    sizes = random.Random(windows).sample(range(1, 10**12), 60)
    partitions = [[0] * (windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    assert (
        sorted(np.bincount(partition_balanced(sizes, windows), sizes)) == partitions[0]
    )


def test_window_count_increases_until_no_window_overflows():
    lengths, windows = plan_pieces(
        np.array([60] * 50), PackingConfig(window=100, max_padding=1)
    )
    assert lengths.tolist() == [60] * 50 and len(set(windows)) == 50


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 200), min_size=1, max_size=150), st.sampled_from([1, 7, 64])
)
def test_plan_respects_window_size_and_padding_limit(sizes, window):
    lengths, windows = plan_pieces(
        np.array(sizes), PackingConfig(window=window, max_padding=0.02)
    )
    token_counts = np.bincount(windows, lengths)
    assert (
        set(accumulate(sizes)) <= set(accumulate(lengths))
        and lengths.sum() == sum(sizes)
        and lengths.min() > 0
    )
    assert 0 < token_counts.min() and token_counts.max() <= window
    assert (window - token_counts).sum() <= max(0.02 * len(token_counts), 2) * window


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, name):
    parts = [
        "It",
        "'s",
        "'",
        " ",
        "\n",
        "\u0301",
        "e",
        "Σ",
        "İ",
        "<|endoftext|>",
        "12",
        "!",
        "\u00a0",
        "\x1c",
        "\v",
    ]
    docs = [
        (doc_id, "".join(random.Random(doc_id).choices(parts, k=doc_id)))
        for doc_id in range(200)
    ] + EDGE_CASE_DOCS
    docs.append((200, "about~ ~ ~~5"))
    docs_df = with_conflicting_columns(table(spark, docs), "ids", "offset")
    packed_df = pack_documents(
        docs_df, tokenizer_file(name), PackingConfig(window=512, pool_tokens=1000)
    )
    pieces = packed_df.collect()
    assert (
        "Exchange" not in physical_plan(packed_df)
        and max(sequence_lengths(pieces)) <= 512
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4", piece.length).tolist(), piece.start
        )
    )
    encoded = zip(docs, token_ids([text for _, text in docs], name))
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for (doc_id, _), ids in encoded
        for indexed_token in enumerate(ids.tolist())
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = [(doc_id, random_text(doc_id, 50 + doc_id % 4)) for doc_id in range(100)]
    forward, backward = (
        rows(pack_documents(table(spark, ordered_docs).coalesce(1)))
        for ordered_docs in (docs, docs[::-1])
    )
    assert forward == backward


def test_empty_input_returns_no_rows(spark):
    assert rows(pack_documents(table(spark, []))) == []


def test_query_packs_all_sample_tokens_with_low_padding(spark, sample_dir):
    doc_ids, texts = zip(
        *connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    pieces = queries.packed_pieces(spark, str(sample_dir)).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, ids in zip(doc_ids, token_ids(texts)):
        doc_pieces = pieces_by_doc[doc_id]
        assert [piece.start for piece in doc_pieces] + [len(ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        assert all(
            piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length])
            for piece in doc_pieces
        )
    token_counts = sequence_lengths(pieces)
    assert max(token_counts) <= 2048 and np.mean(token_counts) > 0.99 * 2048
