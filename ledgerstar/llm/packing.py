"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Each task tokenizes its partition and packs a few thousand documents at a time. Pools of that size are large
enough to fill the context windows, keep memory bounded, and avoid shuffling tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerstar.llm.algorithms.arrays import sizes_to_offsets, concat_ranges
from ledgerstar.llm.algorithms.differencing import partition_balanced
from ledgerstar.llm.algorithms.tokens import ID_TYPE, Encoder, encoder_for
from ledgerstar.llm.batches import Columns, map_batches, sanitize_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"
PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"""
_SEQUENCES_PER_TASK = 2**33
# Sentinel window id for a piece that has not been assigned yet.
_UNASSIGNED = -1


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. ``window`` is the maximum sequence length and ``end_id`` is the end-of-document token.

    Documents are packed in pools of about ``pool_tokens`` tokens. A pool's padding is limited to ``max_padding`` of
    its windows or two windows, whichever is greater. With ``max_padding=1``, documents that fit are never split.
    """

    window: int = 2048
    end_id: int = 1
    max_padding: float = 0.005
    pool_tokens: int = 4_000_000


def plan_pieces(
    doc_lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split concatenated documents into pieces and return the pieces' lengths and window ids, in document order.

    A long document first fills whole windows. The remainders are balanced across the fewest windows that could
    hold them, and windows are added whenever one overflows. Only when more windows would exceed the padding limit
    are the overflowing ones trimmed and finalized instead, and their excess rebalanced with the remaining pieces.
    """
    capacity = config.window
    total_tokens = int(doc_lengths.sum())
    piece_counts = -(-doc_lengths // capacity)
    lengths = np.full(piece_counts.sum(), capacity)
    lengths[sizes_to_offsets(piece_counts)[1:] - 1] = (doc_lengths - 1) % capacity + 1
    window_ids = np.where(
        lengths == capacity, np.cumsum(lengths == capacity) - 1, _UNASSIGNED
    )
    num_windows = -(-total_tokens // capacity)
    max_windows = max(
        int(total_tokens / max(capacity * (1 - config.max_padding), 1)), num_windows + 1
    )
    while True:
        unassigned = np.flatnonzero(window_ids == _UNASSIGNED)
        num_finalized = int(window_ids.max(initial=-1)) + 1
        assignments = partition_balanced(
            lengths[unassigned].tolist(), num_windows - num_finalized
        )
        overflow = np.maximum(
            np.bincount(assignments, lengths[unassigned]) - capacity, 0
        )
        if not overflow.any():
            window_ids[unassigned] = num_finalized + assignments
            return lengths, window_ids
        if num_windows < max_windows:
            num_windows = min(
                max_windows,
                num_windows
                + max(math.ceil(overflow.sum() / capacity), num_windows // 256),
            )
        else:
            is_overflowing = overflow[assignments] > 0
            window_ids[unassigned[is_overflowing]] = (
                num_finalized
                + np.unique(assignments[is_overflowing], return_inverse=True)[1]
            )
            lengths, window_ids = _trim_to_capacity(lengths, window_ids, capacity)


def _trim_to_capacity(
    lengths: np.ndarray, window_ids: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fill each window shortest piece first, and split anything beyond ``capacity`` into unassigned pieces."""
    order = np.lexsort([lengths, window_ids])
    offsets = sizes_to_offsets(lengths[order])
    remaining_capacity = np.empty_like(lengths)
    remaining_capacity[order] = (
        capacity
        - offsets[:-1]
        + offsets[np.searchsorted(window_ids[order], window_ids[order])]
    )
    trimmed_lengths = np.where(
        window_ids == _UNASSIGNED, 0, np.clip(remaining_capacity, 0, lengths)
    )
    split_lengths = np.column_stack([trimmed_lengths, lengths - trimmed_lengths])
    return (
        split_lengths[split_lengths > 0],
        np.column_stack([window_ids, np.full_like(window_ids, _UNASSIGNED)])[
            split_lengths > 0
        ],
    )


def _tokenize_into_pools(
    chunks: Iterator[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield pools of tokenized chunks. Each chunk is a tuple of document ids, token counts and token ids."""
    pool = []
    for chunk in chunks:
        offsets, token_ids = encoder.encode(chunk["text"])
        # Copy the ids, since a slice would keep the whole batch of texts in memory.
        doc_ids = pa.concat_arrays([chunk["doc_id"]])
        pool.append(
            (
                doc_ids,
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], config.end_id),
            )
        )
        if sum(len(tokens) for _, _, tokens in pool) >= config.pool_tokens:
            yield pool
            pool = []
    if pool:
        yield pool


def _pack_partition(
    chunks: Iterator[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[Columns]:
    base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    for pool in _tokenize_into_pools(chunks, encoder, config):
        doc_ids, doc_lengths, token_ids = zip(*pool)
        doc_lengths = np.concatenate(doc_lengths)
        token_ids = np.concatenate(token_ids)
        lengths, window_ids = plan_pieces(doc_lengths, config)
        order = np.argsort(window_ids, kind="stable")
        starts = sizes_to_offsets(lengths)[order]
        lengths = lengths[order]
        window_ids = window_ids[order]
        doc_starts = sizes_to_offsets(doc_lengths)
        packed_offsets = sizes_to_offsets(lengths)
        doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
        buffers = [
            None,
            pa.py_buffer(packed_offsets * ID_TYPE.itemsize),
            pa.py_buffer(token_ids[concat_ranges(starts, lengths)]),
        ]
        yield {
            "doc_id": pa.concat_arrays(doc_ids).take(doc_indices),
            "start": starts - doc_starts[doc_indices],
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": base_sequence_id + window_ids,
            "offset": packed_offsets[:-1]
            - packed_offsets[np.searchsorted(window_ids, window_ids)],
        }
        base_sequence_id += int(window_ids.max(initial=-1)) + 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into sequences and return one row per piece. Every token belongs to exactly one piece.

    ``ids`` holds the piece's ``length`` tokens as little-endian 32-bit integers. They begin at ``start`` within
    the document's ``doc_tokens`` tokens, and at ``offset`` within sequence ``sequence_id``. A sequence's pieces
    are emitted contiguously and in order, so output files can be read directly into a training loop.

    A null or empty text yields only the end token. Every row is packed, even with a null or duplicate ``doc_id``.
    Other columns are ignored. ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR`` and need
    not exist on the executors.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    # Sort to keep packing deterministic on task retries, since a shuffle may deliver rows in a different order.
    texts = texts.sortWithinPartitions("doc_id", "text")
    return map_batches(
        texts,
        lambda chunks: _pack_partition(
            chunks, encoder_for(tokenizer_broadcast.value), config
        ),
        PIECE_SCHEMA,
    )
