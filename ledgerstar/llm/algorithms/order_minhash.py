"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerstar.llm.algorithms.arrays import (
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    run_start_mask,
)
from ledgerstar.llm.algorithms.words import TokenizedTexts


def shingle_sequences(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Hash each text's shingles of ``length`` lowercased words, in order. A shorter text yields one shingle."""
    words = TokenizedTexts.of(texts).rewritten(str.lower)
    counts = np.maximum(words.sizes - length + 1, 1)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = words.span_hashes(
        starts, starts + np.repeat(np.minimum(words.sizes, length), counts)
    )
    return np.split(hashes, sizes_to_offsets(counts)[1:])[:-1]


def hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each with its occurrence index."""
    if run_start_mask(np.sort(shingles)).all():
        return shingles
    order = np.argsort(shingles, kind="stable")
    positions = np.arange(len(shingles))
    occurrence = np.empty_like(positions)
    occurrence[order] = positions - np.maximum.accumulate(
        np.where(run_start_mask(shingles[order]), positions, 0)
    )
    return np.where(
        occurrence > 0, splitmix64(shingles + occurrence.astype(np.uint64)), shingles
    )


def sketches(
    sequences: list[np.ndarray], num_hashes: int, shingles_per_hash: int
) -> np.ndarray:
    """Compute an Order MinHash signature of ``num_hashes`` values for each sequence.

    Each value hashes the ``shingles_per_hash`` lowest-ranked (shingle, occurrence) pairs under one random
    permutation, in text order. Two texts therefore share a value only if they contain those shingles equally
    often and in the same order, which a small edit distance preserves.
    """
    hash_indices = np.arange(num_hashes)
    multipliers = splitmix64(hash_indices + 1) | np.uint64(1)
    selected = np.empty((len(sequences), shingles_per_hash, num_hashes), np.uint64)
    positions = np.empty((shingles_per_hash, num_hashes), np.int64)
    for row, shingles in enumerate(sequences):
        ranks = multipliers[:, None] * hash_with_occurrence(shingles)
        for i in range(shingles_per_hash):
            positions[i] = ranks.argmin(axis=1)
            ranks[hash_indices, positions[i]] = np.iinfo(np.uint64).max
        selected[row] = shingles[np.sort(positions, axis=0)]
    hashes = multipliers
    for i in range(shingles_per_hash):
        hashes = splitmix64(hashes ^ selected[:, i])
    return hashes.view(np.int64)
