"""An index of the word n-grams in each row of a ragged array of word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerstar.llm.algorithms.arrays import run_start_mask

# The hash base can be any odd number.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(terms: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(terms) - length + 1, 0), np.uint64)
    for shift in range(length):
        hashes += terms.view(np.uint64)[shift : shift + len(hashes)]
        hashes *= _HASH_BASE
    return hashes


def _deduplicate_ngrams(
    hashes: np.ndarray, starts: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row and start of each n-gram's first occurrence per row, sorted by hash.

    ``starts`` must be ascending. N-grams that cross a row boundary are dropped.
    """
    rows = np.searchsorted(offsets, starts, "right") - 1
    indices = np.flatnonzero(starts + length <= offsets[rows + 1])
    indices = indices[np.argsort(hashes[starts[indices]], kind="stable")]
    indices = indices[run_start_mask(hashes[starts[indices]], rows[indices])]
    return rows[indices], starts[indices]


@dataclass(frozen=True)
class NgramIndex:
    """Sorted n-gram hashes and their rows.

    ``is_used`` is a bitmap of hash prefixes that lets most n-grams skip the binary search.
    """

    length: int
    hashes: np.ndarray
    rows: np.ndarray
    shift: int
    is_used: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, terms: np.ndarray, length: int) -> NgramIndex:
        """Build an index of all n-grams of ``length`` words."""
        hashes = _hash_ngrams(terms, length)
        rows, starts = _deduplicate_ngrams(
            hashes, np.arange(len(hashes)), offsets, length
        )
        prefix_bits = max(len(rows).bit_length() + 3, 20)
        is_used = np.zeros(2**prefix_bits, bool)
        is_used[hashes[starts] >> (64 - prefix_bits)] = True
        return cls(length, hashes[starts], rows, 64 - prefix_bits, is_used)

    def search(
        self, offsets: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (start in ``terms``, indexed row) for the first occurrence of each matching n-gram in each text."""
        hashes = _hash_ngrams(terms, self.length)
        _, starts = _deduplicate_ngrams(
            hashes,
            np.flatnonzero(self.is_used[hashes >> self.shift]),
            offsets,
            self.length,
        )
        lows, highs = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        for start, low, high in np.column_stack([starts, lows, highs])[
            lows < highs
        ].tolist():
            yield from ((start, row) for row in self.rows[low:high].tolist())
