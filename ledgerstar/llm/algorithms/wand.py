"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

Blocks are fixed entry ranges shared by all posting lists. Blocks whose upper bounds reach the threshold can
therefore be found for many queries at once (Dimopoulos, Nepomnyachiy and Suel, 2013), and the cursors visit
only those. Common terms occur in nearly every block but have low weights, so their posting lists are never fully
scanned: they are probed only for candidate blocks selected by rarer terms. This pruning causes no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgerstar.llm.algorithms.arrays import (
    sizes_to_offsets,
    concat_ranges,
    sizes_to_row_indices,
    slice_by_size,
    run_start_mask,
)

_ENTRIES_PER_BLOCK = 4
# Number of block maxima and bounds held in memory at a time.
_BOUNDS_BATCH_SIZE = 2**17
# The first bound omits an entry's most common terms while their total weight is below this fraction of the threshold.
_COMMON_TERM_SHARE = 0.5
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _PostingBlocks:
    """Postings grouped into slots, one per (term, block) pair. A slot's key is ``term_id * num_blocks + block``."""

    keys: np.ndarray
    maxima: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray) -> _PostingBlocks:
        starts = np.flatnonzero(run_start_mask(keys))
        return cls(
            keys[starts],
            np.maximum.reduceat(weights, starts),
            np.append(starts, len(keys)),
        )


def _is_rare(
    entries: np.ndarray,
    list_sizes: np.ndarray,
    weights: np.ndarray,
    max_common_weight: float,
) -> np.ndarray:
    """Return a mask that is False for each entry's common postings.

    These have the lowest weight relative to posting list size, up to a total weight of ``max_common_weight``.
    """
    order = np.lexsort([weights / list_sizes, entries])
    cum_weights = np.cumsum(weights[order])
    entry_baselines = np.maximum.accumulate(
        np.where(run_start_mask(entries[order]), cum_weights - weights[order], 0)
    )
    is_rare = np.empty(len(order), bool)
    is_rare[order] = (
        cum_weights - entry_baselines > max_common_weight - _SCORE_TOLERANCE
    )
    return is_rare


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index sorted by term and entry. ``slots`` covers all postings, ``rare`` only each entry's rare terms."""

    threshold: float
    blocks: int
    terms: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    slots: _PostingBlocks
    rare: _PostingBlocks
    rare_of_term: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        threshold: float,
    ) -> BlockMaxIndex:
        """Build an index from postings in any order, for a positive ``threshold``.

        Entry IDs must be 0-based and weights must be non-negative.
        """
        order = np.lexsort([entries, terms])
        entries, weights = entries[order], weights[order]
        terms, term_ids, list_sizes = np.unique(
            terms[order], return_inverse=True, return_counts=True
        )
        num_blocks = int(entries.max()) // _ENTRIES_PER_BLOCK + 1
        keys = term_ids * num_blocks + entries // _ENTRIES_PER_BLOCK
        is_rare = _is_rare(
            entries, list_sizes[term_ids], weights, _COMMON_TERM_SHARE * threshold
        )
        rare = _PostingBlocks.of(keys[is_rare], weights[is_rare])
        rare_offsets = np.searchsorted(
            rare.keys, np.arange(len(terms) + 1) * num_blocks
        )
        return cls(
            threshold,
            num_blocks,
            terms,
            entries,
            weights,
            _PostingBlocks.of(keys, weights),
            rare,
            rare_offsets,
        )

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's ID (its posting list index), or -1 if the term is not indexed."""
        positions = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[positions] == terms, positions, -1)

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) whose score reaches the threshold.

        Query ``queries[i]`` contains term ``term_ids[i]``. A score sums the weights of the distinct shared terms.
        """
        pairs = np.sort(queries * len(self.terms) + term_ids)
        queries, term_ids = np.divmod(pairs[run_start_mask(pairs)], len(self.terms))
        query_offsets = sizes_to_offsets(np.bincount(queries))
        for candidate_queries, blocks in self._promising_blocks(queries, term_ids):
            for query, slots in self._live_blocks(
                candidate_queries, blocks, query_offsets, term_ids
            ):
                yield from ((query, entry, score) for entry, score in self._walk(slots))

    def score(self, term_ids: np.ndarray, entry: int) -> float:
        """Return the score of ``entry`` for a query containing ``term_ids``, ignoring the threshold."""
        keys = np.unique(term_ids) * self.blocks + entry // _ENTRIES_PER_BLOCK
        starts, ends = (
            self.slots.postings[np.searchsorted(self.slots.keys, keys, side)]
            for side in ("left", "right")
        )
        postings = concat_ranges(starts, ends - starts)
        return float(self.weights[postings[self.entries[postings] == entry]].sum())

    def _promising_blocks(
        self, queries: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (queries, blocks) arrays whose rare-term bounds reach their share of the threshold."""
        starts = self.rare_of_term[term_ids]
        sizes = self.rare_of_term[term_ids + 1] - starts
        query_costs = np.bincount(queries, sizes).astype(np.int64) + self.blocks
        for batch in slice_by_size(query_costs, _BOUNDS_BATCH_SIZE):
            rows = slice(*np.searchsorted(queries, [batch.start, batch.stop]))
            slots = concat_ranges(starts[rows], sizes[rows])
            # Convert slot keys from (term, block) to (query, block) to aggregate the bounds.
            shifts = (queries[rows] - batch.start - term_ids[rows]) * self.blocks
            bounds = np.bincount(
                self.rare.keys[slots] + np.repeat(shifts, sizes[rows]),
                self.rare.maxima[slots],
            )
            batch_queries, blocks = np.divmod(
                np.flatnonzero(bounds >= (1 - _COMMON_TERM_SHARE) * self.threshold),
                self.blocks,
            )
            yield batch.start + batch_queries, blocks

    def _live_blocks(
        self,
        queries: np.ndarray,
        blocks: np.ndarray,
        query_offsets: np.ndarray,
        term_ids: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (query, slots) for each candidate block whose bound over all query terms reaches the threshold."""
        starts = query_offsets[queries]
        sizes = query_offsets[queries + 1] - starts
        for batch in slice_by_size(sizes, _BOUNDS_BATCH_SIZE):
            candidates = sizes_to_row_indices(sizes[batch])
            keys = (
                term_ids[concat_ranges(starts[batch], sizes[batch])] * self.blocks
                + blocks[batch][candidates]
            )
            slots = np.minimum(
                np.searchsorted(self.slots.keys, keys), len(self.slots.keys) - 1
            )
            is_match = self.slots.keys[slots] == keys
            candidates = candidates[is_match]
            slots = slots[is_match]
            meets_threshold = (
                np.bincount(candidates, self.slots.maxima[slots]) >= self.threshold
            )[candidates]
            candidates = candidates[meets_threshold]
            slots = slots[meets_threshold]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(candidates)), len(candidates)]
            ):
                yield queries.item(batch.start + candidates[start]), slots[start:end]

    def _walk(self, slots: np.ndarray) -> Iterator[tuple[int, float]]:
        """Run WAND within one block. Each cursor is (entry, posting offset, end offset, maximum weight)."""
        starts = self.slots.postings[slots]
        ends = self.slots.postings[slots + 1]
        maxima = self.slots.maxima[slots]
        cursors = list(
            zip(
                *(
                    column.tolist()
                    for column in (self.entries[starts], starts, ends, maxima)
                )
            )
        )
        while True:
            cursors.sort()
            bound = 0.0
            for pivot, _, _, max_weight in cursors:
                bound += max_weight
                if bound >= self.threshold:
                    break
            else:
                return
            if cursors[0][0] == pivot:
                score = sum(
                    self.weights.item(posting)
                    for entry, posting, _, _ in cursors
                    if entry == pivot
                )
                if score >= self.threshold:
                    yield pivot, score
                pivot += 1
            cursors = list(self._advanced(cursors, pivot))

    def _advanced(self, cursors: list[tuple], target: int) -> Iterator[tuple]:
        for entry, posting, end, max_weight in cursors:
            while entry < target and (posting := posting + 1) < end:
                entry = self.entries.item(posting)
            if entry >= target:
                yield entry, posting, end, max_weight
