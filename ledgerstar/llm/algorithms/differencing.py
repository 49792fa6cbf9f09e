"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np


def partition_balanced(sizes: Sequence[int], num_bins: int) -> np.ndarray:
    """Assign items to at most ``num_bins`` bins of near-equal total size and return each item's 0-based bin index.

    Each item starts in its own partition. The two partitions with the largest difference between their largest
    and smallest bin are merged, pairing large bins with small ones, until one partition remains. A partition is
    a heap of its non-empty bins, each stored as (total size, representative item).
    """
    parents = list(range(len(sizes)))
    queue = [(-size, item, size, [(size, item)]) for item, size in enumerate(sizes)]
    heapify(queue)
    while len(queue) > 1:
        (_, tiebreaker, max_size, large), (_, _, other_max_size, small) = heappop(
            queue
        ), heappop(queue)
        if len(large) < len(small):
            large, small = small, large
        small.sort(reverse=True)
        max_size = max(max_size, other_max_size)
        num_empty = num_bins - len(large)
        merged = small[:num_empty]
        for size, item in small[num_empty:]:
            paired_size, parents[item] = heappop(large)
            merged.append((size + paired_size, parents[item]))
            max_size = max(max_size, size + paired_size)
        for merged_bin in merged:
            heappush(large, merged_bin)
        min_size = large[0][0] if len(large) == num_bins else 0
        heappush(queue, (min_size - max_size, tiebreaker, max_size, large))

    roots = np.array(parents, np.int64)
    while not np.array_equal(roots, next_roots := roots[roots]):
        roots = next_roots
    return np.unique(roots, return_inverse=True)[1]
