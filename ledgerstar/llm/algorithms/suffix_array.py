"""Suffix array construction and repeated substring detection for token streams."""

from __future__ import annotations

import numpy as np

from ledgerstar.llm.algorithms.arrays import run_start_mask


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    num_tokens = len(tokens)
    order = np.arange(num_tokens)
    tied = np.arange(num_tokens)
    # Ranks are 1-based so that the empty suffix at the end sorts first.
    ranks = np.zeros(num_tokens + 1, np.int64)
    keys, prefix_length = tokens, 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        is_group_start = run_start_mask(keys[key_order])
        ranks[order[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied + 1, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = (
            ranks[suffixes] * (num_tokens + 1)
            + ranks[np.minimum(suffixes + prefix_length, num_tokens)]
        )
        prefix_length *= 2
    return order


def find_first_occurrences(tokens: np.ndarray, length: int) -> np.ndarray:
    """For each position, return the first occurrence of the ``length``-token substring that starts there.

    Suffixes with a common prefix of that length are adjacent in the suffix array. Concatenated streams
    must each end with a unique sentinel token.
    """
    order = build_suffix_array(tokens)
    padded = np.append(tokens, np.full(length, -1))
    is_group_start = run_start_mask(*(padded[order + shift] for shift in range(length)))
    first_positions = np.empty(len(tokens), np.int64)
    first_positions[order] = np.minimum.reduceat(order, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return first_positions


def covering_max(values_by_start: np.ndarray, length: int) -> np.ndarray:
    """For each token, return the maximum value among the ``length``-token substrings that cover it."""
    rolling_max = values_by_start.copy()
    for shift in range(1, length):
        np.maximum(
            rolling_max[shift:], values_by_start[:-shift], out=rolling_max[shift:]
        )
    return rolling_max


def count_repeat_owners(
    tokens: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each token, return the maximum number of distinct ``owners`` sharing a substring that covers it.

    Only substrings of at least ``length`` tokens count.
    """
    first_positions = find_first_occurrences(tokens, length)
    radix = int(owners.max(initial=0)) + 1
    pairs = np.sort(first_positions * radix + owners)
    return covering_max(
        np.bincount(pairs[run_start_mask(pairs)] // radix)[first_positions], length
    )
