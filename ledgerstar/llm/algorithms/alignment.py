"""Bit-parallel banded edit distance (Ukkonen, 1985; Hyyrö, 2003)."""

from __future__ import annotations

import numpy as np


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Only the diagonals reachable within that distance are computed, one column at a time. The bit vectors have
    one bit per row of the band: ``vp`` and ``vn`` mark vertical deltas of +1 and -1, ``hp`` and ``hn`` mark
    horizontal deltas of +1 and -1, and ``d0`` marks diagonal deltas of 0.
    """
    for _ in ("prefix", "suffix"):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted([left.tolist(), right.tolist()], key=len)
    distance = len(longer) - len(shorter)
    if distance > max_distance or len(longer) <= max_distance:
        return distance <= max_distance

    upper_width = (max_distance - distance) // 2
    lower_width = upper_width + distance
    last_row_bit = 1 << (upper_width + lower_width)
    target_diagonal_bit = 1 << lower_width
    band_mask = 2 * last_row_bit - 1
    vn = (1 << upper_width) - 1
    vp = band_mask ^ vn
    # Maps each symbol to the row where it last entered the band and its match bitmask at that row.
    symbol_masks: dict[int, tuple[int, int]] = {}
    for row in range(len(shorter) + lower_width):
        if row < len(longer):
            last_seen, mask = symbol_masks.get(longer[row], (row, 0))
            symbol_masks[longer[row]] = row, (
                mask >> (row - last_seen) | last_row_bit if mask else last_row_bit
            )
        if row < lower_width:
            continue
        last_seen, mask = symbol_masks.get(shorter[row - lower_width], (row, 0))
        match_mask = mask >> (row - last_seen)
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & target_diagonal_bit and (distance := distance + 1) > max_distance:
            return False
        hp, hn = vn | (band_mask ^ (d0 | vp)), d0 & vp
        d0 >>= 1
        vp, vn = hn | (band_mask ^ (d0 | hp)), d0 & hp
    return True
