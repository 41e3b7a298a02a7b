"""Banded bit-parallel Levenshtein distance (Myers, 1999; Hyyrö, 2003)."""

from __future__ import annotations

import numpy as np

MAX_EDITS = 30


def within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two arrays of code points is at most ``max_distance``.

    Only the ``2 * max_distance + 1`` diagonals reachable within that distance are tracked, as bit vectors of the
    deltas between adjacent cells. The band shifts down one row per column.
    """
    distance = abs(len(left) - len(right))
    if distance > max_distance:
        return False
    common_length = _common_prefix_length(left, right)
    left, right = left[common_length:], right[common_length:]
    common_length = _common_prefix_length(left[::-1], right[::-1])
    left, right = left[: len(left) - common_length], right[: len(right) - common_length]

    width = 2 * max_distance + 1
    padded = np.full(len(right) + width, -1, np.int64)
    padded[max_distance : max_distance + len(left)] = left
    match_masks = sum(
        (padded[row : row + len(right)] == right).astype(np.int64) << row
        for row in range(width)
    )
    band_mask = (1 << width) - 1
    last_diagonal = max_distance + len(left) - len(right)
    vert_neg = (1 << max_distance) - 1
    vert_pos = band_mask & ~vert_neg
    for match_mask in match_masks.tolist():
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & band_mask
        distance += 1 - (diag_zero >> last_diagonal & 1)
        if distance > max_distance:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
