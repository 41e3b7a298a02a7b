"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = mix64(columns[0].astype(np.uint64) + GOLDEN_GAMMA)
    for column in columns[1:]:
        hashes = mix64(hashes * GOLDEN_GAMMA + np.asarray(column).astype(np.uint64))
    return hashes


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a vectorised function that hashes non-empty spans ``values[start:end]`` in constant time per span."""
    powers = np.cumprod(np.full(len(values), GOLDEN_GAMMA))
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * powers))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
    )
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def is_first(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal rows."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(is_first(*columns)), len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[is_first(values)]


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` sorted within each row."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    return values


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sum the integers or booleans in each full sliding window."""
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[width:] - prefix_sums[:-width]


def coverage_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each of ``size`` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open intervals within each row. Rows must be laid out sequentially."""
    order = np.lexsort((starts, rows))
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    rows = rows[order]
    is_start = is_first(rows)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)], rows[is_start]


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a membership mask for ``keys`` and the indices of the matches in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with total weight at most ``limit``. A row over the limit gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
