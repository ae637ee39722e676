"""Executor-side NumPy helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_int_columns(*columns: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute an unsigned 64-bit hash for each row of the given integer columns."""
    state = np.full(len(columns[0]), seed + 1, np.uint64) * GOLDEN_GAMMA
    for column in columns:
        state ^= column.astype(np.uint64, copy=False)
        state *= _SPLITMIX_MULTIPLIERS[0]
        state ^= state >> 27
    state *= _SPLITMIX_MULTIPLIERS[1]
    return state ^ state >> 31


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert ``n`` segment sizes to ``n + 1`` cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[differs_from_previous(values)]


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative values and return the argsort indices and the sorted values as uint64."""
    index_bits = len(values).bit_length()
    if _max_bit_length(values) + index_bits > 64:
        order = np.argsort(values)
        return order, values[order].astype(np.uint64, copy=False)
    # Sorting with the index packed into the low bits is several times faster than argsort.
    packed = values.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed & (1 << index_bits) - 1).view(np.int64), packed >> index_bits


def dense_ranks(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank, ordering non-negative columns lexicographically."""
    key = np.zeros(len(columns[0]), np.uint64)
    key_bits = 0
    for column in columns:
        column_bits = _max_bit_length(column)
        if key_bits + column_bits > 64:
            key = _rank_values(key).view(np.uint64)
            key_bits = _max_bit_length(key)
        if key_bits + column_bits > 64:
            column = _rank_values(column)
            column_bits = _max_bit_length(column)
        key <<= column_bits
        key |= column.astype(np.uint64, copy=False)
        key_bits += column_bits
    return _rank_values(key)


def sliding_window_reduce(
    combine: Callable[..., np.ndarray], values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The halves being combined may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def _rank_values(values: np.ndarray) -> np.ndarray:
    order, sorted_values = sort_with_indices(values)
    ranks = np.zeros(len(values), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_values[1:] != sorted_values[:-1])
    return ranks


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
