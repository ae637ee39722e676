"""Distributed suffix sorting with the difference cover {1, 2} modulo 3.

Implements the DC3 algorithm of Kärkkäinen and Sanders, using a distributed sample sort for
each sorting step, as in Kulla and Sanders. Suffixes are only compared up to a given depth, so the
recursion ends after ``log3(depth)`` levels, and two suffixes tie if and only if their prefixes of
that length are equal.
"""

from __future__ import annotations

from functools import partial

import numpy as np

from sparkmart.llm.arrays import sizes_to_offsets, dense_ranks
from sparkmart.llm.sample_sort import Fields, RecordSpec, SampleSort, StringBlocks

# Up to this depth, sort prefixes directly: they are no longer than the records a merge would sort.
_MAX_DIRECT_SORT_DEPTH = 7


def rank_suffixes(
    strings: StringBlocks, depth: int, sorter: SampleSort, mark_ties: bool = False
) -> StringBlocks:
    """Return the 1-based rank of the suffix at each position, by its first ``depth`` symbols.

    The result is the inverse suffix array over all blocks. Suffixes shorter than ``depth`` get 0.
    With ``mark_ties``, return a flag instead: 1 if an adjacent suffix in sorted order has the same
    prefix, otherwise 0.
    """
    if depth <= _MAX_DIRECT_SORT_DEPTH:
        build_prefixes = partial(_shift_symbols, shifts=range(depth))
        prefix_spec = RecordSpec(build_prefixes, [strings.largest] * depth, dense_ranks)
        return sorter.rank(strings.blocks, prefix_spec, mark_ties)

    triple_spec = RecordSpec(_build_sample_triples, [strings.largest] * 3, dense_ranks)
    triple_ranks = sorter.rank(strings.blocks, triple_spec)

    # A sampled suffix starts up to two symbols into the prefix and must not extend past its end.
    reduced_depth = (depth - 2) // 3
    sample_ranks = rank_suffixes(triple_ranks, reduced_depth, sorter)
    sorter.scratch.drop(triple_ranks.blocks)

    tail = range(3 * reduced_depth, depth)
    max_values = [
        3,
        sample_ranks.largest,
        sample_ranks.largest,
        *[strings.largest] * (2 + len(tail)),
    ]
    suffix_spec = RecordSpec(
        partial(_build_suffix_records, tail=tail), max_values, _merge_suffix_ranks
    )
    joined = strings.blocks.join(
        sample_ranks.blocks.toDF("block", "ranks").hint("merge"), "block"
    )
    ranks = sorter.rank(joined, suffix_spec, mark_ties)
    sorter.scratch.drop(sample_ranks.blocks)
    return ranks


def _shift_symbols(symbols: np.ndarray, shifts: range) -> Fields:
    padded = np.pad(symbols, (0, shifts.stop))
    return [padded[shift : shift + len(symbols)] for shift in shifts]


def _build_sample_triples(symbols: np.ndarray) -> Fields:
    """Return the triples at 1, 4, 7, ... then at 2, 5, 8, ...; each half ends in a sentinel."""
    half_size = len(symbols) // 3 + 1
    padded = np.pad(symbols, (0, 5))
    return [
        np.append(padded[1 + i :: 3][:half_size], padded[2 + i :: 3][:half_size])
        for i in range(3)
    ]


def _build_suffix_records(
    symbols: np.ndarray, sample_ranks: np.ndarray, tail: range
) -> Fields:
    """Build the fields needed to compare any two suffixes.

    Each record holds the suffix's position modulo 3 plus one, the ranks of the two sampled suffixes
    among its first three positions, its first two symbols, and the tail symbols that those ranks
    may not cover.
    """
    mod1_ranks, mod2_ranks = np.split(sample_ranks, 2)
    next_mod1_ranks = np.pad(mod1_ranks[1:], (0, 1))
    size = len(symbols)
    residue = np.tile(np.array([1, 2, 3], np.uint8), len(mod1_ranks))[:size]
    first_rank = np.stack([mod1_ranks, mod1_ranks, mod2_ranks], axis=1).ravel()[:size]
    second_rank = np.stack([mod2_ranks, mod2_ranks, next_mod1_ranks], axis=1).ravel()[
        :size
    ]
    return [
        residue,
        first_rank,
        second_rank,
        *_shift_symbols(symbols, range(2)),
        *_shift_symbols(symbols, tail),
    ]


def _merge_suffix_ranks(*fields: np.ndarray) -> np.ndarray:
    """Merge the three residue classes into one ranking by counting smaller suffixes in each class.

    For any two classes, a shift of at most two moves both onto sampled positions. Their suffixes
    are then compared by the skipped symbols, the sample rank and the tail, in that order.
    """
    residue, first_rank, second_rank, first_symbol, second_symbol, *tail = fields
    tail_rank = dense_ranks(*tail)
    mod0, mod1, mod2 = (np.flatnonzero(residue == code) for code in (1, 2, 3))
    n_smaller = np.zeros(len(residue), np.int64)
    for left, left_ranks, right, right_ranks, skipped_symbols in (
        (mod1, first_rank, mod2, first_rank, []),
        (mod0, first_rank, mod1, second_rank, [first_symbol]),
        (mod2, second_rank, mod0, second_rank, [first_symbol, second_symbol]),
    ):
        indices = np.append(left, right)
        sample_ranks = np.append(left_ranks[left], right_ranks[right])
        keys = dense_ranks(
            *[symbol[indices] for symbol in skipped_symbols],
            sample_ranks,
            tail_rank[indices],
        )
        left_keys = keys[: len(left)]
        right_keys = keys[len(left) :]
        # Each class is on the left exactly once, which also counts smaller suffixes within it.
        n_smaller[left] += sizes_to_offsets(np.bincount(keys))[left_keys]
        n_smaller[right] += sizes_to_offsets(
            np.bincount(left_keys, minlength=len(indices))
        )[right_keys]
    return np.cumsum(np.bincount(n_smaller) > 0)[n_smaller] - 1
