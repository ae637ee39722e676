"""An inverted index with block-max WAND retrieval (Ding and Suel), vectorized across queries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sparkmart.llm.arrays import sizes_to_offsets, differs_from_previous


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and item, with the last item and maximum impact of each block.

    All arrays have one entry per posting, except ``term_bounds`` and ``term_max``.
    """

    n_items: int
    keys: np.ndarray
    impacts: np.ndarray
    block_last: np.ndarray
    block_max: np.ndarray
    term_bounds: np.ndarray
    term_max: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ) -> BlockMaxIndex:
        """Build an index from one or more distinct (term, item) pairs with contiguous term ids."""
        order = np.lexsort((items, terms))
        terms = terms[order].astype(np.int64)
        items = items[order]
        impacts = impacts[order]
        term_bounds = sizes_to_offsets(np.bincount(terms))
        is_block_start = (np.arange(len(terms)) - term_bounds[terms]) % block_size == 0
        block_starts = np.flatnonzero(is_block_start)
        block_idx = np.cumsum(is_block_start) - 1
        n_items = int(items.max()) + 1
        return cls(
            n_items,
            terms * n_items + items,
            impacts,
            np.maximum.reduceat(items, block_starts)[block_idx],
            np.maximum.reduceat(impacts, block_starts)[block_idx],
            term_bounds,
            np.maximum.reduceat(impacts, term_bounds[:-1]),
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query, item and score arrays for all matches scoring at least ``threshold``.

        The threshold must be positive. Queries are given as distinct (query id, term) pairs, each
        with its own cursor. Each iteration advances all unfinished queries by one WAND step.
        """
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        cursors = self.term_bounds[terms]
        while len(cursors):
            items = self.keys[cursors] - terms * self.n_items
            order = np.argsort(queries * self.n_items + items, kind="stable")
            queries, terms, cursors, items = (
                a[order] for a in (queries, terms, cursors, items)
            )
            is_query_start = differs_from_previous(queries)
            starts = np.flatnonzero(is_query_start)
            group = np.cumsum(is_query_start) - 1

            # The pivot is the first item whose cumulative score upper bound reaches the threshold.
            max_impacts = self.term_max[terms]
            upper_bound = np.cumsum(max_impacts)
            upper_bound -= (upper_bound - max_impacts)[starts][group]
            meets_threshold = upper_bound >= threshold * (1 - 1e-6)
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, items, self.n_items), starts
            )

            # Score the pivot only if the tighter block-max bound also reaches the threshold.
            up_to_pivot = items <= pivot[group]
            seek_pos = self._seek(terms, pivot[group])
            is_active = up_to_pivot & (seek_pos < self.term_bounds[terms + 1])
            seek_pos *= is_active
            is_candidate = (
                np.add.reduceat(self.block_max[seek_pos] * is_active, starts)
                >= threshold
            )
            scored = np.flatnonzero(is_active & is_candidate[group])
            scored = scored[
                self.keys[seek_pos[scored]] % self.n_items == pivot[group[scored]]
            ]
            scores = np.bincount(
                group[scored], self.impacts[seek_pos[scored]], len(starts)
            )
            hits = scores >= threshold
            results.append((queries[starts][hits], pivot[hits], scores[hits]))

            # Otherwise skip ahead: nothing can match until a block ends or another term applies.
            after_block = np.where(
                is_active, self.block_last[seek_pos] + 1, self.n_items
            )
            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, after_block, items), starts
            )
            target = np.maximum(np.where(is_candidate, 0, skip_to), pivot + 1)
            cursors = np.maximum(cursors, self._seek(terms, target[group]))
            has_next = cursors < self.term_bounds[terms + 1]
            queries, terms, cursors = (
                queries[has_next],
                terms[has_next],
                cursors[has_next],
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _seek(self, terms: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return each term's first posting index at or after an item, or its end offset if none."""
        return np.searchsorted(self.keys, terms * self.n_items + items)
