"""Subword segmentation lattices, marginalised with the forward algorithm."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from sparkmart.llm.arrays import sizes_to_offsets

# Maps word IDs and piece IDs to the log probability of each piece under each model.
Weights = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class PieceTrie:
    """An array-backed trie of reversed subword pieces.

    Nodes are numbered breadth-first. Each has a 256-bit child bitmap stored in four ``masks``, so
    a child's index is computed by popcount. ``piece`` is -1 for non-terminal nodes.
    """

    masks: np.ndarray
    children_before: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie with piece IDs in input order. ``pieces`` must include all single bytes."""
        piece_ids = {piece[::-1]: piece_id for piece_id, piece in enumerate(pieces)}
        paths = {path[:size] for path in piece_ids for size in range(len(path) + 1)}
        nodes = {
            path: i for i, path in enumerate(sorted(paths, key=lambda p: (len(p), p)))
        }
        masks = [0] * (4 * len(nodes))
        for path in filter(None, nodes):
            masks[4 * nodes[path[:-1]] + path[-1] // 64] |= 1 << path[-1] % 64
        return cls(
            np.array(masks, np.uint64),
            sizes_to_offsets([mask.bit_count() for mask in masks]),
            np.array([piece_ids.get(path, -1) for path in nodes]),
        )


class Lattice:
    """A segmentation lattice over byte strings, which must be non-empty and sorted longest first."""

    def __init__(
        self, trie: PieceTrie, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ):
        self._trie = trie
        n_active = np.searchsorted(-sizes, -np.arange(sizes[0]))
        self._bytes = [
            data[starts[:n] + position] for position, n in enumerate(n_active)
        ]

    def log_likelihoods(self, weight_fn: Weights, n_models: int) -> np.ndarray:
        """Return the log likelihood per word and model, marginalised over all segmentations."""
        totals = np.empty((len(self._bytes[0]), n_models))
        for prefix_log_probs in self._forward(weight_fn, n_models):
            totals[: len(prefix_log_probs)] = prefix_log_probs
        return totals

    def posteriors(
        self, weight_fn: Weights
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word IDs, piece IDs and arc posteriors for each span, under a single model."""
        forward = self._forward(weight_fn, 1)
        boundary_probs = [
            np.zeros(len(prefix_log_probs)) for prefix_log_probs in forward
        ]
        n_active = 0
        for end in range(len(self._bytes), 0, -1):
            boundary_probs[end][n_active:] = 1
            n_active = len(boundary_probs[end])
            for start, word_ids, piece_ids in self._arcs_into(end):
                log_ratio = (
                    forward[start][word_ids]
                    + weight_fn(word_ids, piece_ids)
                    - forward[end][word_ids]
                )
                posterior = boundary_probs[end][word_ids] * np.exp(log_ratio[:, 0])
                boundary_probs[start][word_ids] += posterior
                yield word_ids, piece_ids, posterior

    def _forward(self, weight_fn: Weights, n_models: int) -> list[np.ndarray]:
        """Return prefix log probabilities by prefix length, for every word at least that long."""
        forward = [np.zeros((len(self._bytes[0]), n_models))]
        for end, last_bytes in enumerate(self._bytes, 1):
            log_scale = forward[-1][: len(last_bytes)]
            total = np.zeros_like(log_scale)
            for start, word_ids, piece_ids in self._arcs_into(end):
                path_scores = (
                    forward[start].take(word_ids, 0)
                    - log_scale.take(word_ids, 0)
                    + weight_fn(word_ids, piece_ids)
                )
                total[word_ids] = total.take(word_ids, 0) + np.exp(
                    np.minimum(path_scores, _MAX_EXPONENT)
                )
            forward.append(log_scale + np.log(total))
        return forward

    def _arcs_into(self, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(start, word_ids, piece_ids)`` for the arcs that end at position ``end``."""
        trie = self._trie
        word_ids = np.arange(len(self._bytes[end - 1]))
        nodes = np.zeros_like(word_ids)
        for start in reversed(range(end)):
            byte = self._bytes[start][word_ids]
            mask_indices = 4 * nodes + (byte >> 6)
            shifted_masks = trie.masks[mask_indices] << (63 - (byte & 63))
            matches = np.flatnonzero(shifted_masks.view(np.int64) < 0)
            if not len(matches):
                return
            word_ids = word_ids[matches]
            nodes = trie.children_before[mask_indices[matches]] + np.bitwise_count(
                shifted_masks[matches]
            )
            piece_ids = trie.piece[nodes]
            terminal_indices = np.flatnonzero(piece_ids >= 0)
            yield start, word_ids[terminal_indices], piece_ids[terminal_indices]
