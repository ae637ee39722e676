"""Detect boilerplate blocks from the page frequency of tag and word n-grams within a host."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sparkmart.llm.arrays import (
    sizes_to_offsets,
    dense_ranks,
    hash_int_columns,
    offsets_to_segment_ids,
    ranges,
    sum_segments,
    sliding_window_reduce,
    sorted_distinct,
)
from sparkmart.llm.html_blocks import Page
from sparkmart.llm.words import split_words


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying repeated text as boilerplate.

    A block is repeated across pages if shared n-grams of length ``run_tokens`` cover at least
    ``min_coverage`` of it. It is removed if repeated on at least two pages and ``repeated_share``
    of the host's pages. Articles quote and copy each other, so a block in the article body is
    removed only if repeated on at least ``template_pages`` pages and ``template_share`` of the
    host or of one of the page's sections. A section is the set of pages that share a URL directory
    prefix or a declared language.
    """

    run_tokens: int = 6
    min_coverage: float = 0.8
    repeated_share: float = 0.02
    template_pages: int = 5
    template_share: float = 0.8

    def thresholds(self, n_pages: int, is_host: bool) -> list[int]:
        """Return the minimum distinct page counts for repeated (host only) and template n-grams."""
        template_threshold = max(
            self.template_pages, math.ceil(self.template_share * n_pages)
        )
        repeated_threshold = max(2, math.ceil(self.repeated_share * n_pages))
        return (
            [repeated_threshold, template_threshold]
            if is_host
            else [template_threshold]
        )


def hash_lines(lines: Iterable[str]) -> int:
    """Return a signed 64-bit hash of the lines."""
    return xxhash.xxh3_64_intdigest("\n".join(lines).encode()) - 2**63


def get_section_keys(host: str, path: str, language: str) -> list[int]:
    """Return the section keys for a page's host, each parent directory, and its language."""
    keys = [hash_lines([host])]
    for directory in filter(None, path.split("/")[:-1]):
        keys.append(hash_lines([str(keys[-1]), "/", directory]))
    return [*keys, hash_lines([host, "?", language])] if language else keys


def identity_of(page: Page, is_furniture: Sequence[bool]) -> int:
    """Return the page's deduplication key: a hash of its text excluding markup boilerplate."""
    return hash_lines(
        block.text for block in compress(page.blocks, np.logical_not(is_furniture))
    )


def variant_of(page: Page) -> int:
    """Return a full-page hash to break ties between duplicates. Only the lowest is counted."""
    return hash_lines(page.parts())


class PageNgrams:
    """Tag and word n-grams from the ``parts`` of each page. ``page_indices`` index ``pages``."""

    def __init__(self, pages: Sequence[Sequence[str]], rule: BoilerplateConfig) -> None:
        self._rule, self._width = rule, rule.run_tokens
        parts = [part for page in pages for part in page]
        self._tokens = split_words(pa.array(parts, pa.string()))
        self._part_bounds = sizes_to_offsets([len(page) for page in pages])
        self._bounds = self._tokens.bounds[self._part_bounds]
        self._sizes = np.diff(self._bounds)

    def frequent(
        self, page_indices: np.ndarray, min_pages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and page counts of the n-grams on at least ``min_pages`` selected pages."""
        starts, page_ids = self._starts(page_indices)
        ngram_ids = self._intervals[starts]
        counts = _count_pages_per_ngram(ngram_ids, page_ids, len(page_indices))
        start_by_ngram = np.zeros(len(counts), np.int64)
        start_by_ngram[ngram_ids] = starts
        return (
            self._hashes[start_by_ngram[counts >= min_pages]],
            counts[counts >= min_pages],
        )

    def count(self, page_indices: np.ndarray, ngrams: pa.Array) -> np.ndarray:
        """Count the selected pages that contain each n-gram."""
        starts, page_ids = self._starts(page_indices)
        matches = self._find(starts, ngrams)
        return _count_pages_per_ngram(
            matches[matches >= 0],
            page_ids[matches >= 0],
            len(page_indices),
            len(ngrams),
        )

    def of_pages(self, page_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of the selected pages and the page offsets."""
        sizes = self._sizes[page_indices]
        return self._tokens.codes[
            ranges(self._bounds[page_indices], sizes)
        ], sizes_to_offsets(sizes)

    def support(
        self, page_indices: np.ndarray, ngrams: pa.Array, counts: np.ndarray
    ) -> np.ndarray:
        """Return the highest count among ``ngrams`` covering each token of the selected pages."""
        starts, page_ids = self._starts(page_indices)
        offsets = sizes_to_offsets(self._sizes[page_indices])
        ends = (
            starts
            + (offsets[:-1] - self._bounds[page_indices])[page_ids]
            + self._width
            - 1
        )
        support = np.zeros(offsets[-1] + self._width - 1, np.int64)
        support[ends] = np.append(counts, 0)[self._find(starts, ngrams)]
        return sliding_window_reduce(np.maximum, support, self._width)

    def covered_blocks(
        self, page_indices: np.ndarray, is_shared: np.ndarray
    ) -> list[np.ndarray]:
        """Return a mask per selected page of blocks whose shared tokens reach ``min_coverage``."""
        n_parts = np.diff(self._part_bounds)[page_indices]
        sizes = np.diff(self._tokens.bounds)[
            ranges(self._part_bounds[page_indices], n_parts)
        ]
        is_covered = (
            sum_segments(is_shared, sizes_to_offsets(sizes))
            >= self._rule.min_coverage * sizes
        )
        return np.split(is_covered[1::2], sizes_to_offsets(n_parts // 2)[1:-1])

    @cached_property
    def _intervals(self) -> np.ndarray:
        return sliding_window_reduce(
            dense_ranks, np.pad(self._tokens.codes, (0, self._width)), self._width
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        token_hashes = np.pad(
            self._tokens.hashes()[self._tokens.codes], (0, self._width)
        )
        return hash_int_columns(
            *(token_hashes[i : i - self._width] for i in range(self._width))
        ).view(np.int64)

    def _starts(self, page_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_ngrams = np.maximum(self._sizes[page_indices] - self._width + 1, 0)
        return ranges(self._bounds[page_indices], n_ngrams), offsets_to_segment_ids(
            sizes_to_offsets(n_ngrams)
        )

    def _find(self, starts: np.ndarray, ngrams: pa.Array) -> np.ndarray:
        return pc.index_in(self._hashes[starts], ngrams).fill_null(-1).to_numpy()


def count_sharing_pages(
    tokens: np.ndarray, offsets: np.ndarray, content_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, for each token, the highest distinct page count of any n-gram that covers it.

    Suffixes are sorted by prefix doubling to a depth of ``ngram_size``, so those starting with the
    same n-gram form one suffix array interval. Pages with a negative content ID are not counted.
    """
    if len(tokens) < ngram_size:
        return np.zeros(len(tokens), np.int64)
    ngram_ids = sliding_window_reduce(dense_ranks, tokens, ngram_size)
    page_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(page_ids[: len(ngram_ids)] == page_ids[ngram_size - 1 :])
    counted = starts[content_ids[page_ids[starts]] >= 0]
    page_counts = _count_pages_per_ngram(
        ngram_ids[counted],
        content_ids[page_ids[counted]],
        len(content_ids),
        len(tokens),
    )
    support = np.zeros(len(tokens) + ngram_size - 1, np.int64)
    support[starts + ngram_size - 1] = page_counts[ngram_ids[starts]]
    return sliding_window_reduce(np.maximum, support, ngram_size)


def _count_pages_per_ngram(
    ngram_ids: np.ndarray, page_ids: np.ndarray, n_pages: int, n_ngrams: int = 0
) -> np.ndarray:
    pairs = sorted_distinct(ngram_ids.astype(np.int64) * n_pages + page_ids)
    return np.bincount(pairs // n_pages, minlength=n_ngrams)
