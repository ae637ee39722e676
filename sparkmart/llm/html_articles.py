"""Select a page's article blocks, given which blocks are repeated across its host."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import cached_property
from operator import attrgetter

import numpy as np

from sparkmart.llm.arrays import sizes_to_offsets
from sparkmart.llm.html_blocks import Element, Page

_DUPLICATE_RATIO_THRESHOLD = 0.6
_CONTAINER_TAGS = ("article", "div", "form", "main", "section")
_TEXT_TAGS = ("p", "h1", "h2", "h3", "h4", "h5", "h6")


def detect_markup_boilerplate(page: Page) -> np.ndarray:
    """Return a boolean mask of the blocks that the markup identifies as boilerplate.

    Wrapper elements are exempt regardless of their class. A wrapper is an element containing a
    headline and most of the page's text, or a generic container holding an article's headline.
    """
    elements = [block.element for block in page.blocks]
    text_offsets = sizes_to_offsets([len(block.text) for block in page.blocks])
    h1_offsets = sizes_to_offsets([element.tag == "h1" for element in elements])
    content_h1_offsets = sizes_to_offsets(
        [element.tag == "h1" and element.in_content for element in elements]
    )
    depth_deltas = np.zeros(len(text_offsets), np.int64)
    for element in filter(attrgetter("is_furniture"), page.elements):
        start, end = element.first, element.end
        wraps_page = (
            h1_offsets[start] < h1_offsets[end]
            and 2 * (text_offsets[end] - text_offsets[start]) > text_offsets[-1]
        )
        wraps_article = (
            content_h1_offsets[start] < content_h1_offsets[end]
            and element.tag in _CONTAINER_TAGS
        )
        if not (wraps_page or wraps_article):
            depth_deltas[start] += 1
            depth_deltas[end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


class ClassifiedPage:
    """A page with per-block masks for markup boilerplate, repeated text and template text.

    Template blocks appear on nearly all pages. ``is_template`` is the host-level mask, and
    ``section_masks`` has one such mask for each site section that the page belongs to.
    """

    def __init__(
        self,
        page: Page,
        is_furniture: np.ndarray,
        is_repeated: np.ndarray,
        is_template: np.ndarray,
        *section_masks: np.ndarray,
    ) -> None:
        self._page = page
        self._is_template = is_template
        self._in_sections = section_masks
        self._sizes = (
            np.array([len(block.text) for block in page.blocks], np.int64)
            * ~is_furniture
        )
        is_mostly_links = np.array(
            [block.is_mostly_links for block in page.blocks], bool
        )
        self._is_prose = ~is_mostly_links & ~is_furniture
        is_unique = self._is_prose & ~is_repeated
        self._is_own = is_unique if is_unique.any() else self._is_prose & ~is_template
        self._own_before = sizes_to_offsets(self._sizes * self._is_own)
        headline = next(
            (e for e in page.elements if e.tag == "h1" and self._own_text(e)), None
        )
        self.around_headline = list(headline.lineage()) if headline else []
        self.layout = tuple(element.kind for element in self.around_headline)

    @property
    def vote(self) -> int | None:
        """The index of ``scope`` in the headline's ancestor chain, or None if it is not in it."""
        ancestors = self.around_headline
        return ancestors.index(self.scope) if self.scope in ancestors else None

    def article(self, winning_vote: int | None) -> str:
        """Return the article text, using the container voted for by pages with this layout."""
        return self.text(
            self.scope if self.vote is None else self.around_headline[winning_vote]
        )

    @cached_property
    def scope(self) -> Element:
        """The element most likely to contain the article.

        This is the article or main element with the most unique text, falling back to the whole
        page. If it contains the headline, it is narrowed to the headline's nearest ancestor that
        is an article or contains most of the remaining unique text.
        """
        text_offsets = sizes_to_offsets(self._sizes)
        candidate_scores = {
            element: (
                self._own_text(element),
                text_offsets[element.end] - text_offsets[element.first],
            )
            for element in self._page.elements
            if element.is_content
            and text_offsets[element.end] > text_offsets[element.first]
        }
        best_candidate = max(
            candidate_scores, key=candidate_scores.get, default=self._page.elements[0]
        )
        if best_candidate not in self.around_headline:
            return best_candidate
        headline, *ancestors = self.around_headline
        threshold = (self._own_text(best_candidate) + self._own_text(headline)) / 2
        articles = [e for e in ancestors if e.tag == "article" and e.end > headline.end]
        return [
            *articles,
            *(e for e in ancestors if self._own_text(e) > threshold),
            best_candidate,
        ][0]

    def text(self, scope: Element) -> str:
        """Return the article text within ``scope``, one block per line."""
        blocks = self._page.blocks
        is_core = self._is_prose if scope.is_content else self._is_own
        block_elements = {
            i: blocks[i].element
            for i in range(scope.first, scope.end)
            if self._sizes[i]
        }
        core_indices = [i for i in block_elements if is_core[i]]
        core_parents = {block_elements[i].parent for i in core_indices}
        core_kinds = {block_elements[i].kind for i in core_indices}

        def is_article_block(i: int, element: Element) -> bool:
            return element.parent in core_parents and (
                element.tag in _TEXT_TAGS
                or (
                    element.kind in core_kinds
                    and core_indices[0] <= i <= core_indices[-1]
                )
            )

        article_indices = [
            i for i, element in block_elements.items() if is_article_block(i, element)
        ]
        headline_indices = [i for i in article_indices if block_elements[i].tag == "h1"]
        article_indices = self._without(
            self._is_template, article_indices, headline_indices
        )
        # A section may hold only versions of one text, so use the first block if it has no headline.
        lead_indices = [
            i for i in article_indices if block_elements[i].tag == "h1"
        ] or article_indices[:1]
        retained_indices = set(article_indices).intersection(
            *(
                self._without(is_template, article_indices, lead_indices)
                for is_template in self._in_sections
            )
        )
        return "\n".join(
            blocks[i].text for i in article_indices if i in retained_indices
        )

    def _without(
        self,
        is_template: np.ndarray,
        article_indices: list[int],
        lead_indices: list[int],
    ) -> list[int]:
        template_indices = [i for i in article_indices if is_template[i]]
        # Pages that nearly all share the headline and most text are duplicates, so keep that text.
        is_duplicate = any(is_template[i] for i in lead_indices) and (
            self._sizes[template_indices].sum()
            > _DUPLICATE_RATIO_THRESHOLD * self._sizes[article_indices].sum()
        )
        return (
            article_indices
            if is_duplicate
            else [i for i in article_indices if not is_template[i]]
        )

    def _own_text(self, element: Element) -> int:
        return self._own_before[element.end] - self._own_before[element.first]


def extract_articles(
    pages: Sequence[ClassifiedPage], content_hashes: Sequence[int]
) -> list[str]:
    """Extract the article text from each page of a single host.

    Pages with the same layout vote on which ancestor of the headline contains the article, so a
    short article can still be separated from long comments next to it. Duplicate pages vote once.
    """
    distinct_votes = {
        (page.layout, page.vote, content_hash)
        for page, content_hash in zip(pages, content_hashes)
    }
    vote_counts = Counter(
        (layout, vote) for layout, vote, _ in distinct_votes if vote is not None
    )
    winner_by_layout = dict(
        sorted(vote_counts, key=lambda choice: (vote_counts[choice], choice[1]))
    )
    return [page.article(winner_by_layout.get(page.layout)) for page in pages]
