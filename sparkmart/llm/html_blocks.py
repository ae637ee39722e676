"""Parse possibly malformed HTML into text blocks linked to their enclosing elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, fields
from operator import attrgetter

_MARKUP_RE = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)>
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LABEL_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tag categories: inline, void, and implicitly closed by the next start tag of the same name.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark"
    " option q ruby s samp select small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Tags and class, id or role keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())


@dataclass(eq=False)
class Element:
    """An HTML element spanning the block indices from ``first`` to ``end`` (exclusive)."""

    tag: str
    parent: Element | None
    first: int
    end: int = 0
    classes: str = ""
    is_furniture: bool = False
    is_content: bool = False
    in_content: bool = False
    in_link: bool = False
    is_silent: bool = False

    @property
    def kind(self) -> tuple[str, str]:
        """The (tag, classes) signature shared by elements with the same role in a template."""
        return self.tag, self.classes

    def lineage(self) -> Iterator[Element]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


_SCALAR_FIELDS_GETTER = attrgetter(
    *(scalar_field.name for scalar_field in fields(Element)[2:])
)


@dataclass(frozen=True)
class Block:
    """Text between block boundaries, with its preceding tags and innermost block-level element."""

    text: str
    tags_before: str
    element: Element
    is_mostly_links: bool


@dataclass
class Page:
    """A parsed page: its elements in document order, non-empty text blocks and ``lang``, if set."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    language: str = ""

    def parts(self) -> list[str]:
        """Return a flat list of each block's preceding tags followed by its text."""
        return [
            part for block in self.blocks for part in (block.tags_before, block.text)
        ]

    def flattened(self) -> tuple[list[str], list[tuple], list[tuple], str]:
        """Serialize to (parts, elements, blocks, language), referencing elements by index."""
        index_by_element = {element: i for i, element in enumerate(self.elements)}
        elements = [
            (e.tag, index_by_element.get(e.parent), *_SCALAR_FIELDS_GETTER(e))
            for e in self.elements
        ]
        blocks = [
            (index_by_element[block.element], block.is_mostly_links)
            for block in self.blocks
        ]
        return self.parts(), elements, blocks, self.language

    @classmethod
    def restored(
        cls, parts: list[str], elements: list[tuple], blocks: list[tuple], language: str
    ) -> Page:
        """Deserialize a page from the output of ``flattened``."""
        page_elements = []
        for tag, parent_idx, *scalar_values in elements:
            page_elements.append(
                Element(
                    tag,
                    None if parent_idx is None else page_elements[parent_idx],
                    *scalar_values,
                )
            )
        page_blocks = [
            Block(text, tags, page_elements[element_idx], is_mostly_links)
            for tags, text, (element_idx, is_mostly_links) in zip(
                parts[::2], parts[1::2], blocks
            )
        ]
        return cls(page_elements, page_blocks, language)


def parse_page(markup: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace.

    Scripts, styles and hidden text are skipped.
    """
    parser = _PageParser()
    parts = _MARKUP_RE.split(markup)
    parser.add_text(parts[0].removeprefix("\ufeff"))
    for slash, tag, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
        if tag and slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        root = Element("", None, 0)
        self._page = Page([root])
        self._open = [root]
        self._open_blocks = [root]
        self._n_open = Counter([""])
        self._texts = []
        self._tags = []
        self._link_size = 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_silent:
            self._texts.append(html.unescape(text))
            self._link_size += element.in_link and len(self._texts[-1].strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "html" and not self._page.language:
            self._page.language = _parse_attributes(attributes).get("lang", "").lower()
        is_block = tag not in _INLINE_TAGS
        if is_block:
            self._end_block()
            self._tags.append(f"<{tag}>")
        innermost_tag = (self._open_blocks if is_block else self._open)[-1].tag
        ends_paragraph = innermost_tag == "p" and is_block and tag != "br"
        if ends_paragraph or (innermost_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS):
            self._close(innermost_tag)
        if tag in _VOID_TAGS:
            return
        element = _build_element(
            tag, attributes, self._open[-1], len(self._page.blocks)
        )
        self._open.append(element)
        self._n_open[tag] += 1
        self._page.elements.append(element)
        if is_block:
            self._open_blocks.append(element)

    def end_tag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
            self._tags.append(f"</{tag}>")
        if self._n_open[tag]:
            self._close(tag)

    def finish(self) -> Page:
        self._close("")
        return self._page

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            element.end = len(self._page.blocks)
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            is_mostly_links = 2 * self._link_size > len(text)
            block = Block(
                text, " ".join(self._tags), self._open_blocks[-1], is_mostly_links
            )
            self._page.blocks.append(block)
            self._tags = []
        self._texts, self._link_size = [], 0


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }


def _build_element(
    tag: str, attributes: str, parent: Element, first_block_idx: int
) -> Element:
    attrs, keywords = {}, set()
    if attributes and tag not in ("html", "body"):
        attrs = _parse_attributes(attributes)
        labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        keywords = {word.lower() for word in _LABEL_WORD_RE.findall(labels)}
    boilerplate_markers = keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    if parent.in_content or keywords & _ARTICLE_KEYWORDS:
        # An article's header contains its headline, so it is not boilerplate.
        boilerplate_markers.discard("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_content = tag in ("article", "main") or attrs.get("role") == "main"
    return Element(
        tag,
        parent,
        first_block_idx,
        classes=attrs.get("class", ""),
        is_furniture=bool(boilerplate_markers),
        is_content=is_content,
        in_content=is_content or parent.in_content,
        in_link=tag == "a" or parent.in_link,
        is_silent=is_hidden
        or parent.is_silent
        or (bool(boilerplate_markers) and tag in _INLINE_TAGS),
    )
