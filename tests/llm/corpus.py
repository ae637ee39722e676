"""Synthetic text, edge-case rows and brute-force reference implementations for corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

DOCS_SCHEMA = "doc_id bigint, text string"
# Null, empty and blank texts, a duplicate row, a null ID, and non-ASCII text without ASCII spaces.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "Twice the SAME row"),
    (-4, "Twice the SAME row"),
    (None, "a row without an id"),
    (-5, "ÉTÉ\u00a0été 日本語のテキスト🙂\x00"),
    (-6, " one "),
]
SYLLABLES = {
    "aa": "ka to mi ra su no ki ma".split(),
    "bb": "sch ber ung ein lich ä keit zu".split(),
    "cc": "eau oi ment é que ier on ç".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate random words of one to four syllables in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def lowercase_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingles(text: str | None, size: int) -> list[str]:
    """Return the ``size``-word shingles. A shorter, non-blank text yields a single shingle."""
    words = lowercase_words(text)
    return [
        " ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash of the text's three-word shingles."""
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 3)
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def duplicate_byte_masks(contents: Sequence[bytes], size: int) -> Iterator[np.ndarray]:
    """Yield a mask per text marking the bytes covered by a duplicated ``size``-byte substring."""
    window_counts = Counter(
        c[i : i + size] for c in contents for i in range(len(c) - size + 1)
    )
    for content in contents:
        mask = np.zeros(len(content), bool)
        for i in range(len(content) - size + 1):
            if window_counts[content[i : i + size]] > 1:
                mask[i : i + size] = True
        yield mask
