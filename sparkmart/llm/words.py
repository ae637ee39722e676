"""Word tokenization and shingling. Tokens are delimited by ASCII whitespace."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.llm.arrays import sizes_to_offsets, ranges


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded texts, so each distinct token is processed once per batch.

    Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each token in the vocabulary."""
        return hash_strings(self.vocabulary)

    def rewritten(self, rewrite: Callable[[pa.Array], pa.Array]) -> TokenizedBatch:
        """Apply ``rewrite`` and re-tokenize. Each token may become zero or more tokens."""
        replacements = split_words(rewrite(self.vocabulary))
        return TokenizedBatch(
            replacements.vocabulary,
            *self.expanded(replacements.codes, replacements.bounds),
        )

    def expanded(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand values and offsets per vocabulary token into values and offsets per text."""
        sizes = np.diff(offsets)[self.codes]
        return (
            values[ranges(offsets[self.codes], sizes)],
            sizes_to_offsets(sizes)[self.bounds],
        )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    offsets = sizes_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
        token_lists.offsets.to_numpy()
    ]
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def sanitize_text(name: str) -> Column:
    """Make a text column Arrow-safe: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if array functions in ``func`` reference it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def shingle_hashes(text: Column, size: int) -> Column:
    """Hash each shingle of ``size`` consecutive tokens using XXH64 with seed 42.

    Tokens are ASCII-lowercased and joined by spaces. A text with fewer than ``size`` tokens
    produces a single shingle; a null or blank text produces none.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(" ", *[F.get(tokens, start + i) for i in range(size)])
            )

        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - size, F.lit(0)))
        return F.when(F.size(tokens) > 0, F.transform(starts, hash_at)).otherwise(
            F.array()
        )

    lowercased = ascii_lower(F.coalesce(text, F.lit("")))
    return evaluate_once(
        F.array_remove(F.split(lowercased, r"[\x20\x09-\x0D]+"), ""), hash_shingles
    )
