"""Tokenize documents and split those that exceed the maximum sequence length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sparkmart.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, ranges
from sparkmart.llm.batches import (
    ColumnBatch,
    to_binary_array,
    get_column_ddl,
    map_batches,
)
from sparkmart.llm.words import sanitize_text, split_words

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"
_PROBE_TEXT = "One two,  three\tfour!\r\nfive? Six:\x0bseven;\x0cÉté 8.5 it's done.\n"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split into pieces of ``max_length``.

    Each output row has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the
    document, its ``length``, and its ``ids`` as little-endian uint32. Only a document's last piece
    can be shorter. Null or empty text yields one piece containing only ``eos_id``. Duplicate rows
    and null ids are preserved.
    """
    # Python workers reuse the broadcast value across tasks, which preserves the encoder's cache.
    serialised = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"serialised": serialised}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _CachingEncoder(worker_state["serialised"])
        ids, offsets = worker_state["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        n_pieces = -(-np.diff(offsets) // max_length)
        doc_idx = offsets_to_segment_ids(sizes_to_offsets(n_pieces))
        piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
        piece_offsets = np.append(offsets[doc_idx] + piece_idx * max_length, len(ids))
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_idx * max_length,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(ids, piece_offsets),
        }

    ddl = f"{get_column_ddl(docs, 'doc_id')}, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        docs.select("doc_id", sanitize_text("text")), tokenize_batch, ddl
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches ids per word if a probe shows that words encode independently.

    Falls back to encoding full texts for other tokenizers, such as those that encode whitespace.
    """

    def __init__(self, serialised: str) -> None:
        self._tokenizer = Tokenizer.from_str(serialised)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = self._encode_each([])
        self._separator, _ = self._encode_each([_SEPARATOR])
        expected, _ = self._encode_each([_PROBE_TEXT])
        self._goes_by_word = np.array_equal(
            self._by_word(pa.array([_PROBE_TEXT]))[0], expected
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        return (
            self._by_word(texts)
            if self._goes_by_word
            else self._encode_each(texts.to_pylist())
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        spaced = pc.replace_substring_regex(
            words.vocabulary, r"([A-Za-z])([.,!?;:])", r"\1 \2"
        )
        parts = split_words(spaced)
        return words.expanded(*parts.expanded(*self._look_up(parts.vocabulary)))

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        encoded = [(self._ids, self._bounds), *map(self._encode_together, batches)]
        ids = np.concatenate([batch_ids for batch_ids, _ in encoded])
        sizes = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        offsets = sizes_to_offsets(sizes)
        if len(sizes) <= _MAX_CACHED_WORDS:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._bounds = ids, offsets
        return ids[ranges(offsets[cache_idx], sizes[cache_idx])], sizes_to_offsets(
            sizes[cache_idx]
        )

    def _encode_together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call for speed, or individually if the separator is ambiguous."""
        ids, _ = self._encode_each([f" {_SEPARATOR} ".join(["", *words, ""])])
        is_separator = np.isin(ids, self._separator)
        sep_positions = np.flatnonzero(is_separator)
        if (
            len(self._separator) != 1
            or len(sep_positions) != len(words) + 1
            or sep_positions[0]
        ):
            return self._encode_each(words)
        return ids[~is_separator], sep_positions - np.arange(len(sep_positions))

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), sizes_to_offsets(
            list(map(len, id_lists))
        )
