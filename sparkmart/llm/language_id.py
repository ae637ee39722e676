"""Language identification with one unigram model per language over a shared subword vocabulary.

A text's likelihood under a language is summed over all its segmentations into subword pieces.
Pieces never span whitespace, so the sum factorises over words, and each distinct word in a batch is
scored once. Piece probabilities are fitted by expectation maximisation (EM) on all labelled words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    sum_segments,
)
from sparkmart.llm.batches import (
    ColumnBatch,
    get_bytes_and_offsets,
    map_batches,
    map_partitions,
    with_arrow_column,
)
from sparkmart.llm.lattice import Lattice, PieceTrie
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.words import sanitize_text, split_words

UNDETERMINED = "und"

# Limit the model size: it is sent to every task and takes four bytes per piece per language.
_MAX_LANGUAGES = 1000
# Longer words are scored in parts, each with the preceding bytes as context.
_PART_BYTES, _CONTEXT_BYTES = 256, 128
_MAX_LATTICE_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models, stored as log probabilities by piece (row) and language (column)."""

    languages: Sequence[str]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log likelihood of each lowercased text under each language."""

        def get_log_probs(_: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
            return self.log_probabilities.take(piece_ids, 0)

        words = split_words(pc.utf8_lower(texts))
        word_scores = np.zeros((len(self.languages), len(words.vocabulary)))
        for word_ids, signs, lattice in _iter_lattices(
            self.trie, words.vocabulary, len(self.languages)
        ):
            part_scores = lattice.log_likelihoods(get_log_probs, len(self.languages))
            for totals, scores in zip(word_scores, part_scores.T):
                np.add.at(totals, word_ids, signs * scores)
        return np.stack(
            [sum_segments(row[words.codes], words.bounds) for row in word_scores],
            axis=1,
        )


def read_pieces(model_file: str) -> list[bytes]:
    """Read the lowercase pieces of a SentencePiece model. A space marks the start of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    normal_pieces = [
        model.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    return [piece.encode() for piece in normal_pieces if piece == piece.lower()]


def train_language_models(
    labelled_docs: DataFrame,
    pieces: Sequence[bytes],
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModels:
    """Fit piece probabilities to the ``text`` of every row whose ``lang`` is not null.

    All single bytes are added to the vocabulary so that any text can be segmented. A ``smoothing``
    fraction of each language's probability mass is spread uniformly over all pieces. Rows are not
    deduplicated. If there are no labelled words, the result has no languages.
    """
    pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
    scratch = ScratchSpace(labelled_docs.sparkSession)
    word_counts = scratch.store(_count_words(labelled_docs))
    language_rows = (
        word_counts.select("lang").distinct().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(language_rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")

    uniform = np.full(
        (len(pieces), len(language_rows)), -np.log(len(pieces)), np.float32
    )
    models = LanguageModels(
        [row.lang for row in language_rows], PieceTrie.of(pieces), uniform
    )
    for _ in range(iterations if language_rows else 0):
        counts = _expected_piece_counts(word_counts, models)
        probabilities = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / len(
            pieces
        )
        models = replace(
            models, log_probabilities=np.log(probabilities).astype(np.float32)
        )
    scratch.drop(word_counts)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace the ``language`` column with the ``(lang, score)`` predicted from ``text``.

    The score is the language's posterior probability under equal priors. The posterior includes a
    uniform background model, so text unlike any trained language scores near 0. Ties go to the
    language that sorts first. Text that is null or has no letters gets ``und`` with score 0, as
    does all text when no languages were trained.
    """
    n_pieces = len(models.log_probabilities)
    log_probs = np.pad(
        models.log_probabilities, [(0, 0), (0, 1)], constant_values=-np.log(n_pieces)
    )
    candidates = LanguageModels(
        [*models.languages, UNDETERMINED], models.trie, log_probs
    )

    def predict_language(texts: pa.Array) -> pa.Array:
        best_ids = np.full(len(texts), len(candidates.languages) - 1)
        scores = np.zeros(len(texts))
        if len(candidates.languages) > 1:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            log_likelihoods = candidates.log_likelihoods(texts)[is_valid]
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            best_ids[is_valid] = log_likelihoods[:, :-1].argmax(axis=1)
            scores[is_valid] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        labels = pa.array(candidates.languages).take(best_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

    text = F.when(F.col("text").rlike(r"\p{L}"), sanitize_text("text"))
    return_type = "struct<lang: string, score: double>"
    return with_arrow_column(docs, "language", return_type, predict_language, text)


def _iter_lattices(
    trie: PieceTrie, words: pa.Array, n_models: int
) -> Iterator[tuple[np.ndarray, np.ndarray, Lattice]]:
    """Yield size-bounded lattices with each string's word ID and the sign of its contribution.

    Long words are split into parts. Each part after the first adds its log likelihood with context
    and subtracts that of the context alone, which accounts for pieces that span the split. This is
    exact if the context has a position that no piece spans. Otherwise the error decays
    geometrically with the context length.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_replace_slice(words, 0, 0, " "))
    n_parts = -(-np.diff(offsets) // _PART_BYTES)
    word_ids = offsets_to_segment_ids(sizes_to_offsets(n_parts))
    part_starts = offsets[word_ids] + _PART_BYTES * ranges(
        np.zeros_like(n_parts), n_parts
    )
    continuations = np.flatnonzero(part_starts > offsets[word_ids])
    signs = np.repeat([1, -1], [len(word_ids), len(continuations)])
    ends = np.append(
        np.minimum(part_starts + _PART_BYTES, offsets[word_ids + 1]),
        part_starts[continuations],
    )
    word_ids = np.append(word_ids, word_ids[continuations])
    starts = np.maximum(
        np.append(part_starts, part_starts[continuations]) - _CONTEXT_BYTES,
        offsets[word_ids],
    )
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    is_batch_end = np.diff(np.cumsum(sizes[order]) * n_models // _MAX_LATTICE_CELLS)
    for batch in filter(len, np.split(order, np.flatnonzero(is_batch_end) + 1)):
        yield word_ids[batch], signs[batch], Lattice(
            trie, data, starts[batch], sizes[batch]
        )


def _count_words(labelled_docs: DataFrame) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words = split_words(pc.utf8_lower(texts))
            yield {
                "lang": pa.repeat(language, len(words.vocabulary)),
                "word": words.vocabulary,
                "n": np.bincount(words.codes),
            }

    texts = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text("text")
    ).dropna()
    counts = map_batches(texts, count_words, "lang string, word string, n bigint")
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _expected_piece_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    """Compute expected piece counts per language under the current models (the E-step)."""
    log_probs = models.log_probabilities

    def accumulate_batch(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        language_ids = pc.index_in(batch["lang"], pa.array(models.languages)).to_numpy()
        for row_ids, signs, lattice in _iter_lattices(models.trie, batch["word"], 1):
            accumulate_lattice(
                lattice,
                language_ids[row_ids],
                signs * batch["n"].to_numpy()[row_ids],
                totals,
            )

    def accumulate_lattice(
        lattice: Lattice,
        language_ids: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        def get_log_probs(word_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
            return log_probs[piece_ids, language_ids[word_ids], None]

        for word_ids, piece_ids, posterior in lattice.posteriors(get_log_probs):
            np.add.at(
                totals,
                piece_ids * log_probs.shape[1] + language_ids[word_ids],
                counts[word_ids] * posterior,
            )

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        totals = np.zeros(log_probs.size)
        for batch in batches:
            accumulate_batch(batch, totals)
        yield {"cell": np.flatnonzero(totals), "n": totals[totals != 0]}

    partial_counts = map_partitions(
        word_counts, compute_partition_counts, "cell bigint, n double"
    )
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    flat_indices = total_counts["cell"].to_numpy()
    counts = total_counts["n"].to_numpy()
    return np.bincount(flat_indices, counts.clip(0), log_probs.size).reshape(
        log_probs.shape
    )
