"""A quality classifier: a support vector machine on naive Bayes features (NBSVM, Wang and Manning).

Each text is represented by its set of hashed word and word-shape n-grams. Each binary feature is
scaled by its log-count ratio between the two classes, and a linear model with hinge loss is fitted
by dual coordinate descent (Hsieh et al.).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.arrays import (
    differs_from_previous,
    hash_int_columns,
    offsets_to_segment_ids,
    sum_segments,
    sorted_distinct,
)
from sparkmart.llm.batches import ColumnBatch, map_partitions, with_arrow_column
from sparkmart.llm.words import hash_strings, sanitize_text, split_words

# Word n-grams hash into the lower half of the feature space, and shape n-grams into the upper half.
_FEATURE_BITS = 18
N_FEATURES = 1 << _FEATURE_BITS
_WORD_ORDER, _SHAPE_ORDER = 2, 3
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
_ROW_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per n-gram feature, premultiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the decision value of each text; positive values predict label 1."""
        features, offsets = extract_ngram_features(texts)
        return sum_segments(self.weights[features], offsets) + self.bias


def train_quality_model(
    labelled_df: DataFrame,
    cost: float = 0.001,
    smoothing: float = 1.0,
    max_fit_bytes: int = 64 << 20,
) -> QualityModel:
    """Train the classifier on the ``text`` of all rows whose ``label`` is 0 or 1.

    Log-count ratios are computed over all such rows. The SVM is fitted in a single task, on a
    hash-based sample of whole texts that is cut off once it reaches ``max_fit_bytes``. ``cost``
    trades off hinge loss against the weight norm. Null text is treated as empty, and rows are not
    deduplicated. If there are no labelled rows, all weights are zero.
    """
    train_df = labelled_df.where(F.col("label").isin(0, 1))
    train_df = train_df.select(F.col("label").cast("int"), sanitize_text("text"))
    counts, n_bytes = _count_features_by_class(train_df)
    feature_probs = counts + smoothing
    feature_probs /= feature_probs.sum(axis=1, keepdims=True)
    log_ratios = np.log(feature_probs[1] / feature_probs[0])

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        examples = []
        targets = []
        remaining_bytes = max_fit_bytes
        for batch in batches:
            sizes = _sizes(batch["text"])
            batch = batch.slice(
                0, np.searchsorted(np.cumsum(sizes) - sizes, remaining_bytes)
            )
            remaining_bytes -= sizes.sum()
            features, offsets = extract_ngram_features(batch["text"])
            examples += np.split(features, offsets[1:])[:-1]
            targets += (2 * batch["label"].to_numpy() - 1).tolist()
        yield {
            "weight": np.append(
                *dual_coordinate_descent(examples, targets, log_ratios, cost)
            )
        }

    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    sample_df = train_df.where(sample_key < max_fit_bytes / max(n_bytes, 1))
    sample_df = sample_df.repartition(1).sortWithinPartitions(sample_key, "label")
    coefs = (
        map_partitions(sample_df, fit_sample, "weight double")
        .toArrow()["weight"]
        .to_numpy()
    )
    if not len(coefs):
        return QualityModel(np.zeros(N_FEATURES), 0.0)
    return QualityModel(coefs[:-1] * log_ratios, float(coefs[-1]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row's ``text`` from 0 to 1, adding or replacing ``quality_score``.

    The score increases with the margin and is 0.5 on the decision boundary. It is not a calibrated
    probability. Null or empty text is scored by the bias alone.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        margins = model.margins(texts)
        return pa.array(0.5 + 0.5 * margins / np.hypot(1, margins))

    return with_arrow_column(
        docs, "quality_score", "double", score_batch, sanitize_text("text")
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices, and the offsets delimiting the texts.

    A word shape keeps punctuation and collapses each run of letters or digits to its character
    class. A word that repeats the previous word gets a special shape.
    """
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    text_ids = offsets_to_segment_ids(words.bounds)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shape_hashes = hash_strings(shapes)[words.codes] * differs_from_previous(
        text_ids, words.codes
    )

    keys = []
    for half, hashes, order in (
        (0, word_hashes, _WORD_ORDER),
        (1, shape_hashes, _SHAPE_ORDER),
    ):
        key_prefix = text_ids << _FEATURE_BITS | half << _FEATURE_BITS - 1
        ngrams = np.zeros(len(hashes) + 1, np.uint64)
        for shift in range(order):
            ngrams = hash_int_columns(ngrams[:-1], hashes[shift:])
            ngram_keys = key_prefix[shift:] | (ngrams >> 65 - _FEATURE_BITS).view(
                np.int64
            )
            keys.append(
                sorted_distinct(ngram_keys[text_ids[shift:] == text_ids[: len(ngrams)]])
            )
    keys = sorted_distinct(np.concatenate(keys))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (keys & N_FEATURES - 1).astype(np.int32), offsets


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    targets: Sequence[int],
    scales: np.ndarray,
    cost: float,
    max_epochs: int = 20,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss model to ``targets`` of -1 or 1, and return its weights and bias.

    Each example is an array of feature indices, whose values come from ``scales``. Each step solves
    exactly for one example's dual variable, within ``[0, cost]``. The bias is the weight of a
    constant feature, scaled to the norm of an average example.
    """
    sq_norms = [float(np.square(scales[features]).sum()) for features in examples]
    bias_sq_norm = 1 + sum(sq_norms) / max(len(sq_norms), 1)
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features = examples[i].astype(np.intp)
            values = scales[features]
            current_weights = weights[features]
            gradient = (
                targets[i] * (float(np.add.reduce(current_weights * values)) + bias) - 1
            )
            dual = min(
                max(duals[i] - gradient / (sq_norms[i] + bias_sq_norm), 0.0), cost
            )
            if dual != duals[i]:
                step, duals[i] = (dual - duals[i]) * targets[i], dual
                weights[features] = current_weights + step * values
                bias += step * bias_sq_norm
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights, bias


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES


def _count_features_by_class(df: DataFrame) -> tuple[np.ndarray, int]:
    """Return document frequencies per label and feature, and the total input size in bytes."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        totals = np.zeros(2 * N_FEATURES + 1, np.int64)
        for batch in batches:
            features, offsets = extract_ngram_features(batch["text"])
            features += np.repeat(
                batch["label"].to_numpy() * N_FEATURES, np.diff(offsets)
            )
            totals += np.bincount(features, minlength=len(totals))
            totals[-1] += _sizes(batch["text"]).sum()
        yield {"cell": np.flatnonzero(totals), "n": totals[totals != 0]}

    partial_counts = map_partitions(df, count_features, "cell int, n bigint")
    counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(
        counts["cell"].to_numpy(), counts["n"].to_numpy(), 2 * N_FEATURES + 1
    )
    return totals[:-1].reshape(2, -1), int(totals[-1])
