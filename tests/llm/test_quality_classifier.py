import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkmart.llm.quality_classifier import (
    dual_coordinate_descent,
    extract_ngram_features,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, label int"


def example(seed):
    """Return (text, label). Every fourth text is low quality: all caps, pipe-delimited or repetitive."""
    text = generate_text(seed, 30 + seed % 50)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 40,
    ]
    return (text, 1) if seed % 4 else (low_quality_texts[seed % 3], 0)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["one", "one Two, 3", "", "3 3 3", "x"]
    features, offsets = extract_ngram_features(pa.array(texts))
    unbatched_features = [
        extract_ngram_features(pa.array([text]))[0].tolist() for text in texts
    ]
    assert [
        part.tolist() for part in np.split(features, offsets[1:-1])
    ] == unbatched_features
    assert list(map(len, unbatched_features)) == [
        2,
        3 + 2 + 3 + 2 + 1,
        0,
        1 + 1 + 2 + 2 + 1,
        2,
    ]


def test_coordinate_descent_minimises_the_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((80, 6)) < 0.5
    scales = rng.normal(size=6)
    labels = np.where(feature_mask[:, 0] ^ (rng.random(80) < 0.1), 1, -1)
    examples = [np.flatnonzero(row) for row in feature_mask]
    weights, bias = dual_coordinate_descent(
        examples, labels.tolist(), scales, 0.1, 3000, 1e-9
    )
    bias_scale = np.sqrt(1 + np.square(feature_mask * scales).sum(axis=1).mean())
    feature_matrix = np.column_stack([feature_mask * scales, np.full(80, bias_scale)])

    def loss(w):
        return w @ w / 2 + 0.1 * np.maximum(1 - labels * (feature_matrix @ w), 0).sum()

    solution = np.append(weights, bias / bias_scale)
    assert all(
        loss(solution) <= loss(solution + step)
        for step in rng.normal(0, 0.01, (500, 7))
    )


@pytest.mark.parametrize("max_fit_bytes", [60_000, 1 << 30])
def test_classifies_quality_of_held_out_texts(frame, max_fit_bytes):
    train_df = frame(
        LABELLED_SCHEMA, *map(example, range(400)), (None, 1), ("x", None), ("y", 7)
    )
    model = train_quality_model(train_df, max_fit_bytes=max_fit_bytes)
    held_out_df = frame(
        LABELLED_SCHEMA,
        *map(example, range(1000, 1200)),
        (generate_text(1, 100_000), 1),
    )
    correct_df = score_quality(held_out_df, model).where(
        "int(quality_score >= 0.5) = label"
    )
    assert correct_df.count() >= 197

    edge_cases_df = frame(DOCS_SCHEMA, *EDGE_CASE_ROWS).withColumn(
        "quality_score", F.lit("clash")
    )
    scores = collect_sorted_rows(
        score_quality(edge_cases_df, model), "doc_id", "quality_score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (-1, -2, -3)}) == 1


def test_training_is_independent_of_partitioning(frame):
    train_df = frame(LABELLED_SCHEMA, *map(example, range(100)))
    first, second = (
        train_quality_model(train_df.repartition(n), max_fit_bytes=20_000)
        for n in (1, 5)
    )
    assert first.bias == second.bias and np.array_equal(first.weights, second.weights)


def test_empty_training_set_gives_scores_on_decision_boundary(frame):
    model = train_quality_model(frame(LABELLED_SCHEMA))
    assert collect_sorted_rows(
        score_quality(frame(DOCS_SCHEMA, (1, "a b")), model), "quality_score"
    ) == [(0.5,)]
    assert score_quality(frame(DOCS_SCHEMA), model).collect() == []
