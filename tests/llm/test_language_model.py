import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm.language_model import score_documents
from sparkmart.llm.seating import (
    PitmanYorParams,
    sample_table_counts,
    deterministic_uniforms,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, lowercase_words, generate_text
from tests.support import collect_sorted_rows

FAST_PITMAN_YOR = PitmanYorParams(burn_in=1, samples=2)


def table_distribution(n_customers, new_table_weight, discount):
    """Compute the exact distribution of table counts in the Chinese restaurant process."""
    weights = np.array([1.0])
    for n_seated in range(1, n_customers):
        existing_table_weights = weights * (
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        weights = np.append(existing_table_weights, 0) + np.append(
            0, weights * new_table_weight
        )
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize(
    ("customers", "pressure", "tolerance"),
    [
        (1, 1, 0),
        (2, 0.1, 0.01),
        (9, 2, 0.01),
        (128, 30, 0.01),
        (129, 30, 0.03),
        (3000, 500, 0.03),
    ],
)
def test_sampled_table_counts_match_exact_distribution(customers, pressure, tolerance):
    n = 30_000
    samples = sample_table_counts(
        np.full(n, customers),
        np.full(n, pressure),
        0.7,
        deterministic_uniforms(np.arange(n), 1),
    )
    empirical_cdf = np.cumsum(np.bincount(samples, minlength=customers + 1)[1:]) / n
    expected_cdf = np.cumsum(table_distribution(customers, pressure, 0.7))
    assert np.abs(empirical_cdf - expected_cdf).max() <= tolerance


def test_counts_match_brute_force_and_scores_are_independent_of_partitioning(frame):
    rows = (
        [(n, generate_text(n, 80).title()) for n in range(30)]
        + [(31, generate_text(0, 30_000))]
        + EDGE_CASE_ROWS
    )
    docs_df = frame(DOCS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["score", "is_training"], F.lit(1))
    )
    is_training = F.col("doc_id") % 5 != 0
    actual = collect_sorted_rows(score_documents(docs_df, is_training, FAST_PITMAN_YOR))

    tokens = {doc_id: [*lowercase_words(text), None] for doc_id, text in rows}
    counts = Counter(
        t for doc_id, _ in rows if (doc_id or 0) % 5 for t in tokens[doc_id]
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert len(actual) == len(rows)
    for (
        doc_id,
        in_train_set,
        n_tokens,
        n_known,
        train_tokens,
        base_score,
        score,
        perplexity,
    ) in actual:
        doc_tokens = tokens[doc_id]
        assert in_train_set == bool((doc_id or 0) % 5)
        assert (n_tokens, train_tokens) == (len(doc_tokens), counts.total())
        assert n_known == sum(token in counts for token in doc_tokens)
        assert base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens)
        )
        assert score < 0 and perplexity == pytest.approx(10 ** (-score / n_tokens))

    sharded_df = score_documents(
        docs_df.repartition(3), is_training, FAST_PITMAN_YOR, shard_tokens=5000
    )
    assert collect_sorted_rows(sharded_df) == list(map(pytest.approx, actual))


def test_probabilities_of_all_texts_sum_to_one(frame):
    """Recover Markov transition weights from texts of up to two words, then sum over all paths."""
    words = ["a", "b", "once", "unseen"]
    train_texts = ["a b " * 100, "a a b", "b b a once", "", "b"] + ["a b a"] * 3
    test_texts = ["", *words, *(f"{u} {w}" for u in words for w in words)]
    docs_df = frame(
        DOCS_SCHEMA, *((-1, text) for text in train_texts), *enumerate(test_texts)
    )
    scores_df = score_documents(docs_df, F.col("doc_id") < 0, FAST_PITMAN_YOR).where(
        "doc_id >= 0"
    )
    probs = 10 ** np.array(
        [score for _, score in collect_sorted_rows(scores_df, "doc_id", "score")]
    )
    one_word_probs = probs[1:5]
    two_word_probs = probs[5:].reshape(4, 4)
    path_weights = np.linalg.inv(np.eye(4) - two_word_probs / one_word_probs[:, None])
    assert probs[0] + (one_word_probs @ path_weights).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_scores_match_closed_form_for_corpus_without_repeats(frame):
    params = PitmanYorParams(discount=0.5, strength=2, burn_in=0, samples=1)
    scores_df = score_documents(
        frame(DOCS_SCHEMA, (1, "a b"), (2, "b")), F.col("doc_id") == 1, params
    )
    parent_prob = (0.5 + (2 + 0.5 * 3) / 4) / (2 + 3)
    seen_prob = (0.5 + 2.5 * parent_prob) / 3
    unseen_prob = 2.5 * parent_prob / 3
    expected = {1: 3 * math.log10(seen_prob), 2: math.log10(unseen_prob * seen_prob)}
    assert dict(collect_sorted_rows(scores_df, "doc_id", "score")) == pytest.approx(
        expected
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(frame):
    rng = np.random.default_rng(1)
    walks = [np.cumsum(rng.integers(1, 4, 100)) % 60 for _ in range(50)]
    walks += [rng.permutation(walk) for walk in walks[40:]]
    docs_df = frame(
        DOCS_SCHEMA, *((n, " ".join(map(str, walk))) for n, walk in enumerate(walks))
    )
    groups = defaultdict(list)
    for row in score_documents(
        docs_df, F.col("doc_id") < 40, FAST_PITMAN_YOR
    ).collect():
        groups[row.doc_id // 10].append(row)
    assert all(row.perplexity < 6 and row.score > row.base_score for row in groups[4])
    assert all(row.perplexity > 60 for row in groups[5])


def test_handles_empty_input_and_empty_training_set(frame):
    params = PitmanYorParams(burn_in=0, samples=1)
    assert score_documents(frame(DOCS_SCHEMA), F.lit(True), params).count() == 0
    untrained_df = score_documents(frame(DOCS_SCHEMA, (1, "a b")), F.lit(False), params)
    assert collect_sorted_rows(untrained_df) == [(1, False, 3, 0, 0, 0, 0, 1)]
