import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkmart.llm.language_id import (
    LanguageModels,
    identify_languages,
    read_pieces,
    train_language_models,
)
from sparkmart.llm.lattice import PieceTrie
from sparkmart.llm.queries import PIECE_VOCABULARY, resolve_tokenizer_path
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, SYLLABLES, generate_text
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
MULTI_BYTE_PIECES = [b" a", b" ab", b"ab", b"aba", b"ba", b"bbbb", "é".encode()]
PIECES = sorted([*MULTI_BYTE_PIECES, *(bytes([byte]) for byte in range(256))])


def segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [n for n, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [n, *rest] for n in prefix_ids for rest in segmentations(word[len(PIECES[n]) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    models = LanguageModels(["x", "y"], PieceTrie.of(PIECES), np.log(probs))
    texts = ["ababa", "AB  bbbbbé\nab", "z", ""]
    encoded_texts = [
        "".join(f" {word}" for word in text.lower().split()).encode() for text in texts
    ]
    expected = [
        sum(probs[path].prod(axis=0) for path in segmentations(text))
        for text in encoded_texts
    ]
    assert models.log_likelihoods(pa.array(texts)) == pytest.approx(np.log(expected))


@pytest.mark.parametrize(
    "word", ["ab" * 128, "ab" * 700, "b" * 1500, "abbbbbé" * 300], ids=len
)
def test_long_word_likelihood_includes_pieces_across_chunk_boundaries(word):
    weights = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    weights[[PIECES.index(b"a"), PIECES.index(b"b")]] += 0.1
    log_probs = np.log(weights / weights.sum())
    encoded_word = f" {word}".encode()
    forward = [0.0]
    for end in range(1, len(encoded_word) + 1):
        suffix_ids = [
            n for n, piece in enumerate(PIECES) if encoded_word.endswith(piece, 0, end)
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[-len(PIECES[n])] + log_probs[n] for n in suffix_ids]
            )
        )
    models = LanguageModels(["x"], PieceTrie.of(PIECES), log_probs[:, None])
    assert models.log_likelihoods(pa.array([word]))[0, 0] == pytest.approx(
        forward[-1], abs=1e-6
    )


def test_em_step_weights_piece_counts_by_posterior(frame):
    expected_counts = Counter()
    for word in (b" ababa", b" ababa", b" bbbbb"):
        paths = segmentations(word)
        total_prob = sum(len(PIECES) ** -len(path) for path in paths)
        for path in paths:
            for piece_id in path:
                expected_counts[piece_id] += len(PIECES) ** -len(path) / total_prob
    labelled_df = frame(
        LABELLED_SCHEMA, ("ababa bbbbb", "x"), ("Ababa", "x"), ("ba", None), (None, "y")
    )
    models = train_language_models(
        labelled_df, MULTI_BYTE_PIECES, iterations=1, smoothing=1e-9
    )
    assert models.languages == ["x"]
    expected_probs = [
        expected_counts[n] / expected_counts.total() for n in range(len(PIECES))
    ]
    assert np.exp(models.log_probabilities[:, 0]) == pytest.approx(
        expected_probs, abs=1e-6
    )


def test_identifies_held_out_texts_and_handles_edge_cases(frame):
    train_rows = [
        (generate_text(n, 200, language), language)
        for language in SYLLABLES
        for n in range(5)
    ]
    pieces = read_pieces(resolve_tokenizer_path(PIECE_VOCABULARY))
    models = train_language_models(frame(LABELLED_SCHEMA, *train_rows), pieces)

    test_rows = [
        (generate_text(n, 6, language), language)
        for language in SYLLABLES
        for n in range(10, 40)
    ]
    test_rows += [
        (generate_text(5, 50_000, "cc").replace(" ", ""), "cc"),
        (generate_text(6, 20, "bb").upper(), "bb"),
    ]
    test_rows += [
        (f"{generate_text(7, 2000, 'aa')} {generate_text(8, 20_000, 'bb')}", "bb"),
        ("12 + 3 = 15 🙂", "und"),
    ]
    predictions_df = identify_languages(frame(LABELLED_SCHEMA, *test_rows), models)
    assert predictions_df.where("language.lang != lang").count() == 0

    unknown_lang_row = identify_languages(
        frame(DOCS_SCHEMA, (1, "это совсем другой язык")), models
    ).first()
    assert (
        unknown_lang_row.language.lang in SYLLABLES
        and unknown_lang_row.language.score < 0.01
    )

    edge_cases_df = frame(DOCS_SCHEMA, *EDGE_CASE_ROWS).withColumn(
        "language", F.lit("clash")
    )
    actual = collect_sorted_rows(
        identify_languages(edge_cases_df, models),
        "doc_id",
        "language.lang",
        "language.score",
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert [row for row in actual if row[1] == "und"] == [
        (n, "und", 0) for n in (-3, -2, -1)
    ]
    assert all(0 <= score <= 1 for _, _, score in actual)


def test_ties_resolve_to_first_language_alphabetically(frame):
    models = train_language_models(
        frame(LABELLED_SCHEMA, ("ab", "y"), ("ab", "x")),
        MULTI_BYTE_PIECES,
        iterations=1,
    )
    language, score = (
        identify_languages(frame(DOCS_SCHEMA, (1, "ab " * 9)), models).first().language
    )
    assert language == "x" and math.isclose(score, 0.5)


def test_language_is_undetermined_without_training_data(frame):
    models = train_language_models(frame(LABELLED_SCHEMA), MULTI_BYTE_PIECES)
    assert tuple(
        identify_languages(frame(DOCS_SCHEMA, (1, "ab")), models).first().language
    ) == ("und", 0)
    assert identify_languages(frame(DOCS_SCHEMA), models).collect() == []
