import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
    split_question_and_answer,
)
from sparkmart.llm.wand import BlockMaxIndex
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import sort_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = generate_text(1, 30)
ANSWER = generate_text(2, 15)
ESSAY = generate_text(3, 400)


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 1.0), (4, 0.3), (4, 2.0), (64, 1.5)]
)
def test_wand_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    impacts = rng.random((40, 300)) ** 4 * (
        rng.random((40, 300)) < rng.uniform(0.05, 0.6, (40, 1))
    )
    queries = rng.random((200, 40)) < 0.2
    index = BlockMaxIndex.of(*np.nonzero(impacts), impacts[impacts > 0], block_size)
    query_ids, item_ids, scores = index.search(*np.nonzero(queries), threshold)
    expected_scores = queries @ impacts
    assert len(scores) > 0
    assert sorted(zip(query_ids, item_ids)) == sorted(
        zip(*np.nonzero(expected_scores >= threshold))
    )
    assert scores == pytest.approx(expected_scores[query_ids, item_ids])


@pytest.fixture
def items(frame):
    unrelated_rows = [
        (n, generate_text(n, 20), generate_text(n + 50, 5)) for n in range(10, 40)
    ]
    edge_cases = [(3, None, None), (4, "ka to", ""), (None, "what is ka plus to", "mi")]
    return frame(
        ITEMS_SCHEMA,
        *[(1, QUESTION, ANSWER)] * 2,
        (2, ESSAY, None),
        *edge_cases,
        *unrelated_rows,
    )


@pytest.fixture
def documents():
    def pad_with_filler(seed, text):
        return f"{generate_text(100 + seed, 7 * seed, 'bb')} {text}\n{generate_text(200 + seed, 90, 'bb')}"

    edited_words = f"{QUESTION} {ANSWER}".split()
    edited_words[8::9] = ["changed"] * 5
    snippets = {
        1: f"{QUESTION}? Answer: {ANSWER}",
        2: f"{QUESTION} {ANSWER}".upper().replace(" ", ",\n  "),
        3: " ".join(edited_words),
        4: QUESTION,
        5: ANSWER,
        6: " ".join(ESSAY.split()[200:213]),
        7: "What is ka plus to? Mi.",
        8: " ".join(ESSAY.split()[200:212]),
        9: " ".join(reversed(QUESTION.split())),
    }
    clean_rows = [(n, generate_text(n, 500)) for n in range(1000, 1020)]
    long_doc = (10, f"{generate_text(99, 100_000)} {ESSAY}")
    return [
        *((n, pad_with_filler(n, text)) for n, text in snippets.items()),
        long_doc,
        *clean_rows,
        *EDGE_CASE_ROWS,
    ]


def test_detects_full_edited_and_partial_matches_regardless_of_sharding(
    frame, items, documents
):
    docs_df = frame(DOCS_SCHEMA, *documents).withColumn("item_id", F.lit("clash"))
    matches = collect_sorted_rows(find_contamination(docs_df, items))
    overlaps = {
        (doc_id, item_id): (question, answer)
        for doc_id, item_id, _, question, answer, _, _ in matches
    }
    assert overlaps.pop((3, 1))[0] == 27 / 30
    assert overlaps == {
        (1, 1): (1, 1),
        (2, 1): (1, 1),
        (4, 1): (1, 0),
        (5, 1): (0, 1),
        (6, 2): (13 / 400, 0),
        (7, None): (1, 1),
        (10, 2): (1, 0),
    }
    assert collect_sorted_rows(
        find_contamination(docs_df, items, shard_words=500)
    ) == list(map(pytest.approx, matches))


def test_detects_ngram_match_at_any_passage_offset(frame, items):
    ngram = " ".join(ESSAY.split()[50:63])
    docs_df = frame(
        DOCS_SCHEMA, *[(n, f"{generate_text(n, n, 'cc')} {ngram}") for n in range(70)]
    )
    assert collect_sorted_rows(
        find_contamination(docs_df, items), "doc_id", "longest_run"
    ) == [(n, 13) for n in range(70)]


def test_score_is_bm25_over_bigrams(frame):
    items_df = frame(ITEMS_SCHEMA, (1, "a b c", "d e"), (2, "a b x y", "z w v"))
    idf_sum = math.log(1 + 0.5 / 2.5) + 3 * math.log(1 + 1.5 / 1.5)
    expected = idf_sum * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 4 / 5))
    assert find_contamination(
        frame(DOCS_SCHEMA, (1, "a b c d e")), items_df
    ).first().bm25 == pytest.approx(expected)


def test_drops_only_contaminated_documents(frame, items, documents):
    clean_rows = [row for row in documents if row[0] not in (1, 2, 3, 4, 5, 6, 7, 10)]
    assert collect_sorted_rows(
        decontaminate(frame(DOCS_SCHEMA, *documents), items)
    ) == sort_rows(clean_rows)


def test_empty_inputs_have_no_contamination(frame, items):
    assert find_contamination(frame(DOCS_SCHEMA), items).count() == 0
    assert collect_sorted_rows(
        decontaminate(frame(DOCS_SCHEMA, *EDGE_CASE_ROWS), frame(ITEMS_SCHEMA))
    ) == sort_rows(EDGE_CASE_ROWS)


def test_split_uses_last_sentence_as_answer(frame):
    items_df = frame("text string", ("One. Two?\nThree. \n",), ("3.5 only",), (None,))
    actual = collect_sorted_rows(
        split_question_and_answer(items_df), "question", "answer"
    )
    assert actual == [(None, None), ("", "3.5 only"), ("One. Two?\n", "Three.")]


def test_config_rejects_passages_too_short_for_ngram_match():
    with pytest.raises(ValueError, match="passage_words"):
        ContaminationConfig(passage_words=20)


def test_detects_short_question_alone_or_separated_from_answer(frame):
    # These benchmark items are synthetic.
    question = "which river runs through old Kato"
    filler = generate_text(5, 70, "bb")
    items_df = frame(
        ITEMS_SCHEMA, (1, question, "the Mira"), (2, "who won", "Su of Noki")
    )
    items_df = items_df.union(
        frame(ITEMS_SCHEMA, (3, "why is the sky so green", ESSAY))
    )
    texts = [
        f"{question}? Answer: the Mira.",
        f"{question}?",
        "Who won? Answer: Su of Noki.",
        "Why is the sky so green?",
        f"Who won? {filler} Su of Noki.",
        "Su of Noki saw the Mira, which river runs through old",
    ]
    docs_df = frame(
        DOCS_SCHEMA, *((n, f"{filler} {text} {filler}") for n, text in enumerate(texts))
    )
    assert collect_sorted_rows(find_contamination(docs_df, items_df).drop("bm25")) == [
        (0, 1, 1, 1, 8, 6),
        (1, 1, 1, 0, 6, 6),
        (2, 2, 1, 1, 5, 3),
        (3, 3, 1, 0, 6, 6),
    ]


def test_corpus_is_scanned_once_for_all_shards(spark, frame, items):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = frame(DOCS_SCHEMA, (1, QUESTION), (2, ESSAY)).mapInArrow(
        count_rows, DOCS_SCHEMA
    )
    matches_df = find_contamination(docs_df, items, shard_words=300)
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [(1, 1), (2, 2)]
    assert rows_read.value == 2
