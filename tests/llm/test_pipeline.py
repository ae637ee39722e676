import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sparkmart.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from sparkmart.llm.scratch import ScratchSpace
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import sort_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = f"{generate_text(90, 25)}? {generate_text(91, 6)}."
PASSAGE = generate_text(92, 70, "cc")


@pytest.fixture
def folder(tmp_path, frame):
    benchmark_df = frame("item_id bigint, text string", (1, ITEM))
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, frame, folder):
    texts = {n: generate_text(n, 300) for n in range(8)}
    texts |= {
        10: "12 34",
        11: texts[1],
        12: texts[2].upper(),
        13: f"{generate_text(13, 200)} {ITEM}",
    }
    texts |= {
        14: f"{generate_text(14, 200)}<{PASSAGE}>",
        15: f"[{PASSAGE}]{generate_text(15, 200)}",
        16: PASSAGE,
    }
    texts |= {17: "это совсем другой язык"}
    labels = dict.fromkeys([0, 17])
    rows = [
        (n, text, labels.get(n, "aa"), None, -1)
        for n, text in [*texts.items(), *EDGE_CASE_ROWS]
    ]
    conflicting_columns = dict.fromkeys(
        ["language", "row", "kept_text", "fingerprint"], F.lit("own")
    )
    docs_df, scratch = frame(DOCUMENTS_SCHEMA, *rows).withColumns(
        conflicting_columns
    ), ScratchSpace(spark)

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = scratch.store(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            [
                n
                for (n,) in collect_sorted_rows(
                    docs_df[["doc_id"]].exceptAll(output_df[["doc_id"]])
                )
            ]
        )
        docs_df = output_df
    assert removed_ids == [[-3, -2, -1, 10, 17], [-4, 11, 12], [16], [13]]
    assert set(collect_sorted_rows(docs_df, *conflicting_columns)) == {("own",) * 4}

    deduplicated_texts = {
        14: f"{generate_text(14, 200)}<>",
        15: f"[]{generate_text(15, 200)}",
    }
    changed_rows = set(collect_sorted_rows(docs_df.drop(*conflicting_columns))) - set(
        rows
    )
    assert changed_rows == {
        (n, text, "aa", None, len(text)) for n, text in deduplicated_texts.items()
    }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert collect_sorted_rows(packed_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, frame, folder
):
    docs_df = frame(
        DOCUMENTS_SCHEMA, (1, "word", None, None, 4), (2, "42", None, None, 2)
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, folder), "doc_id"
    ) == [(1,)]


def test_pipeline_handles_empty_corpus(spark, frame, folder):
    frame(DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_sequences_can_be_built_from_final_stage_output(spark, frame, folder):
    rows = [(1, generate_text(1, 5000)), *EDGE_CASE_ROWS]
    packed_df = corpus_pipeline.pack_sequences(
        spark, frame("doc_id int, text string", *rows), folder
    )
    sequences, actual = {}, []
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        ids, sequence = np.frombuffer(row.ids, "<u4"), sequences.setdefault(
            row.sequence_id, []
        )
        assert row.offset == len(sequence) <= 4096 - len(ids)
        sequence += ids.tolist()
        actual.append((row.doc_id, row.start, tuple(ids.tolist())))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected += [(doc_id, n, ids[n : n + 4096]) for n in range(0, len(ids), 4096)]
    assert sort_rows(actual) == sort_rows(expected)
