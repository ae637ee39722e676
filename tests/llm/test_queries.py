"""Test the jobs on the smallest generated dataset against pure Python reference implementations."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sparkmart.llm import queries
from tests.llm.corpus import duplicate_byte_masks, lowercase_words, simhash

EXPECTED_SCHEMAS = {
    queries.benchmark_leaks: "doc_id:bigint,item_id:bigint,",
    queries.repeated_substrings: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.document_quality: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.document_perplexity: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.packed_sequences: "doc_id:bigint,piece:int,start:bigint,length:bigint,"
    "ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run the jobs concurrently in separate sessions and return each one's schema and sorted rows."""

    def run_job(job):
        result_df = job(spark.newSession(), sample_dir)
        return result_df.schema.simpleString(), sorted(result_df.collect())

    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(EXPECTED_SCHEMAS, pool.map(run_job, EXPECTED_SCHEMAS), strict=True)
        )


@pytest.fixture(scope="module")
def column(sample_dir):
    """Return a function that reads a column into a dict keyed by the table's ID column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(
            sorted(
                zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True)
            )
        )

    return read_column


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_output_schema(results, job):
    assert results[job][0].startswith(f"struct<{EXPECTED_SCHEMAS[job]}")


def test_leaks_match_documents_containing_benchmark_items(results, column):
    texts = column("documents", "text")
    items = column("benchmark", "text")
    expected = [
        (d, i) for d in texts for i in items if items[i].upper() in texts[d].upper()
    ]
    assert [row[:2] for row in results[queries.benchmark_leaks][1]] == expected != []


def test_digests_match_deduplicated_content(results, column):
    contents = [text.encode() for text in column("documents", "text").values()]
    rows = results[queries.repeated_substrings][1]
    for row, content, duplicate_mask in zip(
        rows, contents, duplicate_byte_masks(contents, 200), strict=True
    ):
        expected_digest = sha256(
            np.frombuffer(content, np.uint8)[~duplicate_mask]
        ).hexdigest()
        n_spans = len(re.findall(b"\1+", duplicate_mask.tobytes()))
        assert row[1:] == (len(content), duplicate_mask.sum(), n_spans, expected_digest)


@pytest.mark.parametrize(
    ("job", "table", "label", "prediction", "accuracy"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 0.97),
        (queries.document_quality, "labels", "quality", "predicted", 0.9),
    ],
)
def test_held_out_accuracy_meets_threshold(
    results, column, job, table, label, prediction, accuracy
):
    true_labels = column(table, label)
    rows = results[job][1]
    expected_split = [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in column("documents", "text")
    ]
    assert [row[:2] for row in rows] == expected_split
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        fmean(row[prediction] == true_labels[row.doc_id] for row in eval_rows)
        >= accuracy
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    results, column
):
    rows = results[queries.document_perplexity][1]
    texts = column("documents", "text")
    expected = [
        (n, zlib.crc32(b"%d" % n) % 7 == 2, len(lowercase_words(texts[n])) + 1)
        for n in texts
    ]
    assert [row[:3] for row in rows] == expected
    assert fmean(row.score > row.base_score for row in rows if row.held_out) > 0.9


def test_piece_checksums_match_and_packing_is_near_optimal(results, column):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    expected = []
    for doc_id, text in column("documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc_id, n, 4096 * n, len(piece), zlib.crc32(piece)) for n, piece in pieces
        ]
    rows = results[queries.packed_sequences][1]
    assert [row[:5] for row in rows] == expected
    assert (
        len({row.sequence_id for row in rows})
        < sum(row.length for row in rows) / 4096 + 2
    )


def test_fingerprints_are_formatted_as_16_hex_digits(results, column):
    expected = [
        (n, f"{simhash(text):016x}") for n, text in column("documents", "text").items()
    ]
    assert [row[:2] for row in results[queries.near_duplicates][1]] == expected


def test_page_text_matches_article_content(results, column):
    html_pages = column("pages", "html").values()
    for row, page_html in zip(results[queries.page_texts][1], html_pages, strict=True):
        parts = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page_html, re.DOTALL)[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert (row.text, row.n_chars) == (text, len(text))


def test_every_page_gets_a_verdict(results, column):
    rows = results[queries.url_verdicts][1]
    verdicts = {(rule.name, rule.verdict) for rule in queries.URL_RULES}
    assert [row.page_id for row in rows] == list(column("pages", "url"))
    assert {row[3:5] for row in rows} <= {*verdicts, (None, "allow"), (None, "block")}
