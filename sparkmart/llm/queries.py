"""Jobs that apply each operator, with its production settings, to a folder of corpus tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.decontamination import find_contamination, split_question_and_answer
from sparkmart.llm.html_extraction import extract_main_text
from sparkmart.llm.language_id import (
    identify_languages,
    read_pieces,
    train_language_models,
)
from sparkmart.llm.language_model import score_documents
from sparkmart.llm.packing import pack_best_fit
from sparkmart.llm.quality_classifier import score_quality, train_quality_model
from sparkmart.llm.simhash import find_near_duplicate_groups
from sparkmart.llm.substring_dedup import remove_repeated_substrings
from sparkmart.llm.token_pieces import tokenize_into_pieces
from sparkmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    train_url_model,
)
from sparkmart.operators.frames import broadcast_if_small

PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from its Parquet file or directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items and split each into a question and an answer."""
    return split_question_and_answer(read_table(spark, folder, "benchmark"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file; the directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, n_folds: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``. False if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the matched item and the evidence."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_test_items(spark, folder)
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of at least 200 bytes and return per-document removal statistics."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_substrings(docs, min_bytes=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of every document, holding out one third from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    vocabulary = read_pieces(resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    models = train_language_models(docs.where(~held_out), vocabulary)
    return identify_languages(docs, models).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, holding out one third of the labels from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(1, 3)
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    labels = broadcast_if_small(labels.where(~held_out), max_rows=2_000_000)
    model = train_quality_model(docs.where(~held_out).join(labels, "doc_id"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model, holding out one seventh from training."""
    scores = score_documents(read_table(spark, folder, "documents"), ~in_fold(2, 7))
    return scores.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), *scores.columns[2:]
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's sequence, offset and checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed_df = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(checksummed_df, SEQUENCE_TOKENS)


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_dir)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash and cluster documents linked within Hamming distance 2."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked. URLs that match a rule are the training data."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    verdicts = filter_urls(
        pages, URL_RULES, train_url_model(apply_rules(pages, URL_RULES))
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
