"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus
tables. Every stage except the last preserves its input columns. Empty input produces empty output
at every stage.

    spark-submit corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.decontamination import decontaminate
from sparkmart.llm.language_id import (
    identify_languages,
    read_pieces,
    train_language_models,
)
from sparkmart.llm.packing import pack_with_ids
from sparkmart.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    PIECE_VOCABULARY,
    SEQUENCE_TOKENS,
    read_table,
    read_test_items,
    resolve_tokenizer_path,
)
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.simhash import drop_near_duplicates
from sparkmart.llm.substring_dedup import remove_repeated_substrings
from sparkmart.llm.token_pieces import tokenize_into_pieces
from sparkmart.session import get_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language is more likely than all others combined.

    Language models are trained on documents labeled with ``lang``. Texts that are null, contain no
    letters or match no trained language are dropped. Without labels, any text with a letter is kept.
    """
    models = train_language_models(
        docs, read_pieces(resolve_tokenizer_path(PIECE_VOCABULARY))
    )
    if not models.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_wrap_rows(docs), models)
    return scored_df.where(F.col("language.score") >= MIN_LANGUAGE_SCORE).select(
        "row.*"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster and drop duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and recompute ``n_chars`` for changed rows.

    Documents left blank are dropped. Unaffected documents, including null texts, pass through.
    """
    text = F.col("kept_text")
    is_unchanged = F.size("removed") == 0
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    df = remove_repeated_substrings(_wrap_rows(docs), min_bytes=200)
    df = df.where(is_unchanged | text.rlike(r"\S"))
    return df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return decontaminate(docs, read_test_items(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces into 4,096-token sequences, treating null as empty.

    To rebuild a sequence, concatenate the ``ids`` for its ``sequence_id``, ordered by ``offset``.
    """
    pieces_df = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_with_ids(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written below ``spark.checkpoint.dir``."""
    scratch = ScratchSpace(spark)
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.drop(*checkpoints)
        checkpoints = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.source).write.parquet(options.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
