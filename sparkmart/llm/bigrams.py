"""Tokenize a corpus into chunks and compute sharded bigram counts.

Bigrams are pre-aggregated, so each chunk shuffles each distinct bigram only once. The shard key is
a hash of both words, so neither frequent words nor frequent bigrams cause skew. Each shard records
the order of every chunk's bigrams, so per-bigram values can be shuffled back to the chunks without
their keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.arrays import dense_ranks, hash_int_columns
from sparkmart.llm.batches import (
    ColumnBatch,
    ddl_to_arrow_schema,
    to_list_array,
    from_binary_array,
    map_batches,
    map_blocks,
    pack,
    pack_by_address,
    unpack,
)
from sparkmart.llm.words import sanitize_text, split_words

_SHARD_SCHEMA = (
    "shard bigint, words array<bigint>, contexts binary, followers binary, counts binary,"
    " chunks array<bigint>, bounds array<bigint>, slots binary"
)


@dataclass(frozen=True)
class ChunkBigrams:
    """A chunk's distinct bigrams sorted by shard, and the bigram index of each token."""

    shards: np.ndarray
    contexts: np.ndarray
    followers: np.ndarray
    of_token: np.ndarray

    @classmethod
    def of(cls, vocab: np.ndarray, tokens: np.ndarray, n_shards: int) -> ChunkBigrams:
        """Extract bigrams. Each text ends with the end token, also each first word's context."""
        prev_tokens = np.roll(tokens, 1)
        bigram_ids = dense_ranks(prev_tokens, tokens)
        unique_idx = np.empty(bigram_ids.max() + 1, np.int64)
        unique_idx[bigram_ids] = np.arange(len(tokens))
        contexts = vocab[prev_tokens[unique_idx]]
        next_words = vocab[tokens[unique_idx]]
        shards = (hash_int_columns(contexts, next_words) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shards, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return cls(
            shards[order].astype(np.int64),
            contexts[order],
            next_words[order],
            inverse_order[bigram_ids],
        )


def build_token_chunks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into one row per batch, each with a unique ``chunk`` ID.

    Each row holds per-document ``doc_ids``, ``sizes`` and ``is_training``, the sorted distinct word
    hashes (``words``), their frequencies in the training documents (``counts``), and the ``tokens``
    as indices into ``words``. The end token has hash zero.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        tokenized = split_words(pc.ascii_lower(batch["text"]))
        hashes = np.append(tokenized.hashes(), np.uint64(0)).view(np.int64)
        vocab, vocab_idx = np.unique(hashes, return_inverse=True)
        tokens = vocab_idx[
            np.insert(tokenized.codes, tokenized.bounds[1:], len(hashes) - 1)
        ]
        sizes = np.diff(tokenized.bounds) + 1
        training_mask = np.repeat(
            batch["is_training"].to_numpy(zero_copy_only=False), sizes
        )
        yield {
            "doc_ids": to_list_array(batch["doc_id"]),
            "sizes": to_list_array(sizes),
            "is_training": to_list_array(batch["is_training"]),
            "words": to_list_array(vocab),
            "counts": to_list_array(
                np.bincount(tokens[training_mask], minlength=len(vocab))
            ),
            "tokens": [pack(tokens)],
        }

    training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
    ddl = (
        f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, sizes array<bigint>,"
        " is_training array<boolean>, words array<bigint>, counts array<bigint>, tokens binary"
    )
    chunks_df = map_batches(
        docs.select("doc_id", sanitize_text("text"), training_flag), tokenize_batch, ddl
    )
    return chunks_df.withColumn("chunk", F.monotonically_increasing_id())


def build_bigram_shards(
    chunks_df: DataFrame, n_shards: int, shard_range: range
) -> DataFrame:
    """Build one row per shard in ``shard_range``, with the bigrams seen at least twice in training.

    ``contexts`` and ``followers`` are indices into the sorted ``words``. The bigram lookups for
    ``chunks[i]`` are ``slots[bounds[i]:bounds[i + 1]]``. Each slot holds the bigram's training
    count if that is 0 or 1, and otherwise its index in the shard plus two.
    """

    def partition_bigrams(
        chunk_id: int,
        vocab: pa.Array,
        tokens: bytes,
        sizes: pa.Array,
        is_training: pa.Array,
    ) -> Iterator[ColumnBatch]:
        bigrams = ChunkBigrams.of(vocab.to_numpy(), unpack(tokens), n_shards)
        training_mask = np.repeat(
            is_training.to_numpy(zero_copy_only=False), sizes.to_numpy()
        )
        counts = np.bincount(
            bigrams.of_token[training_mask], minlength=len(bigrams.shards)
        )
        shard_slice = slice(
            *np.searchsorted(bigrams.shards, [shard_range.start, shard_range.stop])
        )
        payloads = pack_by_address(
            bigrams.shards[shard_slice],
            contexts=bigrams.contexts[shard_slice],
            followers=bigrams.followers[shard_slice],
            counts=counts[shard_slice].astype(np.uint32),
        )
        yield {**payloads, "chunk": np.full(len(payloads["address"]), chunk_id)}

    schema = ddl_to_arrow_schema(_SHARD_SCHEMA)

    def merge_bigram_counts(payloads: pa.Table) -> pa.Table:
        contexts, offsets = from_binary_array(payloads["contexts"], np.int64)
        next_words, _ = from_binary_array(payloads["followers"], np.int64)
        bigram_ids = dense_ranks(hash_int_columns(contexts, next_words, seed=1))
        counts = np.bincount(
            bigram_ids, from_binary_array(payloads["counts"], np.uint32)[0]
        ).astype(np.int64)
        unique_idx = np.empty(len(counts), np.int64)
        unique_idx[bigram_ids] = np.arange(len(bigram_ids))
        is_repeated = counts > 1
        word_pairs = np.stack(
            [contexts[unique_idx[is_repeated]], next_words[unique_idx[is_repeated]]]
        )
        vocab, vocab_idx = np.unique(word_pairs, return_inverse=True)
        shard = {
            "shard": payloads["address"][:1],
            "words": to_list_array(vocab),
            "contexts": [pack(vocab_idx[0])],
            "followers": [pack(vocab_idx[1])],
            "counts": [pack(counts[is_repeated])],
            "chunks": to_list_array(payloads["chunk"].to_numpy()),
            "bounds": to_list_array(offsets),
            "slots": [
                pack(
                    np.where(is_repeated, np.cumsum(is_repeated) + 1, counts)[
                        bigram_ids
                    ]
                )
            ],
        }
        return pa.table(shard, schema)

    ddl = (
        "address bigint, chunk bigint, contexts binary, followers binary, counts binary"
    )
    input_df = chunks_df.select("chunk", "words", "tokens", "sizes", "is_training")
    return (
        map_blocks(input_df, partition_bigrams, ddl)
        .groupBy("address")
        .applyInArrow(merge_bigram_counts, _SHARD_SCHEMA)
    )
