"""Score documents with a hierarchical Pitman-Yor language model (Teh) trained on their corpus.

In the Chinese restaurant process representation, each context word has a restaurant whose
customers are the words that follow it. Each table contributes one customer to a shared parent
restaurant, which draws from a uniform base distribution. A Gibbs sweep resamples the table counts
of every word type, first in the context restaurants and then in the parent. Word types are
resampled in parallel, conditioned on the previous sweep's table totals. The predictive
probabilities of the parent and of each context are averaged over the sweeps after burn-in.

The model is never collected, pruned or broadcast. Words are represented as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.arrays import sizes_to_offsets, hash_int_columns, sum_segments
from sparkmart.llm.batches import (
    ColumnBatch,
    to_binary_array,
    to_list_array,
    from_binary_array,
    map_blocks,
    map_cogroups,
    pack,
    unpack,
)
from sparkmart.llm.bigrams import ChunkBigrams, build_bigram_shards, build_token_chunks
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.seating import (
    PitmanYorParams,
    sample_table_counts,
    deterministic_uniforms,
)
from sparkmart.llm.word_totals import WordTotals, lookup_word_stats, unpack_word_stats
from sparkmart.operators.frames import union_all


def score_documents(
    docs: DataFrame,
    is_training: Column,
    params: PitmanYorParams = PitmanYorParams(),
    shard_tokens: int = 1_500_000,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the ``text`` of all rows.

    Text is tokenised into ASCII-lowercased words plus an end token; null text has only the end
    token. Every input row, including duplicates and null IDs, is counted and yields one output row:

    - ``doc_id``, ``is_training``, ``n_tokens``, and ``n_known`` (tokens seen in training)
    - ``train_tokens``: the number of training tokens
    - ``base_score``: the log10 probability under an add-one smoothed unigram baseline
    - ``score`` and ``perplexity``: the model's log10 probability and per-token perplexity

    Out-of-vocabulary words share one outcome of the base distribution, so every score is 0 without
    training rows. Results do not depend on partitioning or on ``shard_tokens``, the task size.
    """
    scratch = ScratchSpace(docs.sparkSession)
    chunks = scratch.store(build_token_chunks(docs, is_training))
    total_tokens = chunks.select(F.explode("sizes")).agg(F.sum("col")).first()[0] or 0
    n_shards = total_tokens // shard_tokens + 1
    # Bigram counting is by far the largest shuffle, so run it in halves to limit peak disk usage.
    halves = range(n_shards // 2), range(n_shards // 2, n_shards)
    shard_dfs = [
        scratch.store(build_bigram_shards(chunks, n_shards, half))
        for half in halves
        if half
    ]
    shards = union_all(shard_dfs)

    initial_totals = WordTotals.counted(chunks, n_shards, scratch)
    table_samples, totals_samples = _run_gibbs_sampler(
        shards, initial_totals, params, scratch
    )
    bigram_weights = scratch.store(
        _compute_bigram_weights(shards, table_samples, params)
    )
    scratch.drop(*shard_dfs, *table_samples)
    word_stats = scratch.store(
        lookup_word_stats(chunks, "chunk", totals_samples, params)
    )
    scratch.drop(*[sample.ranges for sample in totals_samples])

    model_stats = word_stats.unionByName(bigram_weights, allowMissingColumns=True)
    scores = scratch.store(
        _score_chunks(
            chunks.drop("counts"), model_stats, n_shards, initial_totals, params
        )
    )
    scratch.drop(chunks, word_stats, bigram_weights)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _run_gibbs_sampler(
    shards: DataFrame,
    totals: WordTotals,
    params: PitmanYorParams,
    scratch: ScratchSpace,
) -> tuple[list[DataFrame], list[WordTotals]]:
    """Run the Gibbs sweeps and return the table counts and word totals sampled after burn-in."""
    table_samples, totals_samples = [], []
    for sweep in range(params.burn_in + params.samples):
        seed = params.seed << 16 | sweep
        previous_totals = totals
        table_counts = scratch.store(
            _resample_context_tables(shards, previous_totals, params, seed)
        )
        totals = previous_totals.reseated(table_counts, params, seed, scratch)
        if not totals_samples:
            scratch.drop(previous_totals.ranges)
        if sweep < params.burn_in:
            scratch.drop(table_counts)
        else:
            table_samples.append(table_counts)
            totals_samples.append(totals)
    return table_samples, totals_samples


def _resample_context_tables(
    shards: DataFrame, totals: WordTotals, params: PitmanYorParams, seed: int
) -> DataFrame:
    """Resample the table count (``tables``) of each bigram in each shard.

    Also return, per word, the number of customers that joined an existing table. Singleton bigrams
    always have exactly one table, so the shards omit them.
    """

    def resample_shard(shard: pa.Table, word_stats: pa.Table) -> ColumnBatch:
        _, backoff_weights, parent_probs = unpack_word_stats(word_stats)
        words = shard["words"][0].values.to_numpy()
        contexts, next_words, bigram_counts = (
            unpack(column[0].as_py()).astype(np.int64) for column in shard.columns[2:]
        )
        uniforms = deterministic_uniforms(
            hash_int_columns(words[contexts], words[next_words]), seed
        )
        new_table_weights = backoff_weights[contexts] * parent_probs[next_words]
        table_counts = sample_table_counts(
            bigram_counts, new_table_weights, params.discount, uniforms
        )
        n_joined = [
            np.bincount(ids, bigram_counts - table_counts, len(words))
            for ids in (contexts, next_words)
        ]
        return {
            "shard": shard["shard"],
            "tables": [pack(table_counts)],
            "words": shard["words"],
            "joined_after": to_list_array(n_joined[0].astype(np.int64)),
            "joined_for": to_list_array(n_joined[1].astype(np.int64)),
        }

    bigrams = shards.select("shard", "words", "contexts", "followers", "counts")
    ddl = (
        "shard bigint, tables binary, words array<bigint>, joined_after array<bigint>,"
        " joined_for array<bigint>"
    )
    return map_cogroups(
        bigrams,
        lookup_word_stats(shards, "shard", [totals], params),
        "shard",
        resample_shard,
        ddl,
    )


def _compute_bigram_weights(
    shards: DataFrame, table_samples: list[DataFrame], params: PitmanYorParams
) -> DataFrame:
    """Return the mean discounted counts of the bigrams that each chunk needs from each shard."""

    def compute_shard_weights(
        shard: int,
        chunks: pa.Array,
        bounds: pa.Array,
        slots: bytes,
        counts: bytes,
        drawn: pa.Array,
    ) -> Iterator[ColumnBatch]:
        mean_tables = (
            sum(unpack(sample.as_py()).astype(np.int64) for sample in drawn)
            / params.samples
        )
        weights = np.append(
            [0, 1 - params.discount], unpack(counts) - params.discount * mean_tables
        )
        yield {
            "chunk": chunks,
            "shard": np.full(len(chunks), shard),
            "weights": to_binary_array(
                weights.astype(np.float32)[unpack(slots)], bounds.to_numpy()
            ),
        }

    shard_samples = (
        union_all(table_samples)
        .groupBy("shard")
        .agg(F.collect_list("tables").alias("drawn"))
    )
    lookups = shards.select("shard", "chunks", "bounds", "slots", "counts").hint(
        "merge"
    )
    ddl = "chunk bigint, shard bigint, weights binary"
    return map_blocks(lookups.join(shard_samples, "shard"), compute_shard_weights, ddl)


def _score_chunks(
    chunks: DataFrame,
    model_stats: DataFrame,
    n_shards: int,
    totals: WordTotals,
    params: PitmanYorParams,
) -> DataFrame:
    n_tokens = totals.n_tokens
    vocab_size = totals.n_words + 1
    ddl = (
        f"doc_id {chunks.schema['doc_ids'].dataType.elementType.simpleString()},"
        " is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    )

    def score_chunk(chunk: pa.Table, chunk_stats: pa.Table) -> ColumnBatch:
        doc_ids, is_training, sizes, words = (
            chunk[name][0].values
            for name in ("doc_ids", "is_training", "sizes", "words")
        )
        tokens = unpack(chunk["tokens"][0].as_py())
        offsets = sizes_to_offsets(sizes.to_numpy())
        counts, backoff_weights, parent_probs = unpack_word_stats(
            chunk_stats.filter(chunk_stats["shard"].is_null())
        )
        bigram_stats = chunk_stats.filter(chunk_stats["shard"].is_valid()).sort_by(
            "shard"
        )
        weights, _ = from_binary_array(bigram_stats["weights"], np.float32)
        discounted_counts = weights[
            ChunkBigrams.of(words.to_numpy(), tokens, n_shards).of_token
        ]
        contexts = np.roll(tokens, 1)
        probs = (
            discounted_counts + backoff_weights[contexts] * parent_probs[tokens]
        ) / (params.strength + counts[contexts])
        return {
            "doc_id": doc_ids,
            "is_training": is_training,
            "n_tokens": sizes,
            "n_known": sum_segments((counts > 0)[tokens], offsets),
            "train_tokens": np.full(len(sizes), n_tokens),
            "base_score": sum_segments(
                np.log10((counts + 1) / (n_tokens + vocab_size))[tokens], offsets
            ),
            "score": sum_segments(np.log10(probs), offsets),
        }

    return map_cogroups(chunks, model_stats, "chunk", score_chunk, ddl)
