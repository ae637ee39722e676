"""Detect benchmark contamination: training documents that contain benchmark test items.

Items are indexed with BM25 over word bigrams. Each passage of each document is used as a query,
block-max WAND retrieves all items that score above their threshold, and each candidate is verified
by the document's overlap with its question and answer. Matching ignores case, punctuation and
whitespace. The corpus is only scanned, never shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.arrays import (
    sizes_to_offsets,
    hash_int_columns,
    offsets_to_segment_ids,
    sorted_distinct,
)
from sparkmart.llm.batches import (
    ColumnBatch,
    to_list_array,
    get_column_ddl,
    map_batches,
    map_cogroups,
)
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.wand import BlockMaxIndex
from sparkmart.llm.words import sanitize_text, split_words
from sparkmart.operators.frames import broadcast_if_small

_METRICS_SCHEMA = (
    "bm25 double, question_overlap double, answer_overlap double, shared_words bigint,"
    " longest_run bigint"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds that determine whether a document is contaminated by a benchmark item.

    Retrieval: passages are ``passage_words`` long with 50% overlap. A passage must reach
    ``min_score_share`` of the item's score against itself. This threshold is capped at the score of
    the item's lowest-scoring span of ``run_words`` words and at the score needed for an exact
    question or answer match, so neither is ever missed. ``k1`` and ``b`` are the BM25 parameters.

    Verification: an item word matches if it is part of an n-gram of ``ngram_words`` words that also
    occurs in the document. At least ``run_words`` words must match (all words for a shorter item),
    and they must either be contiguous or cover ``min_overlap`` of the question or the answer.

    An exact match of the full question also counts. If the question is shorter than
    ``ngram_words``, the full answer must appear within ``gap_words`` of it. Items shorter than
    ``ngram_words`` in total never match, since they cannot be distinguished from chance overlap.
    """

    passage_words: int = 64
    run_words: int = 13
    ngram_words: int = 5
    min_score_share: float = 0.5
    min_overlap: float = 0.6
    k1: float = 1.2
    b: float = 0.75
    gap_words: int = 32

    def __post_init__(self) -> None:
        if not 2 <= self.ngram_words <= self.run_words <= self.passage_words // 2:
            raise ValueError("need 2 <= ngram_words <= run_words <= passage_words / 2")


@dataclass(frozen=True)
class _IndexShard:
    """A shard of items and their index, with impacts normalized so each item's threshold is 1."""

    item_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    question_sizes: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray
    index: BlockMaxIndex


def split_question_and_answer(items: DataFrame) -> DataFrame:
    """Split ``text`` into an ``answer`` (the last sentence) and a ``question`` (the rest)."""
    text = F.regexp_replace("text", r"(?<!\s)\s++\z", "")
    question = F.regexp_extract(text, r"(?s)\A.*[.?!:]\s", 0)
    answer = F.substr(text, F.length(question) + 1)
    return items.withColumns({"question": question, "answer": answer})


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    shard_words: int = 500_000,
) -> DataFrame:
    """Return one row per match between a document row (``doc_id``, ``text``) and an item.

    Items have ``item_id``, ``question`` and ``answer``. The result has both ids, the ``bm25`` score
    of the best passage, ``question_overlap`` and ``answer_overlap`` (0 if that part is empty),
    ``shared_words`` and ``longest_run``. Null texts are treated as empty, null ids are preserved,
    items are deduplicated, and other columns are ignored.

    The index is split into shards of about ``shard_words`` words to bound task memory. Shards are
    built on the executors, and the corpus is scanned once. BM25 statistics are global, so sharding
    does not affect results. With multiple shards, tasks read them from ``spark.checkpoint.dir``
    using PyArrow.
    """
    scratch = ScratchSpace(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text("text"))
    schema = f"{get_column_ddl(docs, 'doc_id')}, {get_column_ddl(items, 'item_id')}, {_METRICS_SCHEMA}"
    tokenized = scratch.store(
        _tokenize_items(items).where(F.size("words") >= config.ngram_words)
    )
    n_items, n_terms = tokenized.agg(F.count("*"), F.sum(F.size("terms"))).first()
    n_shards = -(-(n_terms or 0) // shard_words)
    sharded = tokenized.withColumn(
        "shard", F.pmod(F.xxhash64("*"), F.lit(max(n_shards, 1)))
    )
    postings = sharded.select(
        "shard", F.explode(F.array_distinct("terms")).alias("term")
    )
    doc_freqs = scratch.store(
        postings.distinct().join(postings.groupBy("term").count(), "term")
    )

    def index_shard(shard_items: pa.Table, shard_freqs: pa.Table) -> ColumnBatch:
        shard = _build_index_shard(
            shard_items, shard_freqs.sort_by("term"), n_items, n_terms / n_items, config
        )
        return {"shard": [pickle.dumps(vars(shard) | {"index": vars(shard.index)})]}

    shards = scratch.store(
        map_cogroups(sharded, doc_freqs, "shard", index_shard, "shard binary")
    )
    scratch.drop(tokenized, doc_freqs)
    texts_to_search = texts if n_shards else texts.limit(0)
    matches = scratch.store(
        _search_shards(
            texts_to_search, _make_shard_reader(shards, n_shards), config, schema
        )
    )
    scratch.drop(shards)
    return matches


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated documents. Rows sharing a ``doc_id``, even null, are dropped together."""
    contaminated_ids = (
        find_contamination(docs, items, config).select("doc_id").distinct()
    )
    contaminated_ids = broadcast_if_small(contaminated_ids, max_rows=1_000_000).alias(
        "leaked"
    )
    join_condition = F.col("docs.doc_id").eqNullSafe(F.col("leaked.doc_id"))
    return docs.alias("docs").join(contaminated_ids, join_condition, "left_anti")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased alphanumeric words, and the offsets of each text."""

    def normalize(words: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+", " "
        )

    # A sharp s uppercases to "SS", so normalize it to "ss" to keep matching case-insensitive.
    words = split_words(texts).rewritten(
        lambda w: pc.replace_substring(normalize(w), "ß", "ss")
    )
    return words.hashes().view(np.int64)[words.codes], words.bounds


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    n_ngrams = max(len(words) - ngram_size + 1, 0)
    return hash_int_columns(
        *[words[i : i + n_ngrams].view(np.uint64) for i in range(ngram_size)]
    ).view(np.int64)


def _tokenize_items(items: DataFrame) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        words, offsets = _hash_words(batch["whole"])
        yield {
            "item_id": batch["item_id"],
            "question_size": np.diff(_hash_words(batch["question"])[1]),
            "words": to_list_array(words, offsets),
            "terms": [
                _hash_ngrams(words[start:end], 2) for start, end in pairwise(offsets)
            ],
        }

    item_texts = items.select(
        "item_id", sanitize_text("question"), sanitize_text("answer")
    ).distinct()
    item_texts = item_texts.withColumn("whole", F.concat_ws(" ", "question", "answer"))
    token_schema = "question_size bigint, words array<bigint>, terms array<bigint>"
    return map_batches(
        item_texts,
        tokenize_batch,
        f"{get_column_ddl(items, 'item_id')}, {token_schema}",
    )


def _build_index_shard(
    items: pa.Table,
    term_stats: pa.Table,
    n_items: int,
    mean_terms: float,
    config: ContaminationConfig,
) -> _IndexShard:
    vocabulary = term_stats["term"].to_numpy()
    doc_freqs = term_stats["count"].to_numpy()
    idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    postings = []
    thresholds = []
    question_sizes = items["question_size"].to_numpy()
    for item_idx, item_terms in enumerate(items["terms"]):
        term_ids = np.searchsorted(vocabulary, item_terms.values.to_numpy())
        terms, inverse, term_freqs = np.unique(
            term_ids, return_inverse=True, return_counts=True
        )
        length_norm = config.k1 * (1 - config.b + config.b * len(term_ids) / mean_terms)
        impacts = idf[terms] * term_freqs * (config.k1 + 1) / (term_freqs + length_norm)
        windows = np.sort(
            sliding_window_view(inverse, min(config.run_words - 1, len(inverse)))
        )
        min_window_score = (
            (impacts[windows] * (np.diff(windows, prepend=-1) > 0)).sum(axis=1).min()
        )
        question_size = question_sizes[item_idx]
        question = inverse[: max(question_size - 1, 0)]
        answer = inverse[question_size:]
        parts = (
            [question] if question_size >= config.ngram_words else [question, answer]
        )
        exact_match_score = (
            max(impacts[np.unique(part)].sum() for part in parts) or np.inf
        )
        threshold = min(
            config.min_score_share * impacts.sum(), min_window_score, exact_match_score
        )
        thresholds.append(threshold * (1 - 1e-9))
        postings.append(
            (terms, np.full(len(terms), item_idx), impacts / thresholds[-1])
        )
    words = items["words"].combine_chunks()
    return _IndexShard(
        items["item_id"].combine_chunks(),
        words.flatten().to_numpy(),
        sizes_to_offsets(words.value_lengths().to_numpy()),
        question_sizes,
        np.array(thresholds),
        vocabulary,
        BlockMaxIndex.of(*map(np.concatenate, zip(*postings))),
    )


def _make_shard_reader(
    shards: DataFrame, n_shards: int
) -> Callable[[], Iterable[_IndexShard]]:
    """Return a reader that loads shards one at a time. A single shard ships in the task closure."""

    def deserialize_shard(payload: bytes) -> _IndexShard:
        fields = pickle.loads(payload)
        return _IndexShard(**fields | {"index": BlockMaxIndex(**fields["index"])})

    if n_shards <= 1:
        collected_shards = [deserialize_shard(row.shard) for row in shards.collect()]
        return lambda: collected_shards
    files = shards.inputFiles()

    def read_shards() -> Iterator[_IndexShard]:
        for uri in files:
            with pq.ParquetFile(uri) as file:
                for row_group in range(file.num_row_groups):
                    yield from map(
                        deserialize_shard,
                        file.read_row_group(row_group)["shard"].to_pylist(),
                    )

    return read_shards


def _retrieve_candidates(
    words: np.ndarray,
    offsets: np.ndarray,
    shard: _IndexShard,
    config: ContaminationConfig,
) -> dict[tuple[int, int], float]:
    """Return the best passage score per candidate, keyed and sorted by (document, item) index."""
    term_ids = (
        pc.index_in(_hash_ngrams(words, 2), pa.array(shard.terms))
        .fill_null(-1)
        .to_numpy()
    )
    positions = np.flatnonzero(term_ids >= 0)
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    is_within_doc = positions + 1 < offsets[doc_indices + 1]
    positions = positions[is_within_doc]
    doc_indices = doc_indices[is_within_doc]

    stride = config.passage_words // 2
    passage_offsets = sizes_to_offsets(np.diff(offsets) // stride + 1)
    stride_indices = (positions - offsets[doc_indices]) // stride
    cursors = (passage_offsets[doc_indices] + stride_indices) * len(
        shard.terms
    ) + term_ids[positions]
    cursors = sorted_distinct(
        np.append(cursors, cursors[stride_indices > 0] - len(shard.terms))
    )
    passages, items, scores = shard.index.search(
        *np.divmod(cursors, len(shard.terms)), 1.0
    )

    hits = zip(
        offsets_to_segment_ids(passage_offsets)[passages],
        items,
        scores * shard.thresholds[items],
    )
    return {(doc_idx, item_idx): score for doc_idx, item_idx, score in sorted(hits)}


def _find_occurrences(phrase: np.ndarray, doc_words: np.ndarray) -> np.ndarray:
    """Return the start positions of exact matches of ``phrase``. An empty phrase never matches."""
    positions = np.arange(len(doc_words) - len(phrase) + 1 if len(phrase) else 0)
    for i, word in enumerate(phrase):
        positions = positions[doc_words[positions + i] == word]
        if not len(positions):
            break
    return positions


def _match_question_and_answer(
    doc_words: np.ndarray,
    question: np.ndarray,
    answer: np.ndarray,
    config: ContaminationConfig,
) -> tuple[bool, bool]:
    """Return whether the document has the full question, and whether the full answer is nearby.

    A question shorter than ``ngram_words`` only counts if its answer also matches.
    """
    question_starts = _find_occurrences(question, doc_words)
    if not len(question_starts):
        return False, False
    answer_starts = _find_occurrences(answer, doc_words)
    window_starts = np.append(
        question_starts + len(question),
        question_starts - len(answer) - config.gap_words,
    )
    lo, hi = np.searchsorted(
        answer_starts, [window_starts, window_starts + config.gap_words + 1]
    )
    has_nearby_answer = bool((lo < hi).any())
    return has_nearby_answer or len(question) >= config.ngram_words, has_nearby_answer


def _verify_candidate(
    doc_words: np.ndarray,
    doc_ngrams: np.ndarray,
    shard: _IndexShard,
    item_idx: int,
    config: ContaminationConfig,
) -> tuple | None:
    """Return overlap metrics for a confirmed match, or None. ``doc_ngrams`` must be sorted."""
    item_words = shard.words[shard.bounds[item_idx] : shard.bounds[item_idx + 1]]
    ngram_size = config.ngram_words
    item_ngrams = _hash_ngrams(item_words, ngram_size)
    is_found = np.searchsorted(doc_ngrams, item_ngrams, "right") > np.searchsorted(
        doc_ngrams, item_ngrams
    )
    is_shared = np.convolve(is_found, np.ones(ngram_size, bool))
    run_boundaries = np.flatnonzero(np.diff(is_found, prepend=False, append=False))
    longest_run = (np.diff(run_boundaries)[::2] + ngram_size - 1).max(initial=0)

    question_size = shard.question_sizes[item_idx]
    part_masks = is_shared[:question_size], is_shared[question_size:]
    exact_matches = _match_question_and_answer(
        doc_words, item_words[:question_size], item_words[question_size:], config
    )
    for mask in compress(part_masks, exact_matches):
        mask[:] = True
        longest_run = max(longest_run, len(mask))
    overlaps = [mask.sum() / max(len(mask), 1) for mask in part_masks]
    min_shared_words = min(config.run_words, len(item_words))
    meets_min_overlap = (
        is_shared.sum() >= min_shared_words and max(overlaps) >= config.min_overlap
    )
    if any(exact_matches) or meets_min_overlap or longest_run >= min_shared_words:
        return *overlaps, is_shared.sum(), longest_run
    return None


def _search_shards(
    texts: DataFrame,
    read_shards: Callable[[], Iterable[_IndexShard]],
    config: ContaminationConfig,
    schema: str,
) -> DataFrame:
    metric_names = [column.split()[0] for column in _METRICS_SCHEMA.split(",")]

    def search_passages(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        words, offsets = _hash_words(batch["text"])
        for shard in read_shards():
            candidates = _retrieve_candidates(words, offsets, shard, config)
            matches = []
            for doc_idx, pairs in groupby(candidates, key=lambda pair: pair[0]):
                doc_words = words[offsets[doc_idx] : offsets[doc_idx + 1]]
                doc_ngrams = np.sort(_hash_ngrams(doc_words, config.ngram_words))
                for _, item_idx in pairs:
                    if overlap := _verify_candidate(
                        doc_words, doc_ngrams, shard, item_idx, config
                    ):
                        matches.append(
                            (doc_idx, item_idx, candidates[doc_idx, item_idx], *overlap)
                        )
            if matches:
                doc_indices, item_indices, *metrics = map(np.array, zip(*matches))
                ids = {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "item_id": shard.item_ids.take(item_indices),
                }
                yield ids | dict(zip(metric_names, metrics))

    return map_batches(texts, search_passages, schema)
