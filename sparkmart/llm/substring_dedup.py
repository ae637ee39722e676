"""Exact substring deduplication using a distributed suffix array.

A window is a substring of ``min_bytes`` bytes within one text. Sorting one suffix per byte would
shuffle about 100 times the corpus size, so two lossless steps reduce the input first:

1. Identical texts are deduplicated.
2. Each window is assigned an anchor (minimizer): the minimum hash of its shorter substrings.
   Identical windows share an anchor, so a window whose anchor occurs nowhere else is unique and
   can be skipped.

The suffixes of the remaining windows are sorted by ``difference_cover.rank_suffixes``. It compares
bytes rather than hashes, so hash collisions add work but never affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.arrays import (
    GOLDEN_GAMMA,
    differs_from_previous,
    sliding_window_reduce,
)
from sparkmart.llm.batches import (
    ColumnBatch,
    to_list_array,
    get_bytes_and_offsets,
    map_batches,
    map_blocks,
    map_partitions,
    pack,
    unpack,
)
from sparkmart.llm.difference_cover import rank_suffixes
from sparkmart.llm.joins import skew_join_aggregate
from sparkmart.llm.sample_sort import SampleSort, StringBlocks
from sparkmart.llm.scratch import ScratchSpace

_SCAN_BYTES = 1 << 15
_BLOCKS_PER_TASK = 4
# Passages that share an anchor are aligned to the same difference cover phase, three levels deep.
# Their common suffixes then produce identical records, which are shuffled only once per block.
_PHASES = 27


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte of ``text`` covered by a repeated substring of ``min_bytes`` bytes.

    All occurrences are removed, including overlapping ones within a text. Matches never cross text
    boundaries. Every input row is returned with these three columns added or replaced:

    - ``removed``: the maximal removed byte ranges ``(start, end)``, in order
    - ``kept``: the remaining bytes
    - ``kept_text``: the remaining bytes as text, with partial UTF-8 characters dropped

    Null text is treated as empty. Ids are ignored, so a repeated row counts as a duplicate too.
    ``block_bytes`` controls task size and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    scratch = ScratchSpace(docs.sparkSession)
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(_digest(content).alias("digest"), content.alias("content"))

    distinct_texts = scratch.store(_deduplicate_with_anchors(texts, min_bytes))
    metadata = scratch.store(distinct_texts.drop("anchors"))
    candidates = scratch.store(
        _find_candidate_runs(distinct_texts).join(metadata, "text_number")
    )
    scratch.drop(distinct_texts)
    with_text = candidates.join(texts.dropDuplicates(["digest"]), "digest")
    passages = scratch.store(_extract_passages(with_text, min_bytes, block_bytes))
    scratch.drop(candidates)

    repeated_spans = _find_repeated_spans(passages, min_bytes, block_bytes, scratch)
    spans_by_text = repeated_spans.groupBy("text_number").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.col("n_bytes").alias("end"))
    )
    spans = (
        F.when(F.col("copies") > 1, full_span).otherwise(F.col("spans")).alias("spans")
    )
    removals = (
        metadata.join(spans_by_text, "text_number", "left")
        .select("digest", spans)
        .dropna()
    )
    removals = scratch.store(
        removals.select("digest", _merge_spans(F.col("spans")).alias("spans"))
    )
    scratch.drop(metadata, repeated_spans)

    keyed_docs = docs.select(
        F.struct("*").alias("row"), _digest(content).alias("digest")
    )
    return _remove_spans(keyed_docs.join(removals, "digest", "left"), docs.columns)


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _deduplicate_with_anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Deduplicate texts of at least ``min_bytes`` bytes, adding an id and anchor runs to each."""

    def find_anchors(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        data, offsets = get_bytes_and_offsets(batch["content"])
        scans = [
            _find_anchor_runs(data, offsets, start, min_bytes)
            for start in range(0, len(data) - min_bytes + 1, _SCAN_BYTES)
        ]
        text_idx, *fields = map(np.concatenate, zip(*scans))
        runs = pa.StructArray.from_arrays(
            fields, ["anchor", "first", "windows", "place", "recurs"]
        )
        yield {
            "digest": batch["digest"],
            "n_bytes": np.diff(offsets),
            "anchors": to_list_array(
                runs, np.searchsorted(text_idx, np.arange(len(offsets)))
            ),
        }

    run_ddl = "anchor bigint, first int, windows int, place int, recurs boolean"
    with_anchors = map_batches(
        texts.where(F.length("content") >= min_bytes),
        find_anchors,
        f"digest binary, n_bytes int, anchors array<struct<{run_ddl}>>",
    )
    distinct_texts = with_anchors.groupBy("digest", "n_bytes").agg(
        F.count("*").alias("copies"), F.first("anchors").alias("anchors")
    )
    return distinct_texts.withColumn("text_number", F.monotonically_increasing_id())


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, scan_start: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows that share an anchor in the next ``_SCAN_BYTES`` windows of a batch.

    Return parallel arrays with each run's text index, anchor, start offset in the text, window
    count, anchor offset from the run start, and whether the anchor recurs within the run.
    """

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left ^ left >> 29) * GOLDEN_GAMMA + right + 1) * GOLDEN_GAMMA

    anchor_bytes = (min_bytes + 1) // 2
    hashes_per_window = min_bytes - anchor_bytes + 1
    chunk = data[scan_start : scan_start + _SCAN_BYTES + min_bytes - 1].astype(
        np.uint64
    )
    hashes = sliding_window_reduce(combine_hashes, chunk, anchor_bytes)
    # Pack positions into the low bits to recover the minimum hash's first and last occurrence.
    pos_mask = (1 << (_SCAN_BYTES + hashes_per_window).bit_length()) - 1
    packed = (hashes | pos_mask) - pos_mask + np.arange(len(hashes), dtype=np.uint64)
    leftmost = sliding_window_reduce(np.minimum, packed, hashes_per_window)
    rightmost = (
        sliding_window_reduce(np.minimum, packed ^ pos_mask, hashes_per_window)
        ^ pos_mask
    )

    is_run_start = differs_from_previous(leftmost | pos_mask)
    in_scan = slice(
        *np.searchsorted(offsets, [scan_start, scan_start + len(is_run_start)])
    )
    is_run_start[offsets[in_scan] - scan_start] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, starts + scan_start, "right") - 1
    ends = np.append(starts[1:], len(is_run_start))
    ends = np.minimum(ends, offsets[text_idx + 1] - scan_start - min_bytes + 1)
    text_idx, starts, ends = (
        values[starts < ends] for values in (text_idx, starts, ends)
    )
    anchor_positions = (leftmost[starts] & pos_mask).astype(np.int64)
    return (
        text_idx,
        (leftmost[starts] | pos_mask).view(np.int64),
        (starts + scan_start - offsets[text_idx]).astype(np.int32),
        (ends - starts).astype(np.int32),
        (anchor_positions - starts).astype(np.int32),
        leftmost[starts] != rightmost[ends - 1],
    )


def _find_candidate_runs(distinct_texts: DataFrame) -> DataFrame:
    """Return the sorted runs of potentially duplicated windows for each text."""
    runs = distinct_texts.select("text_number", F.inline("anchors"))
    occurrences = F.sum(F.col("recurs").cast("int") + 1)
    repeated_anchors = (
        runs.groupBy("anchor").agg(occurrences.alias("places")).where("places > 1")
    )
    run = F.struct("first", "windows", "anchor", "place")
    candidates = skew_join_aggregate(runs, repeated_anchors, "anchor", "left_semi")
    return candidates.groupBy("text_number").agg(
        F.sort_array(F.collect_list(run)).alias("runs")
    )


def _extract_passages(
    candidates: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Extract passages of consecutive candidate windows. Each window is in only one passage."""

    def extract_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        data, offsets = get_bytes_and_offsets(batch["content"])
        text_idx = batch["runs"].value_parent_indices().to_numpy()
        run_start, n_windows, anchor, anchor_offset = (
            f.to_numpy() for f in batch["runs"].flatten().flatten()
        )
        is_passage_start = differs_from_previous(
            text_idx, run_start // max(block_bytes // 4, 1)
        )
        is_passage_start[1:] |= run_start[1:] != (run_start + n_windows)[:-1]
        first_runs = np.flatnonzero(is_passage_start)
        min_runs = np.lexsort((anchor.view(np.uint64), np.cumsum(is_passage_start)))[
            first_runs
        ]
        starts = offsets[text_idx[first_runs]] + run_start[first_runs]
        ends = starts + np.add.reduceat(n_windows, first_runs) + min_bytes - 1
        yield {
            "anchor": anchor[min_runs],
            "text_number": batch["text_number"].take(text_idx[first_runs]),
            "start": run_start[first_runs],
            "place": (run_start + anchor_offset)[min_runs] - run_start[first_runs],
            "content": [data[start:end].tobytes() for start, end in zip(starts, ends)],
        }

    ddl = "anchor bigint, text_number bigint, start int, place int, content binary"
    return map_batches(
        candidates.select("text_number", "runs", "content"), extract_batch, ddl
    )


def _pack_into_blocks(passages: DataFrame, n_bytes: int, block_bytes: int) -> DataFrame:
    """Concatenate passages into blocks, keeping passages with the same anchor adjacent."""

    def build_block(block_passages: list[dict]) -> ColumnBatch:
        symbols, offsets = [], []
        size = 0
        for passage in block_passages:
            padding = 1 + -(size + 1 + passage["place"]) % _PHASES
            content = np.frombuffer(passage["content"], np.uint8)
            symbols += [np.zeros(padding, np.uint16), content.astype(np.uint16) + 1]
            offsets.append(size + padding)
            size += padding + len(content)
        return {
            "symbols": [pack(np.concatenate(symbols))],
            "offsets": [offsets],
            "text_numbers": [[passage["text_number"] for passage in block_passages]],
            "starts": [[passage["start"] for passage in block_passages]],
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffer, size = [], 0
        for passage in (row for batch in batches for row in batch.to_pylist()):
            buffer.append(passage)
            size += len(passage["content"]) + _PHASES // 2
            if size >= block_bytes:
                yield build_block(buffer)
                buffer, size = [], 0
        if buffer:
            yield build_block(buffer)

    sort_keys = ["anchor", "text_number", "start"]
    n_partitions = n_bytes // (block_bytes * _BLOCKS_PER_TASK) + 1
    ordered = passages.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    ddl = "symbols binary, offsets array<int>, text_numbers array<bigint>, starts array<int>"
    blocks = map_partitions(ordered, pack_partition, ddl)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _find_repeated_spans(
    passages: DataFrame, min_bytes: int, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the byte span of each run of suffixes whose ``min_bytes`` prefix is duplicated."""

    def extract_spans(ranks: bytes, *layout: pa.Array) -> Iterator[ColumnBatch]:
        offsets, text_numbers, starts = (values.to_numpy() for values in layout)
        boundaries = np.flatnonzero(
            np.diff(unpack(ranks) > 0, prepend=False, append=False)
        )
        passage_idx = np.searchsorted(offsets, boundaries[::2], "right") - 1
        shift = starts[passage_idx] - offsets[passage_idx]
        yield {
            "text_number": text_numbers[passage_idx],
            "start": boundaries[::2] + shift,
            "end": boundaries[1::2] + shift + min_bytes - 1,
        }

    n_bytes = passages.agg(F.sum(F.length("content"))).first()[0] or 0
    blocks = scratch.store(_pack_into_blocks(passages, n_bytes, block_bytes))
    scratch.drop(passages)
    sorter = SampleSort(scratch, n_bytes, bucket_size=block_bytes // 2)
    strings = StringBlocks(blocks.select("block", "symbols"), largest=256)
    ties = rank_suffixes(strings, min_bytes, sorter, mark_ties=True).blocks
    joined = ties.hint("merge").join(blocks.drop("symbols"), "block").drop("block")
    spans = scratch.store(
        map_blocks(joined, extract_spans, "text_number bigint, start int, end int")
    )
    scratch.drop(blocks, ties)
    return spans


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    starts = F.filter(
        spans, lambda s, i: F.nvl(F.get(spans, i - 1).end < s.start, F.lit(True))
    )
    ends = F.filter(
        spans, lambda s, i: F.nvl(s.end < F.get(spans, i + 1).start, F.lit(True))
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end"))
    )


def _remove_spans(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Flatten ``row`` and derive ``removed``, ``kept`` and ``kept_text`` from ``spans``."""
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    rows = rows.select(
        "row", "spans", text.alias("text"), text.cast("binary").alias("content")
    )
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.length("content"))
    parts = F.zip_with(starts, ends, lambda a, b: F.substring("content", a + 1, b - a))
    # Decode as Latin-1 so the regex sees one character per byte. A partial UTF-8 character is
    # either continuation bytes at the start of a part or an incomplete sequence at its end.
    partial_utf8 = r"\A[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    latin1_parts = F.transform(parts, lambda part: F.decode(part, "ISO-8859-1"))
    trimmed_parts = F.transform(
        latin1_parts, lambda part: F.regexp_replace(part, partial_utf8, "")
    )

    def concat_parts(pieces: Column) -> Column:
        concatenated = F.encode(F.array_join(pieces, ""), "ISO-8859-1")
        return F.when(F.col("spans").isNull(), F.col("content")).otherwise(concatenated)

    new_cols = {
        "removed": F.coalesce("spans", F.array()),
        "kept": concat_parts(latin1_parts),
        "kept_text": concat_parts(trimmed_parts).cast("string"),
    }
    base_cols = [
        F.col("row")[name].alias(name)
        for name in columns
        if name.lower() not in new_cols
    ]
    return rows.select(
        *base_cols, *[value.alias(name) for name, value in new_cols.items()]
    )
