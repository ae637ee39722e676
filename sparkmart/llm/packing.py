"""Pack document pieces into few sequences using bulk-synchronous best-fit bin packing.

Each iteration range-sorts the unplaced pieces together with the gaps (free space) of the open
sequences by descending size. Matching then works like bracket matching, with gaps as opening and
pieces as closing brackets: each piece gets the smallest gap that fits and that no longer piece has
taken. A prefix sum across partitions gives each row its nesting depth, and adjacent rows at the
same depth form a match. Pieces competing for a gap are thus resolved by rank, and no task reads
more than one range partition. The gaps are then updated for the next iteration.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.scratch import ScratchSpace
from sparkmart.operators.frames import union_all


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of unplaced pieces and of gaps, indexed by size up to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> _SizeHistogram:
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in (
            state.groupBy(F.isnull("piece"), "size").count().collect()
        ):
            counts[int(is_gap), size] = count
        return cls(*counts)

    def sequences_lacking(self) -> int:
        """Return a lower bound on the new sequences needed, so opening that many wastes none.

        For each size, the pieces at least that long give one bound by total length and one by
        count. Pieces under half the longest are excluded: they are better used to fill leftover gaps.
        """
        sizes = np.arange(len(self.pieces))
        capacity, n_needed = sizes[-1], 0
        unplaced_sizes = np.flatnonzero(self.pieces)
        for size in unplaced_sizes[2 * unplaced_sizes >= unplaced_sizes[-1]]:
            pieces = self.pieces[size:]
            gaps = self.gaps[size:]
            length_bound = -((gaps - pieces) @ sizes[size:] // capacity)
            count_bound = -(
                (gaps @ (sizes[size:] // size) - pieces.sum()) // (capacity // size)
            )
            n_needed = max(n_needed, length_bound, count_bound)
        return int(n_needed)

    def seats(self) -> Column:
        """Return the slots per usable gap in this iteration: one, or as many pieces as surely fit.

        Slots per gap are capped at what is needed to place all pieces, which bounds the row count.
        """
        shortest, longest = np.flatnonzero(self.pieces)[[0, -1]].tolist()
        safe_slots = np.arange(len(self.gaps)) // longest
        cap = 1
        while (
            cap < safe_slots[-1]
            and self.gaps @ np.minimum(safe_slots, cap) < self.pieces.sum()
        ):
            cap *= 2
        n_slots = F.least(F.floor(F.col("size") / longest), F.lit(cap)).cast("int")
        return F.when(
            F.col("size") >= shortest, F.greatest(n_slots, F.lit(1))
        ).otherwise(0)


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row to a sequence, adding or replacing ``sequence_id`` and ``offset``.

    ``length`` must be between 1 and ``capacity``, or the job fails. Pieces are contiguous from
    offset 0. Ties are broken by a row hash, so the result does not depend on the partitioning.
    Duplicate rows are packed separately, and other columns may be null. All columns are shuffled
    in every iteration, so join wide ones afterwards.
    """
    scratch = ScratchSpace(pieces.sparkSession)
    spark = pieces.sparkSession
    length = F.col("length")
    error = F.raise_error(f"length must be from 1 to {capacity}")
    null_bigint = F.lit(None).cast("bigint")
    initial_state = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        F.when(length.between(1, capacity), length)
        .otherwise(error)
        .cast("bigint")
        .alias("size"),
        null_bigint.alias("sequence_id"),
        null_bigint.alias("offset"),
    )
    checkpoints = [scratch.store(initial_state)]
    n_opened = 0
    while True:
        state = checkpoints[-1].where("offset IS NULL")
        histogram = _SizeHistogram.of(state, capacity)
        if not histogram.pieces.any():
            break
        n_new = histogram.sequences_lacking()
        histogram.gaps[capacity] += n_new
        new_ids = spark.range(
            n_opened, n_opened + n_new, numPartitions=n_new // 1_000_000 + 1
        )
        n_opened += n_new
        empty_sequences = new_ids.toDF("sequence_id").withColumn(
            "size", F.lit(capacity)
        )
        state = state.unionByName(empty_sequences, allowMissingColumns=True)
        sorted_df = scratch.store(_range_sort_by_size(state, histogram.seats()))
        checkpoints.append(
            scratch.store(_apply_matches(_matched(_with_depth(sorted_df)), capacity))
        )
        scratch.drop(sorted_df)
    placed_df = union_all(checkpoints).where("offset IS NOT NULL")
    return placed_df.select("piece.*", "sequence_id", "offset")


def pack_with_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run ``pack_best_fit`` without ``ids`` and join them back, to avoid repeated shuffles."""
    keyed_df = pieces.withColumn("ids_key", F.unhex(F.sha2("ids", 256)))
    stored_df = ScratchSpace(pieces.sparkSession).store(keyed_df)
    ids_df = stored_df.select("ids_key", "ids").dropDuplicates(["ids_key"])
    return (
        pack_best_fit(stored_df.drop("ids"), capacity)
        .join(ids_df, "ids_key")
        .drop("ids_key")
    )


def build_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces`` and assemble the training sequences.

    Each row has a ``sequence_id``, the concatenated ``ids``, and the ``doc_id``, ``piece`` and
    ``offset`` of its ``members``. Token ids are shuffled only after packing is complete.
    """
    numbered_df = pieces.select("doc_id", "piece", "length", "ids")
    numbered_df = numbered_df.withColumn("number", F.monotonically_increasing_id())
    stored_df = ScratchSpace(pieces.sparkSession).store(numbered_df)
    placed_df = pack_best_fit(stored_df.select("number", "length"), capacity).join(
        stored_df, "number"
    )
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece")))
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return placed_df.groupBy("sequence_id").agg(
        ids.alias("ids"), members.alias("members")
    )


def _range_sort_by_size(state: DataFrame, n_slots: Column) -> DataFrame:
    """Sort pieces and gap slots by descending size, slots first, adding ``range`` and ``rank``."""
    is_piece = F.isnotnull("piece")
    copies = F.array_repeat(F.lit(0), F.when(is_piece, 1).otherwise(n_slots))
    df = state.select("*", F.posexplode(copies).alias("seat", "unused")).drop(
        "unused", "offset"
    )
    df = df.withColumn("tie", F.xxhash64("piece", "sequence_id"))
    sort_keys = [F.desc("size"), is_piece, "tie", "seat"]
    sorted_df = (
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).drop("tie")
    )
    position_cols = {
        "range": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    return sorted_df.withColumns(position_cols)


def _with_depth(sorted_df: DataFrame) -> DataFrame:
    """Add the nesting ``depth``, from a prefix sum of slots minus pieces across partitions."""
    is_piece = F.isnotnull("piece").cast("int")
    range_totals = dict(
        sorted_df.groupBy("range").agg(F.sum(1 - 2 * is_piece)).collect()
    )
    offsets = accumulate(
        (range_totals.get(i, 0) for i in range(max(range_totals))), initial=0
    )
    window = (
        Window.partitionBy("range")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.lit(np.array([*offsets]))[F.col("range")] + F.sum(
        1 - 2 * is_piece
    ).over(window)
    return sorted_df.withColumn("depth", prefix_sum + is_piece)


def _matched(df: DataFrame) -> DataFrame:
    """Assign each piece the preceding slot's sequence. A depth has at most two rows per size."""
    previous_id = F.lag("sequence_id").over(Window.partitionBy("depth").orderBy("rank"))
    return df.withColumn("sequence_id", F.coalesce("sequence_id", previous_id))


def _apply_matches(df: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: matched pieces with offsets, unplaced pieces and remaining gaps."""
    is_piece = F.isnotnull("piece")
    unmatched_key = F.when(F.isnull("sequence_id"), F.col("rank"))
    window = Window.partitionBy("sequence_id", "apart").orderBy("rank")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    gap_delta = F.when(is_piece, -F.col("size")).otherwise(F.col("size"))
    members = df.where("seat = 0").withColumn("apart", unmatched_key)
    return members.select(
        "piece",
        F.when(is_piece, F.col("size"))
        .otherwise(F.sum(gap_delta).over(full_window))
        .alias("size"),
        "sequence_id",
        F.when(
            is_piece & F.isnull("apart"),
            capacity - F.sum(gap_delta).over(running_window) - members["size"],
        ).alias("offset"),
    ).where("size > 0")
