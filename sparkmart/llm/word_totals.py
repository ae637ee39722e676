"""Per-word Pitman-Yor seating statistics and the parent restaurant shared by all contexts.

Words are range-partitioned by hash, with one row per range. Chunks and shards store their words in
ascending order, so each exchanges one contiguous slice with each range, and a frequent word is
shuffled only once per sender.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.batches import (
    ColumnBatch,
    ddl_to_arrow_schema,
    to_binary_array,
    from_binary_array,
    map_blocks,
    map_cogroups,
    pack,
    pack_by_address,
    unpack,
)
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.seating import (
    PitmanYorParams,
    sample_table_counts,
    deterministic_uniforms,
)
from sparkmart.operators.frames import union_all

_PER_WORD_COLUMNS = ("counts", "context_tables", "customers", "tables")
_TOTAL_COLUMNS = ("n_words", "n_tokens", "n_customers", "n_tables")
_RANGE_SCHEMA = ", ".join(
    ["address bigint, words binary"]
    + [f"{name} binary" for name in _PER_WORD_COLUMNS]
    + [f"{name} bigint" for name in _TOTAL_COLUMNS]
)


@dataclass(frozen=True)
class WordTotals:
    """Each training word's frequency, context table count, and parent customer and table counts.

    ``n_words``, ``n_tokens``, ``n_customers`` and ``n_tables`` are totals across all ranges.
    """

    ranges: DataFrame
    n_ranges: int
    n_words: int
    n_tokens: int
    n_customers: int
    n_tables: int

    @classmethod
    def counted(
        cls, chunks: DataFrame, n_ranges: int, scratch: ScratchSpace
    ) -> WordTotals:
        """Build the initial state, with one table per token and one parent table per word."""
        schema = ddl_to_arrow_schema(_RANGE_SCHEMA)

        def count_words(messages: pa.Table) -> pa.Table:
            words, indices = np.unique(
                from_binary_array(messages["words"], np.int64)[0], False, True
            )
            counts = np.bincount(
                indices, from_binary_array(messages["counts"], np.int64)[0]
            )
            words = words[counts > 0]
            counts = counts[counts > 0].astype(np.int64)
            state = [counts, counts, counts, np.ones_like(counts)]
            return pa.table(
                _build_range_row(messages["address"][:1], words, *state), schema
            )

        partitioned = _partition_by_word_range(
            chunks.select("chunk", "words", "counts"), n_ranges
        )
        ranges = partitioned.groupBy("address").applyInArrow(count_words, _RANGE_SCHEMA)
        return cls._stored(ranges, n_ranges, scratch)

    def reseated(
        self,
        seating: DataFrame,
        params: PitmanYorParams,
        seed: int,
        scratch: ScratchSpace,
    ) -> WordTotals:
        """Aggregate a new context seating by word and resample the parent's table counts.

        Each training token appears once as a customer and once as a context. In either role, a
        word's table count is therefore its frequency minus the customers at existing tables.
        """
        new_table_weight = (params.strength + params.discount * self.n_tables) / (
            self.n_words + 1
        )

        def resample_range(previous: pa.Table, messages: pa.Table) -> ColumnBatch:
            words, _ = from_binary_array(previous["words"], np.int64)
            counts = unpack(previous["counts"][0].as_py()).astype(np.int64)
            indices = pc.index_in(
                from_binary_array(messages["words"], np.int64)[0], pa.array(words)
            )
            context_tables = counts.copy()
            customers = counts.copy()
            for tables, name in (
                (context_tables, "joined_after"),
                (customers, "joined_for"),
            ):
                np.subtract.at(
                    tables,
                    indices.to_numpy(),
                    from_binary_array(messages[name], np.int64)[0],
                )
            weights = np.full(len(words), new_table_weight)
            uniforms = deterministic_uniforms(words, seed)
            tables = sample_table_counts(customers, weights, params.discount, uniforms)
            return _build_range_row(
                previous["address"], words, counts, context_tables, customers, tables
            )

        seating_counts = seating.select("shard", "words", "joined_after", "joined_for")
        partitioned = _partition_by_word_range(seating_counts, self.n_ranges)
        ranges = map_cogroups(
            self.ranges, partitioned, "address", resample_range, _RANGE_SCHEMA
        )
        return self._stored(ranges, self.n_ranges, scratch)

    @classmethod
    def _stored(
        cls, ranges: DataFrame, n_ranges: int, scratch: ScratchSpace
    ) -> WordTotals:
        stored = scratch.store(ranges)
        return cls(
            stored,
            n_ranges,
            *(n or 0 for n in stored.agg(*map(F.sum, _TOTAL_COLUMNS)).first()),
        )


def lookup_word_stats(
    blocks: DataFrame, key: str, states: Sequence[WordTotals], params: PitmanYorParams
) -> DataFrame:
    """Return packed statistics for each block's ``words``, to decode with ``unpack_word_stats``."""
    parent_totals = [(state.n_customers, state.n_tables) for state in states]
    n_outcomes = states[0].n_words + 1

    def lookup_range(rows: pa.Table, requests: pa.Table) -> ColumnBatch:
        rows = rows.sort_by("state")
        words, _ = from_binary_array(rows["words"][:1], np.int64)
        new_table_weights, parent_probs = np.zeros((2, len(words) + 1))
        for state_idx, (n_customers, n_tables) in enumerate(parent_totals):
            # Append a zero entry for out-of-vocabulary words.
            counts, context_tables, customers, tables = (
                np.append(unpack(rows[name][state_idx].as_py()).astype(np.int64), 0)
                for name in _PER_WORD_COLUMNS
            )
            base_mass = (params.strength + params.discount * n_tables) / n_outcomes
            discounted = customers - params.discount * tables
            parent_probs += (
                (discounted + base_mass)
                / (params.strength + n_customers)
                / len(parent_totals)
            )
            new_table_weights += (
                params.strength + params.discount * context_tables
            ) / len(parent_totals)
        requested_words, offsets = from_binary_array(requests["words"], np.int64)
        indices = (
            pc.index_in(requested_words, pa.array(words))
            .fill_null(len(words))
            .to_numpy()
        )
        return {
            key: requests["sender"],
            "address": requests["address"],
            "counts": to_binary_array(counts[indices], offsets),
            "opening": to_binary_array(
                new_table_weights.astype(np.float32)[indices], offsets
            ),
            "parent": to_binary_array(
                parent_probs.astype(np.float32)[indices], offsets
            ),
        }

    ranges = union_all(
        s.ranges.withColumn("state", F.lit(i)) for i, s in enumerate(states)
    )
    partitioned = _partition_by_word_range(
        blocks.select(key, "words"), states[0].n_ranges
    )
    ddl = f"{key} bigint, address bigint, counts binary, opening binary, parent binary"
    return map_cogroups(ranges, partitioned, "address", lookup_range, ddl)


def unpack_word_stats(packed_stats: pa.Table) -> list[np.ndarray]:
    """Return the count, context new-table weight and parent probability of each word in a block.

    The weight and probability are averaged over the states passed to ``lookup_word_stats``.
    """
    ordered = packed_stats.sort_by("address")
    dtypes = {"counts": np.int64, "opening": np.float32, "parent": np.float32}
    return [
        from_binary_array(ordered[name], dtype)[0].astype(float)
        for name, dtype in dtypes.items()
    ]


def _partition_by_word_range(blocks: DataFrame, n_ranges: int) -> DataFrame:
    """Split blocks by hash range. Expects an id, ascending ``words``, then any per-word arrays."""
    array_cols = blocks.columns[1:]

    def partition_block(block_id: int, *arrays: pa.Array) -> Iterator[ColumnBatch]:
        fields = {name: values.to_numpy() for name, values in zip(array_cols, arrays)}
        messages = pack_by_address(
            ((fields["words"] >> 32) + 2**31) * n_ranges >> 32, **fields
        )
        yield messages | {"sender": np.full(len(messages["address"]), block_id)}

    payload_ddl = ", ".join(f"{name} binary" for name in array_cols)
    return map_blocks(
        blocks, partition_block, f"address bigint, sender bigint, {payload_ddl}"
    )


def _build_range_row(
    address: pa.ChunkedArray, words: np.ndarray, *word_stats: np.ndarray
) -> ColumnBatch:
    counts, _, customers, tables = word_stats
    totals = len(words), counts.sum(), customers.sum(), tables.sum()
    fields = zip(
        [*_PER_WORD_COLUMNS, *_TOTAL_COLUMNS], [*map(pack, word_stats), *totals]
    )
    return {
        "address": address,
        "words": [words.tobytes()],
        **{name: [value] for name, value in fields},
    }
