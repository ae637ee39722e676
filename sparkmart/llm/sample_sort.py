"""A distributed sample sort that assigns a global rank to every record of every block.

Each block's records are range-partitioned into buckets by splitters, each bucket is sorted in one
task, and the ranks are shuffled back. Records are deduplicated per block before the shuffle.

Every task receives all splitters, so their number is capped. If that makes the buckets too large
for one task, each bucket is split into parts using splitters local to that bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.arrays import (
    sizes_to_offsets,
    differs_from_previous,
    hash_int_columns,
    offsets_to_segment_ids,
    sort_with_indices,
)
from sparkmart.llm.batches import (
    ColumnBatch,
    ddl_to_arrow_schema,
    to_binary_array,
    from_binary_array,
    map_batches,
    map_blocks,
    map_cogroups,
    pack,
    pack_by_address,
    unpack,
)
from sparkmart.llm.scratch import ScratchSpace

Fields = Sequence[np.ndarray]

_SAMPLES_PER_BUCKET = 64
_RESPONSE_SCHEMA = "block bigint, bucket bigint, part bigint, places binary, n_ranks bigint, ranks binary"


@dataclass(frozen=True)
class StringBlocks:
    """Integer strings stored as rows of ``block`` and packed ``symbols``, each at most ``largest``.

    Zero is reserved as the separator between strings within a block.
    """

    blocks: DataFrame
    largest: int


@dataclass(frozen=True)
class RecordSpec:
    """Specification of the records to sort.

    ``of_block`` converts a block's arrays into one array per field, with values up to ``largest``.
    A record with a zero field is invalid. ``ranks`` computes 0-based dense ranks for any records.
    """

    of_block: Callable[..., Fields]
    largest: Sequence[int]
    ranks: Callable[..., np.ndarray]

    @property
    def types(self) -> dict[str, np.dtype]:
        """The column name and smallest sufficient dtype of each field."""
        return {
            f"field_{i}": np.min_scalar_type(maximum)
            for i, maximum in enumerate(self.largest)
        }

    @property
    def ddl(self) -> str:
        """The DDL schema of a table with one record per row."""
        return ", ".join(f"{name} bigint" for name in self.types)

    def in_rows(self, table: pa.Table) -> Fields:
        """Extract the field arrays from a table with one record per row."""
        return [
            table[name].to_numpy().astype(dtype) for name, dtype in self.types.items()
        ]

    def in_parcels(self, table: pa.Table | pa.RecordBatch) -> Fields:
        """Extract the field arrays from request rows that each hold many packed records."""
        return [
            from_binary_array(table[name], dtype)[0]
            for name, dtype in self.types.items()
        ]

    def splitters(self, sample: pa.Table) -> pa.Table:
        """Sort a sample and select evenly spaced rows as splitters."""
        order = np.argsort(self.ranks(*self.in_rows(sample)))
        return sample.take(order[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET])

    def at(
        self, fields: Fields, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, Fields]:
        """Return a validity mask for the records at ``indices``, and the valid records' fields."""
        fields = [field[indices] for field in fields]
        is_valid = np.logical_and.reduce([field != 0 for field in fields])
        dtypes = self.types.values()
        return is_valid, [
            f[is_valid].astype(t, copy=False) for f, t in zip(fields, dtypes)
        ]


@dataclass(frozen=True)
class SampleSort:
    """Sorts up to ``n_records`` records, with about ``bucket_size`` records per task."""

    scratch: ScratchSpace
    n_records: int
    bucket_size: int
    max_buckets: int = 30_000

    def rank(
        self, blocks: DataFrame, spec: RecordSpec, mark_ties: bool = False
    ) -> StringBlocks:
        """Return each block as the string of its records' 1-based ranks; invalid records get 0.

        ``blocks`` has a ``block`` column followed by packed arrays. With ``mark_ties``, a record
        instead gets 1 if it has a duplicate, and 0 otherwise.
        """
        n_parts = self.n_records // (self.bucket_size * self.max_buckets) + 1
        stride = max(self.bucket_size // _SAMPLES_PER_BUCKET, 1)
        requests = _partition_into_buckets(
            blocks, spec, _sample_splitters(blocks, spec, stride * n_parts)
        )
        temp_tables = []
        if n_parts > 1:
            temp_tables.append(self.scratch.store(requests))
            requests = _split_buckets(temp_tables[0], spec, stride, n_parts)
        temp_tables.append(self.scratch.store(_rank_buckets(requests, spec, mark_ties)))
        responses = temp_tables[-1]
        responses = (
            _combine_bucket_parts(responses)
            if n_parts > 1
            else responses.withColumn("base", F.lit(0))
        )
        sizes = dict(responses.select("bucket", "n_ranks").distinct().collect())
        offsets = sizes_to_offsets(
            [sizes.get(bucket, 0) for bucket in range(max(sizes, default=0) + 1)]
        )
        ranked_df = self.scratch.store(_scatter_ranks_to_blocks(responses, offsets))
        self.scratch.drop(*temp_tables)
        return StringBlocks(ranked_df, max(int(offsets[-1]), 1))


def _sample_splitters(blocks: DataFrame, spec: RecordSpec, stride: int) -> Fields:
    """Choose the bucket boundaries by sampling records at a rate of ``1 / stride``."""

    def sample_block(block: int, *packed_arrays: bytes) -> Iterator[ColumnBatch]:
        fields = spec.of_block(*map(unpack, packed_arrays))
        rng = np.random.default_rng(block)
        size = len(fields[0])
        indices = rng.integers(size, size=rng.binomial(size, 1 / stride))
        yield dict(zip(spec.types, spec.at(fields, indices)[1]))

    sample = map_blocks(blocks, sample_block, spec.ddl).toArrow()
    return spec.in_rows(spec.splitters(sample))


def _assign_slots(fields: Fields) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's slot, shared only by equal records, and one record index per slot."""
    size = len(fields[0])
    order, _ = sort_with_indices(hash_int_columns(*fields) >> size.bit_length())
    is_slot_start = differs_from_previous(*[field[order] for field in fields])
    slots = np.empty(size, np.int64)
    slots[order] = np.cumsum(is_slot_start) - 1
    return slots, order[is_slot_start]


def _partition_into_buckets(
    blocks: DataFrame, spec: RecordSpec, splitters: Fields
) -> DataFrame:
    """Pack each block's records into one request per target bucket, plus an index row.

    The index row has no records and passes through an arbitrary bucket. Its ``places`` map each
    position in the block to the 1-based position at which that record was sent.
    """
    n_splitters = len(splitters[0])

    def build_requests(block: int, *packed_arrays: bytes) -> Iterator[ColumnBatch]:
        is_valid, fields = spec.at(
            spec.of_block(*map(unpack, packed_arrays)), slice(None)
        )
        slots, first_indices = _assign_slots(fields)
        fields = [field[first_indices] for field in fields]
        ranks = spec.ranks(*map(np.concatenate, zip(splitters, fields)))
        order, sorted_ranks = sort_with_indices(ranks[n_splitters:])
        batch = pack_by_address(
            np.searchsorted(ranks[:n_splitters], sorted_ranks.view(np.int64)),
            is_repeated=(np.bincount(slots) > 1)[order],
            **{name: field[order] for name, field in zip(spec.types, fields)},
        )
        n_requests = len(batch["address"])
        yield batch | {
            "block": np.full(n_requests, block),
            "places": pa.nulls(n_requests),
        }

        slot_positions = np.empty(len(order), np.uint32)
        slot_positions[order] = np.arange(1, len(order) + 1)
        positions = np.zeros(len(is_valid), np.uint32)
        positions[is_valid] = slot_positions[slots]
        index_row = {
            "address": [block % (n_splitters + 1)],
            "block": [block],
            "places": [pack(positions)],
        }
        yield dict.fromkeys(batch, [b""]) | index_row

    payload_ddl = ", ".join(
        f"{name} binary" for name in ["places", "is_repeated", *spec.types]
    )
    requests = map_blocks(
        blocks, build_requests, f"address bigint, block bigint, {payload_ddl}"
    )
    return requests.withColumn("part", F.lit(0).cast("bigint"))


def _split_buckets(
    requests: DataFrame, spec: RecordSpec, stride: int, n_parts: int
) -> DataFrame:
    """Split each request, whose records are already sorted, at its bucket's part boundaries."""

    def sample_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        _, offsets = from_binary_array(batch["is_repeated"], bool)
        fields = spec.in_parcels(batch)
        row_ids = offsets_to_segment_ids(offsets)
        is_sampled = (
            hash_int_columns(batch["block"].to_numpy()[row_ids], *fields) % stride == 0
        )
        sample = {name: field[is_sampled] for name, field in zip(spec.types, fields)}
        yield sample | {"address": batch["address"].take(row_ids[is_sampled])}

    def split_requests(group: pa.Table, splitters: pa.Table) -> ColumnBatch:
        is_repeated, offsets = from_binary_array(group["is_repeated"], bool)
        fields = spec.in_parcels(group)
        row_ids = offsets_to_segment_ids(offsets)
        ranks = spec.ranks(*map(np.concatenate, zip(spec.in_rows(splitters), fields)))
        part_ids = np.searchsorted(
            np.sort(ranks[: len(splitters)]), ranks[len(splitters) :]
        )
        starts = np.flatnonzero(differs_from_previous(row_ids, part_ids))
        payload = zip(["is_repeated", *spec.types], [is_repeated, *fields])
        return {
            **{
                n: group[n].take(row_ids[starts])
                for n in ("address", "block", "places")
            },
            **{
                name: to_binary_array(values, np.append(starts, len(part_ids)))
                for name, values in payload
            },
            "part": part_ids[starts],
        }

    records_df = requests.where("places IS NULL")
    ddl = f"address bigint, {spec.ddl}"
    samples = map_batches(records_df, sample_batch, ddl).groupBy("address")
    splitters_df = samples.applyInArrow(lambda sample: spec.splitters(sample), ddl)
    first_task = F.col("address") * n_parts
    salted_df = records_df.withColumn(
        "task", first_task + F.pmod(F.xxhash64("block"), F.lit(n_parts))
    )
    replicated_df = splitters_df.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + n_parts - 1))
    )
    split_df = map_cogroups(
        salted_df,
        replicated_df,
        "task",
        split_requests,
        requests.schema.toNullable().toDDL(),
    )
    return split_df.unionByName(requests.where("places IS NOT NULL"))


def _combine_bucket_parts(responses: DataFrame) -> DataFrame:
    """Set ``n_ranks`` to the bucket total and add ``base``, the part's offset in its bucket."""
    window = Window.partitionBy("bucket")
    size = F.col("n_ranks")
    sums = {
        "base": F.sum(size).over(window.orderBy("part")) - size,
        "n_ranks": F.sum(size).over(window),
    }
    parts = responses.select("bucket", "part", size).distinct().withColumns(sums)
    return responses.drop("n_ranks").join(parts, ["bucket", "part"])


def _rank_buckets(requests: DataFrame, spec: RecordSpec, mark_ties: bool) -> DataFrame:
    schema = ddl_to_arrow_schema(_RESPONSE_SCHEMA)

    def rank_bucket(bucket: pa.Table) -> pa.Table:
        response = {
            "bucket": bucket["address"],
            **{n: bucket[n] for n in ("block", "part", "places")},
        }
        is_repeated, offsets = from_binary_array(bucket["is_repeated"], bool)
        ranks = spec.ranks(*spec.in_parcels(bucket)) + 1
        n_ranks = np.full(len(bucket), 0 if mark_ties else ranks.max(initial=0))
        if mark_ties:
            ranks = is_repeated | (np.bincount(ranks) > 1)[ranks]
        packed_ranks = to_binary_array(ranks.astype(np.uint32), offsets)
        return pa.table(response | {"n_ranks": n_ranks, "ranks": packed_ranks}, schema)

    return requests.groupBy("address", "part").applyInArrow(
        rank_bucket, _RESPONSE_SCHEMA
    )


def _scatter_ranks_to_blocks(
    responses: DataFrame, bucket_offsets: np.ndarray
) -> DataFrame:
    def scatter_ranks(group: pa.Table) -> pa.Table:
        group = group.sort_by([("bucket", "ascending"), ("part", "ascending")])
        local_ranks, offsets = from_binary_array(group["ranks"], np.uint32)
        buckets, part_offsets = (group[name].to_numpy() for name in ("bucket", "base"))
        rank_offsets = np.repeat(
            bucket_offsets[buckets] + part_offsets, np.diff(offsets)
        )
        ranks = np.append(0, rank_offsets + local_ranks).astype(
            np.min_scalar_type(bucket_offsets[-1])
        )
        symbols = ranks[unpack(group["places"].drop_null()[0].as_py())]
        return pa.table({"block": group["block"][:1], "symbols": [pack(symbols)]})

    return responses.groupBy("block").applyInArrow(
        scatter_ranks, "block bigint, symbols binary"
    )
