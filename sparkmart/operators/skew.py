"""Detect hot keys that are too large for one task and split their rows across tasks.

Detection only affects partitioning. Every row is processed either way, so a false negative or
false positive can hurt performance but never changes the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SkewConfig:
    """Settings for detecting and splitting hot keys.

    Each split holds about ``rows_per_piece`` rows. If the input would need more than
    ``piece_limit`` splits, the splits grow instead, so that limit bounds the data collected or
    broadcast regardless of input size. Keys needing fewer than ``min_pieces`` are not split.
    """

    rows_per_piece: int = 10_000
    min_pieces: int = 4
    max_pieces: int = 20_000
    pieces_per_partition: int = 16

    def piece_limit(self, spark: SparkSession) -> int:
        """Return ``max_pieces``, increased if needed so an unsplit key fits in one partition."""
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return max(self.max_pieces, self.pieces_per_partition * n_partitions)


DEFAULT_SKEW_CONFIG = SkewConfig()


@dataclass(frozen=True)
class HotKeys:
    """Hot keys, identified by a 64-bit hash to support any type, composite keys and nulls.

    ``pieces`` maps each key hash to its split count, and ``cuts`` holds the splits' lower bounds.
    """

    pieces: Mapping[int, int]
    cuts: DataFrame

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key_hash: Column,
        row_id: Sequence[str] | None,
        skew_config: SkewConfig,
        sort_key: Column | None = None,
    ) -> HotKeys:
        """Detect hot keys by sampling one in ``rows_per_piece`` rows, one split per sampled row.

        Sampling filters on the hash of ``row_id``. Catalyst pushes the filter below a deduplication
        on those columns, so detection takes one narrow scan instead of rerunning the plan. If rows
        may be exact duplicates, pass None as ``row_id`` to sample by position in the input.
        """
        row_hash = F.xxhash64(*(row_id or [F.monotonically_increasing_id()]))
        sample = df.where(
            F.pmod(row_hash, F.lit(skew_config.rows_per_piece)) == 0
        ).select(
            row_hash.alias("_draw"),
            key_hash.alias("_key_hash"),
            (row_hash if sort_key is None else sort_key).alias("_position"),
        )
        # Repartition into full partitions so the local limit drops rows before the single-task merge.
        limit = skew_config.piece_limit(df.sparkSession)
        bounded_sample = sample.repartition("_draw").orderBy("_draw").limit(limit)
        hot_df = (
            bounded_sample.groupBy("_key_hash")
            .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
            .where(F.size("_cuts") >= skew_config.min_pieces)
        )
        table = hot_df.toArrow()
        split_counts = dict(
            zip(table["_key_hash"].to_pylist(), map(len, table["_cuts"]), strict=True)
        )
        bounds = (
            df.sparkSession.createDataFrame(table, hot_df.schema)
            if split_counts
            else hot_df.limit(0)
        )
        return cls(split_counts, bounds)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains(self, key_hash: Column) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return key_hash.isin(*self.pieces)

    def salts(self, key_hash: Column) -> Column:
        """Return the salt count: a hot key's split count rounded up to a power of two, otherwise 1.

        Rounding keeps the expression to a few set lookups, regardless of the number of hot keys.
        """
        hashes_by_salt_count = defaultdict(list)
        for hot_hash, n_splits in self.pieces.items():
            hashes_by_salt_count[1 << (n_splits - 1).bit_length()].append(hot_hash)
        cases = [
            F.when(key_hash.isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    def with_slice(
        self, df: DataFrame, key_hash: Column, sort_key: Column
    ) -> DataFrame:
        """Add a ``_slice`` index to rows with hot keys.

        The index is the number of split boundaries at or below ``sort_key``, found by binary search.
        """
        hashed = df.withColumns({"_key_hash": key_hash, "_slice": F.lit(0)})
        sliced = hashed.join(F.broadcast(self.cuts), "_key_hash")
        for bit in reversed(range(max(self.pieces.values()).bit_length())):
            candidate = F.col("_slice") + (1 << bit)
            next_slice = F.when(F.get("_cuts", candidate - 1) <= sort_key, candidate)
            sliced = sliced.withColumn("_slice", next_slice.otherwise(F.col("_slice")))
        return sliced.drop(*self.cuts.columns)
