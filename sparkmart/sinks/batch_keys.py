"""Split stored rows by whether they match a batch's keys, without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from sparkmart.operators.matching import broadcast_filter_join, semi_join, anti_join
from sparkmart.operators.skew import DEFAULT_SKEW_CONFIG
from sparkmart.sinks.commits import WriteResult
from sparkmart.sinks.table import Table

# Session config for the maximum batch size, in rows, at which keys are still broadcast.
MAX_BROADCAST_KEYS = "spark.sparkmart.maxBroadcastKeys"
_DEFAULT_MAX_KEYS = 2_000_000


@dataclass(frozen=True)
class BatchKeys:
    """The join keys of a batch and the target ``partitions`` that its rows belong to.

    Keys of a small batch are broadcast, so stored rows are filtered without a shuffle. Larger
    batches use a shuffle join. Both strategies write the same rows.
    """

    table: Table
    key: Sequence[str]
    keys: DataFrame
    partitions: set[str]
    are_few: bool

    @classmethod
    def of(
        cls, table: Table, batch: DataFrame, key: Sequence[str] | None = None
    ) -> BatchKeys:
        """Build from a batch, which should be cached because this counts its rows.

        ``key`` defaults to the table's key.
        """
        key = key or table.spec.key
        row_counts = table.rows_per_partition(batch)
        limit = int(table.spark.conf.get(MAX_BROADCAST_KEYS, str(_DEFAULT_MAX_KEYS)))
        return cls(
            table,
            key,
            batch.select(*key),
            set(row_counts),
            sum(row_counts.values()) <= limit,
        )

    def stored_rows(self) -> DataFrame:
        """Read the current table rows that match the batch keys."""
        scan_partitions = self.partitions if self._decide_partition else None
        return self.within(self.table.read(scan_partitions))

    def partitions_holding(self, condition: Column | None = None) -> set[str]:
        """Return the stored partitions that may contain matching rows satisfying ``condition``."""
        if self._decide_partition:
            return self.partitions & self.table.partitions
        matched_df = (
            self.stored_rows()
            if condition is None
            else self.stored_rows().where(condition)
        )
        return set(self.table.rows_per_partition(matched_df))

    def within(self, stored: DataFrame) -> DataFrame:
        """Return the rows of ``stored`` that match the batch keys, using a semi join."""
        if self.are_few:
            return broadcast_filter_join(stored, self.keys, self.key, "left_semi")
        return semi_join(stored, self.keys, self.key)

    def stage_instead(
        self, df: DataFrame, stored: DataFrame, condition: Column | None = None
    ) -> WriteResult:
        """Stage ``stored``, replacing rows that match the keys and ``condition`` with ``df``."""
        if self.are_few:
            retained_df = broadcast_filter_join(
                stored, self.keys, self.key, "left_anti", condition
            )
            return self.table.stage(df, retained_df)
        skew_config = (
            None if set(self.key) == set(self.table.spec.key) else DEFAULT_SKEW_CONFIG
        )
        unmatched_df = anti_join(stored, self.keys, self.key, condition, skew_config)
        return self.table.stage(df.unionByName(unmatched_df))

    @property
    def _decide_partition(self) -> bool:
        partitioning = self.table.spec.partitioning
        return partitioning is None or partitioning.source in self.key
