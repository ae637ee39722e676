"""Incrementally maintain an aggregate table without a full scan of its detail table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.frames import any_of, cached, conform_to_schema
from sparkmart.sinks.batch_keys import BatchKeys
from sparkmart.sinks.incremental import merge
from sparkmart.sinks.table import Table


@dataclass(frozen=True)
class AggregateTable:
    """A row ``count`` and exact ``sums`` over ``details``, grouped by the key of ``table``.

    Only detail rows that match the SQL predicate ``where`` are included.
    """

    table: Table
    details: Table
    count: str
    sums: Sequence[str] = ()
    where: str = "true"

    def merge(
        self, batch_df: DataFrame, newer_by: Sequence[str], run: int | None = None
    ) -> None:
        """Upsert a batch with one row per key into the detail table and update the aggregates.

        Subtracts the old values for the batch's keys, adds the new values, and merges only the
        groups with a net change. An updated row can therefore move between groups, and a group
        with no remaining rows is deleted.
        """
        if not self._are_current:
            merge(self.details, batch_df, None, newer_by=newer_by, run=run)
            self.catch_up()
            return
        with cached(batch_df):
            batch_keys = BatchKeys.of(self.details, batch_df)
            before_df = batch_keys.stored_rows()
            merge(self.details, batch_df, None, newer_by=newer_by, run=run)
            changed_df = self._changed_groups(before_df, batch_keys.stored_rows())
            is_empty = F.col(self.count) == 0
            merge(
                self.table,
                changed_df,
                None,
                delete_where=is_empty,
                run=self.details.version.number,
            )

    def catch_up(self) -> None:
        """Recompute all aggregates if they are missing or a job stopped between the two commits."""
        if not self._are_current:
            totals_df = self._added_up(
                self._contributions(self.details.read()), F.lit(True)
            )
            self.table.replace(totals_df, run=self.details.version.number)

    @property
    def _are_current(self) -> bool:
        return (
            self.details.exists
            and self.table.version.last_run == self.details.version.number
        )

    def _contributions(self, df: DataFrame) -> DataFrame:
        row_count = F.lit(1).cast("bigint").alias(self.count)
        return df.where(self.where).select(*self.table.spec.key, row_count, *self.sums)

    def _changed_groups(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        measures = [self.count, *self.sums]
        is_change = F.col("_is_change")
        negated_df = self._contributions(before_df).withColumns(
            {c: -F.col(c) for c in measures}
        )
        deltas_df = self._contributions(after_df).unionByName(negated_df)
        deltas_df = deltas_df.withColumn("_is_change", F.lit(True))
        has_net_change = any_of(
            F.sum(F.when(is_change, F.col(name))) != 0 for name in measures
        )
        return self._added_up(
            self.table.read().unionByName(deltas_df, True), has_net_change
        )

    def _added_up(self, df: DataFrame, having: Column) -> DataFrame:
        """Sum the measures by key, preserving their types, and keep groups matching ``having``."""
        sums = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in (self.count, *self.sums)
        ]
        totals_df = df.groupBy(*self.table.spec.key).agg(*sums, having.alias("_keep"))
        return conform_to_schema(
            totals_df.where("_keep"), dict(df.drop("_is_change").dtypes)
        )
