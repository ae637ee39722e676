"""Skew-aware window functions over the ordered rows of each key.

A standard window sends all rows of a key to one task, so it is only used for non-skewed keys. Hot
keys are range-partitioned into slices that are windowed independently. Each slice is also
aggregated to one summary row, and a second window over those summaries computes the carry-over
value that each slice needs from the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkmart.operators.matching import find_matching_hot_keys, semi_join
from sparkmart.operators.ranking import latest_per_key
from sparkmart.operators.skew import DEFAULT_SKEW_CONFIG, HotKeys, SkewConfig

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class SequenceFunction:
    """A window function that can be evaluated per slice and merged across slices.

    ``within`` evaluates the function inside a slice. ``summary`` aggregates a slice, given each
    row's sort key. ``inherited`` computes the carry-over value from a key's slice summaries.
    ``combine`` merges the results of ``within`` and ``inherited``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def lag_row(*columns: Column | str) -> SequenceFunction:
    """Return the previous row's columns as a struct, or null for a key's first row."""
    row = F.struct(*columns)
    return SequenceFunction(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        inherited=lambda last_row, window: F.lag(last_row).over(window),
    )


def lead_row(*columns: Column | str) -> SequenceFunction:
    """Return the next row's columns as a struct, or null for a key's last row."""
    row = F.struct(*columns)
    return SequenceFunction(
        within=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        inherited=lambda first_row, window: F.lead(first_row).over(window),
    )


def last_non_null(value: Column) -> SequenceFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SequenceFunction(
        within=lambda window: F.last(value, True).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        inherited=lambda latest, window: F.last(latest, True).over(
            window.rowsBetween(_FIRST, -1)
        ),
    )


def running_sum(value: Column) -> SequenceFunction:
    """Return the cumulative sum up to and including the current row."""
    return SequenceFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda sort_key: F.sum(value),
        inherited=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=lambda local_sum, offset: F.coalesce(
            local_sum + offset, local_sum, offset
        ),
    )


def preceding_max(value: Column) -> SequenceFunction:
    """Return the maximum over all preceding rows, or null for a key's first row."""
    return SequenceFunction(
        within=lambda window: F.max(value).over(window.rowsBetween(_FIRST, -1)),
        summary=lambda sort_key: F.max(value),
        inherited=lambda slice_max, window: F.max(slice_max).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=F.greatest,
    )


def row_number() -> SequenceFunction:
    """Return the 1-based row number within each key, as a ``bigint``."""
    return running_sum(F.lit(1))


def sum_over_key(value: Column) -> SequenceFunction:
    """Return the sum over all rows with the same key."""
    return SequenceFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, _LAST)),
        summary=lambda sort_key: F.sum(value),
        inherited=lambda subtotal, window: F.sum(subtotal).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda local_sum, total: F.coalesce(total, local_sum),
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """Rows partitioned by ``key`` and ordered by ``order_by``, which must be unique within a key.

    ``whole`` holds the rows of non-skewed keys and ``sliced`` holds those of hot keys, if any.
    Chained calls share one shuffle::

        SkewAwareWindow.of(df, ["id"], ["updated_at"]).with_columns(previous=lag_row("stage")).rows
    """

    key: Sequence[str]
    order_by: Sequence[Column | str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[Column | str],
        row_id: Sequence[str] | None = None,
        splitting: SkewConfig = DEFAULT_SKEW_CONFIG,
    ) -> SkewAwareWindow:
        """Sample ``df`` to detect hot keys and assign their rows to slices.

        ``row_id`` identifies a row and defaults to the key and order columns.
        """
        key_hash = F.xxhash64(*key)
        sort_key = _position(order_by)
        hot_keys = HotKeys.find(
            df, key_hash, row_id or [*key, *order_by], splitting, sort_key
        )
        if not hot_keys:
            return cls(key, order_by, df)
        is_hot = hot_keys.contains(key_hash)
        sliced = hot_keys.with_slice(df.where(is_hot), key_hash, sort_key)
        return cls(key, order_by, df.where(~is_hot), sliced.repartition(*key, "_slice"))

    @classmethod
    def of_log(
        cls,
        log: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        keys_df: DataFrame | None = None,
        splitting: SkewConfig = DEFAULT_SKEW_CONFIG,
    ) -> SkewAwareWindow:
        """Build a window over a deduplicated change log, optionally limited to keys in ``keys_df``.

        The first ``order_by`` column is the change timestamp. Among records with the same key and
        timestamp, the one with the highest remaining ``order_by`` values is kept. Non-skewed keys
        are deduplicated within the window's shuffle. Hot keys are deduplicated before slicing,
        because range boundaries cannot split exact duplicates.
        """
        time_cols = order_by[:1]
        dedup_key = [*key, *time_cols]
        key_hash = F.xxhash64(*key)
        sort_key = _position(time_cols)
        hot_keys = HotKeys.find(log, key_hash, None, splitting, sort_key)
        regular_df = log.where(~hot_keys.contains(key_hash))
        if keys_df is not None:
            regular_df = semi_join(regular_df, keys_df, key)
        unsliced = latest_per_key(regular_df.repartition(*key), dedup_key, order_by)
        if not hot_keys:
            return cls(key, time_cols, unsliced)
        hot_df = log.where(hot_keys.contains(key_hash))
        if keys_df is not None:
            hot_df = semi_join(
                hot_df, find_matching_hot_keys(keys_df, hot_keys, log.select(*key)), key
            )
        sliced = hot_keys.with_slice(
            latest_per_key(hot_df, dedup_key, order_by), key_hash, sort_key
        )
        return cls(key, time_cols, unsliced, sliced.repartition(*key, "_slice"))

    @property
    def rows(self) -> DataFrame:
        """All rows as a single DataFrame, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop("_slice"))

    def where(self, condition: Column) -> SkewAwareWindow:
        """Filter rows. Subsequent window functions apply only to the remaining rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def with_columns(self, **functions: SequenceFunction) -> SkewAwareWindow:
        """Add one column per named window function."""
        unsliced = self._within(self.whole, self.key, functions)
        if self.sliced is None:
            return replace(self, whole=unsliced)
        slice_key = [*self.key, "_slice"]
        carry_over = F.col("_inherited")
        join_condition = F.struct(*slice_key) == F.col("_heir")
        sliced = (
            self._within(self.sliced, slice_key, functions)
            .join(F.broadcast(self._inheritance(functions)), join_condition, "left")
            .withColumns(
                {n: f.combine(F.col(n), carry_over[n]) for n, f in functions.items()}
            )
            .drop("_heir", "_inherited")
        )
        return replace(self, whole=unsliced, sliced=sliced)

    def _within(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        functions: dict[str, SequenceFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self.order_by)
        return df.withColumns({name: f.within(window) for name, f in functions.items()})

    def _inheritance(self, functions: dict[str, SequenceFunction]) -> DataFrame:
        """Compute carry-over values per hot key slice, in at most ``2 * piece_limit`` rows."""
        sort_key = _position(self.order_by)
        summaries = self.sliced.groupBy(*self.key, "_slice").agg(
            *[f.summary(sort_key).alias(name) for name, f in functions.items()]
        )
        window = Window.partitionBy(*self.key).orderBy("_slice")
        carry_over = [
            f.inherited(F.col(name), window).alias(name)
            for name, f in functions.items()
        ]
        return summaries.select(
            F.struct(*self.key, "_slice").alias("_heir"),
            F.struct(*carry_over).alias("_inherited"),
        )


def _position(order_by: Sequence[Column | str]) -> Column:
    """Build a struct sort key that matches the ascending, nulls-first order of the columns."""
    columns = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    return F.struct(
        *[column.alias(f"_{index}") for index, column in enumerate(columns)]
    )
