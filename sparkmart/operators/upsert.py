"""Upsert a batch into the existing rows of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MERGE_ACTION_COLUMN = "merge_action"


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    newer_by: Sequence[str] = (),
    compare_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge ``batch`` into ``stored`` and return one row per key.

    Keys must be unique on each side, and matching is null-safe. The batch row takes precedence
    unless the stored row is greater in ``newer_by``. Columns missing from the batch keep their
    stored values.

    The added ``merge_action`` column is ``inserted`` for new keys, ``updated`` if any of
    ``compare_columns`` (by default, all batch columns) changed, ``unchanged`` if none did, and
    ``untouched`` for keys absent from the batch. It adds no overhead if dropped.
    """
    candidates = stored.withColumn("_is_new", F.lit(False)).unionByName(
        batch.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*key).orderBy(*map(F.desc, [*newer_by, "_is_new"]))
    is_new = F.col("_is_new")
    other_values = F.col("_loser")
    values = F.struct(*(compare_columns or batch.columns))
    retained_cols = {
        name: F.when(is_new, F.lead(name).over(window)).otherwise(F.col(name))
        for name in stored.columns
        if name not in batch.columns
    }
    helper_cols = {
        "_place": F.row_number().over(window),
        "_loser": F.lead(values).over(window),
    }
    action = (
        F.when(other_values.isNull(), F.when(is_new, "inserted").otherwise("untouched"))
        .when(is_new & ~values.eqNullSafe(other_values), "updated")
        .otherwise("unchanged")
    )
    merged = candidates.withColumns({**helper_cols, **retained_cols}).where(
        F.col("_place") == 1
    )
    return merged.withColumn(MERGE_ACTION_COLUMN, action).drop("_is_new", *helper_cols)
