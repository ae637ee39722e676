"""Skew-aware joins that keep partitions balanced when the data has hot keys.

Dimensions get no broadcast hint. Spark broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.sequences import SkewAwareWindow, last_non_null
from sparkmart.operators.skew import DEFAULT_SKEW_CONFIG, HotKeys, SkewConfig


@dataclass(frozen=True)
class KeyLookup:
    """A lookup from a fact's business key to a dimension's surrogate key.

    Set ``dimension_id`` if the dimension's business key column name differs from ``fact_id``.
    """

    dimension: DataFrame
    fact_id: str
    surrogate_key: str
    dimension_id: str | None = None

    def pairs(self) -> DataFrame:
        """Select only the business key and surrogate key columns needed for the join."""
        business_key = F.col(self.dimension_id or self.fact_id).alias(self.fact_id)
        return self.dimension.select(business_key, self.surrogate_key)


def lookup_join(
    facts: DataFrame,
    row_id: Sequence[str],
    dimensions: Mapping[str, DataFrame],
    skew_config: SkewConfig = DEFAULT_SKEW_CONFIG,
) -> DataFrame:
    """Left-join facts to dimensions that may be too large to broadcast.

    ``dimensions`` maps each join column to its dimension. Facts with a hot key, including null, are
    salted by ``row_id`` in proportion to the key's row count, and only the matching dimension rows
    are replicated. A single sampling pass detects hot keys for all join columns.
    """
    for column, dimension in dimensions.items():
        if dimension.schema[column].dataType != facts.schema[column].dataType:
            raise TypeError(f"{column} must have the same type in facts and dimension")
    hashes = {column: F.xxhash64(F.lit(column), column) for column in dimensions}
    hashed_keys = facts.select(
        *row_id, F.explode(F.array(*hashes.values())).alias("_value")
    )
    hot_keys = HotKeys.find(hashed_keys, F.col("_value"), row_id, skew_config)
    joined = facts
    for column, dimension in dimensions.items():
        if hot_keys:
            n_salts = hot_keys.salts(hashes[column])
            salted = joined.withColumn("_salt", F.pmod(F.hash(*row_id), n_salts))
            replicated = dimension.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            joined = salted.join(replicated, [column, "_salt"], "left").drop("_salt")
        else:
            joined = joined.join(dimension, column, "left")
    return joined


def resolve_keys(
    facts: DataFrame,
    row_id: Sequence[str],
    lookups: Sequence[KeyLookup],
    unknown_key: str | None = None,
) -> DataFrame:
    """Add one surrogate key per lookup. Unmatched facts get ``unknown_key``, or null if unset."""
    resolved = lookup_join(
        facts, row_id, {lookup.fact_id: lookup.pairs() for lookup in lookups}
    )
    if unknown_key is None:
        return resolved
    return resolved.fillna(unknown_key, [lookup.surrogate_key for lookup in lookups])


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    event_time: str,
    event_id: Sequence[str],
    skew_config: SkewConfig = DEFAULT_SKEW_CONFIG,
) -> DataFrame:
    """Join each event to the version that was valid at its ``event_time``.

    A version is valid from ``valid_from`` until the key's next version, or until ``valid_to`` if
    that column exists. Unmatched events are kept, with nulls in the version columns.

    A range join would pair every event with every version of the same key. Instead, both inputs
    are unioned and sorted by time, and the latest version is forward-filled.
    """
    attributes = [name for name in versions.columns if name not in key]
    version_rows = versions.dropna(subset=list(key)).select(
        *key,
        F.col("valid_from").alias("_at"),
        F.lit(False).alias("_is_event"),
        F.xxhash64(*key, "valid_from").alias("_point"),
        F.struct(*attributes).alias("_version"),
    )
    event_rows = events.withColumns(
        {
            "_at": F.col(event_time),
            "_is_event": F.lit(True),
            "_point": F.xxhash64(*event_id),
        }
    )
    timeline = event_rows.unionByName(version_rows, allowMissingColumns=True)
    matched = (
        SkewAwareWindow.of(
            timeline, key, ["_at", "_is_event", "_point"], ["_point"], skew_config
        )
        .with_columns(_match=last_non_null(F.col("_version")))
        .rows.where("_is_event")
    )
    match = F.col("_match")
    if "valid_to" in attributes:
        match = F.when(
            match["valid_to"].isNull() | (match["valid_to"] > F.col("_at")), match
        )
    return matched.select(
        *events.columns, *[match[name].alias(name) for name in attributes]
    )
