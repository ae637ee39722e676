"""Null-safe semi and anti joins.

Spark pushes these joins below any ranking or aggregation on the same key, so do not rely on those
steps to reduce a hot key's row count before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.frames import all_of, conform_to_schema
from sparkmart.operators.skew import HotKeys, SkewConfig


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return _match(df, other, key, "left_semi")


def anti_join(
    df: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    condition: Column | None = None,
    splitting: SkewConfig | None = None,
) -> DataFrame:
    """Return the rows whose key is not in ``other``, plus any that do not satisfy ``condition``.

    Pass ``splitting`` if the key may be skewed, to avoid shuffling rows with hot keys.
    """
    key_hash = F.xxhash64(*key)
    hot_keys = splitting and HotKeys.find(df, key_hash, None, splitting)
    if not hot_keys:
        return _match(df, other, key, "left_anti", condition)
    is_hot = hot_keys.contains(key_hash)
    hot_matches = find_matching_hot_keys(other, hot_keys, df.select(*key))
    regular_df = _match(df.where(~is_hot), other, key, "left_anti", condition)
    return regular_df.union(
        _match(df.where(is_hot), hot_matches, key, "left_anti", condition)
    )


def find_matching_hot_keys(
    other: DataFrame, hot_keys: HotKeys, source_keys: DataFrame
) -> DataFrame:
    """Return the distinct hot keys that exist in ``other``, with a broadcast hint.

    The result size is bounded by the hot key sample limit. Keys are cast to the column types of
    ``source_keys`` because their hashes depend on the data type.
    """
    keys_df = conform_to_schema(other, dict(source_keys.dtypes))
    return F.broadcast(
        keys_df.where(hot_keys.contains(F.xxhash64(*keys_df.columns))).distinct()
    )


def broadcast_filter_join(
    df: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Run a shuffle-free semi or anti join. The caller must check that ``other`` is small."""
    return _join_on_keys(
        df, F.broadcast(_select_join_keys(other, key)), key, how, condition
    )


def _match(
    df: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Run a semi or anti join against the distinct keys of ``other``.

    The null-safe comparison forces a separate shuffle of the distinct keys. AQE needs that shuffle
    to split a skewed partition of ``df``, which it cannot do when an aggregate feeds the join.
    """
    return _join_on_keys(
        df, _select_join_keys(other, key).distinct(), key, how, condition
    )


def _select_join_keys(other: DataFrame, key: Sequence[str]) -> DataFrame:
    return other.select(*[F.col(name).alias(f"_other_{name}") for name in key])


def _join_on_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    keys_match = all_of(F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key)
    return df.join(
        keys_df, keys_match if condition is None else keys_match & condition, how
    )
