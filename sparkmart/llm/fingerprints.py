"""Bottom-k sketches of word shingles, with similarity and cardinality estimators in Spark SQL.

A sketch is the sorted array of a text's ``k`` smallest distinct shingle hashes. Estimates are
exact when the input texts have fewer than ``k`` shingles combined; otherwise the standard error
is about ``1 / sqrt(k)`` or less. Sketches must use the same ``k`` to be merged or compared. A null
sketch yields null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.words import shingle_hashes, evaluate_once

SKETCH_SIZE = 128


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the bottom-k sketch of a text. Null or blank text yields an empty sketch."""
    return _bottom_k(shingle_hashes(text, shingle_words), k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their shingles."""
    return _bottom_k(F.concat(left, right), k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge each group's ``sketch`` values, ignoring nulls.

    Each task emits at most ``k`` hashes per group, regardless of the group's row count.
    """
    hashes = df.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    smallest_hashes = (
        hashes.distinct().withColumn("place", rank).where(F.col("place") <= k)
    )
    merged = smallest_hashes.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""

    def compute_jaccard(union: Column) -> Column:
        return _share(F.array_intersect(union, F.array_intersect(left, right)), union)

    return evaluate_once(merge(left, right, k), compute_jaccard)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; 1 for an empty query.

    If the reference sketch is full, only hashes up to its maximum can be compared. The result is
    null if the query has no such hashes, which happens when its text is much smaller.
    """

    def compute_containment(sketches: Column) -> Column:
        query_hashes = sketches[0]
        ref_hashes = sketches[1]
        comparable = F.filter(
            query_hashes,
            lambda h: (F.size(ref_hashes) < k) | (h <= F.get(ref_hashes, k - 1)),
        )
        can_estimate = ref_hashes.isNotNull() & (
            (F.size(query_hashes) == 0) | (F.size(comparable) > 0)
        )
        return F.when(
            can_estimate,
            _share(F.array_intersect(query_hashes, ref_hashes), comparable),
        )

    return evaluate_once(F.array(query, reference), compute_containment)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
    hash_space_fraction = F.get(hashes, k - 1) / 2.0**64 + 0.5
    return F.when(F.size(hashes) < k, F.size(hashes)).otherwise(
        F.try_divide(F.lit(k - 1), hash_space_fraction)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _share(subset: Column, superset: Column) -> Column:
    return F.when(F.size(superset) == 0, 1.0).otherwise(
        F.size(subset) / F.size(superset)
    )
