"""Near-duplicate detection using SimHash, with Golay-code fuzzy hashing for candidate generation.

Fingerprints are deduplicated, split into three segments and assigned a few blocking keys. By the
pigeonhole principle, any two fingerprints within the Hamming distance threshold share a key.
Candidate pairs are joined on that key, verified, and grouped into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.arrays import sizes_to_offsets, sum_segments
from sparkmart.llm.batches import ColumnBatch, get_column_ddl, map_batches
from sparkmart.llm.components import connected_components
from sparkmart.llm.golay import with_golay_keys
from sparkmart.llm.joins import skew_join_aggregate
from sparkmart.llm.scratch import ScratchSpace
from sparkmart.llm.words import shingle_hashes

MAX_HAMMING_DISTANCE = 4
# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, a ``text_hash`` of the exact text, and a 64-bit ``fingerprint`` per row.

    A fingerprint bit is set if it is set in more than half of the shingle hashes, including
    duplicates. Null or blank text has a fingerprint of zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        sizes = batch["hashes"].value_lengths().to_numpy()
        hashes = batch["hashes"].flatten().to_numpy()
        offsets = sizes_to_offsets(sizes)
        byte_planes = np.ascontiguousarray(
            hashes.astype("<i8").view(np.uint8).reshape(-1, 8).T
        )
        fingerprint = np.zeros(len(sizes), np.int64)
        for bit in range(64):
            is_set = (
                2 * sum_segments(byte_planes[bit // 8] >> bit % 8 & 1, offsets) > sizes
            )
            fingerprint |= is_set.astype(np.int64) << bit
        yield dict(zip(batch.column_names, batch.columns), fingerprint=fingerprint)

    shingled = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        shingle_hashes(F.col("text"), shingle_words).alias("hashes"),
    )
    ddl = f"{get_column_ddl(docs, 'doc_id')}, text_hash bigint, fingerprint bigint"
    return map_batches(shingled, fingerprint_batch, ddl)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are connected if they differ in at most ``max_distance`` bits; zero is not treated
    specially. ``component_id`` is the minimum ``doc_id`` in the connected component, and is null
    only if every id in that component is null.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    min_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return skew_join_aggregate(members, min_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each near-duplicate group, unchanged.

    Groups match ``find_near_duplicate_groups``. Null ids sort last; ties are broken by text hash.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    min_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))
    canonical = members.groupBy("root").agg(min_key.alias("first"))
    canonical = canonical.select(
        F.struct("first.doc_id", "first.text_hash").alias("identity")
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
    return (
        rows.join(canonical, "identity", "left_semi")
        .dropDuplicates(["identity"])
        .select("row.*")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return enough edges to connect all fingerprints within ``max_distance`` of each other.

    The ``fingerprint`` column must be distinct. Buckets of at most ``max_bucket_size`` fingerprints
    are self-joined on the blocking key. Larger buckets use ``_link_by_midpoint``, which is also
    exact but avoids generating all pairs for a skewed key.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    keys = _generate_blocking_keys(fingerprints, max_distance)
    bucket_sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    candidates = scratch.store(skew_join_aggregate(keys, bucket_sizes, "key"))

    small_buckets = candidates.where(F.col("size") <= max_bucket_size).select(
        "key", "fingerprint"
    )
    pairs = small_buckets.join(small_buckets.toDF("key", "other"), "key").drop("key")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    verified = pairs.where(
        (F.col("other") < F.col("fingerprint")) & (distance <= max_distance)
    )
    skewed = (
        candidates.where(F.col("size") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    return verified.union(_link_by_midpoint(skewed, max_distance))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and component ``root``."""
    scratch = ScratchSpace(docs.sparkSession)
    rows = scratch.store(compute_simhashes(docs, shingle_words))
    edges = find_fingerprint_edges(
        rows.select("fingerprint").distinct(), max_distance, scratch
    )
    roots = connected_components(edges, scratch).withColumnRenamed(
        "node", "fingerprint"
    )
    members = rows.join(roots, "fingerprint", "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _generate_blocking_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate blocking keys for each fingerprint from pairs of cyclically adjacent segments.

    With up to two differing bits, one segment matches exactly and the next differs in at most two
    bits, so only the second is Golay-decoded. At larger distances, two segments still differ in at
    most two bits each, and both are decoded.
    """
    segments = [
        F.shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)
        for offset, width in _SEGMENTS
    ]
    pairs = [
        F.struct(
            F.lit(i).alias("turn"),
            segments[i - 1].alias("first"),
            segment.alias("second"),
        )
        for i, segment in enumerate(segments)
    ]
    rows = with_golay_keys(
        fingerprints.select("fingerprint", F.inline(F.array(*pairs))), "second"
    )
    if max_distance > 2:
        rows = with_golay_keys(rows, "first")
    key = F.shiftleft("first", 14) + F.shiftleft("second", 2) + F.col("turn")
    return rows.select(key.alias("key"), "fingerprint")


def _link_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within ``max_distance`` at a cost linear in the number of fingerprints.

    Any matching pair has a midpoint within half the Hamming distance of each. Every fingerprint
    around a midpoint is within ``max_distance`` of the smallest one near it (the hub), so only
    edges to the hub are needed.
    """

    def explode_midpoints(radius: int) -> Column:
        bits = [1 << bit for bit in range(64)]
        masks = [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
        signed = F.lit(np.array(masks, np.uint64).view(np.int64))
        return F.explode(
            F.transform(signed, lambda mask: mask.bitwiseXOR(F.col("fingerprint")))
        )

    hub_candidates = fingerprints.withColumn(
        "midpoint", explode_midpoints(max_distance // 2)
    )
    hubs = hub_candidates.groupBy("midpoint").agg(F.min("fingerprint").alias("other"))
    probes = fingerprints.withColumn(
        "midpoint", explode_midpoints(max_distance - max_distance // 2)
    )
    return probes.join(hubs, "midpoint").where("fingerprint != other").drop("midpoint")
