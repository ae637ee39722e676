"""Build SCD Type 2 history from a change log and run point-in-time queries on it.

A version is valid in the half-open interval ``[valid_from, valid_to)``; ``valid_to`` is null for
the current version. A change log is ordered by ``order_by``: the change timestamp first, followed
by any tiebreakers used to deduplicate repeated deliveries of the same change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.utc import timestamp_literal
from sparkmart.operators.frames import broadcast_if_small
from sparkmart.operators.sequences import SkewAwareWindow, lead_row, lag_row, row_number
from sparkmart.operators.skew import DEFAULT_SKEW_CONFIG, SkewConfig


def detect_changes(
    window: SkewAwareWindow, tracked_cols: Sequence[str]
) -> SkewAwareWindow:
    """Keep each key's first row and rows that change a tracked column, using null-safe equality."""
    with_previous = window.with_columns(_before=lag_row(*tracked_cols))
    return with_previous.where(~F.struct(*tracked_cols).eqNullSafe(F.col("_before")))


def build_history(
    log: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str] | None = None,
    keys_df: DataFrame | None = None,
    skew_config: SkewConfig = DEFAULT_SKEW_CONFIG,
) -> DataFrame:
    """Build SCD Type 2 history, one row per version, optionally limited to the keys in ``keys_df``.

    Each row from ``detect_changes`` starts a version. If ``tracked_cols`` is None, every change
    record does. Reverting to earlier values creates a new version. The change timestamp is renamed
    to ``valid_from``, and ``version_no``, ``valid_to`` and ``is_current`` are added.
    """
    changed_at = order_by[0]
    window = SkewAwareWindow.of_log(log, key, order_by, keys_df, skew_config)
    changes = window if tracked_cols is None else detect_changes(window, tracked_cols)
    versions = changes.with_columns(version_no=row_number(), _next=lead_row(changed_at))
    return (
        versions.rows.withColumn("valid_to", F.col("_next")[changed_at])
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumnRenamed(changed_at, "valid_from")
        .drop("_before", "_next")
    )


def build_history_from_extracts(
    extracts: DataFrame,
    key: Sequence[str],
    extracted_at: str,
    close_missing: bool = False,
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 history from a batch of full extracts, tracking all columns.

    Each distinct ``extracted_at`` value identifies one extract. With ``close_missing``, a key
    missing from an extract is closed at that extract's timestamp and gets a new version if it
    reappears. Pass ``open_versions`` to extend an existing history; they must predate all extracts.
    """
    attributes = [name for name in extracts.columns if name not in (*key, extracted_at)]
    extract_records = extracts.withColumnRenamed(extracted_at, "valid_from")
    records = extract_records.withColumn("_extract", F.col("valid_from"))
    if open_versions is not None:
        existing_records = open_versions.select(*extract_records.columns)
        records = records.unionByName(existing_records, allowMissingColumns=True)
    events = records.drop("_extract").withColumn("_present", F.lit(True))
    if close_missing:
        events = events.unionByName(
            _infer_deletions(records, key), allowMissingColumns=True
        )
    history = build_history(
        events, key, ["valid_from", "_present"], ["_present", *attributes]
    )
    return history.where("_present").select(
        *key, *attributes, "valid_from", "valid_to", "is_current"
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at ``timestamp``, at most one per key."""
    not_expired = F.col("valid_to").isNull() | (
        F.col("valid_to") > timestamp_literal(timestamp)
    )
    return history.where(
        (F.col("valid_from") <= timestamp_literal(timestamp)) & not_expired
    )


def get_version_as_of(
    log: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    attributes: Sequence[str],
    timestamp: datetime,
) -> DataFrame:
    """Return each key's version at ``timestamp`` directly from a raw change log.

    Works like ``as_of`` on a history with one version per change record, without building that
    history. One aggregation finds the last change at or before ``timestamp`` and the first after.
    """
    changed_at = F.col(order_by[0])
    is_at_or_before = changed_at <= timestamp_literal(timestamp)
    return (
        log.groupBy(*key)
        .agg(
            F.max(F.when(is_at_or_before, F.struct(*order_by, *attributes))).alias(
                "_state"
            ),
            F.min(F.when(~is_at_or_before, changed_at)).alias("valid_to"),
        )
        .where(F.col("_state").isNotNull())
        .select(*key, "_state.*", "valid_to")
        .select(*key, *attributes, changed_at.alias("valid_from"), "valid_to")
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Return the current versions. Join facts to these, not the full history, to avoid fan-out."""
    return history.where(F.col("valid_to").isNull())


def count_versions_per_key(
    history: DataFrame, key: Sequence[str], alias: str = "versions"
) -> DataFrame:
    """Count the versions of each key."""
    return history.groupBy(*key).agg(F.count("*").alias(alias))


def _infer_deletions(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit a tombstone for each record at the next extract's timestamp.

    If the key is present in that extract, its record overrides the tombstone. Existing open
    versions have a null ``_extract``, which sorts before the first extract.
    """
    times = records.select(F.col("_extract").alias("_time")).distinct()
    window = SkewAwareWindow.of(
        times.withColumn("_series", F.lit(0)), ["_series"], ["_time"]
    )
    with_next = window.with_columns(_next=lead_row("_time")).rows.where(
        F.isnotnull("_next")
    )
    next_times = with_next.select("_time", F.col("_next._time").alias("_next_time"))
    joined = records.join(
        broadcast_if_small(next_times), F.equal_null("_extract", "_time")
    )
    tombstone_cols = [
        F.col("_next_time").alias("valid_from"),
        F.lit(False).alias("_present"),
    ]
    return joined.select(*key, *tombstone_cols)
