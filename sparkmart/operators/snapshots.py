"""SCD Type 2 snapshots: build history across runs from a source that only exposes current state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.keys import version_id
from sparkmart.functions.utc import timestamp_literal
from sparkmart.operators.frames import any_of

SNAPSHOT_COLUMNS = ("valid_from", "valid_to", "source_updated_at", "version_id")


@dataclass(frozen=True)
class TimestampStrategy:
    """Detect a change whenever ``updated_at`` increases, even if no other column changed.

    Versions start at that timestamp. Source rows older than the open version are ignored.
    """

    updated_at: str

    def starts_at(self) -> Column:
        """Return the ``valid_from`` timestamp for a version created from a source row."""
        return F.col(self.updated_at)

    def edited_at(self) -> Column:
        """Return the source row's update timestamp."""
        return F.col(self.updated_at)

    def supersedes(self, new: Column, old: Column, columns: Sequence[str]) -> Column:
        """Return whether the candidate version ``new`` replaces the open version ``old``."""
        return new["source_updated_at"] > old["source_updated_at"]


@dataclass(frozen=True)
class CheckStrategy:
    """Detect changes by comparing the ``checked`` columns (all columns by default).

    Versions start at ``run_at``, which suits sources whose update timestamp misses some changes.
    Set ``updated_at`` if it still orders the updates correctly. Rows older than one already seen
    are then ignored, and a run needs only the new loads instead of the whole source.
    """

    run_at: datetime
    checked: Sequence[str] | None = None
    updated_at: str | None = None

    def starts_at(self) -> Column:
        """Return the ``valid_from`` timestamp for a version created from a source row."""
        return timestamp_literal(self.run_at)

    def edited_at(self) -> Column:
        """Return the source row's update timestamp, or ``run_at`` if no column is configured."""
        return (
            F.col(self.updated_at)
            if self.updated_at
            else timestamp_literal(self.run_at)
        )

    def supersedes(self, new: Column, old: Column, columns: Sequence[str]) -> Column:
        """Return whether the candidate version ``new`` replaces the open version ``old``."""
        changed = any_of(
            ~new[name].eqNullSafe(old[name]) for name in self.checked or columns
        )
        return changed & (new["source_updated_at"] >= old["source_updated_at"])


SnapshotStrategy = TimestampStrategy | CheckStrategy


def initialize_snapshot(
    source: DataFrame, key: Sequence[str], strategy: SnapshotStrategy
) -> DataFrame:
    """Return every source row as an open version, with the ``SNAPSHOT_COLUMNS`` added."""
    valid_from = strategy.starts_at()
    return source.withColumns(
        {
            "valid_from": valid_from,
            "valid_to": F.lit(None).cast("timestamp_ltz"),
            "source_updated_at": strategy.edited_at(),
            "version_id": version_id(key, valid_from),
        }
    )


def update_snapshot(
    open_versions: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    strategy: SnapshotStrategy,
    close_missing_at: datetime | None = None,
) -> DataFrame:
    """Apply ``source`` to the open versions and return the retained, closed and new versions.

    ``source`` must have one row per key and no null keys. Both sides of the single join are
    therefore unique on the join key, and previously closed versions are not needed.

    Keys missing from the source stay open unless ``close_missing_at`` is set. In that case, new
    keys also start no earlier than it, so a reappearing key does not overlap its closed version.
    """
    # Most candidates do not create a version, so defer computing version ids until after the join.
    candidates = initialize_snapshot(source, key, strategy).withColumn(
        "version_id", F.lit("")
    )
    version_struct = F.struct(*candidates.columns)
    joined = open_versions.select(*key, version_struct.alias("_old")).join(
        candidates.select(*key, version_struct.alias("_new")), list(key), "full"
    )
    old, new = F.col("_old"), F.col("_new")
    is_new = new.isNotNull() & (
        old.isNull() | strategy.supersedes(new, old, source.columns)
    )
    detected_at = (
        timestamp_literal(close_missing_at) if close_missing_at else F.lit(None)
    )
    min_valid_from = F.coalesce(
        old["valid_from"] + F.expr("INTERVAL 1 MICROSECOND"), detected_at
    )
    valid_from = F.greatest(new["valid_from"], min_valid_from)
    valid_to = F.when(is_new, valid_from).when(new.isNull(), detected_at)
    updated_at = F.greatest(
        old["source_updated_at"], F.when(~is_new, new["source_updated_at"])
    )
    old_version = old.withField("valid_to", valid_to).withField(
        "source_updated_at", updated_at
    )
    new_version = new.withField("valid_from", valid_from)
    new_version = new_version.withField("version_id", version_id(key, valid_from))
    versions = F.array(old_version, F.when(is_new, new_version))
    return (
        joined.select(F.explode(versions).alias("_version"))
        .where(F.col("_version").isNotNull())
        .select("_version.*")
    )
