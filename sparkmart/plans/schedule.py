"""Load windows for the runs of an incremental job.

Each table stores its last cutoff as a watermark, so a job can resume from it in any process.
Jobs never read the wall clock, which keeps reruns deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.utc import EPOCH, as_utc, to_epoch_micros, from_epoch_micros
from sparkmart.sinks.table import Table
from sparkmart.sources.registry import Sources

APRIL = datetime(2024, 4, 1, tzinfo=UTC)
JULY = datetime(2024, 7, 1, tzinfo=UTC)
OCTOBER = datetime(2024, 10, 1, tzinfo=UTC)
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Run:
    """A numbered incremental run of a table. ``batch`` holds the rows not yet processed."""

    number: int
    cutoff: datetime | None
    batch: Sources

    @property
    def seen(self) -> Sources:
        """All source rows loaded before the end of this run's load window."""
        return self.batch.loaded_between(None, self.batch.until)

    @property
    def mark(self) -> int:
        """The watermark that the table stores for this run, in epoch microseconds."""
        return to_epoch_micros(self.batch.until)

    def stamp(self, column_name: str) -> Column:
        """Return the run number as an audit column for the rows this run writes."""
        return F.lit(self.number).alias(column_name)


@dataclass(frozen=True)
class Schedule:
    """A schedule with one run per ascending cutoff, each reading rows loaded before its cutoff.

    All loads before a cutoff must be complete, because later runs do not revisit them. A final
    cutoff of ``None`` reads all available data, which suits a job that starts after the loader.
    With ``full_refresh``, the table is rebuilt in a single run at the last cutoff.
    """

    cutoffs: Sequence[datetime | None] = (None,)
    full_refresh: bool = False

    def __post_init__(self) -> None:
        if (
            not self.cutoffs
            or None in self.cutoffs[:-1]
            or self._dated != sorted(self._dated)
        ):
            raise ValueError(
                "a schedule needs ascending cutoffs, and only the last may be open"
            )

    def pending(self, table: Table, sources: Sources, *source_names: str) -> list[Run]:
        """Return the pending runs. A ``None`` cutoff uses the latest load in ``source_names``."""
        if self.full_refresh:
            table.start_over()
        runs, watermark = [], get_load_watermark(table)
        for cutoff in self.cutoffs[-1:] if self.full_refresh else self.cutoffs:
            if cutoff is None:
                latest_load = sources.loaded_between(watermark, None).newest_load(
                    source_names
                )
                until = max([latest_load or EPOCH, *self._dated]) + timedelta(
                    microseconds=1
                )
            else:
                until = as_utc(cutoff)
            if watermark is None or until > watermark:
                number = table.version.runs + len(runs) + 1
                runs.append(
                    Run(
                        number,
                        cutoff and until,
                        sources.loaded_between(watermark, until),
                    )
                )
                watermark = until
        if not runs:
            table.register()
        return runs

    @property
    def _dated(self) -> list[datetime]:
        return [as_utc(cutoff) for cutoff in self.cutoffs if cutoff]


def get_load_watermark(table: Table) -> datetime | None:
    """Return the table's exclusive load-time watermark, or ``None`` before its first run."""
    watermark_micros = table.version.last_run
    return None if watermark_micros is None else from_epoch_micros(watermark_micros)


# Default job schedules, which backfill the CRM's first 15 months in a few large batches.
LOAD_SCHEDULE = Schedule((JULY, OCTOBER, None))
SNAPSHOT_SCHEDULE = Schedule((APRIL, JULY, OCTOBER, None))
