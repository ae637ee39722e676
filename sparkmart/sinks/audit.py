"""Audit log of the timing, status and row counts of each model run."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from sparkmart.sinks.catalog import Relation
from sparkmart.sinks.files import Folder

_AUDIT_LOG_SCHEMA = (
    "run_id string, model string, status string, started_at timestamp_ltz, ended_at timestamp_ltz,"
    " row_count bigint, counts map<string,bigint>, message string"
)


@dataclass
class AuditEntry:
    """Audit record for one step of a run. ``counts`` holds additional metrics by name."""

    run_id: str
    model: str
    started_at: datetime
    ended_at: datetime | None = None
    status: str = "success"
    row_count: int | None = None
    counts: dict[str, int] = field(default_factory=dict)
    message: str | None = None


class AuditLog:
    """An append-only table with one JSON file per entry, so concurrent writes never conflict."""

    def __init__(self, relation: Relation) -> None:
        self._relation = relation
        self._folder = Folder(relation.spark, relation.location)
        self._folder.make()
        relation.define_external_table(_AUDIT_LOG_SCHEMA, "json", relation.location)

    @contextmanager
    def record(self, run_id: str, model: str) -> Iterator[AuditEntry]:
        """Time a step, yield an entry for it to populate, and append the entry on exit.

        Exceptions are logged with an error status and re-raised.
        """
        entry = AuditEntry(run_id, model, datetime.now(UTC))
        try:
            yield entry
        except BaseException as error:
            entry.status, entry.message = "error", f"{type(error).__name__}: {error}"
            raise
        finally:
            entry.ended_at = datetime.now(UTC)
            line = json.dumps(asdict(entry), default=datetime.isoformat)
            self._folder.create_text(f"{uuid.uuid4().hex}.json", line)
            self._relation.spark.catalog.refreshTable(self._relation.sql_name)

    def read(self) -> DataFrame:
        """Read all audit log entries."""
        return self._relation.spark.read.schema(_AUDIT_LOG_SCHEMA).json(
            self._relation.location
        )
