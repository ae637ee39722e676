"""Resolve table specs to catalog schemas and storage paths under a warehouse root."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sparkmart.session import new_scratch_dir
from sparkmart.sinks.audit import AuditLog
from sparkmart.sinks.catalog import Relation
from sparkmart.sinks.files import Folder
from sparkmart.sinks.spec import TableSpec
from sparkmart.sinks.table import Table

_AUDIT_LOG = TableSpec("run_log", schema="audit")


class Warehouse:
    """Tables stored under ``root``, in the target ``schema`` unless they declare a custom one.

    ``prefix`` is prepended to every schema name, in the catalog and on disk. All state is persisted
    to files, so a new process resumes where the previous one stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = "analytics",
        prefix: str = "",
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.schema = schema.strip()
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared cluster storage, with a unique schema prefix."""
        return cls(
            spark, new_scratch_dir(spark), prefix=f"scratch_{uuid.uuid4().hex[:12]}_"
        )

    def sandbox(self, name: str) -> Warehouse:
        """Return a warehouse whose schemas, including custom ones, are isolated by a prefix."""
        return Warehouse(
            self.spark, self.root, self.schema, f"{self.prefix}{name.strip()}_"
        )

    def relation(self, spec: TableSpec) -> Relation:
        """Resolve the catalog name and location of a table or view."""
        schema = (spec.schema or "").strip() or self.schema
        return Relation(self.spark, self.root, self.prefix + schema, spec.stored_name)

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table, whether or not it exists yet."""
        return Table(spec, self.relation(spec))

    def read(self, name: str) -> DataFrame:
        """Read the table stored as ``name`` or ``schema.name``. No catalog is needed."""
        schema, _, stored_name = name.rpartition(".")
        return self.table(TableSpec(stored_name, schema=schema)).read()

    def publish(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(spec)
        table.replace(rows)
        return table.read()

    @cached_property
    def audit(self) -> AuditLog:
        """The audit log that all jobs in this warehouse append to."""
        return AuditLog(self.relation(_AUDIT_LOG))
