"""Register tables and their documentation in the catalog for SQL and BI tools."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from sparkmart.functions.sql_text import (
    build_cast_exprs,
    columns_to_ddl,
    identifier,
    string_literal,
)
from sparkmart.sinks.files import Folder
from sparkmart.sinks.spec import TableSpec

PartitionSpecs = Sequence[Mapping[str, str | None]]


@dataclass(frozen=True)
class Relation:
    """A catalog table or view and its storage location under the warehouse ``root``."""

    spark: SparkSession
    root: str
    schema: str
    name: str

    @property
    def sql_name(self) -> str:
        """The qualified name, quoted for SQL."""
        return identifier(self.schema, self.name)

    @property
    def location(self) -> str:
        """The storage path of the relation's files."""
        return f"{self.root}/{self.schema}/{self.name}"

    def for_files(self, *layout: str) -> Relation:
        """Return a view's backing table. Each layout gets its own, so schemas are never altered."""
        return replace(
            self, name=f"{self.name}__files_{zlib.crc32(repr(layout).encode()):08x}"
        )

    def define_view(
        self, spec: TableSpec, columns: Collection[str], query: str
    ) -> None:
        """Create or replace the view, including its descriptions and tags, in one statement."""
        docs = spec.column_docs
        column_ddl = ", ".join(
            identifier(name) + _format_comment(docs.get(name)) for name in columns
        )
        properties = _format_clause(
            "TBLPROPERTIES", _format_assignments(spec.properties(columns))
        )
        self._create_schema()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name} ({column_ddl})"
            f"{_format_comment(spec.description)}{properties} AS {query}"
        )

    def query_folders(
        self, columns: Mapping[str, str], path: str, partitions: PartitionSpecs
    ) -> str:
        """Register the given Parquet partitions under ``path`` and return a query selecting them.

        The partitions are added to an external table with an explicit schema, so no files are
        listed or opened. Readers are unaffected until the view is replaced.
        """
        if not partitions:
            return (
                f"SELECT {', '.join(build_cast_exprs(columns, present=()))} WHERE false"
            )
        partition_cols = list(partitions[0])
        backing_table, schema_ddl = self._files_table(columns, partition_cols)
        backing_table.define_external_table(
            schema_ddl, "parquet", path, partitioned_by=partition_cols
        )
        partition_ddl = "".join(
            _format_clause("PARTITION", _format_assignments(spec))
            for spec in partitions
        )
        self.spark.sql(
            f"ALTER TABLE {backing_table.sql_name} ADD IF NOT EXISTS{partition_ddl}"
        )

        # The first predicate is implied by the second, but can be pushed down to the metastore.
        top_level_values = {spec[partition_cols[0]] for spec in partitions}
        path_exprs = ", ".join(
            f"CAST({identifier(name)} AS STRING)" for name in partition_cols
        )
        partition_paths = ["/".join(filter(None, spec.values())) for spec in partitions]
        return (
            f"SELECT * FROM {backing_table.sql_name}"
            f" WHERE {identifier(partition_cols[0])}{_format_clause('IN', map(string_literal, sorted(top_level_values)))}"
            f" AND concat_ws('/', {path_exprs}){_format_clause('IN', map(string_literal, partition_paths))}"
        )

    def forget_folders(
        self, columns: Mapping[str, str], partitions: PartitionSpecs
    ) -> None:
        """Drop partitions registered by ``query_folders`` from the catalog, keeping their files."""
        backing_table, _ = self._files_table(columns, list(partitions[0]))
        if self.spark.catalog.tableExists(backing_table.sql_name):
            partition_ddl = ",".join(
                _format_clause("PARTITION", _format_assignments(spec))
                for spec in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {backing_table.sql_name} DROP IF EXISTS{partition_ddl}"
            )

    def define_external_table(
        self,
        schema_ddl: str,
        file_format: str,
        path: str,
        options: Mapping[str, str] | None = None,
        partitioned_by: Sequence[str] = (),
    ) -> None:
        """Create an external table at ``path`` or update its location. No files are modified."""
        location = string_literal(Folder(self.spark, path).uri)
        if self.spark.catalog.tableExists(self.sql_name):
            self.spark.sql(f"ALTER TABLE {self.sql_name} SET LOCATION {location}")
            return
        self._create_schema()
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} ({schema_ddl}) USING {file_format}"
            f"{_format_clause('OPTIONS', _format_assignments(options or {}))}"
            f"{_format_clause('PARTITIONED BY', map(identifier, partitioned_by))} LOCATION {location}"
        )

    def _files_table(
        self, columns: Mapping[str, str], partition_cols: list[str]
    ) -> tuple[Relation, str]:
        schema_ddl = columns_to_ddl(
            {**dict.fromkeys(partition_cols, "string"), **columns}
        )
        return self.for_files(schema_ddl, *partition_cols), schema_ddl

    def _create_schema(self) -> None:
        name = identifier(self.schema)
        location = string_literal(f"{self.root}/{self.schema}")
        if not self.spark.catalog.databaseExists(name):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")


def _format_comment(text: str | None) -> str:
    return f" COMMENT {string_literal(text)}" if text else ""


def _format_clause(keyword: str, items: Iterable[str]) -> str:
    items_sql = ", ".join(items)
    return f" {keyword} ({items_sql})" if items_sql else ""


def _format_assignments(values: Mapping[str, str | None]) -> list[str]:
    return [
        f"{identifier(name)} = {'NULL' if value is None else string_literal(value)}"
        for name, value in values.items()
    ]
