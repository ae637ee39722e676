"""Source table registry supporting full reads and incremental reads by load time."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from sparkmart.functions.casts import parse_utc_timestamp
from sparkmart.functions.sql_text import identifier, string_literal
from sparkmart.functions.utc import as_utc, from_epoch_micros, timestamp_literal
from sparkmart.operators.frames import union_all

# UTC date of the load timestamp. Optional in Parquet sources, as a partition or regular column.
LOAD_DATE = "load_date"
_MIN_FILES_TO_PROBE = 32
_MAX_EXPLICIT_FILES = 20_000


class UndeclaredSourceError(LookupError):
    """Raised when a job references an undeclared source."""


class MissingSourceError(LookupError):
    """Raised when a source's table does not exist in the catalog."""


@dataclass(frozen=True)
class FreshnessLimits:
    """Warning and error thresholds for the age of a source's latest load."""

    warn_after_hours: int
    error_after_hours: int


@dataclass(frozen=True)
class SourceTable:
    """An externally managed table. Its schema is declared as DDL, never inferred.

    ``loaded_at`` is the optional load timestamp column. Age is checked only if ``freshness`` is set.
    """

    name: str
    columns: str
    loaded_at: str | None = None
    freshness: FreshnessLimits | None = None
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Sources:
    """Declared source tables, read from ``<folder>/<name>.<format>`` or a catalog ``schema``.

    Each source resolves to its own name unless ``aliases`` maps it to another table or file.
    Tables with a load timestamp are filtered to rows loaded in ``[since, until)``.
    """

    spark: SparkSession
    folder: str
    declared: Mapping[str, SourceTable]
    since: datetime | None = None
    until: datetime | None = None
    schema: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def require(self, names: Iterable[str]) -> None:
        """Raise if a name or alias key is undeclared, or a requested catalog table is missing."""
        names = sorted(set(names))
        if undeclared := sorted({*names, *self.aliases} - set(self.declared)):
            raise UndeclaredSourceError(f"undeclared sources: {', '.join(undeclared)}")
        tables = map(self.catalog_name, names if self.schema else ())
        if missing := [
            table for table in tables if not self.spark.catalog.tableExists(table)
        ]:
            raise MissingSourceError(f"missing source tables: {', '.join(missing)}")

    def table(self, name: str) -> SourceTable:
        """Return the definition of a source."""
        self.require([name])
        return self.declared[name]

    def path(self, name: str) -> str:
        """Return the file or directory path of a source."""
        return f"{self.folder}/{self.aliases.get(name, name)}.{self.table(name).file_format}"

    def catalog_name(self, name: str) -> str:
        """Return the quoted, qualified name of a source's catalog table."""
        return identifier(*self.schema.split("."), self.aliases.get(name, name))

    def catalog_query(self, name: str, schema_ddl: str) -> str:
        """Build a query casting a catalog source to ``schema_ddl``. Naive timestamps are UTC."""
        source_schema = self.spark.table(self.catalog_name(name)).schema
        ntz_columns = {
            c.name.lower() for c in source_schema if c.dataType == TimestampNTZType()
        }

        def build_cast_sql(column: StructField) -> str:
            if (
                column.name.lower() in ntz_columns
                and column.dataType == TimestampType()
            ):
                return parse_utc_timestamp(identifier(column.name))
            is_missing = (
                column.name == LOAD_DATE and LOAD_DATE not in source_schema.names
            )
            value_sql = "NULL" if is_missing else identifier(column.name)
            return f"CAST({value_sql} AS {column.dataType.simpleString()})"

        select_exprs = [
            f"{build_cast_sql(c)} AS {identifier(c.name)}"
            for c in StructType.fromDDL(schema_ddl)
        ]
        return f"SELECT {', '.join(select_exprs)} FROM {self.catalog_name(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a source, filtered to the load window.

        Spark ignores file statistics for timestamps stored without a time zone, so files outside
        the window are pruned by ``load_date``, or else by first scanning only the load timestamps.
        """
        table = self.table(name)
        use_load_date = bool(table.loaded_at) and table.file_format == "parquet"
        schema_ddl = (
            f"{table.columns}, {LOAD_DATE} date" if use_load_date else table.columns
        )
        if self.schema:
            df = self.spark.sql(self.catalog_query(name, schema_ddl))
        else:
            reader = self.spark.read.format(table.file_format).options(**table.options)
            df = reader.schema(schema_ddl).load(self.path(name))
        if table.loaded_at and self.since:
            df = df.where(F.col(table.loaded_at) >= timestamp_literal(self.since))
        if table.loaded_at and self.until:
            df = df.where(F.col(table.loaded_at) < timestamp_literal(self.until))
        if not use_load_date:
            return df
        df = self._on_load_days(df).drop(LOAD_DATE)
        return _prune_input_files(df) if self.since and not self.schema else df

    def loaded_between(self, since: datetime | None, until: datetime | None) -> Sources:
        """Return a copy with a new load window; ``None`` leaves that side unbounded."""
        return replace(
            self, since=since and as_utc(since), until=until and as_utc(until)
        )

    def newest_load(self, names: Iterable[str]) -> datetime | None:
        """Return the latest load time of the named sources, or None if the window has no rows."""
        load_times_df = union_all(
            self.read(name).select(F.col(self.table(name).loaded_at).alias("loaded_at"))
            for name in names
        )
        latest_micros = load_times_df.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        return None if latest_micros is None else from_epoch_micros(latest_micros)

    def _on_load_days(self, df: DataFrame) -> DataFrame:
        if self.since:
            df = df.where(
                f"{LOAD_DATE} IS NULL OR {LOAD_DATE} >= DATE '{self.since.date()}'"
            )
        if self.until:
            df = df.where(
                f"{LOAD_DATE} IS NULL OR {LOAD_DATE} <= DATE '{self.until.date()}'"
            )
        return df


def _prune_input_files(df: DataFrame) -> DataFrame:
    """Restrict the scan to files with matching rows, unless there are too many to list."""
    if len(df.inputFiles()) < _MIN_FILES_TO_PROBE:
        return df
    files = df.select("_metadata.file_path").distinct().take(_MAX_EXPLICIT_FILES + 1)
    if len(files) > _MAX_EXPLICIT_FILES:
        return df
    paths_sql = ", ".join(string_literal(path) for (path,) in files)
    return df.where(f"_metadata.file_path IN ({paths_sql})" if files else "false")
