"""A versioned Parquet table with atomic commits.

Plain Parquet has no ``MERGE`` and no safe overwrite, so every write is staged in a new directory.
It becomes visible to readers through a small version file that lists the active directories::

    data/_write=<id>/[<partition>=<value>/]part-*.parquet
    versions/<number>.json

An interrupted job leaves the last committed version intact. Files are never modified or deleted,
so existing DataFrames stay valid, lost tasks can be retried, and a rollback just adds a version.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter

from sparkmart.functions.sql_text import columns_to_ddl, identifier
from sparkmart.sinks.catalog import Relation
from sparkmart.sinks.commits import NULL_PARTITION, Version, VersionFiles, WriteResult
from sparkmart.sinks.files import Folder
from sparkmart.sinks.spec import WRITER_COLUMN, TableSpec

# This many partitions provide enough parallelism; splitting them would only create small files.
_MANY_FOLDERS = 32


class ProtectedTableError(RuntimeError):
    """Raised when a full refresh is attempted on a protected table."""


class PartitioningChangedError(RuntimeError):
    """Raised when a table's declared partitioning differs from its stored partitioning."""


class Table:
    """A handle to the latest version of a table. Create one with ``Warehouse.table``."""

    def __init__(self, spec: TableSpec, relation: Relation) -> None:
        self.spec = spec
        self.relation = relation
        self.spark = relation.spark
        self._data = f"{relation.location}/data"
        self._versions = VersionFiles(
            Folder(self.spark, f"{relation.location}/versions")
        )
        self.version = self._versions.newest()

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version, even an empty one."""
        return bool(self.version.columns)

    @property
    def partitions(self) -> set[str]:
        """The values of all non-empty partitions, as strings."""
        return {
            partition for write in self.version.writes for partition in write.partitions
        }

    def has_run(self, run: int | None) -> bool:
        """Return whether this run, or a later one, has already been committed."""
        last_run = self.version.last_run
        return run is not None and last_run is not None and run <= last_run

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        return self._scan(self._writes_in(partitions), self.version.columns)

    def read_run(self, run: int) -> DataFrame:
        """Read the table as of an earlier run (time travel), provided its files are retained."""
        version = self.version
        while version.last_run != run:
            if not version.previous:
                raise LookupError(f"{self.spec.name} has no version from run {run}")
            version = self._versions.load(version.previous)
        return self._scan(version.writes, version.columns)

    def read_staged(self, write: WriteResult) -> DataFrame:
        """Read the rows of a single write, whether or not it is committed."""
        return self._scan([write], write.columns)

    def rows_per_partition(self, df: DataFrame) -> dict[str, int]:
        """Count rows by target partition, collecting one count per partition to the driver."""
        expression = (
            self.spec.partitioning.expression if self.spec.partitioning else "NULL"
        )
        grouped = df.selectExpr(f"CAST({expression} AS STRING) AS value").groupBy(
            "value"
        )
        return {
            value or NULL_PARTITION: count for value, count in grouped.count().collect()
        }

    def stage(self, df: DataFrame, existing_df: DataFrame | None = None) -> WriteResult:
        """Enforce the contract, then write the rows without committing them.

        ``existing_df`` holds rows carried over directly from the table's files. They already have
        the right layout, so the tasks that read them write them without a shuffle.
        """
        partitioning = self.spec.partitioning
        if self.spec.contract:
            self.spec.contract.enforce(
                df if existing_df is None else df.unionByName(existing_df)
            )
        write = WriteResult(
            f"w{self.version.number:09}_{uuid.uuid4().hex}", dict(df.dtypes)
        )
        path = self._folder(write)
        output_df = self._arrange(df)
        if existing_df is not None:
            retained_df = (
                partitioning.with_groups(existing_df, self.spec.key)
                if partitioning
                else existing_df
            )
            output_df = output_df.unionByName(retained_df)
        if partitioning is None:
            self._writer(output_df).parquet(path)
            return write
        self._writer(output_df.drop(WRITER_COLUMN)).partitionBy(
            partitioning.column
        ).parquet(path)
        entries = [name.partition("=") for name in Folder(self.spark, path).names()]
        values = sorted(
            unquote(value) for name, _, value in entries if name == partitioning.column
        )
        return WriteResult(
            write.id,
            write.columns,
            values,
            partitioning.column,
            partitioning.expression,
        )

    def commit(
        self,
        write: WriteResult,
        overwrite_partitions: Collection[str] = (),
        run: int | None = None,
    ) -> None:
        """Atomically commit a staged write, replace ``overwrite_partitions`` and record the run.

        The table adopts the schema of the write.
        """
        retained_writes = [
            prior.without(overwrite_partitions) for prior in self.version.writes
        ]
        self._switch_to(write, replace(self.version, writes=retained_writes), run)

    def commit_whole(self, write: WriteResult, run: int | None = None) -> None:
        """Commit a staged write as a full refresh, replacing all data and earlier run state."""
        self._require_unprotected()
        self._switch_to(write, Version(), run)

    def start_over(self) -> None:
        """Treat the table as missing, so that the next commit of any strategy is a full refresh.

        Readers see the existing data until then. Raises if the table is protected.
        """
        self._require_unprotected()
        self.version = Version(self.version.number)

    def replace(self, df: DataFrame, run: int | None = None) -> None:
        """Overwrite the table with ``df``, which covers runs up to ``run``. Raises if protected."""
        self._require_unprotected()
        self.commit_whole(self.stage(df), run)

    def compact(self, max_writes: int = 1) -> None:
        """Compact partitions that appends have fragmented into more than ``max_writes`` writes."""
        write_counts = Counter(
            part for write in self.version.writes for part in write.partitions
        )
        fragmented = {
            partition for partition, count in write_counts.items() if count > max_writes
        }
        if fragmented:
            self.commit(self.stage(self.read(fragmented)), fragmented)

    def set_protected(self, protected: bool) -> None:
        """Persist the full-refresh protection flag on an existing table."""
        self._require_built()
        if protected != self.version.protected:
            self._save(replace(self.version, protected=protected))

    @contextmanager
    def unprotected(self) -> Iterator[None]:
        """Temporarily disable protection for a deliberate full refresh by this handle or a job."""
        was_protected = self.version.protected
        self.set_protected(False)
        try:
            yield
        finally:
            self.version = self._versions.newest()
            self.set_protected(was_protected)

    def rollback(self) -> bool:
        """Roll back to the previously published version. Return False if there is none."""
        if not self.version.previous:
            return False
        previous = self._versions.load(self.version.previous)
        self._publish(replace(previous, protected=self.version.protected))
        return True

    def register(self) -> None:
        """Point the table's catalog view at the current version."""
        partition_specs = [
            spec for write in self.version.writes for spec in write.folder_values
        ]
        columns = self.version.columns
        subquery = self.relation.query_folders(columns, self._data, partition_specs)
        select_list = ", ".join(map(identifier, columns))
        self.relation.define_view(
            self.spec, columns, f"SELECT {select_list} FROM ({subquery})"
        )

    def unused_folders(self) -> list[str]:
        """List directories unreferenced by the current or previous version, for a retention job.

        Only call this between runs, since an in-progress write is also unreferenced.
        """
        referenced = defaultdict(set)
        for write in (
            *self.version.writes,
            *self._versions.load(self.version.previous).writes,
        ):
            referenced[self._folder(write)].update(write.subfolders)
        unused_paths = []
        for path in (
            f"{self._data}/{name}" for name in Folder(self.spark, self._data).names()
        ):
            if path in referenced:
                subdirs = {
                    f"/{name}"
                    for name in Folder(self.spark, path).names()
                    if "=" in name
                }
                unused_paths += [path + subdir for subdir in subdirs - referenced[path]]
            else:
                unused_paths.append(path)
        return sorted(unused_paths)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition for writing. ``rebalance`` splits skewed groups and coalesces small ones."""
        partitioning = self.spec.partitioning
        sort_columns = list(self.spec.cluster_by)
        if partitioning:
            df = partitioning.with_groups(df, self.spec.key)
        if sort_columns:
            sort_columns = (
                [partitioning.column, *sort_columns] if partitioning else sort_columns
            )
            return df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        if partitioning and partitioning.writers:
            has_many_partitions = len(self.partitions) >= _MANY_FOLDERS
            shuffle_keys = (
                [partitioning.column] if has_many_partitions else partitioning.groups
            )
            return df.hint("rebalance", *shuffle_keys)
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        codec = self.spec.compression
        return df.write.option("compression", codec) if codec else df.write

    def _folder(self, write: WriteResult) -> str:
        return f"{self._data}/_write={write.id}"

    def _writes_in(self, partitions: Collection[str] | None) -> Sequence[WriteResult]:
        self._require_built()
        if partitions is None:
            return self.version.writes
        self._require_declared_partitioning(self.version.writes)
        return [write.only(partitions) for write in self.version.writes]

    def _scan(
        self, writes: Iterable[WriteResult], columns: dict[str, str]
    ) -> DataFrame:
        paths = [
            self._folder(write) + subdir
            for write in writes
            for subdir in write.subfolders
        ]
        reader = self.spark.read.schema(columns_to_ddl(columns)).option(
            "basePath", self._data
        )
        return reader.parquet(*paths).selectExpr(*map(identifier, columns))

    def _save(self, version: Version) -> None:
        version = replace(version, number=self.version.number + 1)
        self._versions.add(version)
        self.version = version

    def _switch_to(self, write: WriteResult, base: Version, run: int | None) -> None:
        active_writes = [w for w in (write, *base.writes) if w.partitions]
        self._require_declared_partitioning(active_writes)
        if run is not None:
            base = replace(base, last_run=run, runs=base.runs + 1)
        previous = self.version.number
        self._publish(
            replace(
                base, previous=previous, columns=write.columns, writes=active_writes
            )
        )

    def _publish(self, version: Version) -> None:
        """Publish a version, dropping catalog partitions unused by it or its predecessor."""
        superseded = self._versions.load(self.version.number)
        self._save(version)
        self.register()
        retained = [version] + [superseded] * (version.previous == superseded.number)
        for old in (superseded, self._versions.load(superseded.previous)):
            same_schema = [
                v
                for v in retained
                if list(v.columns.items()) == list(old.columns.items())
            ]
            referenced = {
                (w.id, p) for v in same_schema for w in v.writes for p in w.partitions
            }
            expired_partitions = [
                partition_spec
                for write in old.writes
                for partition, partition_spec in zip(
                    write.partitions, write.folder_values, strict=True
                )
                if (write.id, partition) not in referenced
            ]
            if expired_partitions:
                self.relation.forget_folders(old.columns, expired_partitions)

    def _require_built(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"{self.relation.location} has not been built")

    def _require_unprotected(self) -> None:
        if self.version.protected:
            raise ProtectedTableError(
                f"{self.spec.name} is protected against a full refresh"
            )

    def _require_declared_partitioning(self, writes: Iterable[WriteResult]) -> None:
        expected_expr = self.spec.partitioning and self.spec.partitioning.expression
        if any(write.partition_expression != expected_expr for write in writes):
            raise PartitioningChangedError(f"{self.spec.name} needs a full refresh")
