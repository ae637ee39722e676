"""Commit log that tracks a table's data directories, with one small manifest per version."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from sparkmart.sinks.files import Folder

# Spark's directory name for a null partition value; also an unpartitioned table's only partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class WriteResult:
    """Metadata for one Spark write: its schema, partitioning and active partitions."""

    id: str
    columns: dict[str, str]
    partitions: Sequence[str] = (NULL_PARTITION,)
    partition_column: str | None = None
    partition_expression: str | None = None

    @property
    def subfolders(self) -> list[str]:
        """The partition paths, relative to this write's directory."""
        column = self.partition_column
        return [f"/{column}={value}" if column else "" for value in self.partitions]

    @property
    def folder_values(self) -> list[dict[str, str | None]]:
        """The catalog partition specs for this write."""
        column = self.partition_column
        values = [
            None if value == NULL_PARTITION else value for value in self.partitions
        ]
        return [
            {"_write": self.id} | ({column: value} if column else {})
            for value in values
        ]

    def only(self, partitions: Collection[str]) -> WriteResult:
        """Return a copy restricted to the given partitions."""
        return replace(self, partitions=[p for p in self.partitions if p in partitions])

    def without(self, partitions: Collection[str]) -> WriteResult:
        """Return a copy that excludes the given partitions."""
        return replace(
            self, partitions=[p for p in self.partitions if p not in partitions]
        )


@dataclass(frozen=True)
class Version:
    """A committed table version. Version 0 means that the table does not exist yet.

    ``runs`` counts the runs applied to the table, and ``last_run`` is the latest run marker.
    """

    number: int = 0
    previous: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    writes: Sequence[WriteResult] = ()
    last_run: int | None = None
    runs: int = 0
    protected: bool = False


@dataclass(frozen=True)
class VersionFiles:
    """A directory of version manifests named ``<number>.json``."""

    folder: Folder

    def newest(self) -> Version:
        """Return the latest committed version.

        Version numbers are contiguous, so an exponential search avoids listing the directory.
        """
        upper_bound = 1
        while self.folder.has(f"{upper_bound}.json"):
            upper_bound *= 2
        number, step = upper_bound // 2, upper_bound // 4
        while step:
            number += step * self.folder.has(f"{number + step}.json")
            step //= 2
        return self.load(number)

    def load(self, number: int) -> Version:
        """Load the version with the given number."""
        if number == 0:
            return Version()
        manifest = json.loads(self.folder.read_text(f"{number}.json"))
        return Version(
            **{
                **manifest,
                "writes": [WriteResult(**write) for write in manifest["writes"]],
            }
        )

    def add(self, version: Version) -> None:
        """Commit a version. Fails if another writer has already committed the same number."""
        self.folder.create_text(f"{version.number}.json", json.dumps(asdict(version)))
