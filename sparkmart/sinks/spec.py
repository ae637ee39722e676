"""Table specifications: name, grain, partitioning, documentation and data quality checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.sql_text import identifier
from sparkmart.quality.checks import Check
from sparkmart.quality.contract import Contract

WRITER_COLUMN = "_writer"
# These types round-trip through partition paths. The string "01" would be read back as 1.
_PARTITION_TYPES = ("date", "boolean", "tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme. Incremental rewrites always replace whole partitions.

    ``column`` is the partition column, derived from the ``source`` column by the SQL
    ``expression``. Each partition's rows are shuffled into ``writers`` groups before writing, so
    that every task does not write a small file to every partition. Setting ``writers`` to 0 skips
    this shuffle.
    """

    column: str
    source: str
    expression: str
    writers: int

    @classmethod
    def by_column(cls, column: str, gather: bool = True) -> Partitioning:
        """Partition by a date, integer or boolean column, enabling partition pruning on it.

        Disable ``gather`` if every task has enough rows to fill a file in each partition it writes.
        """
        return cls(column, column, identifier(column), writers=int(gather))

    @classmethod
    def by_day(cls, column: str) -> Partitioning:
        """Partition by the UTC date of a timestamp column, without exposing a date column."""
        day_expr = f"date_from_unix_date(int(floor(unix_seconds({identifier(column)}) / 86400)))"
        return cls("utc_day", column, day_expr, writers=1)

    @classmethod
    def by_id_range(
        cls, column: str, width: int = 2**20, num_buckets: int = 127
    ) -> Partitioning:
        """Partition by ranges of ``width`` consecutive IDs, modulo ``num_buckets``.

        Rows never move between partitions, so a merge can find the affected partitions from the
        batch alone. The default width gives roughly one file per range.
        With sequential IDs, ranges that no longer receive updates are not rewritten; choose
        ``width`` so that the IDs in use do not wrap around. Non-sequential IDs degrade to hash
        bucketing, where a prime bucket count limits skew.
        """
        expression = f"pmod({identifier(column)} DIV {width}, {num_buckets})"
        return cls("id_range", column, expression, writers=256)

    @classmethod
    def by_open_versions(cls, id_column: str, width: int = 2**20) -> Partitioning:
        """Partition an SCD Type 2 table: open versions by ID range, closed ones by end month.

        This avoids rewriting unaffected ID ranges and older history. Closed versions have negative
        partition values, such as -202412.
        """
        day_expr = cls.by_day("valid_to").expression
        id_range_expr = cls.by_id_range(id_column, width).expression
        end_month_expr = f"-abs(100 * year({day_expr}) + month({day_expr}))"
        return cls(
            "part", "valid_to", f"nvl({end_month_expr}, {id_range_expr})", writers=256
        )

    @property
    def groups(self) -> list[str]:
        """The columns that ``with_groups`` sets."""
        return [self.column, WRITER_COLUMN] if self.writers > 1 else [self.column]

    def with_groups(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the partition column and, with multiple writers, a group ID hashed from the key."""
        group_exprs = {self.column: F.expr(self.expression)}
        if self.writers > 1:
            group_exprs[WRITER_COLUMN] = F.pmod(
                F.hash(*(key or df.columns)), F.lit(self.writers)
            )
        result_df = df.withColumns(group_exprs)
        if dict(result_df.dtypes)[self.column] not in _PARTITION_TYPES:
            raise TypeError(
                f"{self.column} must be a date, integer or boolean to name folders"
            )
        return result_df


@dataclass(frozen=True)
class TableSpec:
    """A table's metadata and storage settings.

    ``key`` is the grain: the columns that identify a row. ``schema`` overrides the warehouse's
    target schema and ``alias`` overrides the stored name. ``cluster_by`` range-clusters files on
    those columns to enable data skipping with min/max statistics. ``foreign_keys`` maps columns to
    the tables they reference; like ``personal_data``, it is informational and not enforced.
    ``compression`` overrides the session's Parquet codec.
    """

    name: str
    description: str = ""
    key: Sequence[str] = ()
    schema: str | None = None
    alias: str | None = None
    partitioning: Partitioning | None = None
    cluster_by: Sequence[str] = ()
    column_docs: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    personal_data: Sequence[str] = ()
    checks: Sequence[Check] = ()
    contract: Contract | None = None
    compression: str | None = None

    @property
    def stored_name(self) -> str:
        """The unqualified table name used in the catalog and on disk."""
        return (self.alias or self.name).strip()

    def properties(self, columns: Iterable[str]) -> dict[str, str]:
        """Return table properties for the keys, clustering and any PII among ``columns``."""
        references = [
            f"{column}->{table}" for column, table in self.foreign_keys.items()
        ]
        property_values = {
            "primary_key": self.key,
            "foreign_keys": references,
            "personal_data": [name for name in columns if name in self.personal_data],
            "clustered_by": self.cluster_by,
        }
        return {
            name: ",".join(values) for name, values in property_values.items() if values
        }

    def missing_tests(self, columns: Iterable[str] = ()) -> list[tuple[str, str]]:
        """Return the required tests that are not declared, as (column, test) pairs.

        Foreign keys require a relationships test. The primary key, and any other of the table's
        ``columns`` named like a surrogate key, require unique and not-null tests.
        """
        surrogate_keys = [
            c for c in columns if c.endswith("_key") and c not in self.foreign_keys
        ]
        required = {(column, "relationships") for column in self.foreign_keys}
        for key in filter(None, [self.key, *([column] for column in surrogate_keys)]):
            required |= {
                (",".join(key), "unique"),
                *((column, "not_null") for column in key),
            }
        return sorted(required - {(check.column, check.test) for check in self.checks})
