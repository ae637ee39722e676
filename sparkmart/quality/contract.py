"""Schema contracts: the columns, types and constraints that a model guarantees to consumers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sparkmart.operators.frames import literal_frame
from sparkmart.quality.checks import RowCheck, not_null
from sparkmart.quality.suite import count_failures

_VIOLATION_SCHEMA = "column_name string, violation string, failing_rows bigint"


class ContractError(ValueError):
    """Raised when a model's output violates its contract."""


@dataclass(frozen=True)
class ColumnRule:
    """A column definition in a contract. ``max_length`` counts Unicode code points."""

    name: str
    data_type: str
    not_null: bool = False
    max_length: int | None = None

    def constraints(self) -> list[RowCheck]:
        """Return the constraint checks that require a data scan, named by violation type."""
        checks = [not_null(self.name).named("null_values")] if self.not_null else []
        if self.max_length is not None:
            checks.append(
                RowCheck(test="too_long", column=self.name, fails=self._too_long)
            )
        return checks

    def _too_long(self) -> Column:
        return F.length(F.col(self.name).cast("string")) > self.max_length


@dataclass(frozen=True)
class Contract:
    """A model's expected schema. Timestamps with and without a time zone are different types."""

    columns: Sequence[ColumnRule]
    enforced: bool = True

    def violations(self, df: DataFrame) -> DataFrame:
        """Return violations: missing, extra, wrong_type and (with counts) null_values, too_long."""
        schema_violations = literal_frame(
            df.sparkSession, self._structural(df), _VIOLATION_SCHEMA
        )
        applicable_rules = [rule for rule in self.columns if rule.name in df.columns]
        constraints = [
            check for rule in applicable_rules for check in rule.constraints()
        ]
        if not constraints:
            return schema_violations
        failed_constraints = count_failures(df, constraints).where(
            F.col("failures") > 0
        )
        return schema_violations.union(
            failed_constraints.select("column_name", "test", "failures")
        )

    def enforce(self, df: DataFrame) -> None:
        """Raise on any violation if ``enforced``. Schema mismatches fail without reading data."""
        if not self.enforced:
            return
        errors = self._structural(df) or self.violations(df).collect()
        if errors:
            raise ContractError(
                "; ".join(f"{name}: {violation}" for name, violation, _ in errors)
            )

    def _structural(self, df: DataFrame) -> list[tuple[str, str, None]]:
        actual = dict(df.dtypes)
        expected = {
            c.name: DataType.fromDDL(c.data_type).simpleString() for c in self.columns
        }
        type_mismatches = [
            name for name, dtype in expected.items() if actual.get(name, dtype) != dtype
        ]
        return [
            *[(name, "missing", None) for name in expected if name not in actual],
            *[(name, "extra", None) for name in actual if name not in expected],
            *[(name, "wrong_type", None) for name in type_mismatches],
        ]
