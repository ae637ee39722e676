"""Build models in dependency order and record each step in the audit log."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field, replace
from fractions import Fraction
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.models.model import Layer, Model, with_ancestors
from sparkmart.quality.checks import TableCheck, Tables
from sparkmart.quality.suite import summarize
from sparkmart.sinks.audit import AuditEntry, AuditLog
from sparkmart.sinks.audited import store_failures
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.registry import Sources

_BLOCKING_STATUSES = ("error", "skipped")


class BuildError(RuntimeError):
    """Raised when models fail to build. Models that do not depend on them are still built."""


@dataclass(frozen=True)
class Build:
    """A single build run over a set of models.

    ``parameters`` overrides the models' defaults. If ``max_fail_pct`` is set, each table's
    error-level checks run before its downstream models start. Those models are skipped if more
    than that percentage of rows fail, or if a table-level check fails. Parents outside the run are
    read from ``defer_to`` (``warehouse`` by default), or computed inline if not materialized there.
    """

    sources: Sources
    warehouse: Warehouse
    parameters: Mapping[str, Any] = field(default_factory=dict)
    max_fail_pct: float | None = None
    defer_to: Warehouse | None = None
    threads: int = 8
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def run(self, models: Sequence[Model], reuse: Collection[str] = ()) -> Tables:
        """Build the models, in parallel where independent, and return successful outputs by name.

        Models named in ``reuse`` are read from their existing tables instead of being rebuilt.
        """
        self._validate(models)
        audit = self.warehouse.audit
        futures: dict[str, Future[DataFrame | None]] = {}
        with ThreadPoolExecutor(self.threads) as pool:
            for model in models:
                upstream = {
                    p.name: futures[p.name] for p in model.parents if p.name in futures
                }
                task = inheritable_thread_target(self.warehouse.spark)(self._step)
                futures[model.name] = pool.submit(
                    task, model, upstream, model.name in reuse, audit
                )
        errors = {name: f.exception() for name, f in futures.items() if f.exception()}
        if errors:
            message = f"run {self.run_id} could not build {', '.join(errors)}"
            raise BuildError(message) from next(iter(errors.values()))
        return {
            name: f.result() for name, f in futures.items() if f.result() is not None
        }

    def retry(self, models: Sequence[Model], failed_run_id: str) -> Tables:
        """Resume a failed run by building the models that failed, were skipped or never started."""
        entries = self.warehouse.audit.read().where(F.col("run_id") == failed_run_id)
        completed = (
            entries.where(~F.col("status").isin(*_BLOCKING_STATUSES))
            .select("model")
            .collect()
        )
        return self.run(models, reuse={name for (name,) in completed})

    def results(self) -> DataFrame:
        """Return this run's audit log entries, one per model."""
        return self.warehouse.audit.read().where(F.col("run_id") == self.run_id)

    def _validate(self, models: Sequence[Model]) -> None:
        lineage = [*models, *with_ancestors(models)]
        self.sources.require(name for model in lineage for name in model.source_names)
        unknown = set(self.parameters) - {
            name for model in lineage for name in model.parameters
        }
        if unknown:
            raise ValueError(f"no model of this run takes {', '.join(sorted(unknown))}")
        positions = {model.name: index for index, model in enumerate(models)}
        for model in models:
            if any(
                positions.get(p.name, -1) > positions[model.name] for p in model.parents
            ):
                raise ValueError(f"{model.name} is listed before one of its parents")

    def _step(
        self, model: Model, upstream: Mapping[str, Future], reuse: bool, audit: AuditLog
    ) -> DataFrame | None:
        """Build a model once its parents finish. Return ``None`` to skip its downstream models."""
        wait(upstream.values())
        with audit.record(self.run_id, model.name) as entry:
            if any(f.exception() or f.result() is None for f in upstream.values()):
                entry.status = "skipped"
                return None
            parents = {name: f.result() for name, f in upstream.items()}
            parents |= self._stored(
                [p for p in model.parents if p.name not in upstream]
            )
            if model.layer == Layer.STAGING:
                return model.publish(self.sources, self.warehouse)
            if reuse:
                table = self.warehouse.table(model.spec)
                table.register()
                df, entry.status = table.read(), "reused"
            else:
                df = model.publish(
                    self.sources, self.warehouse, parents, **self.parameters
                )
            entry.row_count = df.count()
            if self.max_fail_pct is not None and not reuse:
                self._test(model, df, parents, entry)
            return None if entry.status in _BLOCKING_STATUSES else df

    def _stored(self, models: Sequence[Model]) -> dict[str, DataFrame]:
        """Read models outside this run, computing any that are not materialized."""

        def read_or_compute(model: Model) -> DataFrame:
            table = (self.defer_to or self.warehouse).table(model.spec)
            return (
                table.read()
                if table.exists
                else model.compute(self.sources, **self.parameters)
            )

        return {model.name: read_or_compute(model) for model in models}

    def _test(
        self, model: Model, df: DataFrame, parents: Tables, entry: AuditEntry
    ) -> None:
        """Run the model's error-level checks, store the failures and update the audit entry."""
        suite, failed_checks = model.suite(df, parents).blocking(), []
        if suite.checks:
            failures = store_failures(self.warehouse, model.name, suite.failures())
            errors = summarize([suite], failures).where("status = 'error'").collect()
            error_keys = {(error.column_name, error.test) for error in errors}
            failed_checks = [
                check
                for check in suite.checks
                if (check.column, check.test) in error_keys
            ]
        valid_df = replace(suite, checks=failed_checks).passing_rows()
        entry.counts["failing_rows"] = n_failing = (
            entry.row_count - valid_df.count() if failed_checks else 0
        )
        has_table_failure = any(
            isinstance(check, TableCheck) and not check.by for check in failed_checks
        )
        is_blocking = (
            has_table_failure
            or n_failing > Fraction(str(self.max_fail_pct)) * entry.row_count / 100
        )
        entry.status = "error" if is_blocking else "warn" if failed_checks else "pass"
