"""The model abstraction: a DataFrame transformation, its inputs and its output table spec."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame

from sparkmart.models.glossary import COLUMN_DOCS, PII_COLUMNS
from sparkmart.quality.checks import Severity, Tables
from sparkmart.quality.suite import Suite
from sparkmart.sinks.spec import Partitioning, TableSpec
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.registry import Sources


class Layer(StrEnum):
    """Lookups and staging views feed silver dimensions and facts, which feed gold marts."""

    LOOKUP = "lookup"
    STAGING = "staging"
    SILVER = "silver"
    GOLD = "gold"


@dataclass(frozen=True, eq=False)
class Model:
    """A table spec and the transformation that produces its data.

    ``transform`` takes one DataFrame per input. Each input is a parent model or a raw source name.
    ``parameters`` lists the keyword arguments of ``transform`` that can be set at runtime.
    """

    spec: TableSpec
    layer: Layer
    inputs: Sequence[Model | str]
    transform: Callable[..., DataFrame]
    parameters: Sequence[str] = ()

    @property
    def name(self) -> str:
        """The logical name used by jobs and other models, regardless of the table alias."""
        return self.spec.name

    @property
    def parents(self) -> list[Model]:
        """The direct upstream models."""
        return [parent for parent in self.inputs if isinstance(parent, Model)]

    @property
    def source_names(self) -> list[str]:
        """The names of the raw sources this model reads directly."""
        return [name for name in self.inputs if isinstance(name, str)]

    def compute(
        self, sources: Sources, built: Tables | None = None, **params: Any
    ) -> DataFrame:
        """Compute the model. Parents missing from ``built`` are inlined, not materialized."""

        def resolve_input(parent: Model | str) -> DataFrame:
            if isinstance(parent, str):
                return sources.read(parent)
            if built and parent.name in built:
                return built[parent.name]
            return parent.compute(sources, built, **params)

        model_params = {
            name: value for name, value in params.items() if name in self.parameters
        }
        return self.transform(*map(resolve_input, self.inputs), **model_params)

    def publish(
        self,
        sources: Sources,
        warehouse: Warehouse,
        built: Tables | None = None,
        **params: Any,
    ) -> DataFrame:
        """Overwrite the model's entire table and read it back."""
        return warehouse.publish(self.spec, self.compute(sources, built, **params))

    def is_published(self, warehouse: Warehouse) -> bool:
        """Return whether the model's table exists in the warehouse."""
        return warehouse.table(self.spec).exists

    def suite(self, df: DataFrame, tables: Tables | None = None) -> Suite:
        """Build a data quality suite from the model's declared checks.

        Staging checks default to warnings because raw data is expected to be dirty.
        """
        severity = Severity.WARN if self.layer == Layer.STAGING else Severity.ERROR
        return Suite(self.name, df, self.spec.checks, tables or {}, severity)


def define_table(
    name: str, description: str, key: Sequence[str] = (), **options: Any
) -> TableSpec:
    """Create a table spec with column descriptions and PII tags from the glossary."""
    return TableSpec(
        name,
        description,
        key,
        column_docs=COLUMN_DOCS,
        personal_data=PII_COLUMNS,
        **options,
    )


def define_incremental_table(
    name: str, description: str, id_column: str, *extra_key_columns: str, **options: Any
) -> TableSpec:
    """Create a spec for an incremental table partitioned by ID range."""
    key = [id_column, *extra_key_columns]
    partitioning = Partitioning.by_id_range(id_column)
    return define_table(name, description, key, partitioning=partitioning, **options)


def with_ancestors(models: Iterable[Model]) -> list[Model]:
    """Return the models and all their upstream dependencies in topological order."""
    models_by_name: dict[str, Model] = {}
    for model in models:
        for node in (*with_ancestors(model.parents), model):
            models_by_name.setdefault(node.name, node)
    return list(models_by_name.values())


def with_descendants(name: str, models: Sequence[Model]) -> list[Model]:
    """Filter ``models`` to the named model and all its downstream dependents."""
    selected = [
        model for model in models if name in {m.name for m in with_ancestors([model])}
    ]
    if not selected:
        raise LookupError(f"unknown model: {name}")
    return selected
