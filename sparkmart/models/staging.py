"""Staging views that rename and cast raw columns, retaining all record versions and duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.casts import parse_plain_decimal, normalize_code
from sparkmart.functions.utc import timestamp_literal
from sparkmart.models.model import Layer, Model, define_table
from sparkmart.operators.frames import broadcast_if_small
from sparkmart.operators.matching import broadcast_filter_join
from sparkmart.operators.ranking import latest_per_flagged_key, latest_per_key
from sparkmart.quality.checks import Tables, not_null, primary_key
from sparkmart.sinks.spec import TableSpec
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.registry import Sources

# Sort columns for selecting the latest row per ID. Updates can arrive out of order, so
# EDIT_ORDER uses the load time only as a tiebreaker.
EDIT_ORDER = ("updated_at", "loaded_at")
LOAD_ORDER = ("loaded_at",)


@dataclass(frozen=True, eq=False, kw_only=True)
class StagingView(Model):
    """A SQL projection of one raw source. ``order_by`` determines the latest row per ID."""

    columns: Mapping[str, str]
    order_by: Sequence[str]

    @property
    def source(self) -> str:
        """The name of the raw source table."""
        return self.source_names[0]

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest staged row per ID. Nulls are not filled from earlier versions."""
        return latest_per_key(df, self.spec.key, self.order_by)

    def current(self, sources: Sources) -> DataFrame:
        """Return the latest version of every record, deduplicating first to cast fewer rows."""
        key, order = (
            [self.columns[n] for n in names] for names in (self.spec.key, self.order_by)
        )
        return self.transform(latest_per_key(sources.read(self.source), key, order))

    def edits(self, df: DataFrame) -> DataFrame:
        """Deduplicate staged rows by ID and change timestamp, keeping the last loaded row."""
        return latest_per_key(df, [*self.spec.key, self.order_by[0]], LOAD_ORDER)

    def changed_in(self, batch: Sources, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` from the latest version of each record whose key is in ``batch``.

        That version may come from an earlier load, but cannot predate the batch's earliest change.
        Older rows are filtered out before the shuffle. For small batches, rows whose keys are not
        in the batch are filtered out as well.
        """
        if batch.since is None:
            return self.current(batch).select(*columns)
        change_ts = F.unix_micros(self.order_by[0])
        batch_keys = self.compute(batch).select(*self.spec.key, self.order_by[0])
        lookup_keys = broadcast_if_small(batch_keys)
        min_ts = lookup_keys.agg(F.min(change_ts)).first()[0]
        recent_df = self.compute(batch.loaded_between(None, batch.until)).where(
            change_ts >= min_ts
        )
        if lookup_keys is not batch_keys:
            recent_df = broadcast_filter_join(
                recent_df, lookup_keys, self.spec.key, "left_semi"
            )
        is_new = F.col("loaded_at") >= timestamp_literal(batch.since)
        return latest_per_flagged_key(
            recent_df, self.spec.key, self.order_by, is_new, columns
        )

    def is_published(self, warehouse: Warehouse) -> bool:
        """Return whether the view exists in the catalog."""
        return warehouse.spark.catalog.tableExists(
            warehouse.relation(self.spec).sql_name
        )

    def publish(
        self,
        sources: Sources,
        warehouse: Warehouse,
        built: Tables | None = None,
        **params: Any,
    ) -> DataFrame:
        """Register a catalog view over the entire source without materializing any data."""
        source = sources.table(self.source)
        df = self.compute(sources)
        if sources.schema:
            source_sql = f"({sources.catalog_query(source.name, source.columns)})"
        else:
            layout = source.columns, source.file_format
            raw_relation = warehouse.relation(TableSpec(source.name, schema="raw"))
            raw_relation = raw_relation.for_files(*layout, repr(source.options))
            raw_relation.define_external_table(
                *layout, sources.path(source.name), source.options
            )
            source_sql = raw_relation.sql_name
        query = (
            f"SELECT {', '.join(_build_select_exprs(self.columns))} FROM {source_sql}"
        )
        warehouse.relation(self.spec).define_view(self.spec, df.columns, query)
        return df


def _build_select_exprs(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def _define_staging_view(
    name: str,
    source: str,
    order_by: Sequence[str],
    column_names: Sequence[str],
    derived: Mapping[str, str] | None = None,
    filled: Sequence[str] = (),
) -> StagingView:
    """Define a staging view keyed on the first column in ``column_names``.

    ``derived`` maps columns to SQL expressions, and ``loaded_at`` is read from ``_loaded_at``.
    Other columns pass through unchanged. Columns in ``filled`` get a not-null check.
    """
    expressions = {"loaded_at": "_loaded_at", **(derived or {})}
    columns = {column: expressions.get(column, column) for column in column_names}
    spec = define_table(
        name,
        f"One row per row of {source}, so an id comes again with each edit or re-delivery.",
        column_names[:1],
        schema="staging",
        checks=[*primary_key(column_names[0]), *map(not_null, filled)],
    )
    return StagingView(
        spec=spec,
        layer=Layer.STAGING,
        inputs=[source],
        transform=lambda raw_df: raw_df.selectExpr(*_build_select_exprs(columns)),
        columns=columns,
        order_by=order_by,
    )


STG_CONTACTS = _define_staging_view(
    "stg_contacts",
    "raw_contacts",
    EDIT_ORDER,
    [
        "contact_id",
        "first_name",
        "last_name",
        "email",
        "country_code",
        "pipeline_stage_id",
        "loaded_at",
        "created_at",
        "updated_at",
    ],
    derived={"contact_id": "id", "country_code": normalize_code("country_code")},
    filled=["email", "country_code"],
)

STG_DEALS = _define_staging_view(
    "stg_deals",
    "raw_deals",
    EDIT_ORDER,
    [
        "deal_id",
        "deal_name",
        "contact_id",
        "pipeline_stage_id",
        "amount",
        "amount_or_zero",
        "close_date",
        "loaded_at",
        "created_at",
        "updated_at",
    ],
    derived={
        "pipeline_stage_id": "stage_id",
        "amount": parse_plain_decimal("amount"),
        "amount_or_zero": parse_plain_decimal("amount", fallback="0"),
    },
)

STG_PRESCRIPTIONS = _define_staging_view(
    "stg_prescriptions",
    "raw_prescriptions",
    LOAD_ORDER,
    [
        "prescription_id",
        "contact_id",
        "owner_id",
        "product_id",
        "quantity",
        "prescription_date",
        "medication_type",
        "dosage_amount",
        "notes",
        "created_at",
        "loaded_at",
    ],
)

STG_OWNERS = _define_staging_view(
    "stg_owners",
    "raw_owners",
    LOAD_ORDER,
    ["owner_id", "first_name", "last_name", "email", "specialty", "loaded_at"],
)

STG_PRODUCTS = _define_staging_view(
    "stg_products",
    "raw_products",
    LOAD_ORDER,
    ["product_id", "product_name", "category_code", "price", "created_at", "loaded_at"],
    derived={"category_code": normalize_code("category_code")},
)

STG_STAGES = _define_staging_view(
    "stg_stages",
    "raw_stages",
    LOAD_ORDER,
    [
        "pipeline_stage_id",
        "stage_name",
        "pipeline_id",
        "sort_order",
        "probability",
        "is_closed",
        "loaded_at",
    ],
    derived={"pipeline_stage_id": "stage_id"},
)

STG_TICKETS = _define_staging_view(
    "stg_tickets",
    "raw_tickets",
    EDIT_ORDER,
    [
        "ticket_id",
        "subject",
        "contact_id",
        "owner_id",
        "stage_id",
        "priority",
        "created_at",
        "resolved_at",
        "updated_at",
        "loaded_at",
    ],
)

STG_FUNNELS = _define_staging_view(
    "stg_funnels",
    "raw_funnels",
    EDIT_ORDER,
    ["pipeline_id", "pipeline_name", "is_active", "updated_at", "loaded_at"],
)


def with_stage_id(df: DataFrame) -> DataFrame:
    """Rename ``pipeline_stage_id`` to ``stage_id``, the CRM name used outside the star schema."""
    return df.withColumnRenamed("pipeline_stage_id", "stage_id")


def get_deal_change_log(sources: Sources) -> DataFrame:
    """Return all staged deal rows with the stage column renamed to ``stage_id``."""
    return with_stage_id(STG_DEALS.compute(sources))
