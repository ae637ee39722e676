"""Source table definitions for the pharmacy CRM.

The ``raw_`` tables are append-only: each update or redelivery adds a row. Their files store UTC
timestamps without a time zone. Declaring those columns as ``timestamp_ltz`` makes the Parquet
reader interpret them as UTC instants, at no extra cost and regardless of the session time zone.
"""

from __future__ import annotations

from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from sparkmart.sources.registry import FreshnessLimits, Sources, SourceTable

CATALOG_PREFIX = "catalog:"
DAILY_FRESHNESS = FreshnessLimits(warn_after_hours=24, error_after_hours=48)
ROSTER_FRESHNESS = FreshnessLimits(warn_after_hours=14, error_after_hours=25)

PRESCRIPTION_FIELDS = (
    "prescription_id bigint, contact_id bigint, owner_id bigint, product_id bigint, quantity int,"
    " prescription_date date, medication_type string, dosage_amount double, notes string,"
    " created_at timestamp_ltz"
)


def _raw_source_table(
    name: str, fields: str, freshness: FreshnessLimits | None
) -> SourceTable:
    return SourceTable(
        name, f"{fields}, _loaded_at timestamp_ltz", "_loaded_at", freshness
    )


_TABLES = (
    _raw_source_table(
        "raw_contacts",
        "id bigint, first_name string, last_name string, email string, country_code string,"
        " pipeline_stage_id bigint, created_at timestamp_ltz, updated_at timestamp_ltz",
        DAILY_FRESHNESS,
    ),
    _raw_source_table(
        "raw_deals",
        "deal_id bigint, deal_name string, contact_id bigint, stage_id bigint, amount string,"
        " close_date date, created_at timestamp_ltz, updated_at timestamp_ltz",
        DAILY_FRESHNESS,
    ),
    _raw_source_table("raw_prescriptions", PRESCRIPTION_FIELDS, DAILY_FRESHNESS),
    _raw_source_table(
        "raw_tickets",
        "ticket_id bigint, subject string, contact_id bigint, owner_id bigint, stage_id bigint,"
        " priority string, created_at timestamp_ltz, resolved_at timestamp_ltz,"
        " updated_at timestamp_ltz",
        DAILY_FRESHNESS,
    ),
    _raw_source_table(
        "raw_owners",
        "owner_id bigint, first_name string, last_name string, email string, specialty string",
        ROSTER_FRESHNESS,
    ),
    _raw_source_table(
        "raw_products",
        "product_id bigint, product_name string, category_code string, price double,"
        " created_at timestamp_ltz",
        DAILY_FRESHNESS,
    ),
    _raw_source_table(
        "raw_stages",
        "stage_id bigint, stage_name string, pipeline_id bigint, sort_order int,"
        " probability double, is_closed boolean",
        None,
    ),
    _raw_source_table(
        "raw_funnels",
        "pipeline_id bigint, pipeline_name string, is_active boolean, updated_at timestamp_ltz",
        None,
    ),
    SourceTable("prescription_csv", "line_id bigint, file_name string, line string"),
    SourceTable(
        "country_codes", "country_code string, country_name string, region string"
    ),
    SourceTable(
        "product_categories",
        "category_code string, category_label string, is_prescription_required boolean",
    ),
    SourceTable(
        "legacy_deals",
        "deal_id bigint, deal_name string, contact_id bigint, stage_id bigint, amount double,"
        " close_date date, created_at timestamp_ltz, updated_at timestamp_ltz",
    ),
    SourceTable(
        "legacy_contact_history",
        "version_id bigint, contact_id bigint, email string, pipeline_stage_id bigint,"
        " valid_from timestamp_ltz, valid_to timestamp_ltz, is_current boolean",
    ),
)
CRM_TABLES = {table.name: table for table in _TABLES}


def crm_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Return the CRM sources in a directory, or in the catalog schema ``catalog:<schema>``.

    Aliases follow the schema, as in ``catalog:raw?raw_contacts=contacts_v2&raw_deals=deals``.
    """
    location = str(source_dir)
    if not location.startswith(CATALOG_PREFIX):
        return Sources(spark, location, CRM_TABLES)
    schema, _, query_string = location.removeprefix(CATALOG_PREFIX).partition("?")
    aliases = dict(parse_qsl(query_string, strict_parsing=True))
    return Sources(spark, location, CRM_TABLES, schema=schema, aliases=aliases)
