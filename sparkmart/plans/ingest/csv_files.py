"""CSV ingestion for manually maintained lookup tables and branch pharmacy prescription files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.models.lookups import COUNTRY_CODES, PRODUCT_CATEGORIES
from sparkmart.models.model import Model, define_table
from sparkmart.operators.frames import cached, with_labels
from sparkmart.operators.matching import anti_join
from sparkmart.session import run_in_parallel
from sparkmart.sinks.audited import QUALITY_SCHEMA
from sparkmart.sinks.spec import TableSpec
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import CRM_TABLES, PRESCRIPTION_FIELDS, crm_sources
from sparkmart.sources.csv_lines import (
    first_invalid_field,
    parse_lines,
    split_lines,
    cast_fields_strict,
)
from sparkmart.sources.seeds import load_seed

BRANCH_PRESCRIPTIONS = define_table(
    "branch_prescriptions",
    "One row per accepted line of the branch pharmacies' files.",
    ["line_id"],
)
REJECTED_LINES = define_table(
    "branch_prescriptions_rejected",
    "One row per line that does not fit the declared schema, with the reason.",
    ["line_id"],
    schema=QUALITY_SCHEMA,
)
STAGED_FILES = define_table(
    "stg_prescription_files",
    "One row per record of the branch files in which every field fits its type.",
    ["line_id"],
    schema="staging",
)
FILE_VALIDATION_RESULTS = TableSpec(
    "prescription_file_verdicts",
    "One row per branch file, with its first unfit field if it has one.",
    ["file_name"],
    schema=QUALITY_SCHEMA,
    personal_data=["bad_value"],
)


def load_lookups(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Load ``country_codes.csv`` and ``product_categories.csv``, and list what both now hold.

    A reload replaces the rows. One that would change the columns needs ``full_refresh``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def load_lookup(lookup: Model, label_column: str) -> DataFrame:
        table, (key_column,) = warehouse.table(lookup.spec), lookup.spec.key
        path = f"{source_dir}/{lookup.name}.csv"
        load_seed(table, path, CRM_TABLES[lookup.name].columns, full_refresh)
        df = table.read().withColumnsRenamed(
            {key_column: "code", label_column: "label"}
        )
        return with_labels(df, lookup=lookup.name)

    countries, categories = run_in_parallel(
        spark,
        partial(load_lookup, COUNTRY_CODES, "country_name"),
        partial(load_lookup, PRODUCT_CATEGORIES, "category_label"),
    )
    return countries.unionByName(categories, allowMissingColumns=True)


def prescription_csv_load(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse branch CSV lines, quarantine the invalid ones and return the valid records.

    Both tables are fully overwritten, so reloading is idempotent.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = crm_sources(spark, source_dir).read("prescription_csv")
    reject_columns = ["file_name", "line", "reject_reason"]
    is_valid = F.col("reject_reason").isNull()
    parsed = parse_lines(lines, "line", PRESCRIPTION_FIELDS, ["prescription_id"])
    with cached(parsed.withColumn("line", F.when(~is_valid, F.col("line")))) as df:
        warehouse.publish(
            REJECTED_LINES, df.where(~is_valid).select("line_id", *reject_columns)
        )
        return warehouse.publish(
            BRANCH_PRESCRIPTIONS, df.where(is_valid).drop(*reject_columns)
        )


def stg_prescription_files(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage each branch file all-or-nothing with strict casts and return a per-file report.

    A failed strict cast would abort the whole job, so files with an invalid field are excluded
    before casting. Lines that do not split into the declared fields are counted and skipped.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = crm_sources(spark, source_dir).read("prescription_csv")
    tokenized = split_lines(lines, "line", PRESCRIPTION_FIELDS)
    tokenized = tokenized.withColumn("is_record", F.isnull("reject_reason"))
    is_record = F.col("is_record")
    validated = tokenized.withColumn(
        "unfit", F.when(is_record, first_invalid_field(PRESCRIPTION_FIELDS))
    )
    file_names = lines.select("file_name")
    first_error = F.min(
        F.when(F.isnotnull("unfit"), F.struct("line_id", "unfit.name", "unfit.text"))
    )
    file_summary = (
        validated.unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(is_record).alias("record_count"),
            F.count_if(~is_record).alias("unsplit_lines"),
            F.when(first_error.isNull(), "success").otherwise("error").alias("status"),
            first_error["line_id"].alias("bad_line_id"),
            first_error["name"].alias("bad_column"),
            first_error["text"].alias("bad_value"),
        )
    )
    validation_results = warehouse.publish(FILE_VALIDATION_RESULTS, file_summary)

    failed_files = validation_results.where("status = 'error'")
    records = anti_join(tokenized.where(is_record), failed_files, ["file_name"])
    typed = records.select(
        "file_name", "line_id", *cast_fields_strict(PRESCRIPTION_FIELDS)
    )
    staged_by_file = warehouse.publish(STAGED_FILES, typed).groupBy("file_name")
    file_stats = staged_by_file.agg(
        F.count("*").alias("staged_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.max("prescription_date").alias("max_prescription_date"),
        F.max("created_at").alias("max_created_at"),
    )
    return validation_results.join(file_stats, "file_name", "left").fillna(
        0, ["staged_rows"]
    )
