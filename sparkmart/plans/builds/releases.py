"""Write-audit-publish releases of a live table, with optional rollback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkmart.models.model import define_table
from sparkmart.operators.frames import literal_frame
from sparkmart.quality.checks import at_least_n_rows, unique
from sparkmart.sinks.audited import publish_if_valid
from sparkmart.sinks.warehouse import Warehouse

AUDITED_PRESCRIPTIONS = define_table(
    "audited_prescriptions",
    "One row per prescription. Only versions that passed their tests are ever visible.",
    ["prescription_id"],
    checks=[at_least_n_rows(1), unique("prescription_id")],
)
_REPORT_SCHEMA = "step_no int, candidate_rows bigint, duplicate_keys bigint, outcome string, visible_rows bigint"


def release_prescriptions(
    candidates: Sequence[DataFrame], warehouse: Warehouse, roll_back: bool = False
) -> DataFrame:
    """Publish, in order, each candidate that is non-empty and has unique prescription IDs.

    With ``roll_back``, a final step restores the previous table version. Returns the outcome of
    each step and the number of rows visible through the catalog after it.
    """
    spark = warehouse.spark
    table = warehouse.table(AUDITED_PRESCRIPTIONS)
    steps = []

    def record_step(
        candidate_rows: int | None, duplicate_keys: int | None, outcome: str
    ) -> None:
        visible_rows = (
            spark.table(table.relation.sql_name).count() if table.exists else None
        )
        steps.append(
            (len(steps) + 1, candidate_rows, duplicate_keys, outcome, visible_rows)
        )

    for candidate in candidates:
        audit = publish_if_valid(table, candidate)
        (n_duplicates,) = (
            result.failures for result in audit.results if result.test == "unique"
        )
        record_step(
            audit.row_count,
            n_duplicates,
            "published" if audit.published else "rejected",
        )
    if roll_back:
        record_step(None, None, "rolled_back" if table.rollback() else "unchanged")
    return literal_frame(spark, steps, _REPORT_SCHEMA)
