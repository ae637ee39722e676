"""Nightly incremental run: merge rows loaded since the last run and refresh the country mart."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.utc import to_epoch_micros, timestamp_literal
from sparkmart.models.dimensions import DIM_PATIENT, DIM_STAGE
from sparkmart.models.facts import (
    DEAL_COLUMNS,
    FCT_DEAL,
    MIN_DEAL_AMOUNT,
    count_unresolved_keys,
    is_reportable_deal,
    with_deal_keys,
)
from sparkmart.models.marts import MRT_COUNTRY_SUMMARY
from sparkmart.models.model import define_table, define_incremental_table
from sparkmart.models.staging import STG_CONTACTS, STG_DEALS
from sparkmart.operators.frames import cached, literal_frame, union_all
from sparkmart.plans.history.snapshots import SNAP_PATIENTS, snapshot_patients
from sparkmart.plans.schedule import JULY, NEW_YEAR, OCTOBER, get_load_watermark
from sparkmart.session import run_in_parallel
from sparkmart.sinks.batch_keys import BatchKeys
from sparkmart.sinks.incremental import merge
from sparkmart.sinks.spec import Partitioning
from sparkmart.sinks.table import Table
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.crm import crm_sources
from sparkmart.sources.freshness import StaleSourceError, require_recent_loads
from sparkmart.sources.registry import Sources

logger = logging.getLogger(__name__)

PATIENTS = replace(
    DIM_PATIENT.spec,
    key=["contact_id"],
    partitioning=Partitioning.by_id_range("contact_id"),
)
DEALS = replace(FCT_DEAL.spec, partitioning=Partitioning.by_id_range("deal_id"))
PENDING_DEALS = define_table(
    "int_deal_parked",
    "One row per counted deal that waits for its patient or stage.",
    ["deal_id"],
)
DROPPED_DEALS = define_incremental_table(
    "int_deal_dropped",
    "When each deal was last edited to an amount that is not counted, so that no older state that"
    " loads late can revive it.",
    "deal_id",
)
# Batch rows were loaded after the stored rows and correctly win ties, so no load time is stored.
_UPDATE_ORDER = ("updated_at",)
_REPORT_SCHEMA = (
    "run_at timestamp_ltz, country_code string, contact_count bigint, deal_count bigint,"
    " total_deal_amount double"
)


@dataclass(frozen=True)
class NightlyRun:
    """A single incremental run over the rows loaded before ``run_at``.

    Each table stores its last run time as a watermark and processes the rows loaded since. If a
    run is missed or fails between two tables, the next run catches up.
    """

    sources: Sources
    warehouse: Warehouse
    run_at: datetime
    min_deal_amount: float = MIN_DEAL_AMOUNT

    def execute(self) -> DataFrame:
        """Run the load and return the mart it published. Stale sources raise before any change."""
        with self.warehouse.audit.record(
            self.run_at.isoformat(), "nightly_run"
        ) as entry:
            require_recent_loads(
                self.sources, ["raw_contacts", "raw_deals"], self.run_at
            )
            patients = self._merge_contacts()
            mart = self._replace_mart(patients, self._merge_deals(patients))
            entry.row_count = mart.count()
        return mart

    @property
    def _mark(self) -> int:
        return to_epoch_micros(self.run_at)

    @property
    def _seen(self) -> Sources:
        return self.sources.loaded_between(None, self.run_at)

    def _new_to(self, *tables: Table) -> Sources:
        watermarks = [get_load_watermark(table) for table in tables]
        return self.sources.loaded_between(
            None if None in watermarks else min(watermarks), self.run_at
        )

    def _merge_contacts(self) -> DataFrame:
        """Merge one batch into both the dimension and the snapshot. Replaying loads is safe."""
        dimension = self.warehouse.table(PATIENTS)
        snapshot = self.warehouse.table(SNAP_PATIENTS)
        if dimension.version.last_run is None:
            dimension.start_over()
        with cached(
            STG_CONTACTS.current(self._new_to(dimension, snapshot))
        ) as contacts:
            patients = DIM_PATIENT.transform(contacts)
            run_in_parallel(
                self.sources.spark,
                partial(
                    merge,
                    dimension,
                    patients,
                    None,
                    newer_by=_UPDATE_ORDER,
                    run=self._mark,
                ),
                partial(snapshot_patients, snapshot, contacts, self._mark),
            )
        return dimension.read()

    def _merge_deals(self, patients: DataFrame) -> DataFrame:
        """Merge updated deals, plus pending deals whose patient or stage has now arrived.

        The pending table is written last and provides the watermark. If a run fails just before
        that write, the next run merges the same loads into the fact table, which is idempotent.
        """
        fact, dropped, pending = map(
            self.warehouse.table, (DEALS, DROPPED_DEALS, PENDING_DEALS)
        )
        if not all(
            table.has_run(pending.version.last_run) for table in (fact, dropped)
        ):
            # The fact table is new, was rolled back or comes from a full build.
            for table in (fact, dropped, pending):
                table.start_over()
        if pending.has_run(self._mark):
            return fact.read()
        num_unresolved = count_unresolved_keys(
            patient_key="contact_id", pipeline_stage_key="pipeline_stage_id"
        )
        is_dropped = ~is_reportable_deal(self.min_deal_amount).eqNullSafe(True)
        upsert = partial(merge, order_by=None, newer_by=_UPDATE_ORDER, run=self._mark)
        stages = DIM_STAGE.compute(self._seen)
        with (
            cached(
                STG_DEALS.current(self._new_to(pending)).drop("amount_or_zero")
            ) as updates,
            cached(
                with_deal_keys(
                    _get_candidate_deals(updates, dropped, pending), patients, stages
                )
            ) as deals,
        ):
            changed = deals.where(~num_unresolved.eqNullSafe(F.col("awaited"))).select(
                *DEAL_COLUMNS
            )
            run_in_parallel(
                self.sources.spark,
                partial(upsert, fact, changed, delete_where=is_dropped),
                partial(
                    upsert,
                    dropped,
                    deals.where(is_dropped).select("deal_id", *_UPDATE_ORDER),
                ),
            )
            unresolved_deals = deals.where(~is_dropped & (num_unresolved > 0))
            pending_df = unresolved_deals.select(
                *updates.columns, num_unresolved.alias("awaited")
            )
            pending.replace(pending_df.hint("rebalance", "deal_id"), run=self._mark)
        return fact.read()

    def _replace_mart(self, patients: DataFrame, deals: DataFrame) -> DataFrame:
        table = self.warehouse.table(MRT_COUNTRY_SUMMARY.spec)
        if not table.has_run(self._mark):
            parents = {DIM_PATIENT.name: patients, FCT_DEAL.name: deals}
            table.replace(
                MRT_COUNTRY_SUMMARY.compute(self._seen, parents), run=self._mark
            )
        return table.read_run(self._mark)


def _get_candidate_deals(
    updates: DataFrame, dropped: Table, pending: Table
) -> DataFrame:
    """Return updated and pending deals, excluding rows older than their tombstone in ``dropped``.

    Pending rows carry their previous number of unresolved keys in ``awaited``. New rows have a
    null there, so they always count as changed.
    """
    candidates = updates.withColumn("awaited", F.lit(None).cast("int"))
    if not pending.exists:
        return candidates
    # Tombstones have no load time, so they lose ties and can be distinguished from real rows.
    tombstones = BatchKeys.of(dropped, updates).stored_rows()
    candidates = candidates.unionByName(pending.read()).unionByName(
        tombstones, allowMissingColumns=True
    )
    return STG_DEALS.latest(candidates).where("loaded_at IS NOT NULL")


def warehouse_nightly_run(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_times: Sequence[datetime] = (JULY, OCTOBER, NEW_YEAR),
    min_deal_amount: float = MIN_DEAL_AMOUNT,
    fail_if_stale: bool = False,
) -> DataFrame:
    """Check freshness, merge patients and deals, snapshot patients and refresh the country mart.

    Returns the mart as published by each run. A run that finds a stale source is logged, changes
    no tables and returns no rows. A scheduler should pass only the current run time, and set
    ``fail_if_stale`` to be alerted.
    """
    sources = crm_sources(spark, source_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    reports = [literal_frame(spark, [], _REPORT_SCHEMA)]
    for run_at in run_times:
        try:
            mart = NightlyRun(sources, warehouse, run_at, min_deal_amount).execute()
        except StaleSourceError as error:
            if fail_if_stale:
                raise
            logger.warning("The run of %s was stopped: %s", run_at, error)
        else:
            reports.append(
                mart.withColumn("run_at", timestamp_literal(run_at))[reports[0].columns]
            )
    return union_all(reports)
