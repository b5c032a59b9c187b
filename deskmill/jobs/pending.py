"""Load every pending batch from the canonical zone exactly once.

A batch is the data one tenant fetched for one table on one UTC day. A load processes everything
written to the zone since the previous load, and is identified by the zone version it loads up to.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.times import to_utc_date
from deskmill.jobs.load import (
    align_to_table_schema,
    change_detection_fields,
    merge_records,
)
from deskmill.jobs.rewrite import RewriteResult
from deskmill.jobs.runs import JobRun
from deskmill.jobs.schema import ensure_table
from deskmill.jobs.transform import canonical_zone, report_unreadable, transform
from deskmill.mappings import TableMapping
from deskmill.operators.latest import union_all
from deskmill.operators.scd import compute_merge_decisions
from deskmill.operators.schema import with_row_seq
from deskmill.runtime import materialize, scratch_scope, run_concurrently
from deskmill.sources.lake import Lake
from deskmill.sources.table import WriteStep, VersionedTable

_ALL_TENANTS_JOB = "pending batches"
_TENANT_JOB_PREFIX = "pending batches of "
_ACTIONS = ("inserted", "updated", "skipped")
_BATCH_KEYS = ["tenant_id", "batch"]


class LoadResult(NamedTuple):
    """A load's per-batch counts and its merge result."""

    batches: DataFrame
    merged: RewriteResult


def load_pending(
    lake: Lake,
    now: datetime,
    tenant: str | None = None,
    tables: Sequence[str] | None = None,
) -> dict[str, LoadResult]:
    """Load pending batches, optionally restricted to one tenant or to specific tables.

    If a table has no canonical zone yet, its raw records are transformed first. Loaded batches
    are recorded in `loaded_batches/<table>`, and corrupt files in `unreadable_files`.
    """
    mappings = [lake.mappings[name] for name in tables or lake.mappings]
    writer = _ALL_TENANTS_JOB if tenant is None else _TENANT_JOB_PREFIX + tenant

    def load_table_batches(table: TableMapping) -> LoadResult:
        zone = canonical_zone(lake, table.name)
        if not zone.exists:
            transform(lake, table.name, now)
        # Resume an interrupted load first, using the same batches it started with.
        planned_version = _planned_counts_table(lake, table).last_steps.get(writer)
        interrupted_versions = (
            []
            if planned_version
            == _loaded_batches_table(lake, table).last_steps.get(writer)
            else [planned_version]
        )
        target_versions = dict.fromkeys([*interrupted_versions, zone.version])
        results = [
            _load_table(lake, table, tenant, JobRun(WriteStep(writer, version), now))
            for version in target_versions
        ]
        return LoadResult(
            union_all(result.batches for result in results), results[-1].merged
        )

    results = run_concurrently(lake.spark, load_table_batches, mappings)
    return {table.name: result for table, result in zip(mappings, results, strict=True)}


def _planned_counts_table(lake: Lake, table: TableMapping) -> VersionedTable:
    """Return the table of batch counts, written before a load as they can't be derived after it."""
    return lake.table(f"planned_batches/{table.name}")


def _loaded_batches_table(lake: Lake, table: TableMapping) -> VersionedTable:
    return lake.table(f"loaded_batches/{table.name}")


def _load_table(
    lake: Lake, table: TableMapping, tenant: str | None, run: JobRun
) -> LoadResult:
    zone = canonical_zone(lake, table.name)
    planned_table = _planned_counts_table(lake, table)
    loaded_table = _loaded_batches_table(lake, table)
    already_loaded = loaded_table.version_of(run.step) is not None
    ensure_table(lake, table)
    with scratch_scope(lake.spark):
        pending_df, unreadable_df = zone.salvage(
            _pending_folders(lake, table, tenant, run.step.number)
        )
        report_unreadable(lake, f"canonical/{table.name}", unreadable_df, run.step)
        records_df = pending_df.filter("last_updated IS NOT NULL").withColumn(
            "batch", to_utc_date("fetched_at")
        )
        # The batch sizes also list the tenants, and are small enough to filter by without a shuffle.
        sizes_df = materialize(_batch_sizes(records_df))
        stored_df = with_row_seq(lake.read(table.name, sizes_df))
        decisions = compute_merge_decisions(
            stored_df,
            align_to_table_schema(records_df, stored_df),
            change_detection_fields(table, stored_df),
        )
        counts_df = _batch_counts(table, sizes_df, decisions.rows)
        batches_df = planned_table.read(planned_table.replace(counts_df, run.step))
        merge_result = merge_records(
            lake, table, records_df, run, verdicts=decisions, tenants=sizes_df
        )
    loaded_table.append(
        batches_df.withColumn("zone_version", F.lit(run.step.number)), run.step
    )
    loaded_table.fold()
    return LoadResult(
        batches_df.limit(0) if already_loaded else batches_df, merge_result
    )


def _pending_folders(
    lake: Lake, table: TableMapping, tenant: str | None, target_version: int
) -> list[str]:
    """Return the zone folders not yet loaded by an earlier load or by the sync that wrote them."""
    zone = canonical_zone(lake, table.name)
    warehouse_table = lake.warehouse_table(table.name)
    loaded_versions = _loaded_batches_table(lake, table).last_steps
    last_loaded_version = loaded_versions.pop(_ALL_TENANTS_JOB, 0)
    folders = []
    for version in range(last_loaded_version + 1, target_version + 1):
        if warehouse_table.version_of(zone.step_of(version)) is None:
            loaded_tenants = [
                writer.removeprefix(_TENANT_JOB_PREFIX)
                for writer in loaded_versions
                if loaded_versions[writer] >= version
            ]
            folders += zone.written_folders(
                version, None if tenant is None else [tenant], loaded_tenants
            )
    return folders


def _batch_sizes(records_df: DataFrame) -> DataFrame:
    return records_df.groupBy(*_BATCH_KEYS).agg(
        F.count_distinct("record_seq").alias("batch_rows")
    )


def _batch_counts(
    table: TableMapping, sizes_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    action_counts_df = decisions_df.groupBy(*_BATCH_KEYS).agg(
        *[F.count_if(F.col("action") == action).alias(action) for action in _ACTIONS],
        F.count_if("was_live").alias("were_live"),
    )
    tenant_window = Window.partitionBy("tenant_id")
    cumulative_inserts = F.sum("inserted").over(tenant_window.orderBy("batch"))
    # Live ids with no incoming record have no batch, so sum them before the join drops them.
    return (
        action_counts_df.withColumn("before", F.sum("were_live").over(tenant_window))
        .join(sizes_df, _BATCH_KEYS)
        .select(
            "tenant_id",
            F.lit(table.name).alias("table_name"),
            F.col("batch").alias("batch_day"),
            "batch_rows",
            *_ACTIONS,
            (F.col("before") + cumulative_inserts).alias("live_ids"),
        )
    )
