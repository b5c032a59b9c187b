"""Sync tables end to end, from raw records through the canonical zone to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import sum_or_zero
from deskmill.jobs.ingest import split_into_feeds, ingest_new_files, raw_zone
from deskmill.jobs.load import compute_load_counts, merge_records
from deskmill.jobs.runs import JobRun, job_run
from deskmill.jobs.transform import (
    canonical_zone,
    quarantine_zone,
    stamped,
    write_canonical,
    write_quarantine,
)
from deskmill.mappings import TableMapping
from deskmill.operators.canonical import is_loadable
from deskmill.operators.latest import get_current_rows, union_all
from deskmill.reports.planning import enabled_endpoints
from deskmill.reports.raw_zone import TENANT_SOURCE_KEY
from deskmill.reports.tenant_scope import filter_by_tenant
from deskmill.runtime import cached, materialize, scratch_scope, run_concurrently
from deskmill.sources.lake import Lake
from deskmill.sources.table import WriteStep

COUNT_COLUMNS = [
    "raw_rows",
    "rejected_rows",
    "inserted",
    "updated",
    "skipped",
    "live_ids",
]

_SYNC_COUNTS_TABLE = "sync_counts"
_INCREMENTAL_SYNC_JOB = "incremental_sync"


def full_sync(
    lake: Lake,
    now: datetime,
    tenant: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Sync one or all enabled tenants into some or all tables. Returns counts per tenant and table.

    Tables are synced concurrently. Writes are idempotent within a run, so retrying an interrupted
    call performs only the remaining writes.
    """
    table_names = list(tables or lake.mappings)
    mappings = [lake.mappings[name] for name in table_names]
    enabled_df = enabled_endpoints(lake.read("tenant_services")).select(
        *TENANT_SOURCE_KEY
    )

    def get_feeds(mapping: TableMapping) -> list[DataFrame]:
        raw_feeds = lake.raw_feeds(mapping.name)
        selected_feeds = (
            raw_feeds
            if tenant is None
            else [filter_by_tenant(feed, tenant) for feed in raw_feeds]
        )
        return [
            feed.join(enabled_df, TENANT_SOURCE_KEY, "left_semi")
            for feed in selected_feeds
        ]

    with job_run(lake, "sync", now, tenant=tenant, tables=table_names) as run:
        counts_df = _sync_tables(lake, mappings, get_feeds, run)
        run.counts = (
            counts_df.agg(*[sum_or_zero(name).alias(name) for name in COUNT_COLUMNS])
            .first()
            .asDict()
        )
    return counts_df


def incremental_sync(lake: Lake, now: datetime) -> DataFrame:
    """Ingest the records that changed since the watermarks and load only those into the warehouse.

    Each raw zone batch is one write step, so batches that an earlier call ingested but didn't
    finish loading are processed first. Returns the counts for this call's batch only.
    """
    ingest_new_files(lake)
    zone = raw_zone(lake)

    def load_batch(version: int) -> DataFrame:
        feeds = split_into_feeds(zone.written(version))
        run = JobRun(WriteStep(_INCREMENTAL_SYNC_JOB, version), now)
        return _sync_tables(lake, list(lake.mappings.values()), lambda _: feeds, run)

    last_loaded_version = lake.table(_SYNC_COUNTS_TABLE).last_steps.get(
        _INCREMENTAL_SYNC_JOB, 0
    )
    for version in range(last_loaded_version + 1, zone.version):
        load_batch(version)
    return load_batch(zone.version)


def _sync_tables(
    lake: Lake,
    mappings: Sequence[TableMapping],
    get_feeds: Callable[[TableMapping], list[DataFrame]],
    run: JobRun,
) -> DataFrame:
    counts_table = lake.table(_SYNC_COUNTS_TABLE)
    with scratch_scope(lake.spark):
        count_dfs = run_concurrently(
            lake.spark,
            lambda mapping: _sync_table(lake, mapping, get_feeds(mapping), run),
            mappings,
        )
        version = counts_table.append(
            union_all(count_dfs).withColumn("run_id", F.lit(run.id)), run.step
        )
    return counts_table.written(version).select(
        "tenant_id", "table_name", *COUNT_COLUMNS
    )


def _sync_table(
    lake: Lake, mapping: TableMapping, feeds: list[DataFrame], run: JobRun
) -> DataFrame:
    with cached(stamped(feeds, mapping, run.now)) as df:
        canonical_version = write_canonical(
            lake, mapping.name, df.filter(is_loadable()), run.step
        )
        quarantine_version = write_quarantine(
            lake, mapping.name, df.filter(~is_loadable()), run.step
        )
    valid_df = canonical_zone(lake, mapping.name).written(canonical_version)
    rejected_df = quarantine_zone(lake, mapping.name).written(quarantine_version)
    # Materialize the counts first: this small result is also the tenant filter for the steps below.
    input_counts_df = materialize(
        union_all(
            [valid_df.select("tenant_id"), rejected_df.select("tenant_id", "reason")]
        )
        .groupBy("tenant_id")
        .agg(F.count("*").alias("raw_rows"), F.count("reason").alias("rejected_rows"))
    )
    tenants_to_load_df = input_counts_df.filter("raw_rows > rejected_rows")
    merge_result = merge_records(
        lake, mapping, valid_df, run, tenants=tenants_to_load_df
    )

    current_df = get_current_rows(lake.read(mapping.name, tenants=input_counts_df))
    live_counts_df = current_df.groupBy("tenant_id").agg(
        F.count_distinct("id").alias("live_ids")
    )
    load_counts_df = compute_load_counts(merge_result.changed)
    counts_df = input_counts_df.join(load_counts_df, "tenant_id", "left").join(
        live_counts_df, "tenant_id", "left"
    )
    return counts_df.fillna(0).withColumn("table_name", F.lit(mapping.name))
