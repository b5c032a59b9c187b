"""Plan, run and validate backfills of historical data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from deskmill.jobs.backfill import (
    CHUNKS_PER_WRITE,
    BackfillConfig,
    create_pending_backfills,
    reprocess_window,
    run_backfill,
)
from deskmill.model import ENTITY_KEY, WAREHOUSE_TABLES
from deskmill.operators.date_windows import CHUNK_DAYS, DateWindows
from deskmill.plans import SNAPSHOT_TIME
from deskmill.reports import chunks, planning
from deskmill.sources.lake import Lake


def backfill_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Create backfill jobs for services added in the last day.

    Returns the pending jobs it created. Services that already have a pending or running backfill
    are skipped.
    """
    return create_pending_backfills(Lake(spark, data_dir, out_dir), now)


def backfill_plan(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Plan a backfill without running it.

    Returns one row per enabled endpoint and date window. Master data gets a single row with no
    date bounds.
    """
    lake = Lake(spark, data_dir)
    return planning.backfill_windows(lake.read("tenant_services"), now, lake.services)


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    tenant: str | None = None,
    service: str | None = None,
    tables: Sequence[str] = WAREHOUSE_TABLES,
    start: datetime | None = None,
    end: datetime | None = None,
    chunk_days: int = CHUNK_DAYS,
    chunks_per_write: int = CHUNKS_PER_WRITE,
    load: bool = False,
) -> DataFrame:
    """Backfill historical records in resumable chunks, covering two years by default.

    Returns one row per tenant, service and table, with counts of chunks and of records inside and
    outside the date range. If `load` is set, the records are also merged into the warehouse.
    """
    config = BackfillConfig(
        tenant, service, tables, start, end, chunk_days, chunks_per_write, load
    )
    return run_backfill(Lake(spark, data_dir, out_dir), config, now)


def backfill_reprocess_window(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Reprocess the time entries in a date window, for example after a mapping fix.

    The window defaults to 30 days. Returns its entries, each marked as reprocessed or stored.
    """
    end = end or now
    start = start or end - timedelta(days=CHUNK_DAYS)
    entries_df = reprocess_window(
        Lake(spark, data_dir, out_dir), "time_entries", start, end, now
    )
    output_columns = [
        "company_id",
        "member_id",
        "date_entered",
        "actual_hours",
        "billable_option",
    ]
    return entries_df.select(*ENTITY_KEY, *output_columns, "last_updated", "origin")


def backfill_window_coverage(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find gaps in historical data that a backfill may have missed.

    Returns one row per transactional table, tenant and window, with its live record count and the
    length of the run of consecutive empty windows it belongs to.
    """
    tables = Lake(spark, data_dir).warehouse(["tickets", "time_entries"])
    return planning.window_coverage(tables, DateWindows.before(now))


def backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the progress of each backfill.

    Returns one row per backfill job and table, with its completed chunks, records and errors.
    """
    lake = Lake(spark, data_dir)
    return chunks.backfill_progress(
        lake.read("processing_jobs"), lake.read("chunk_results")
    )
