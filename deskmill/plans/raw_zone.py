"""Plans that ingest and inspect raw records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskmill.jobs.ingest import ingest, read_stored_watermarks, stage_latest_batch
from deskmill.operators.flatten import flatten_columns, flatten_json
from deskmill.operators.latest import latest_by_key
from deskmill.plans import SNAPSHOT_TIME
from deskmill.reports import planning, raw_zone
from deskmill.sources.lake import Lake, label_nested_tickets


def sync_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Build the schedule of endpoints to sync next.

    Returns one row per enabled endpoint. An endpoint is due once its sync interval has elapsed
    since its watermark, as advanced by earlier syncs. Endpoints with no watermark need a full sync.
    """
    lake = Lake(spark, data_dir, out_dir)
    config_dfs = lake.read("tenant_services"), lake.read("field_mappings")
    return planning.build_sync_schedule(*config_dfs, now, read_stored_watermarks(lake))


def raw_zone_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest newly fetched records and advance the watermarks.

    Returns one row per enabled endpoint, with counts of records seen, written and missing an update
    timestamp. Records at or before the watermark are skipped to reduce downstream data volume.
    """
    lake = Lake(spark, data_dir, out_dir)
    return ingest(lake, [lake.raw_records()])


def limited_sync(spark: SparkSession, data_dir: str, *, limit: int = 100) -> DataFrame:
    """Preview a sync capped at `limit` tickets per tenant, for example to test a new tenant.

    Returns the last fetched state of each tenant's lowest-numbered tickets, with the tenant's total
    ticket count.
    """
    return raw_zone.limit_tickets_per_tenant(
        Lake(spark, data_dir).read("raw_tickets"), limit
    )


def load_latest_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Stage the latest batch from each source, for loads that don't specify a batch.

    `sources` may be files, directories or glob patterns, in Parquet or JSON format. Returns the
    staged records. Unreadable files are listed in `unreadable_files/staging`.
    """
    lake = Lake(spark, data_dir, out_dir)
    return stage_latest_batch(lake, sources or f"{lake.data_dir}/raw_records.parquet")


def raw_zone_inventory(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize the raw zone to show which sources are delivering data.

    Returns one row per tenant and endpoint, with file and record counts overall and for the last 72
    hours, and the latest file.
    """
    lake = Lake(spark, data_dir)
    raw_dfs = [lake.read("raw_records"), label_nested_tickets(lake.read("raw_tickets"))]
    return raw_zone.summarize_raw_files(raw_dfs, now)


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in raw records before it silently breaks a mapping.

    Returns one row per source, day and top-level key that was added or removed since the source's
    previous day.
    """
    return raw_zone.detect_schema_drift(Lake(spark, data_dir).raw_records())


def flatten_raw_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested tickets for export to tools that only support flat tables.

    All rows are preserved. Structs become `parent__child` columns and arrays become JSON strings.
    """
    return flatten_columns(Lake(spark, data_dir).read("raw_tickets"))


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw JSON payloads to help with writing a service's field mapping.

    Returns one row per record and leaf value, at any depth, with the value's path and JSON type.
    """
    raw_df = Lake(spark, data_dir).read("raw_records")
    latest_df = latest_by_key(raw_df, ["record_seq"], ["fetched_at"])
    return flatten_json(latest_df, "payload", keep=["record_seq", "tenant_id"])
