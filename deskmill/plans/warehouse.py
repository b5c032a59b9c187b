"""Plans for creating, loading and migrating the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.functions.basics import sum_or_zero
from deskmill.jobs.load import append_from_raw, merge_from_raw
from deskmill.jobs.maintenance import compact_table
from deskmill.jobs.migration import migrate_tenant
from deskmill.jobs.pending import load_pending
from deskmill.jobs.retype import change_scd_type
from deskmill.jobs.schema import compare_with_mappings, create_tables, evolve_tables
from deskmill.jobs.sync import full_sync, incremental_sync
from deskmill.model import COMPANIES, CONTACTS, ENTITY_KEY, TIME_ENTRIES, TYPE_1, TYPE_2
from deskmill.operators.latest import get_live_rows, union_all
from deskmill.operators.schema import align_to_schema
from deskmill.plans import SAMPLE_TENANT, SNAPSHOT_TIME
from deskmill.plans.history import TICKET_OVERVIEW_COLUMNS, VALIDITY_COLUMNS
from deskmill.runtime import run_concurrently
from deskmill.sources.lake import Lake


def full_sync_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    tenant: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Sync the warehouse from all raw records of enabled tenants.

    Returns one row per tenant and table: rows read and rejected, ids inserted, updated and skipped,
    and live ids after the sync. To resume an interrupted run, repeat the same call.
    """
    return full_sync(Lake(spark, data_dir, out_dir), now, tenant, tables)


def incremental_sync_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run the scheduled sync, ingesting and loading only the records past the watermarks.

    Handles both JSON records and nested tickets, and returns the same counts as a full sync.
    """
    return incremental_sync(Lake(spark, data_dir, out_dir), now)


def schema_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables for schema drift against the mappings, without modifying them.

    Returns one row per table, with its size and its missing and extra columns.
    """
    return compare_with_mappings(Lake(spark, data_dir))


def schema_init(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    recreate: bool = False,
) -> DataFrame:
    """Create the warehouse tables from the mappings, each with a `<table>_current` view.

    Returns one row per column. Existing rows in either directory are preserved unless `recreate`
    is set, which empties the tables.
    """
    return create_tables(Lake(spark, data_dir, out_dir), recreate)


def schema_evolve(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Add columns for newly mapped fields to the stored tables.

    Returns one row per resulting column, with whether it was added and its populated row count.
    """
    return evolve_tables(Lake(spark, data_dir, out_dir))


def append_load_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load contacts in append mode, retaining every version.

    Returns the updated table. Reloading a version replaces its existing copy.
    """
    loaded = append_from_raw(Lake(spark, data_dir, out_dir), "contacts", now)
    return loaded.select("tenant_id", *CONTACTS.fields, "origin")


def load_canonical_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert the pending canonical contact batches, separately from the transform step.

    If the canonical zone has no batch yet, one is created first. Returns the updated table with
    each row's `action`.
    """
    load = load_pending(Lake(spark, data_dir, out_dir), now, tables=["contacts"])[
        "contacts"
    ]
    return get_live_rows(load.merged.whole_table()).select(
        "tenant_id", *CONTACTS.fields, "action"
    )


def load_pending_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    tenant: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Load the pending batches that transforms and streams wrote to the canonical zone.

    Returns one row per tenant, table and fetch date loaded by this call, with the ids inserted,
    updated and skipped. Dates are applied oldest first. If the zone has no batch yet, the raw
    records are mapped first.
    """
    loads = load_pending(Lake(spark, data_dir, out_dir), now, tenant, tables)
    return union_all(load.batches for load in loads.values())


def merge_companies_type1(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert companies as SCD Type 1, keeping one row per company.

    Returns the updated table with each row's `action`. A raw record overwrites the stored row only
    if it is newer.
    """
    merged = merge_from_raw(Lake(spark, data_dir, out_dir), "companies", now)
    return merged.select("tenant_id", *COMPANIES.fields, "action")


def merge_time_entries_type1(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Upsert time entries as SCD Type 1, keeping one row per entry.

    Because the table is large, returns one summary row per tenant: counts by merge action, and
    total rows and hours after the merge.
    """
    merged = merge_from_raw(Lake(spark, data_dir, out_dir), "time_entries", now)
    actions = ["inserted", "updated", "skipped", "untouched"]
    return merged.groupBy("tenant_id").agg(
        *[F.count_if(F.col("action") == action).alias(action) for action in actions],
        F.count("*").alias("rows_after"),
        sum_or_zero("actual_hours").alias("hours_after"),
        F.max("last_updated").alias("newest_update"),
    )


def merge_tickets_type2(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Merge changes from the nested raw tickets into the SCD Type 2 ticket history.

    Returns the updated history. New versions take effect at `now` and have no `row_seq`;
    late-arriving and unchanged records are ignored.
    """
    lake = Lake(spark, data_dir, out_dir)
    merged = merge_from_raw(lake, "tickets", now, [lake.raw_tickets()])
    version_cols = ["row_seq", *ENTITY_KEY, "record_version"]
    return merged.select(
        *version_cols, *TICKET_OVERVIEW_COLUMNS, "last_updated", *VALIDITY_COLUMNS
    )


def dedup_latest_time_entries(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate time entries by removing the outdated rows left by append loads.

    Returns the compacted table, with each entry's removed row count and version count.
    """
    compacted = compact_table(Lake(spark, data_dir, out_dir), "time_entries")
    count_cols = ["rows_removed", "version_count"]
    return compacted.select("row_seq", "tenant_id", *TIME_ENTRIES.fields, *count_cols)


def tenant_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tenant: str = SAMPLE_TENANT,
) -> DataFrame:
    """Migrate a large tenant from the shared tables to dedicated tables.

    Returns one row per table, with the rows moved and remaining. The shared tables are modified
    only after all copies are verified.
    """
    return migrate_tenant(Lake(spark, data_dir, out_dir), tenant)


def scd_type_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    to_type_2: Sequence[str] | None = None,
    to_type_1: Sequence[str] | None = None,
) -> DataFrame:
    """Convert tables between SCD Type 1 and Type 2.

    Returns one row per stored row, indicating whether it was retained or archived. If no table is
    specified, converts companies to Type 2 and tickets to Type 1.
    """
    lake = Lake(spark, data_dir, out_dir)
    target_types = dict.fromkeys(to_type_2 or (), TYPE_2) | dict.fromkeys(
        to_type_1 or (), TYPE_1
    )
    target_types = target_types or {"companies": TYPE_2, "tickets": TYPE_1}
    output_schema = StructType.fromDDL(
        """table_name string, row_seq bigint, tenant_id string, id string, last_updated timestamp,
           destination string, record_version int, effective_date timestamp,
           expiration_date timestamp, is_current boolean"""
    )

    def convert_table(name: str) -> DataFrame:
        converted = change_scd_type(lake, name, target_types[name])
        return align_to_schema(
            converted.withColumn("table_name", F.lit(name)), output_schema
        )

    return union_all(run_concurrently(spark, convert_table, target_types))
