"""Migrate a large tenant from the shared tables to dedicated tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import sum_or_zero
from deskmill.functions.hashing import serialize_columns
from deskmill.model import WAREHOUSE_TABLES
from deskmill.operators.latest import union_all
from deskmill.reports.tenant_scope import filter_by_tenant
from deskmill.runtime import run_concurrently
from deskmill.sources.lake import Lake, tenant_migration_step
from deskmill.sources.table import WriteStep


class MigrationError(RuntimeError):
    """The dedicated tables don't match the tenant's rows. No further shared rows were removed."""


def same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Check that two DataFrames are equal as multisets, shuffling only SHA-256 row hashes."""
    signed_hash_dfs = [
        df.select(
            F.sha2(serialize_columns(df, left_df.columns), 256), F.lit(sign)
        ).toDF("row", "sign")
        for df, sign in ((left_df, 1), (right_df, -1))
    ]
    count_diff_df = (
        union_all(signed_hash_dfs).groupBy("row").agg(F.sum("sign").alias("balance"))
    )
    return count_diff_df.filter("balance != 0").isEmpty()


def migrate_tenant(
    lake: Lake, tenant: str, table_names: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Copy and verify all tables before dropping the tenant's partitions from the shared tables.

    After the drop, loads and queries use the tenant's dedicated tables. A rerun detects tables that
    are already migrated, and verifies their copies against the last shared version before the drop.
    """
    copy_results = run_concurrently(
        lake.spark, partial(_copy_and_verify, lake, tenant), table_names
    )
    count_dfs = []
    for name, (before, moved_df) in zip(table_names, copy_results, strict=True):
        shared_table = lake.warehouse_table(name)
        remaining_df = shared_table.read(
            shared_table.drop_partitions([tenant], tenant_migration_step(tenant))
        )
        count_dfs.append(_migration_counts(name, before, moved_df, remaining_df))
    counts_df = union_all(count_dfs)
    agg_exprs = [
        F.max(column).alias(column)
        for column in counts_df.columns
        if column != "table_name"
    ]
    return counts_df.groupBy("table_name").agg(
        *agg_exprs, F.lit(True).alias("verified")
    )


def _copy_and_verify(lake: Lake, tenant: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Copy and verify the tenant's rows. Returns the pre-migration shared table and the copy."""
    shared_table = lake.adopt(name)
    dedicated_table = lake.warehouse_table(name, tenant)
    removal_version = shared_table.version_of(tenant_migration_step(tenant))
    if removal_version and not shared_table.read_partitions([tenant]).isEmpty():
        raise MigrationError(
            f"{tenant} was moved, but has new rows in the shared {name}"
        )
    source_version = removal_version - 1 if removal_version else shared_table.version
    tenant_df = filter_by_tenant(
        shared_table.read_partitions([tenant], source_version), tenant
    )
    copied_df = dedicated_table.read(
        dedicated_table.replace(tenant_df, WriteStep("copy", source_version))
    )
    if not same_rows(tenant_df, copied_df):
        raise MigrationError(
            f"the dedicated {name} of {tenant} differ from the shared ones"
        )
    return shared_table.read(source_version), copied_df


def _migration_counts(
    name: str, before: DataFrame, moved_df: DataFrame, remaining_df: DataFrame
) -> DataFrame:
    """Return a table's migration counts as three rows, each populating a subset of the columns."""
    tenant_counts_df = remaining_df.groupBy("tenant_id").count()
    count_dfs = [
        before.agg(F.count("*").alias("rows_before")),
        moved_df.agg(
            F.count("*").alias("moved_rows"),
            F.count_distinct("id").alias("moved_ids"),
            F.max("last_updated").alias("newest_update"),
        ),
        tenant_counts_df.agg(sum_or_zero("count"), F.count("*")).toDF(
            "remaining_rows", "remaining_tenants"
        ),
    ]
    return union_all(count_dfs).withColumn("table_name", F.lit(name))
