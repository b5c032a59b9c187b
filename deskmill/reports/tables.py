"""Statistics and audits for stored warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import quoted, sum_or_zero
from deskmill.functions.hashing import serialize_columns
from deskmill.model import ENTITY_KEY, TYPE_1, TYPE_2
from deskmill.operators.latest import is_current, union_per_table
from deskmill.operators.repair import is_orphan

# Columns that differ between two loads of the same row.
LOAD_METADATA_COLUMNS = ("row_seq", "ingestion_timestamp")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14


def _has_history(table: DataFrame) -> bool:
    return "is_current" in table.columns


def compute_table_statistics(table: DataFrame, exact: bool = False) -> DataFrame:
    """Compute row counts, date range and distinct entity count per tenant.

    Unless `exact` is set, the entity count is estimated with a HyperLogLog sketch, so only one row
    per tenant and task is shuffled.
    """
    has_history = _has_history(table)
    earliest_date = (
        F.min("effective_date") if has_history else F.lit(None).cast("timestamp")
    )
    # The sketch ignores empty strings, so add a prefix to count an empty id as an entity.
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), "id"), HLL_PRECISION_BITS)
    entity_count = F.count_distinct("id") if exact else F.hll_sketch_estimate(sketch)
    return table.groupBy("tenant_id").agg(
        F.count("*").alias("total_records"),
        F.count_if(is_current(table)).alias("current_records"),
        F.count_if(~is_current(table)).alias("historical_records"),
        earliest_date.alias("earliest_date"),
        F.max("effective_date" if has_history else "last_updated").alias("latest_date"),
        F.max("last_updated").alias("last_update"),
        entity_count.alias("unique_entities"),
    )


def key_checks(table: DataFrame) -> DataFrame:
    """Count ids with multiple current rows and historical rows with no end date, per tenant."""
    has_history = _has_history(table)
    entity_counts = table.groupBy(*ENTITY_KEY).agg(
        F.count("*").alias("stored"),
        F.count_if(is_current(table)).alias("claims"),
        F.count_if(is_orphan() if has_history else F.lit(False)).alias("orphans"),
    )
    is_duplicate = F.col("claims") > 1
    tenant_counts = entity_counts.groupBy("tenant_id").agg(
        F.lit(TYPE_2 if has_history else TYPE_1).alias("scd_type"),
        F.sum("stored").alias("total_rows"),
        F.sum("claims").alias("current_rows"),
        F.count_if(is_duplicate).alias("duplicate_keys"),
        sum_or_zero(F.col("claims") - 1, is_duplicate).alias("surplus_rows"),
        F.sum("orphans").alias("undated_history"),
    )
    return tenant_counts.withColumn(
        "passed", F.expr("duplicate_keys = 0 AND undated_history = 0")
    )


def count_populated_values(table: DataFrame) -> DataFrame:
    """Count non-null values in one scan, returning `column_name`, `filled_rows` and `row_count`."""
    count_exprs = ", ".join(
        f"count({quoted(name)}) AS {quoted(name)}" for name in table.columns
    )
    totals = table.selectExpr("count(*) AS _rows", f"struct({count_exprs}) AS filled")
    return (
        totals.select("_rows", "filled.*")
        .unpivot("_rows", None, "column_name", "filled_rows")
        .withColumnRenamed("_rows", "row_count")
    )


def profile(table: DataFrame) -> DataFrame:
    """Return null counts per column, with table-level duplicate row and distinct id counts."""
    content = serialize_columns(
        table, [name for name in table.columns if name not in LOAD_METADATA_COLUMNS]
    )
    # Deduplicate on the row's SHA-256 hash to avoid shuffling long strings.
    distinct_df = table.select(*ENTITY_KEY, F.unhex(F.sha2(content, 256))).distinct()
    grouped_by_id = distinct_df.groupBy(*ENTITY_KEY).count().groupBy("id")
    table_stats = grouped_by_id.agg(
        F.sum("count").alias("contents"), F.count("*").alias("tenants")
    ).agg(
        F.struct(
            sum_or_zero("contents").alias("distinct_rows"),
            F.count("*").alias("unique_ids"),
            sum_or_zero("tenants").alias("unique_entities"),
        )
    )
    column_stats = count_populated_values(table).withColumn(
        "whole", table_stats.scalar()
    )
    return column_stats.select(
        "column_name",
        (F.col("row_count") - F.col("filled_rows")).alias("null_count"),
        "row_count",
        F.lit(len(table.columns)).alias("column_count"),
        (F.col("row_count") - F.col("whole.distinct_rows")).alias("duplicate_rows"),
        "whole.unique_ids",
        "whole.unique_entities",
    )


def audit_tenant_isolation(
    tables: Mapping[str, DataFrame], services: DataFrame
) -> DataFrame:
    """Report risks of cross-tenant data leakage per table and tenant."""
    table_tenant_key = ["table_name", "tenant_id"]
    # Each partition of either window holds at most one row per tenant.
    id_window = Window.partitionBy("table_name", "id")
    table_window = Window.partitionBy("table_name")
    tenant_counts = (
        union_per_table(tables, lambda df: df.select(*ENTITY_KEY))
        .groupBy(*table_tenant_key, "id")
        .count()
        .withColumn("is_shared", F.count("*").over(id_window) > 1)
        .groupBy(*table_tenant_key)
        .agg(
            F.sum("count").alias("own_rows"),
            F.count_if("is_shared").alias("shared_ids"),
        )
    )

    companies = (
        tables["companies"]
        .select("tenant_id", F.col("id").alias("company_id"))
        .distinct()
    )
    child_tables = {name: df for name, df in tables.items() if name != "companies"}
    cross_tenant_refs = (
        union_per_table(child_tables, lambda df: df.select("tenant_id", "company_id"))
        .groupBy(*table_tenant_key, "company_id")
        .count()
        .join(companies, ["tenant_id", "company_id"], "left_anti")
        .join(companies.select("company_id").distinct(), "company_id")
        .groupBy(*table_tenant_key)
        .agg(F.sum("count").alias("foreign_references"))
    )
    registered_df = services.select(
        "tenant_id", F.lit(True).alias("is_registered")
    ).distinct()

    audit_df = tenant_counts.join(cross_tenant_refs, table_tenant_key, "left").join(
        registered_df, "tenant_id", "left"
    )
    return audit_df.fillna({"foreign_references": 0, "is_registered": False}).select(
        *table_tenant_key,
        "own_rows",
        (F.sum("own_rows").over(table_window) - F.col("own_rows")).alias("other_rows"),
        F.count("*").over(table_window).alias("distinct_tenants"),
        "is_registered",
        "shared_ids",
        "foreign_references",
    )
