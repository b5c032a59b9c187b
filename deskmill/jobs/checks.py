"""Validation jobs that persist their results for review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.model import WAREHOUSE_TABLES, entity
from deskmill.operators.latest import union_per_table
from deskmill.operators.schema import SchemaDiff, required_columns
from deskmill.reports.tables import key_checks
from deskmill.sources.lake import Lake
from deskmill.sources.storage import HadoopDirectory


def write_validation_results(
    lake: Lake, table_name: str, results_df: DataFrame
) -> DataFrame:
    """Publish `validation/<table_name>`, partitioned by `is_valid` to separate invalid records."""
    results_table = lake.table(f"validation/{table_name}", ["is_valid"])
    return results_table.read(
        results_table.write(results_df, replacing=None, gather=False)
    ).drop("raw_record")


def validate_warehouse(
    lake: Lake, table_names: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Check that tables exist, have the columns their SCD type requires, and have unique keys.

    Returns the results per table and tenant, and writes a numbered JSON report with the overall
    status under `warehouse_validation_reports`.
    """
    tables, report = {}, {}
    for name in table_names:
        df_or_count = lake.read_as_stored(name) if lake.has(name) else None
        columns = [] if df_or_count is None else df_or_count.columns
        missing_columns = SchemaDiff.between(
            columns, required_columns(entity(name).scd_type)
        ).missing
        report[name] = {
            "exists": df_or_count is not None,
            "missing_columns": missing_columns,
            "failed_tenants": 0,
        }
        if not missing_columns:
            tables[name] = df_or_count

    results_df = None
    if tables:
        results_df = lake.publish(
            "warehouse_validation", union_per_table(tables, key_checks)
        )
        aggregations = [F.sum("total_rows"), F.count_if(~F.col("passed"))]
        summary_df = results_df.groupBy("table_name").agg(*aggregations)
        for name, df_or_count, failed_tenants in summary_df.collect():
            report[name] |= {
                "total_rows": df_or_count,
                "failed_tenants": failed_tenants,
            }

    has_failures = any(
        entry["missing_columns"] or entry["failed_tenants"] for entry in report.values()
    )
    reports_dir = HadoopDirectory(
        lake.spark, f"{lake.out_dir}/warehouse_validation_reports"
    )
    reports_dir.append_json(
        {"overall_status": "FAILED" if has_failures else "PASSED", "tables": report}
    )
    if results_df is None:
        raise FileNotFoundError(f"none of {', '.join(table_names)} is a usable table")
    return results_df
