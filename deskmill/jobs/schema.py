"""Create warehouse tables from the mappings and evolve their schemas as the mappings change."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import translate
from deskmill.mappings import TableMapping
from deskmill.model import WAREHOUSE_TABLES, infer_scd_type
from deskmill.operators.latest import union_all
from deskmill.operators.schema import SchemaDiff
from deskmill.reports.tables import count_populated_values
from deskmill.runtime import create_local_df, run_concurrently
from deskmill.sources.lake import DECLARATION_STEP, Lake
from deskmill.sources.layout import PERIOD_COLUMN

logger = logging.getLogger(__name__)


def validate_field_types(
    mappings: Iterable[TableMapping], strict: bool = False
) -> None:
    """Warn about unknown field types, which are stored as strings, or raise if `strict` is set."""
    unknown_fields = [
        f"{mapping.name}.{name} ({declared_type.base})"
        for mapping in mappings
        for name, declared_type in mapping.declared.items()
        if not declared_type.is_known
    ]
    if unknown_fields and strict:
        raise ValueError(f"unknown field types: {', '.join(unknown_fields)}")
    if unknown_fields:
        logger.warning(
            "storing fields of unknown type as text: %s", ", ".join(unknown_fields)
        )


def ensure_table(lake: Lake, mapping: TableMapping) -> None:
    """Create an empty table if it exists in neither the input nor the output directory."""
    if not lake.has(mapping.name):
        validate_field_types([mapping])
        lake.warehouse_table(mapping.name).create(
            mapping.warehouse_schema(), DECLARATION_STEP
        )


def create_tables(
    lake: Lake, recreate: bool = False, strict: bool = False
) -> DataFrame:
    """Create each mapped table and its view, then describe the tables in the output directory.

    Existing output tables are left unchanged. A table in the input directory is still read instead
    of the new empty one until a job copies it over. Only `recreate` resets a table in either case.
    """
    validate_field_types(lake.mappings.values(), strict)
    output_lake = Lake(lake.spark, lake.out_dir, lake.out_dir)
    for name, mapping in lake.mappings.items():
        if recreate:
            for location in lake.homes(name):
                location.table.create(mapping.warehouse_schema())
        elif not output_lake.has(name):
            lake.warehouse_table(name).create(
                mapping.warehouse_schema(), DECLARATION_STEP
            )
        lake.create_current_view(name)
    return describe_tables(output_lake, list(lake.mappings))


def describe_tables(lake: Lake, names: Sequence[str] = WAREHOUSE_TABLES) -> DataFrame:
    """Return the stored schema of each table, with one row per column."""
    column_rows = []
    for name in names:
        table = lake.warehouse_table(name)
        stored_schema = (
            table.schema if table.exists else lake.read_as_stored(name).schema
        )
        fields = [field for field in stored_schema if field.name != PERIOD_COLUMN]
        table_metadata = (infer_scd_type(stored_schema.names), len(fields))
        column_rows += [
            (
                name,
                field.name,
                position,
                field.dataType.simpleString(),
                field.nullable,
                *table_metadata,
            )
            for position, field in enumerate(fields, start=1)
        ]
    return create_local_df(
        lake.spark,
        column_rows,
        """table_name string, column_name string, column_no int, data_type string,
           is_nullable boolean, scd_type string, column_count int""",
    )


def compare_with_mappings(
    lake: Lake, names: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Report each table's size and schema drift: missing typed fields and unmapped columns."""

    def get_schema_status(name: str) -> DataFrame:
        df = lake.read_as_stored(name)
        diff = SchemaDiff.between(
            df.columns, lake.mappings[name].warehouse_schema().names
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("tenant_id").alias("tenant_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(diff.missing).cast("array<string>").alias("missing_columns"),
            F.lit(diff.extra).cast("array<string>").alias("extra_columns"),
            F.lit(not diff.missing).alias("is_synchronized"),
        )

    return union_all(map(get_schema_status, names))


def evolve_tables(lake: Lake, names: Sequence[str] = WAREHOUSE_TABLES) -> DataFrame:
    """Add missing mapped fields to the tables and return the resulting state of every column.

    Columns are never dropped or retyped, and data files of published tables are not rewritten.
    """
    mappings = [lake.mappings[name] for name in names]
    return union_all(
        run_concurrently(
            lake.spark, lambda mapping: _evolve_table(lake, mapping), mappings
        )
    )


def _evolve_table(lake: Lake, mapping: TableMapping) -> DataFrame:
    table = lake.adopt(mapping.name)
    diff = SchemaDiff.between(table.schema.names, mapping.mapped_fields)
    added_columns = {name: mapping.type_of(name) for name in diff.missing}
    for location in lake.homes(mapping.name):
        existing_columns = location.table.schema.names
        if missing_columns := {
            name: data_type
            for name, data_type in added_columns.items()
            if name not in existing_columns
        }:
            location.table.add_columns(missing_columns)

    column = F.col("column_name")
    state = F.when(column.isin(diff.missing), "added").when(
        column.isin(diff.common), "common"
    )
    return count_populated_values(lake.read_as_stored(mapping.name)).select(
        F.lit(mapping.name).alias("table_name"),
        column,
        state.otherwise("extra").alias("column_state"),
        translate(column, added_columns).cast("string").alias("added_type"),
        "row_count",
        "filled_rows",
        F.lit(not added_columns).alias("was_synchronized"),
    )
