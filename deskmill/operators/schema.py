"""Compare schemas and align DataFrames to a target schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from deskmill.functions.basics import quoted
from deskmill.functions.conversions import convert
from deskmill.model import HISTORY_COLUMNS, METADATA_COLUMNS, TYPE_2
from deskmill.operators.extract import to_source_value

# Validity column names and the open-ended sentinel date used by legacy loaders.
LEGACY_HISTORY_COLUMNS = {
    "effective_start_date": "effective_date",
    "effective_end_date": "expiration_date",
}
LEGACY_OPEN_END_DATE = "9999-12-31T23:59:59Z"


class SchemaDiff(NamedTuple):
    """Sorted names of the missing, extra and common columns, relative to an expected schema."""

    missing: list[str]
    extra: list[str]
    common: list[str]

    @classmethod
    def between(cls, actual: Iterable[str], expected: Iterable[str]) -> SchemaDiff:
        actual, expected = set(actual), set(expected)
        return cls(
            sorted(expected - actual),
            sorted(actual - expected),
            sorted(actual & expected),
        )


def required_columns(scd_type: str) -> list[str]:
    """Return the columns required to maintain a warehouse table of the given SCD type."""
    history_columns = HISTORY_COLUMNS if scd_type == TYPE_2 else {}
    return ["id", "last_updated", *METADATA_COLUMNS, *history_columns]


def normalize_legacy_history(df: DataFrame) -> DataFrame:
    """Convert a legacy history table to the current schema. Other tables are returned unchanged."""
    if not set(LEGACY_HISTORY_COLUMNS) <= set(df.columns):
        return df
    renamed_df = df.withColumnsRenamed(LEGACY_HISTORY_COLUMNS)
    open_end_date = F.lit(LEGACY_OPEN_END_DATE).cast("timestamp")
    column_updates = {"expiration_date": F.nullif("expiration_date", open_end_date)}
    if "record_version" not in df.columns:
        column_updates["record_version"] = F.lit(1)
    return renamed_df.withColumns(column_updates)


def with_row_seq(df: DataFrame) -> DataFrame:
    """Add a null `row_seq` column if it is missing.

    Tables created from the mappings have no insert sequence, because merges never leave ties.
    """
    if "row_seq" in df.columns:
        return df
    return df.withColumn("row_seq", F.lit(None).cast("bigint"))


def align_to_schema(
    df: DataFrame, target_schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match `target_schema`, followed by the `keep` columns.

    Target columns missing from `df` are filled with nulls.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def align_column(field: StructField) -> Column | str:
        quoted_name = quoted(field.name)
        data_type = field.dataType.simpleString()
        if field.name not in source_types:
            return F.expr(f"CAST(NULL AS {data_type}) AS {quoted_name}")
        if source_types[field.name].simpleString() == data_type:
            return quoted_name
        return convert(
            to_source_value(F.col(quoted_name), source_types[field.name]), data_type
        ).alias(field.name)

    return df.select(*map(align_column, target_schema), *keep)
