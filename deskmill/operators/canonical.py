"""Map raw records from any service to a canonical table schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import matching_check_names, quoted
from deskmill.functions.conversions import convert, to_timestamp
from deskmill.functions.hashing import record_hash
from deskmill.mappings import TableMapping
from deskmill.operators.extract import select_by_source, extract
from deskmill.operators.latest import union_all

# Lineage columns, as canonical column name -> raw column name.
ORIGIN_COLUMNS = {
    "tenant_id": "tenant_id",
    "record_seq": "record_seq",
    "source_system": "service",
    "source_table": "endpoint",
    "source_file": "file_key",
    "fetched_at": "fetched_at",
}

# A record with this defect is still accepted, but can't be ordered against stored rows.
UNREADABLE_LAST_UPDATED = "unreadable_last_updated"


def canonicalize(
    raw_dfs: Sequence[DataFrame],
    mapping: TableMapping,
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Convert each raw row from the table's sources to a canonical row.

    Returns all canonical fields by default, or only `fields` plus those needed for validation.
    Rows that can't be loaded have the reason in `defect` and retain their `raw_record`. Two rows
    have the same `record_hash` if and only if their tenant, service and fields match.
    """
    types = mapping.canonical_types
    if fields is not None:
        selected_fields = {"id", mapping.entity.required_field, "last_updated", *fields}
        types = {
            name: data_type
            for name, data_type in types.items()
            if name in selected_fields
        }
    df = union_all(_map_feed(raw_df, mapping, types) for raw_df in raw_dfs)
    return df.withColumn(
        "record_hash", record_hash(df, ["tenant_id", "source_system", *types])
    )


def _map_feed(
    raw_df: DataFrame, mapping: TableMapping, types: dict[str, str]
) -> DataFrame:
    string_fields = [name for name, data_type in types.items() if data_type == "string"]
    df, values, is_object = extract(
        raw_df, mapping.paths, types, verbatim=string_fields
    )
    fields = {
        name: convert(values[name], data_type) for name, data_type in types.items()
    }
    for name, default in mapping.defaults.items():
        if name in fields:
            fields[name] = F.coalesce(fields[name], F.expr(default).cast(types[name]))

    required_field = mapping.entity.required_field
    defect_checks = {
        "broken_payload": ~is_object,
        "missing_id": values["id"].text.isNull(),
        f"missing_{required_field}": values[required_field].text.isNull(),
        UNREADABLE_LAST_UPDATED: fields["last_updated"].isNull(),
    }
    validation_cols = {
        "defect": F.get(matching_check_names(defect_checks), 0),
        "raw_record": raw_record(raw_df),
    }
    columns = ORIGIN_COLUMNS | fields | validation_cols
    mapped_df = df.select(*columns.values()).toDF(*columns)
    return mapped_df.withColumn(
        "raw_record", F.expr("IF(defect IS NULL, NULL, raw_record)")
    )


def raw_record(raw_df: DataFrame) -> Column:
    """Return the original source record as a JSON string."""
    if "payload" in raw_df.columns:
        return F.col("payload")
    data_cols = [
        quoted(name) for name in raw_df.columns if name not in ORIGIN_COLUMNS.values()
    ]
    return F.expr(f"to_json(struct({', '.join(data_cols)}))")


def is_accepted() -> Column:
    """Check that a record has an ID and its table's required field."""
    return F.col("defect").isNull() | (F.col("defect") == UNREADABLE_LAST_UPDATED)


def is_loadable() -> Column:
    """Check that a record is accepted and has a parseable `last_updated` timestamp."""
    return F.col("defect").isNull()


def loadable_records(
    raw_dfs: Sequence[DataFrame],
    mapping: TableMapping,
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Return only the loadable canonical rows, for jobs that don't need the invalid ones."""
    return (
        canonicalize(raw_dfs, mapping, fields)
        .filter(is_loadable())
        .drop("defect", "raw_record")
    )


def get_record_identities(
    raw_dfs: Sequence[DataFrame], mappings: Iterable[TableMapping]
) -> DataFrame:
    """Return each mapped raw row's table, entity key and validity, in one pass for all tables."""
    table_names, paths = {}, {}
    for mapping in mappings:
        for source, field_paths in mapping.paths.items():
            table_names[source] = mapping.name
            paths[source] = field_paths | {
                "required": field_paths.get(mapping.entity.required_field)
            }

    def extract_identities(raw_df: DataFrame) -> DataFrame:
        df, values, _ = extract(
            raw_df, paths, ["id", "required", "last_updated"], verbatim=["id"]
        )
        return df.select(
            select_by_source(table_names).cast("string").alias("table_name"),
            "tenant_id",
            "fetched_at",
            values["id"].text.alias("id"),
            to_timestamp(values["last_updated"].text).alias("last_updated"),
            (values["id"].text.isNotNull() & values["required"].text.isNotNull()).alias(
                "accepted"
            ),
        )

    df = union_all(extract_identities(raw_df) for raw_df in raw_dfs)
    return df.withColumn(
        "loadable", F.col("accepted") & F.col("last_updated").isNotNull()
    )
