"""Load JSON config documents into the settings tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.services import ServiceConfig
from deskmill.sources.storage import HadoopDirectory

_STRING_MAP_TYPE = "map<string,string>"
_MINUTES_PER_UNIT = (
    "map('min', 1, 'h', 60, 'hour', 60, 'hours', 60, 'd', 1440, 'day', 1440)"
)


def _read_documents(spark: SparkSession, directory: str) -> DataFrame:
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.json")
    name = F.regexp_replace("_metadata.file_name", r"\.json$", "")
    return files.select(
        name.alias("name"), F.from_json("value", _STRING_MAP_TYPE).alias("document")
    )


def _get_section(name: str) -> Column:
    return F.col("document")[name]


def read_mappings(spark: SparkSession, directory: str) -> DataFrame:
    """Read `field_mappings` rows from a directory with one `<table>.json` per canonical table.

    Each document contains `scd_type`, `field_types` (field name to type, in column order) and one
    section per service, listing its endpoints and the source path of each field.
    """
    services = _read_documents(spark, directory).select(
        F.col("name").alias("canonical_table"),
        _get_section("scd_type").alias("scd_type"),
        F.from_json(_get_section("field_types"), _STRING_MAP_TYPE).alias("types"),
        F.explode("document").alias("service", "endpoints"),
    )
    endpoints = F.from_json("endpoints", f"map<string,{_STRING_MAP_TYPE}>")
    fields = (
        services.filter(~F.col("service").isin("scd_type", "field_types"))
        .select("*", F.explode(endpoints).alias("endpoint", "paths"))
        .select("*", F.explode("paths").alias("canonical_field", "source_path"))
    )
    field = F.col("canonical_field")
    return fields.select(
        "canonical_table",
        "scd_type",
        "service",
        "endpoint",
        field,
        F.nullifzero(F.array_position(F.map_keys("types"), field))
        .cast("int")
        .alias("field_no"),
        F.col("types")[field].alias("field_type"),
        "source_path",
    )


def read_endpoints(spark: SparkSession, directory: str) -> DataFrame:
    """Read one row per endpoint from a directory with one `endpoints` document per service."""
    endpoints_schema = """map<string, struct<
        enabled: boolean, table_name: string, canonical_table: string, sync_frequency: string>>"""
    endpoints = _read_documents(spark, directory).select(
        F.coalesce(_get_section("service_name"), "name").alias("service"),
        F.explode(F.from_json(_get_section("endpoints"), endpoints_schema)).alias(
            "path", "settings"
        ),
    )
    count, unit = (
        F.regexp_extract("settings.sync_frequency", r"^(\d+) ?([a-z]+)$", group)
        for group in (1, 2)
    )
    minutes = count.try_cast("int") * F.expr(_MINUTES_PER_UNIT)[unit]
    flattened_df = endpoints.select(
        "service", "path", "settings.*", minutes.alias("sync_minutes")
    )
    return flattened_df.drop("sync_frequency")


def with_default_endpoints(services: DataFrame, defaults: DataFrame) -> DataFrame:
    """Fill null `endpoints` with the service's defaults, as returned by `read_endpoints`."""
    null_last_updated = F.lit(None).cast("timestamp").alias("last_updated")
    fields = [
        "path",
        "table_name",
        "canonical_table",
        "enabled",
        "sync_minutes",
        null_last_updated,
    ]
    defaults_by_service = defaults.groupBy("service").agg(
        F.collect_list(F.struct(*fields)).alias("standard")
    )
    joined_df = services.join(defaults_by_service, "service", "left")
    filled_df = joined_df.withColumn(
        "endpoints", F.coalesce("endpoints", F.sort_array("standard"))
    )
    return filled_df.select(*services.columns)


def read_services(
    spark: SparkSession, directory: str, defaults: Mapping[str, ServiceConfig]
) -> dict[str, ServiceConfig]:
    """Return `defaults`, overridden and extended by the documents that `read_endpoints` reads.

    A document and each of its endpoints may set `incremental_field`. Its `backfill` section may
    set `lookback_days`, `chunk_size_days` and `master_tables`.
    """
    services = dict(defaults)
    config_dir = HadoopDirectory(spark, directory)
    for file in config_dir.find("*.json"):
        document = config_dir.read_json(file)
        name = document.get("service_name", file.removesuffix(".json"))
        endpoints, backfill = (
            document.get(section, {}) for section in ("endpoints", "backfill")
        )
        fields = {
            path: entry.get("incremental_field") for path, entry in endpoints.items()
        }
        settings = {
            "incremental_field": document.get("incremental_field"),
            "incremental_fields": {
                path: field for path, field in fields.items() if field
            },
            "lookback_days": backfill.get("lookback_days"),
            "chunk_size_days": backfill.get("chunk_size_days"),
            "master_tables": backfill.get("master_tables"),
        }
        overrides = {key: value for key, value in settings.items() if value is not None}
        services[name] = replace(services.get(name, ServiceConfig()), **overrides)
    return services
