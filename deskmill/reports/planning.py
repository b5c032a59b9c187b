"""Plan syncs and backfills from tenant settings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import translate
from deskmill.functions.times import MICROS_PER_SECOND, to_epoch_micros
from deskmill.model import entity
from deskmill.operators.date_windows import MICROS_PER_DAY, DateWindows, window_bounds
from deskmill.operators.latest import summarize_entities, union_all
from deskmill.services import DEFAULT_SERVICES, ServiceConfig

NEW_SERVICE_AGE = timedelta(hours=24)
BACKFILL_IN_PROGRESS_STATUSES = ("active", "pending")


def explode_endpoints(services: DataFrame) -> DataFrame:
    """Return one row per tenant, service and endpoint, with its table name and watermark."""
    configured_names = [
        F.nullif(f"entry.{name}", F.lit(""))
        for name in ("table_name", "canonical_table")
    ]
    settings = {
        "endpoint": F.col("entry.path"),
        "endpoint_enabled": F.col("entry.enabled"),
        "table_name": F.coalesce(
            *configured_names, F.substring_index("entry.path", "/", -1)
        ),
        "sync_minutes": F.col("entry.sync_minutes"),
        "watermark": F.col("entry.last_updated"),
    }
    exploded = services.withColumn("entry", F.explode("endpoints"))
    return exploded.withColumns(settings).drop("entry", "endpoints")


def enabled_endpoints(services: DataFrame) -> DataFrame:
    """Return the enabled endpoints of enabled services."""
    return (
        explode_endpoints(services)
        .filter("enabled AND endpoint_enabled")
        .drop("endpoint_enabled")
    )


def advance_watermarks(
    endpoints: DataFrame, stored_watermarks: DataFrame | None
) -> DataFrame:
    """Advance each configured watermark to the one stored by previous syncs, if it is later."""
    if stored_watermarks is None:
        return endpoints
    stored = stored_watermarks.withColumnRenamed("watermark", "moved")
    joined = endpoints.join(stored, ["tenant_id", "service", "endpoint"], "left")
    return joined.withColumn("watermark", F.greatest("watermark", "moved")).drop(
        "moved"
    )


def sync_mode() -> Column:
    """Return "full" for endpoints that have never been synced, otherwise "incremental"."""
    return (
        F.when(F.col("watermark").isNull(), "full")
        .otherwise("incremental")
        .alias("sync_mode")
    )


def build_sync_schedule(
    services: DataFrame,
    field_mappings: DataFrame,
    now: datetime,
    stored_watermarks: DataFrame | None = None,
) -> DataFrame:
    """Return the target table, sync mode and next due time of each enabled endpoint."""
    tenant_services = F.sort_array(
        F.collect_set("service").over(Window.partitionBy("tenant_id"))
    )
    enabled_services = services.filter("enabled").withColumn(
        "enabled_services", tenant_services
    )
    endpoints = advance_watermarks(
        enabled_endpoints(enabled_services), stored_watermarks
    )
    target_tables = field_mappings.groupBy("service", "endpoint").agg(
        F.min("canonical_table").alias("mapped_table")
    )
    interval_micros = F.col("sync_minutes").cast("bigint") * (60 * MICROS_PER_SECOND)
    due_at = F.timestamp_micros(to_epoch_micros("watermark") + interval_micros)
    return endpoints.join(target_tables, ["service", "endpoint"], "left").select(
        "tenant_id",
        "service",
        "endpoint",
        "table_name",
        "mapped_table",
        "enabled_services",
        "watermark",
        sync_mode(),
        due_at.alias("due_at"),
        F.coalesce(due_at <= now, F.lit(True)).alias("is_due"),
    )


def backfill_windows(
    services: DataFrame,
    now: datetime,
    configs: Mapping[str, ServiceConfig] = DEFAULT_SERVICES,
) -> DataFrame:
    """Return numbered windows per enabled endpoint. Tenant settings override service defaults."""

    def resolve_setting(name: str) -> Column:
        by_service = {
            service: getattr(config, name) for service, config in configs.items()
        }
        default = translate("service", by_service, getattr(ServiceConfig(), name))
        return F.when(F.col(name) > 0, F.col(name)).otherwise(default).alias(name)

    table = F.col("table_name")
    master_conditions = {
        service: table.isin(list(config.master_tables))
        for service, config in configs.items()
    }
    settings = enabled_endpoints(services).select(
        "tenant_id",
        "service",
        "endpoint",
        "table_name",
        translate("service", master_conditions, False).alias("master_data"),
        resolve_setting("lookback_days"),
        resolve_setting("chunk_size_days"),
    )
    lookback = F.col("lookback_days")
    chunk_days = F.col("chunk_size_days")
    is_transactional = ~F.col("master_data")
    chunk_count = (
        F.when(is_transactional, F.ceil(lookback / chunk_days)).otherwise(1).cast("int")
    )
    start = F.timestamp_micros(to_epoch_micros(now) - lookback * MICROS_PER_DAY)
    bounds = window_bounds(start, now, chunk_days, F.col("chunk_number"))
    return (
        settings.withColumn(
            "chunk_number", F.explode(F.sequence(F.lit(1), chunk_count))
        )
        .withColumn("total_chunks", chunk_count)
        .withColumns(
            {name: F.when(is_transactional, bound) for name, bound in bounds.items()}
        )
    )


def services_to_backfill(
    services: DataFrame, jobs: DataFrame, now: datetime
) -> DataFrame:
    """Return newly added services that have no backfill in progress."""
    in_progress = jobs.filter(
        (F.col("processing_mode") == "backfill")
        & F.col("status").isin(*BACKFILL_IN_PROGRESS_STATUSES)
    )
    new_services = services.filter(F.col("created_at") > now - NEW_SERVICE_AGE)
    join_key = ["tenant_id", "service"]
    return new_services.join(
        in_progress.select(*join_key).distinct(), join_key, "left_anti"
    ).select(*join_key, "created_at")


def window_coverage(tables: Mapping[str, DataFrame], windows: DateWindows) -> DataFrame:
    """Count live records per transactional table, tenant and window.

    For an empty window, `gap_length` is the number of consecutive empty windows in its gap.
    """
    group_cols = ["table_name", "tenant_id"]

    def assign_windows(name: str) -> DataFrame:
        window_number = windows.number_of(entity(name).activity_date).alias("number")
        return summarize_entities(tables[name], window_number).withColumn(
            "table_name", F.lit(name)
        )

    chunk_number = F.col("chunk_number")
    record_count = F.col("record_count")
    window_counts = (
        union_all(map(assign_windows, tables))
        .groupBy(*group_cols, F.coalesce("live.number", F.lit(0)).alias("number"))
        .count()
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("number", "count"))).alias(
                "counts"
            )
        )
        .withColumn(
            "chunk_number", F.explode(F.sequence(F.lit(1), F.lit(windows.count)))
        )
        .withColumns(windows.bounds(chunk_number))
        .withColumn("record_count", F.coalesce(F.col("counts")[chunk_number], F.lit(0)))
    )
    # Gaps and islands: empty windows with the same running count of non-empty windows form one gap.
    gap_id = F.count_if(record_count > 0).over(
        Window.partitionBy(*group_cols).orderBy(chunk_number)
    )
    gap_length = F.count_if(record_count == 0).over(
        Window.partitionBy(*group_cols, "filled")
    )
    return (
        window_counts.withColumn("filled", gap_id)
        .withColumn(
            "gap_length", F.when(record_count == 0, gap_length).otherwise(0).cast("int")
        )
        .drop("counts", "filled")
    )
