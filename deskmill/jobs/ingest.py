"""Ingest service responses into the raw zone, and stage file batches for loading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import any_of
from deskmill.functions.conversions import to_timestamp
from deskmill.jobs.transform import report_unreadable
from deskmill.model import Source
from deskmill.operators.canonical import ORIGIN_COLUMNS
from deskmill.operators.extract import ExtractionRule, is_from_source, extract_where
from deskmill.operators.latest import latest_by_key, union_all
from deskmill.reports.planning import enabled_endpoints, sync_mode, advance_watermarks
from deskmill.reports.raw_zone import TENANT_SOURCE_KEY, get_latest_batch
from deskmill.runtime import cached, materialize, scratch_scope
from deskmill.services import ServiceConfig
from deskmill.sources.files import read_files
from deskmill.sources.lake import Lake
from deskmill.sources.ledger import DeduplicatedTable
from deskmill.sources.schemas import RAW_RECORDS_SCHEMA
from deskmill.sources.table import VersionedTable

_WATERMARKS_TABLE = "sync_watermarks"
_ORIGIN_COLUMN_NAMES = list(ORIGIN_COLUMNS.values())


def raw_zone(lake: Lake) -> VersionedTable:
    """Return the table of unmodified records (`payload` or `nested`), versioned per ingest."""
    return lake.table("raw_zone", ["tenant_id", "service", "table_name"])


def split_into_feeds(raw_df: DataFrame) -> list[DataFrame]:
    """Split raw zone rows into feeds with the schemas they were fetched in."""
    if "nested" not in raw_df.columns:
        return [raw_df]
    return [
        raw_df.filter("nested IS NULL").drop("nested"),
        raw_df.filter("nested IS NOT NULL").select(*_ORIGIN_COLUMN_NAMES, "nested.*"),
    ]


def read_stored_watermarks(lake: Lake) -> DataFrame | None:
    """Return the watermarks stored by previous syncs, or None if there are none."""
    return lake.read(_WATERMARKS_TABLE) if lake.has(_WATERMARKS_TABLE) else None


def ingest(lake: Lake, feeds: Sequence[DataFrame]) -> DataFrame:
    """Store new records from enabled endpoints, advance watermarks, and report per endpoint.

    Watermarks advance only after the records are stored, and records are deduplicated on
    `record_seq`, so a run interrupted in between neither loses nor duplicates any. Fails on a
    record whose endpoint has a watermark but no `incremental_field` to compare it with.
    """
    endpoints_df = enabled_endpoints(lake.read("tenant_services"))
    endpoints_df = advance_watermarks(endpoints_df, read_stored_watermarks(lake))
    endpoints_df = endpoints_df.select(*TENANT_SOURCE_KEY, "table_name", "watermark")
    endpoints_df = lake.publish("sync_endpoints", endpoints_df)
    flagged_df = union_all(
        _flag_due_records(feed, endpoints_df, lake.services) for feed in feeds
    )

    zone = raw_zone(lake)
    zone.fold()
    with cached(
        latest_by_key(flagged_df, ["record_seq"], ["fetched_at"])
    ) as records_df:
        due_df = records_df.filter("is_due").drop("is_due")
        zone.append(
            DeduplicatedTable(zone, ["record_seq"], "fetched_at").unseen(
                due_df, distinct=True
            )
        )
        report_df = lake.publish(
            "ingest_report", _build_ingest_report(endpoints_df, records_df)
        )
    new_watermarks_df = report_df.selectExpr(
        *TENANT_SOURCE_KEY, "new_watermark AS watermark"
    )
    lake.keyed_table(_WATERMARKS_TABLE, TENANT_SOURCE_KEY).upsert(new_watermarks_df)
    return report_df


def ingest_new_files(lake: Lake) -> None:
    """Ingest the raw tables incrementally, skipping data already ingested from the same file."""
    input_file = F.struct("_metadata.file_path", "_metadata.file_modification_time")
    feeds = [feed.withColumn("input_file", input_file) for feed in lake.raw_feeds()]
    file_source_keys = ["input_file", *TENANT_SOURCE_KEY]
    ingested_table = lake.table("ingested_files").ensure(
        feeds[0].select(*file_source_keys).schema
    )
    with scratch_scope(lake.spark):
        file_sources_df = union_all(
            feed.select(*file_source_keys) for feed in feeds
        ).distinct()
        pending_df = materialize(
            file_sources_df.join(ingested_table.read(), file_source_keys, "left_anti")
        )
        pending_feeds = [
            feed.join(pending_df, file_source_keys, "left_semi").drop("input_file")
            for feed in feeds
        ]
        report_df = ingest(lake, pending_feeds)
        # Mark only enabled endpoints as ingested; the others stay pending until they are enabled.
        ingested_table.append(
            pending_df.join(report_df, TENANT_SOURCE_KEY, "left_semi")
        )
    ingested_table.fold()


def _change_time_fields(services: Mapping[str, ServiceConfig]) -> list[ExtractionRule]:
    """Build change time extraction rules; an endpoint's field overrides its service's default."""
    rules = []
    for name, service in services.items():
        for endpoint, path in service.incremental_fields.items():
            rules.append((is_from_source(Source(name, endpoint)), {"changed": path}))
        if service.incremental_field:
            rules.append(
                (F.col("service") == name, {"changed": service.incremental_field})
            )
    return rules


def _flag_due_records(
    feed: DataFrame, endpoints_df: DataFrame, services: Mapping[str, ServiceConfig]
) -> DataFrame:
    """Add `changed_at` and `is_due` to the endpoints' records; only due records keep content."""
    rules = _change_time_fields(services)
    records_df, values, is_object = extract_where(
        feed.join(endpoints_df, TENANT_SOURCE_KEY),
        [*rules, (F.lit(True), {})],
        ["changed"],
    )
    error_message = F.concat_ws(
        " ", "service", "endpoint", F.lit("needs an incremental_field")
    )
    is_new = (
        F.when(F.col("watermark").isNull(), True)
        .when(
            any_of(condition for condition, _ in rules),
            F.col("changed_at") > F.col("watermark"),
        )
        .otherwise(F.raise_error(error_message))
    )
    return (
        records_df.withColumn("changed_at", to_timestamp(values["changed"].text))
        .withColumn("is_due", is_object & is_new.eqNullSafe(True))
        .select(
            *_ORIGIN_COLUMN_NAMES,
            _content_if_due(feed),
            "table_name",
            "changed_at",
            "is_due",
        )
    )


def _content_if_due(feed: DataFrame) -> Column:
    if "payload" in feed.columns:
        return F.when(F.col("is_due"), F.col("payload")).alias("payload")
    content_struct = F.struct(
        *(name for name in feed.columns if name not in _ORIGIN_COLUMN_NAMES)
    )
    return F.when(F.col("is_due"), content_struct).alias("nested")


def _build_ingest_report(endpoints_df: DataFrame, records_df: DataFrame) -> DataFrame:
    count_exprs = {
        "records_seen": F.count("*"),
        "records_written": F.count_if("is_due"),
        "records_undated": F.count_if(F.col("changed_at").isNull()),
    }
    source_stats_df = records_df.groupBy(*TENANT_SOURCE_KEY).agg(
        F.max(F.when(F.col("is_due"), F.col("changed_at"))).alias("newest"),
        *[expr.alias(name) for name, expr in count_exprs.items()],
    )
    new_watermark = F.greatest("watermark", "newest").alias("new_watermark")
    joined_df = endpoints_df.join(source_stats_df, TENANT_SOURCE_KEY, "left").fillna(0)
    return joined_df.select(
        *TENANT_SOURCE_KEY, "table_name", sync_mode(), *count_exprs, new_watermark
    )


def stage_latest_batch(lake: Lake, paths: str | Sequence[str]) -> DataFrame:
    """Copy each source's latest batch from input files to `staging`; report unreadable files."""
    batch_columns = ["batch", "batch_files", "file_key", "file_format"]
    with scratch_scope(lake.spark):
        records_df, unreadable_df = read_files(lake.spark, paths, RAW_RECORDS_SCHEMA)
        report_unreadable(lake, "staging", unreadable_df)
        staged_df = get_latest_batch(records_df).select(
            *TENANT_SOURCE_KEY, *batch_columns, "record_seq", "payload"
        )
        return lake.publish("staging", staged_df)
