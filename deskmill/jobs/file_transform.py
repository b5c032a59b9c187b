"""Transform selected raw files and report the outcome of each file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import all_of
from deskmill.jobs.runs import JobRun, job_run
from deskmill.jobs.transform import (
    canonical_zone,
    report_unreadable,
    stamped,
    write_canonical,
    write_quarantine,
)
from deskmill.mappings import TableMapping
from deskmill.operators.canonical import ORIGIN_COLUMNS, is_accepted
from deskmill.operators.extract import select_by_source
from deskmill.operators.latest import union_all
from deskmill.reports.planning import explode_endpoints
from deskmill.reports.raw_zone import RECENT_WINDOW, TENANT_SOURCE_KEY
from deskmill.runtime import cached, create_local_df, materialize, run_concurrently
from deskmill.sources.lake import Lake
from deskmill.sources.service_files import (
    file_key_segment,
    read_files_by_key,
    read_recent_files,
)

_FILE_KEYS = [*TENANT_SOURCE_KEY, "file_key"]


@dataclass(frozen=True)
class FileSelection:
    """The files to transform: those listed in `files` or the `file_list` table, else recent files.

    Files are looked up in the raw tables, or under `raw_dir` if it is set.
    """

    tenant: str | None = None
    table: str | None = None
    files: Sequence[str] | None = None
    file_list: str | None = None
    max_age: timedelta = RECENT_WINDOW
    raw_dir: str | None = None

    def names(self, lake: Lake) -> DataFrame | None:
        """Return the requested `file_key` values, or None if files are selected by age."""
        key_dfs = []
        if self.files is not None:
            key_dfs.append(create_local_df(lake.spark, zip(self.files), "file string"))
        if self.file_list is not None:
            key_dfs.append(lake.read(self.file_list))
        return (
            union_all(key_dfs).select(F.col("file").alias("file_key"))
            if key_dfs
            else None
        )

    def is_tenants(self, tenant_col: Column) -> Column:
        return all_of([] if self.tenant is None else [tenant_col == self.tenant])


def transform_files(lake: Lake, choice: FileSelection, now: datetime) -> DataFrame:
    """Write the selected files' records to the canonical zone as pending batches for the loader.

    Returns one report row per file, which is also appended to `transformed_files`. Missing or
    unreadable files are recorded in `unreadable_files/raw`.
    """
    table_by_source = {
        source: name for name, table in lake.mappings.items() for source in table.paths
    }
    tables = [
        lake.mappings[name]
        for name in ([choice.table] if choice.table else lake.mappings)
    ]
    with job_run(lake, "file_transform", now, **asdict(choice)) as run:
        select_files = (
            _select_from_raw_tables
            if choice.raw_dir is None
            else _select_from_stored_files
        )
        feeds, files_df, unreadable_df = select_files(
            lake, choice, run.now - choice.max_age
        )
        report_unreadable(lake, "raw", unreadable_df, run.step)
        files_df = files_df.withColumn(
            "mapped_table", select_by_source(table_by_source).cast("string")
        )
        if choice.table:
            files_df = files_df.filter(F.col("mapped_table") == choice.table)
        written_dfs = run_concurrently(
            lake.spark,
            lambda table: _transform_and_write(lake, table, feeds, run),
            tables,
        )
        report_table = lake.table("transformed_files")
        return report_table.written(
            report_table.append(_build_file_report(files_df, written_dfs), run.step)
        )


def _summarize_files(feeds: Sequence[DataFrame]) -> DataFrame:
    records_df = union_all(feed.select(*_FILE_KEYS, "fetched_at") for feed in feeds)
    return records_df.groupBy(*_FILE_KEYS).agg(
        F.max("fetched_at").alias("file_time"), F.count("*").alias("raw_rows")
    )


def _select_from_raw_tables(
    lake: Lake, choice: FileSelection, since: datetime
) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """Return the selected files' records, a summary per file, and any missing requested files."""
    feeds = lake.raw_feeds()
    requested_df = choice.names(lake)
    available_df = _summarize_files(feeds)
    if requested_df is None:
        files_df, missing_df = available_df.filter(
            F.col("file_time") > since
        ), available_df.limit(0)
    else:
        files_df = available_df.join(requested_df, "file_key", "left_semi")
        missing_df = requested_df.distinct().join(available_df, "file_key", "left_anti")
    files_df = materialize(files_df.filter(choice.is_tenants(F.col("tenant_id"))))
    selected_feeds = [feed.join(files_df, _FILE_KEYS, "left_semi") for feed in feeds]
    return (
        selected_feeds,
        files_df,
        missing_df.selectExpr("file_key AS file", "'absent' AS problem"),
    )


def _select_from_stored_files(
    lake: Lake, choice: FileSelection, since: datetime
) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """Return the records, a summary per file, and any unreadable files selected from `raw_dir`.

    A file's endpoint is looked up from the table that its folder is named after.
    """
    requested_df = choice.names(lake)
    tenant_filter = choice.is_tenants(file_key_segment(0))
    if requested_df is None:
        is_selected = tenant_filter & (F.col("fetched_at") > since)
        records_df, unreadable_df = read_recent_files(
            lake.spark, choice.raw_dir, is_selected
        )
    else:
        records_df, unreadable_df = read_files_by_key(
            choice.raw_dir, requested_df.filter(tenant_filter)
        )
    join_keys = ["service", "table_name"]
    mappings_df = lake.read("field_mappings").withColumnRenamed(
        "canonical_table", "table_name"
    )
    default_endpoints_df = mappings_df.groupBy(*join_keys).agg(
        F.min("endpoint").alias("endpoint")
    )
    records_df = records_df.join(default_endpoints_df, join_keys, "left")
    if lake.has("tenant_services"):
        tenant_endpoints = explode_endpoints(lake.read("tenant_services")).groupBy(
            "tenant_id", *join_keys
        )
        records_df = records_df.join(
            tenant_endpoints.agg(F.min("endpoint").alias("own")),
            ["tenant_id", *join_keys],
            "left",
        )
        records_df = records_df.withColumn("endpoint", F.coalesce("own", "endpoint"))
    feed = records_df.withColumn("endpoint", F.coalesce("endpoint", "table_name"))
    return [feed], _summarize_files([feed]), unreadable_df


def _transform_and_write(
    lake: Lake, table: TableMapping, feeds: Sequence[DataFrame], run: JobRun
) -> DataFrame:
    """Write one table's rows, and return the file keys and `last_updated` of the accepted rows."""
    with cached(stamped(feeds, table, run.now)) as canonical_df:
        batch = write_canonical(
            lake, table.name, canonical_df.filter(is_accepted()), run.step
        )
        write_quarantine(
            lake, table.name, canonical_df.filter(~is_accepted()), run.step
        )
    zone = canonical_zone(lake, table.name)
    written_df = zone.written(batch).select(*ORIGIN_COLUMNS, "last_updated")
    return written_df.withColumnsRenamed(ORIGIN_COLUMNS).select(
        *_FILE_KEYS, "last_updated"
    )


def _build_file_report(
    files_df: DataFrame, written_dfs: Sequence[DataFrame]
) -> DataFrame:
    empty_df = files_df.select(
        *_FILE_KEYS, F.col("file_time").alias("last_updated")
    ).limit(0)
    written_by_file = union_all([empty_df, *written_dfs]).groupBy(*_FILE_KEYS)
    counts_df = written_by_file.agg(
        F.count("*").alias("written_rows"), F.max("last_updated").alias("newest_update")
    )
    is_unmapped = F.col("mapped_table").isNull()
    written_count = F.col("written_rows")
    rejected_count = F.when(is_unmapped, 0).otherwise(F.col("raw_rows") - written_count)
    outcome = (
        F.when(is_unmapped, "unmapped")
        .when(written_count > 0, "written")
        .otherwise("rejected")
    )
    return (
        files_df.join(counts_df, _FILE_KEYS, "left")
        .fillna(0, ["written_rows"])
        .select(
            *_FILE_KEYS,
            "file_time",
            "mapped_table",
            "raw_rows",
            "written_rows",
            rejected_count.alias("rejected_rows"),
            "newest_update",
            outcome.alias("outcome"),
        )
    )
