"""Backfill history in date windows, create backfills for new services, and reprocess a window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import sum_or_zero
from deskmill.functions.times import in_range
from deskmill.jobs.load import loadable_or_quarantined, merge_records
from deskmill.jobs.runs import JobRun, job_run
from deskmill.mappings import TableMapping
from deskmill.model import ENTITY_KEY, WAREHOUSE_TABLES
from deskmill.operators.canonical import loadable_records
from deskmill.operators.date_windows import CHUNK_DAYS, DateWindows
from deskmill.operators.latest import get_live_rows_where, get_latest_records, union_all
from deskmill.reports.planning import services_to_backfill
from deskmill.reports.tenant_scope import filter_by_tenant
from deskmill.runtime import run_concurrently
from deskmill.sources.lake import Lake
from deskmill.sources.table import WriteStep

# Chunks per write batch. An interrupted run rewrites at most this many chunks per table.
CHUNKS_PER_WRITE = 13

# Chunk number used to stage rows that fall outside the date range.
_OUT_OF_RANGE_CHUNK = 0
_PROGRESS_KEYS = ["tenant_id", "service", "table_name", "master_data", "total_chunks"]


@dataclass(frozen=True)
class BackfillConfig:
    """Backfill settings. Defaults to two years of all data, without loading it afterwards."""

    tenant: str | None = None
    service: str | None = None
    tables: Sequence[str] = WAREHOUSE_TABLES
    start: datetime | None = None
    end: datetime | None = None
    chunk_days: int = CHUNK_DAYS
    chunks_per_write: int = CHUNKS_PER_WRITE
    load: bool = False

    def windows(self, now: datetime) -> DateWindows:
        end = self.end or now
        return DateWindows(
            self.start or DateWindows.before(end).start, end, self.chunk_days
        )

    def feeds(self, lake: Lake, table: str) -> list[DataFrame]:
        feed_dfs = lake.raw_feeds(table)
        if self.tenant is not None:
            feed_dfs = [filter_by_tenant(df, self.tenant) for df in feed_dfs]
        if self.service is not None:
            feed_dfs = [df.filter(F.col("service") == self.service) for df in feed_dfs]
        return feed_dfs


def run_backfill(lake: Lake, job: BackfillConfig, now: datetime) -> DataFrame:
    """Write each entity's latest record to its chunk. Return a row per tenant, service and table.

    Master data forms a single chunk; other records are assigned to their date window, if any.
    Rows, per-chunk progress and JSON metadata are published under `backfills/<run id>`.
    """
    mappings = [lake.mappings[name] for name in job.tables]
    with job_run(lake, "backfill", now, **asdict(job)) as run:
        progress_dfs = run_concurrently(
            lake.spark, partial(_backfill_table, lake, job, run), mappings
        )
        metadata_table = lake.table(f"backfills/{run.id}/metadata", file_format="json")
        return metadata_table.read(
            metadata_table.replace(
                _summarize_progress(union_all(progress_dfs)), run.step
            )
        )


def _backfill_table(
    lake: Lake, job: BackfillConfig, run: JobRun, table: TableMapping
) -> DataFrame:
    """Write a table's remaining chunks and return its progress.

    Raw records are parsed and deduplicated once into a staging table partitioned by chunk. A
    resumed run reads only the remaining chunks from it. Progress counts out-of-range rows under a
    null chunk number.
    """
    windows = job.windows(run.now)
    date_column = table.entity.activity_date
    total_chunks = windows.count if date_column else 1
    staging_table = lake.table(
        f"backfills/{run.id}/staged/{table.name}", ["chunk_number"]
    )
    if not staging_table.exists:
        records_df = loadable_records(job.feeds(lake, table.name), table)
        assigned_chunk = (
            F.coalesce(windows.number_of(date_column), F.lit(_OUT_OF_RANGE_CHUNK))
            if date_column
            else F.lit(1)
        )
        metadata_columns = {
            "ingestion_timestamp": F.lit(run.now),
            "chunk_number": assigned_chunk,
        }
        staging_table.replace(
            get_latest_records(records_df, [*ENTITY_KEY, "source_system"]).withColumns(
                metadata_columns
            )
        )
    staged_df = staging_table.read()
    chunk_number = F.col("chunk_number")
    table_metadata = {
        "table_name": table.name,
        "master_data": date_column is None,
        "total_chunks": total_chunks,
    }

    output_table = lake.table(f"backfills/{run.id}/{table.name}", ["chunk_number"])
    progress_table = lake.table(f"backfills/{run.id}/progress/{table.name}")
    for first_chunk in range(1, total_chunks + 1, job.chunks_per_write):
        step = WriteStep(run.id, first_chunk)
        last_chunk = first_chunk + job.chunks_per_write - 1
        output_table.append(
            staged_df.filter(chunk_number.between(first_chunk, last_chunk)), step
        )
        batch_df = staged_df.filter(
            chunk_number.between(
                first_chunk if first_chunk > 1 else _OUT_OF_RANGE_CHUNK, last_chunk
            )
        )
        group_keys = ["tenant_id", F.col("source_system").alias("service")]
        in_range_chunk = F.nullif(chunk_number, F.lit(_OUT_OF_RANGE_CHUNK)).alias(
            "chunk_number"
        )
        counts_df = batch_df.groupBy(*group_keys, in_range_chunk).agg(
            F.count("*").alias("records"),
            *[F.lit(value).alias(name) for name, value in table_metadata.items()],
        )
        progress_table.append(counts_df, step)
    if job.load:
        merge_records(lake, table, output_table.read(), run)
    return progress_table.read()


def _summarize_progress(progress_df: DataFrame) -> DataFrame:
    in_chunk = F.col("chunk_number").isNotNull()
    return progress_df.groupBy(*_PROGRESS_KEYS).agg(
        F.count("chunk_number").cast("int").alias("chunks_with_rows"),
        sum_or_zero("records", in_chunk).alias("records_processed"),
        sum_or_zero("records", ~in_chunk).alias("records_outside"),
        F.max(F.when(in_chunk, F.col("records")).otherwise(0)).alias("largest_chunk"),
    )


def create_pending_backfills(lake: Lake, now: datetime) -> DataFrame:
    """Add a pending job to `backfill_jobs` for each new service without one. Return the new jobs.

    If a job also appears in `processing_jobs`, its status there takes precedence.
    """
    backfill_jobs_table = lake.table("backfill_jobs")
    processing_jobs_df = lake.read("processing_jobs")
    job_dfs = [processing_jobs_df]
    if backfill_jobs_table.exists:
        pending_df = backfill_jobs_table.read().join(
            processing_jobs_df, "job_id", "left_anti"
        )
        job_exprs = ["job_status AS status", "'backfill' AS processing_mode"]
        job_dfs.append(pending_df.selectExpr("tenant_id", "service", *job_exprs))

    windows = DateWindows.before(now)
    job_key = F.to_json(
        F.struct("tenant_id", "service", F.lit(now), F.lit(backfill_jobs_table.version))
    )
    new_jobs_df = services_to_backfill(
        lake.read("tenant_services"), union_all(job_dfs), now
    ).withColumns(
        {
            "job_id": F.concat(F.lit("backfill-"), F.md5(job_key)),
            "start_date": F.lit(windows.start),
            "end_date": F.lit(windows.end),
            "chunk_size_days": F.lit(windows.days),
            "job_status": F.lit("pending"),
        }
    )
    return backfill_jobs_table.written(backfill_jobs_table.append(new_jobs_df))


def reprocess_window(
    lake: Lake, name: str, start: datetime, end: datetime, now: datetime
) -> DataFrame:
    """Reload one date window of an SCD type 1 table from raw records.

    Incoming records win ties on change time. Only partitions that the window's entities move into
    or out of are overwritten. Returns the window's rows with an `origin` column.
    """
    mapping = lake.mappings[name]
    in_window = in_range(mapping.entity.activity_date, start, end)
    with (
        job_run(lake, "reprocess", now, table=name, start=start, end=end) as run,
        loadable_or_quarantined(lake, mapping, run) as records_df,
    ):
        incoming_df = get_latest_records(records_df).filter(in_window)
        merge_result = merge_records(
            lake,
            mapping,
            incoming_df,
            run,
            incoming_wins_ties=True,
            for_all_tenants=True,
        )
    origin = F.when(
        F.col("action").isin("inserted", "updated"), "reprocessed"
    ).otherwise("stored")
    return get_live_rows_where(merge_result.whole_table(), in_window).withColumn(
        "origin", origin
    )
