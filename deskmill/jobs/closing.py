"""Finalize job runs and daily reports by persisting their results for downstream consumers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.reports import chunks, logs
from deskmill.sources.lake import Lake


def finalize_jobs(lake: Lake, chunk_results_df: DataFrame) -> DataFrame:
    """Upsert each tenant's summary and each job's final status. Return the upserted statuses."""
    summaries_table = lake.keyed_table("job_tenant_summaries", ["job_id"])
    tenant_summaries_df = summaries_table.written(
        summaries_table.upsert(chunks.tenant_outcomes(chunk_results_df))
    )
    statuses_table = lake.keyed_table("job_statuses", ["job_id"])
    return statuses_table.written(
        statuses_table.upsert(chunks.job_outcomes(tenant_summaries_df))
    )


def publish_files_to_transform(lake: Lake, chunk_results_df: DataFrame) -> DataFrame:
    """Publish the files of completed chunks as `files_to_transform` and return a summary."""
    files_df = lake.publish(
        "files_to_transform", chunks.completed_files(chunk_results_df)
    )
    return chunks.completion_rollup(chunk_results_df, files_df)


def write_daily_log_report(
    lake: Lake, logs_df: DataFrame, report_date: date
) -> DataFrame:
    """Write a daily report to `daily_log_reports`, overwriting that date's partition."""
    reports_table = lake.table("daily_log_reports", ["report_day"])
    report_df = logs.daily_report(logs_df, report_date).withColumn(
        "report_day", F.lit(report_date.isoformat())
    )
    return reports_table.written(
        reports_table.write(report_df, replacing=[report_date.isoformat()])
    ).drop("report_day")
