"""Structured Streaming plans that read an input table's files.

Each query runs until all available input is processed, or indefinitely with a trigger interval such
as `every="15 minutes"`. Rerunning with the same `out_dir` resumes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.model import CONTACTS, ENTITY_KEY
from deskmill.operators.latest import get_live_rows
from deskmill.plans.history import VALIDITY_COLUMNS
from deskmill.sources.lake import Lake, label_nested_tickets
from deskmill.streaming import canonical, entities, monitoring
from deskmill.streaming.runner import await_all


def stream_canonical_transform(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Deduplicate raw records and stream them into the canonical zone.

    Returns the outcome of every record processed so far: written, rejected or unmapped. Unreadable
    files are listed in `unreadable_files/stream`.
    """
    lake = Lake(spark, data_dir, out_dir)
    file_stream = lake.stream_files("raw_records", files_per_batch)
    canonical.start_canonical_transform(lake, file_stream, every).awaitTermination()
    return canonical.record_outcomes(lake).read().drop("fetched_at")


def stream_upsert_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert contact changes directly into the warehouse table as they arrive.

    Returns one row per contact. An older record never overwrites a newer one.
    """
    lake = Lake(spark, data_dir, out_dir)
    raw_stream = lake.stream("raw_records", files_per_batch)
    entities.start_upserts(lake, "contacts", raw_stream, every).awaitTermination()
    contacts_df = entities.with_streamed_seq(get_live_rows(lake.read("contacts")))
    origin = F.when(F.col(entities.STREAMED_SEQ_COLUMN).isNull(), "stored").otherwise(
        "incoming"
    )
    return contacts_df.select("tenant_id", *CONTACTS.fields, origin.alias("origin"))


def stream_ticket_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    load: bool = True,
) -> DataFrame:
    """Maintain SCD Type 2 history in `live_history/tickets` as tickets are fetched.

    Returns one row per version, valid from its fetch time until the fetch time of the next change.
    If `load` is set, changes are also loaded into the warehouse, which feeds the dashboards.
    """
    lake = Lake(spark, data_dir, out_dir)
    raw_stream = label_nested_tickets(lake.stream("raw_tickets", files_per_batch))
    entities.start_scd2_history(
        lake, "tickets", raw_stream, every, load
    ).awaitTermination()
    output_columns = [
        "record_version",
        "record_seq",
        "status",
        "priority",
        "actual_hours",
        "last_updated",
    ]
    return (
        entities.get_live_history_table(lake, "tickets")
        .read()
        .select(*ENTITY_KEY, *output_columns, *VALIDITY_COLUMNS)
    )


def stream_ticket_state(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest state of each ticket in the `ticket_board` table.

    Returns one row per ticket, with its first and last fetch times.
    """
    lake = Lake(spark, data_dir, out_dir)
    raw_stream = lake.stream("raw_tickets", files_per_batch)
    entities.start_ticket_board(lake, raw_stream, every).awaitTermination()
    return entities.ticket_board(lake).read()


def stream_metric_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate incoming metric points into time windows for the monitoring charts.

    Returns one row per metric, tenant and 5-minute window. Points more than an hour late are
    written to `late_metric_points`.
    """
    lake = Lake(spark, data_dir, out_dir)
    metric_stream = lake.stream("metric_points", files_per_batch)
    await_all(monitoring.start_metric_windows(lake, metric_stream, every))
    return monitoring.read_metric_windows(lake)


def stream_error_alarm(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Trigger an alarm when a function's log error rate exceeds 20 percent for 15 minutes.

    Returns one row per function and 5-minute period. Late log entries update earlier periods.
    """
    lake = Lake(spark, data_dir, out_dir)
    log_stream = lake.stream("app_logs", files_per_batch)
    monitoring.start_error_alarms(lake, log_stream, every).awaitTermination()
    return monitoring.get_error_alarms_table(lake).read()


def stream_job_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the progress of running jobs from incoming chunk results.

    Returns one row per job, with counts of completed, failed and open chunks.
    """
    lake = Lake(spark, data_dir, out_dir)
    chunk_result_stream = lake.stream("chunk_results", files_per_batch)
    monitoring.start_job_progress(lake, chunk_result_stream, every).awaitTermination()
    return monitoring.read_live_job_progress(lake)
