"""Aggregate chunk attempt results by chunk, table and job.

Results are delivered at least once, so every report here deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import percent, safe_divide, sum_or_zero
from deskmill.functions.times import seconds_between
from deskmill.model import UNKNOWN
from deskmill.operators.sequences import group_max, with_window_measures
from deskmill.operators.skew import KeyGroups

ATTEMPT_KEY = ["chunk_id", "attempt"]
SOURCE_TABLE_KEY = ["job_id", "tenant_id", "service", "table_name"]
MAX_FAILURES = 3


def deduplicate_attempts(results: DataFrame, *columns: str) -> DataFrame:
    """Return one row per attempt with the given columns. Redeliveries are exact duplicates."""
    return results.select(*ATTEMPT_KEY, *columns).distinct()


def _has_status(status: str) -> Column:
    return F.col("status") == status


def _latest_attempt_value(name: str) -> Column:
    """Return the column's value from a chunk's latest attempt."""
    return F.max_by(name, "attempt").alias(name)


def _latest_non_null_value(name: str) -> Column:
    """Return the column's latest non-null value across a chunk's attempts, or `UNKNOWN`."""
    latest_value = F.max_by(name, F.when(F.col(name).isNotNull(), F.col("attempt")))
    return F.coalesce(latest_value, F.lit(UNKNOWN)).alias(name)


def tenant_outcomes(results: DataFrame) -> DataFrame:
    """Count chunks and records per job and tenant, and flag whether all chunks completed."""
    latest_cols = ["job_id", "tenant_id", "status"]
    return (
        deduplicate_attempts(results, *latest_cols, "records_processed")
        .groupBy("chunk_id")
        .agg(
            *map(_latest_attempt_value, latest_cols),
            sum_or_zero("records_processed").alias("records"),
        )
        .fillna({"tenant_id": UNKNOWN})
        .groupBy("job_id", "tenant_id")
        .agg(
            F.count("*").alias("chunks"),
            F.sum("records").alias("records"),
            F.bool_and(_has_status("completed")).alias("succeeded"),
        )
    )


def job_outcomes(outcomes: DataFrame) -> DataFrame:
    """Derive each job's final status from the output of `tenant_outcomes`."""
    is_failed = ~F.col("succeeded")
    status = (
        F.when(F.bool_and("succeeded"), "completed")
        .when(F.bool_and(is_failed), "failed")
        .otherwise("partial_success")
    )
    return outcomes.groupBy("job_id").agg(
        F.count("*").alias("total_tenants"),
        F.count_if("succeeded").alias("successful_tenants"),
        F.count_if(is_failed).alias("failed_tenants"),
        F.sum("records").alias("total_records"),
        F.sort_array(F.collect_list(F.when(is_failed, F.col("tenant_id")))).alias(
            "failed_tenant_ids"
        ),
        status.alias("job_status"),
    )


def _completed_file_paths() -> Column:
    return F.when(_has_status("completed"), F.array_compact("files_written"))


def completed_files(results: DataFrame) -> DataFrame:
    """Return one row per file written by a completed chunk. These are the transform's input."""
    files = results.select(
        *SOURCE_TABLE_KEY, F.explode(_completed_file_paths()).alias("file")
    )
    return files.fillna(UNKNOWN).distinct()


def completion_rollup(results: DataFrame, files: DataFrame) -> DataFrame:
    """Count attempts and records per job and source table, and list its `completed_files`."""
    flagged = results.withColumn("delivered", F.size(_completed_file_paths()) > 0)
    counts = (
        deduplicate_attempts(
            flagged, *SOURCE_TABLE_KEY, "records_processed", "delivered"
        )
        .fillna(UNKNOWN)
        .groupBy(*SOURCE_TABLE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            sum_or_zero("records_processed").alias("total_records"),
            F.count_distinct(F.expr("IF(delivered, chunk_id, NULL)")).alias(
                "successful_chunks"
            ),
        )
    )
    file_lists = files.groupBy(*SOURCE_TABLE_KEY).agg(
        F.count("*").alias("file_count"),
        F.sort_array(F.collect_list("file")).alias("files"),
    )
    rollup = counts.join(file_lists, SOURCE_TABLE_KEY, "left")
    return rollup.fillna(0).withColumn("files", F.coalesce("files", F.array()))


def job_progress(results: DataFrame) -> DataFrame:
    """Count each job's completed, failed and open chunks."""
    chunks = (
        deduplicate_attempts(
            results, "job_id", "status", "records_processed", "ended_at"
        )
        .groupBy("chunk_id")
        .agg(
            _latest_attempt_value("job_id"),
            _latest_attempt_value("status"),
            sum_or_zero("records_processed").alias("records"),
            F.max("ended_at").alias("ended_at"),
        )
    )
    return chunks.groupBy("job_id").agg(
        F.count("*").alias("total_chunks"),
        F.count_if(_has_status("completed")).alias("completed_chunks"),
        F.count_if(_has_status("failed")).alias("failed_chunks"),
        F.count_if(~_has_status("completed") & ~_has_status("failed")).alias(
            "open_chunks"
        ),
        F.sum("records").alias("records_processed"),
        percent(F.count_if(_has_status("completed")), F.count("*")).alias(
            "progress_pct"
        ),
        F.max("ended_at").alias("last_report"),
    )


def update_job_progress(
    progress: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Update `job_progress` incrementally from the changed chunks' `before` and `after` attempts."""
    count_cols = ["total_chunks", "completed_chunks", "failed_chunks", "open_chunks"]
    sum_cols = [*count_cols, "records_processed"]
    retractions = job_progress(before).withColumns(
        {name: -F.col(name) for name in sum_cols}
    )
    combined = progress.unionByName(retractions).unionByName(job_progress(after))
    return combined.groupBy("job_id").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        percent(F.sum("completed_chunks"), F.sum("total_chunks")).alias("progress_pct"),
        F.max("last_report").alias("last_report"),
    )


def build_resume_plan(
    results: DataFrame, max_failures: int = MAX_FAILURES
) -> DataFrame:
    """Return each unfinished chunk's resume offset and action: continue, retry or give up."""
    resume_offset = F.coalesce(F.min("start_offset"), F.lit(0)) + sum_or_zero(
        "records_processed"
    )
    remaining = F.max("end_offset") - resume_offset
    action = (
        F.when(F.col("last_status") == "timeout_continuation", "continue")
        .when(F.col("failures") < max_failures, "retry")
        .otherwise("give_up")
    )
    return (
        deduplicate_attempts(
            results,
            "job_id",
            "status",
            "records_processed",
            "start_offset",
            "end_offset",
        )
        .groupBy("chunk_id")
        .agg(
            _latest_attempt_value("job_id"),
            _latest_attempt_value("status").alias("last_status"),
            F.count("*").alias("attempts"),
            F.count_if(_has_status("failed")).alias("failures"),
            sum_or_zero("records_processed").alias("records_done"),
            resume_offset.alias("resume_offset"),
            F.when(remaining < 0, 0).otherwise(remaining).alias("records_left"),
        )
        .filter(F.col("last_status") != "completed")
        .withColumn("action", action)
    )


def recovery_times(results: DataFrame) -> DataFrame:
    """Report each tenant's failed chunks, how many later completed, and the time to recovery."""
    chunk_groups = KeyGroups.measure(results, ["chunk_id"])
    attempts = deduplicate_attempts(
        chunk_groups.colocate(results), "tenant_id", "status", "ended_at"
    )
    failure = F.struct(-F.col("attempt"), "attempt", "ended_at")
    first_failure = group_max(F.when(_has_status("failed"), failure))
    with_first_failure = with_window_measures(
        attempts, chunk_groups, ["attempt"], failure=first_failure
    )

    is_recovery = _has_status("completed") & (
        F.col("attempt") > F.col("failure.attempt")
    )
    recovery_attempt = F.when(is_recovery, F.col("attempt"))
    recovery_seconds = seconds_between("failure.ended_at", "ended_at")
    failed_chunks = (
        with_first_failure.filter("failure IS NOT NULL")
        .groupBy("chunk_id")
        .agg(
            _latest_non_null_value("tenant_id"),
            F.min_by(recovery_seconds, recovery_attempt).alias("took"),
        )
    )
    return failed_chunks.groupBy("tenant_id").agg(
        F.count("*").alias("failed_chunks"),
        F.count("took").alias("recovered_chunks"),
        percent(F.count("took"), F.count("*")).alias("recovery_pct"),
        F.avg("took").alias("mean_recovery_seconds"),
        F.max("took").alias("max_recovery_seconds"),
    )


def backfill_progress(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Report completed chunks, records, errors and status per backfill job and table."""
    sum_cols = ["records_processed", "error_count"]
    completed_count = F.count_if(_has_status("completed"))
    total_count = F.count("*")
    status = F.when(completed_count == total_count, "completed").otherwise(
        "completed_with_errors"
    )
    table_progress = (
        deduplicate_attempts(results, "job_id", "status", "table_name", *sum_cols)
        .groupBy("chunk_id")
        .agg(
            _latest_attempt_value("job_id"),
            _latest_attempt_value("status"),
            _latest_non_null_value("table_name"),
            *[sum_or_zero(name).alias(name) for name in sum_cols],
        )
        .groupBy("job_id", "table_name")
        .agg(
            total_count.alias("total_chunks"),
            completed_count.alias("chunks_processed"),
            *[F.sum(name).alias(name) for name in sum_cols],
            F.format_string("%d/%d", completed_count, total_count).alias("progress"),
            status.alias("backfill_status"),
        )
    )
    backfills = jobs.filter("processing_mode = 'backfill'").select(
        "job_id", "tenant_id", "service"
    )
    key_cols = ["job_id", "table_name", "tenant_id", "service"]
    return table_progress.join(backfills, "job_id").select(
        *key_cols, *table_progress.columns[2:]
    )


def metric_facts(results: DataFrame) -> DataFrame:
    """Unpivot each attempt into long-format metric rows.

    API calls and errors are emitted only when positive, and throughput only when defined.
    """
    dimensions = ["job_id", "tenant_id", "table_name"]
    measures = ["records_processed", "processing_time", "api_calls", "error_count"]

    def positive_or_null(name: str) -> Column:
        return F.when(F.col(name) > 0, F.col(name))

    metrics = {
        "ChunkProcessed": (F.lit(1), "Count"),
        "ChunkRecordsProcessed": (F.col("records_processed"), "Count"),
        "ChunkProcessingTime": (F.col("processing_time"), "Seconds"),
        "ChunkApiCalls": (positive_or_null("api_calls"), "Count"),
        "ChunkErrors": (positive_or_null("error_count"), "Count"),
        "ChunkThroughput": (
            safe_divide("records_processed", "processing_time"),
            "Count/Second",
        ),
    }
    facts = [
        F.struct(
            F.lit(name).alias("metric_name"),
            value.cast("double").alias("metric_value"),
            F.lit(unit).alias("unit"),
        )
        for name, (value, unit) in metrics.items()
    ]
    return (
        deduplicate_attempts(results, *dimensions, *measures, "ended_at")
        .fillna(0, measures)
        .select(
            *ATTEMPT_KEY,
            *dimensions,
            F.col("ended_at").alias("ts"),
            F.inline(F.array(*facts)),
        )
        .filter("metric_value IS NOT NULL")
        .select(*ATTEMPT_KEY, "metric_name", *dimensions, "metric_value", "unit", "ts")
    )
