"""Streaming jobs for windowed metrics, error alarms and job progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.functions.basics import percent
from deskmill.functions.times import EPOCH, period_start, seconds_between
from deskmill.operators.alarms import PERIOD_MINUTES, count_recent_breaches
from deskmill.operators.latest import union_all
from deskmill.reports.chunks import ATTEMPT_KEY, update_job_progress, job_progress
from deskmill.reports.logs import has_marker
from deskmill.runtime import materialize
from deskmill.sources.keyed_table import KeyedTable
from deskmill.sources.lake import Lake
from deskmill.sources.ledger import DeduplicatedTable
from deskmill.sources.table import WriteStep
from deskmill.streaming.runner import start_aggregate_upserts, start_stream

ALLOWED_LATENESS_MINUTES = 60

# A function is in alarm once its error rate exceeds the threshold for this many consecutive periods.
ALARM_PERIODS = 3
ALARM_ERROR_PERCENT = 20

_WINDOW_KEY = ["metric_name", "tenant_id", "window_start"]
_PERIOD_KEY = ["function_name", "period_start"]


def _get_partial_windows_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table("metric_windows", [*_WINDOW_KEY, "held_from"])


def start_metric_windows(
    lake: Lake, points_df: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Aggregate metric points into windows and route late points to a side table.

    Points must arrive in `received_at` order. Lateness depends only on a point's own timestamps;
    the watermark is used only to evict state. It tracks `ts` capped at `received_at`, so that one
    skewed clock cannot cause other points to be dropped.
    """
    non_null_df = points_df.filter("metric_value IS NOT NULL")
    is_late = seconds_between("ts", "received_at") > ALLOWED_LATENESS_MINUTES * 60
    # The watermark starts at the epoch and would drop anything before it.
    event_time = F.greatest(F.least("ts", "received_at"), F.lit(EPOCH))
    partial_windows_df = (
        non_null_df.filter(~is_late)
        .withColumn("event_time", event_time)
        .withWatermark("event_time", f"{ALLOWED_LATENESS_MINUTES} minutes")
        .groupBy(
            "metric_name",
            "dims.tenant_id",
            period_start("ts", PERIOD_MINUTES).alias("window_start"),
            F.window("event_time", f"{PERIOD_MINUTES} minutes"),
        )
        .agg(
            F.count("*").alias("samples"),
            F.sum("metric_value").alias("sum"),
            F.max("metric_value").alias("max"),
        )
        .select(
            *_WINDOW_KEY,
            F.col("window.start").alias("held_from"),
            "samples",
            "sum",
            "max",
        )
    )
    late_points_table = lake.table("late_metric_points").ensure(points_df.schema)
    return [
        start_aggregate_upserts(
            lake,
            "metric_windows",
            partial_windows_df,
            _get_partial_windows_table(lake),
            every,
        ),
        start_stream(
            lake,
            "late_metric_points",
            non_null_df.filter(is_late),
            late_points_table.append,
            every,
        ),
    ]


def read_metric_windows(lake: Lake) -> DataFrame:
    """Combine the partial aggregates written so far into one row per metric window."""
    partial_windows_df = _get_partial_windows_table(lake).read()
    return partial_windows_df.groupBy(*_WINDOW_KEY).agg(
        F.sum("samples").alias("sample_count"),
        F.sum("sum").alias("value_sum"),
        (F.sum("sum") / F.sum("samples")).alias("value_avg"),
        F.max("max").alias("value_max"),
    )


def get_error_alarms_table(lake: Lake) -> KeyedTable:
    """Return the table of error rates and alarm states per function and period."""
    return lake.keyed_table("error_alarms", _PERIOD_KEY)


def _count_log_lines(lines_df: DataFrame) -> DataFrame:
    period_start_col = period_start("logged_at", PERIOD_MINUTES).alias("period_start")
    return lines_df.groupBy("function_name", period_start_col).agg(
        F.count("*").alias("line_count"), F.count_if("is_error").alias("error_lines")
    )


def _compute_alarm_states(counts_df: DataFrame) -> DataFrame:
    is_breached = 100 * F.col("error_lines") > ALARM_ERROR_PERCENT * F.col("line_count")
    return (
        counts_df.withColumn("error_rate", percent("error_lines", "line_count"))
        .withColumn(
            "breach_count",
            count_recent_breaches(is_breached, ["function_name"], ALARM_PERIODS),
        )
        .withColumn("in_alarm", F.col("breach_count") == ALARM_PERIODS)
    )


def _get_neighboring_periods(
    counts_df: DataFrame, periods_before: int, periods_after: int
) -> DataFrame:
    shifted_df = counts_df.withColumn(
        "shift", F.explode(F.sequence(F.lit(-periods_before), F.lit(periods_after)))
    )
    start_seconds = (
        F.unix_seconds("period_start") + F.col("shift") * PERIOD_MINUTES * 60
    )
    periods_df = shifted_df.select(
        "function_name", F.timestamp_seconds(start_seconds).alias("period_start")
    )
    return periods_df.distinct()


def start_error_alarms(
    lake: Lake, logs_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the error alarms table from a log stream with duplicates and unbounded lateness.

    Each batch adds its deduplicated lines to their periods' counts and recomputes the later
    periods whose lookback window includes them.
    """
    is_error = has_marker("ERROR").alias("is_error")
    lines_df = logs_df.select("log_id", "logged_at", "function_name", is_error)
    dedup_table = DeduplicatedTable(
        lake.table("seen_log_lines").ensure(lines_df.schema), ["log_id"], "logged_at"
    )
    alarms_table = get_error_alarms_table(lake).ensure(
        _compute_alarm_states(_count_log_lines(dedup_table.table.read())).schema
    )
    lookback_periods = ALARM_PERIODS - 1

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        new_lines_df = dedup_table.enter(dedup_table.unseen(batch_df), step)
        new_counts_df = _count_log_lines(new_lines_df)
        existing_counts_df = alarms_table.read(
            _get_neighboring_periods(new_counts_df, lookback_periods, lookback_periods)
        ).select(*new_counts_df.columns)
        combined_df = union_all([existing_counts_df, new_counts_df])
        counts_df = combined_df.groupBy(*_PERIOD_KEY).agg(
            F.sum("line_count").alias("line_count"),
            F.sum("error_lines").alias("error_lines"),
        )
        updates_df = _compute_alarm_states(counts_df).join(
            _get_neighboring_periods(new_counts_df, 0, lookback_periods),
            _PERIOD_KEY,
            "left_semi",
        )
        alarms_table.upsert(updates_df, step)

    return start_stream(lake, "error_alarms", lines_df, write_batch, every)


def _get_job_progress_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table("job_progress", ["job_id"])


def _find_jobs_sharing_chunks(attempts_df: DataFrame) -> DataFrame:
    chunks_df = attempts_df.groupBy("chunk_id").agg(
        (F.min("job_id") < F.max("job_id")).alias("moved")
    )
    return (
        attempts_df.join(chunks_df.filter("moved"), "chunk_id", "left_semi")
        .select("job_id")
        .distinct()
    )


def start_job_progress(
    lake: Lake, results_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain per-job progress from a stream of chunk results that may arrive out of order.

    Each batch looks up the previous attempts of its chunks and applies the delta to their jobs.
    A late attempt can also reassign a chunk to another job. Only those jobs are fully recomputed,
    because a job's last report time cannot be retracted by subtraction.
    """
    attempts_df = results_df.select(
        *ATTEMPT_KEY, "job_id", "status", "records_processed", "ended_at"
    )
    dedup_table = DeduplicatedTable(
        lake.table("seen_attempts").ensure(attempts_df.schema), ATTEMPT_KEY, "ended_at"
    )
    progress_table = _get_job_progress_table(lake).ensure(
        job_progress(dedup_table.table.read()).schema
    )

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        new_attempts_df = dedup_table.enter(dedup_table.unseen(batch_df), step)
        chunk_attempts_df = materialize(
            dedup_table.sharing("chunk_id", new_attempts_df)
        )
        previous_attempts_df = chunk_attempts_df.join(
            new_attempts_df, ATTEMPT_KEY, "left_anti"
        )
        updates_df = update_job_progress(
            progress_table.read(chunk_attempts_df.select("job_id")),
            previous_attempts_df,
            chunk_attempts_df,
        )
        overlapping_jobs_df = _find_jobs_sharing_chunks(chunk_attempts_df)
        if not overlapping_jobs_df.isEmpty():
            related_attempts_df = dedup_table.sharing(
                "chunk_id", dedup_table.sharing("job_id", overlapping_jobs_df)
            )
            recomputed_df = overlapping_jobs_df.join(
                job_progress(related_attempts_df), "job_id", "left"
            )
            updates_df = updates_df.join(
                overlapping_jobs_df, "job_id", "left_anti"
            ).unionByName(recomputed_df)
        progress_table.upsert(updates_df, step)

    return start_stream(lake, "job_progress", attempts_df, write_batch, every)


def read_live_job_progress(lake: Lake) -> DataFrame:
    """Return the progress of each job that has at least one chunk."""
    return _get_job_progress_table(lake).read().filter("total_chunks > 0")
