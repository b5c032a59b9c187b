"""Plans for operational reporting on job runs: chunks, costs, logs and metrics."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from deskmill.jobs import closing
from deskmill.operators.alarms import PERIOD_MINUTES
from deskmill.plans import SNAPSHOT_TIME
from deskmill.reports import chunks, durations, logs, metrics, runs
from deskmill.sources.lake import Lake
from deskmill.sources.rules import read_alarm_rules


def job_result_rollup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Roll up chunk results into a final status for each job.

    Returns one row per job, with the tenants that succeeded and failed. The status is upserted into
    `job_statuses`.
    """
    lake = Lake(spark, data_dir, out_dir)
    return closing.finalize_jobs(lake, lake.read("chunk_results"))


def chunk_completion_rollup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the output files of completed fetches for the transform step.

    Returns one row per job, tenant, service and table with its files, which are also published as
    `files_to_transform`.
    """
    lake = Lake(spark, data_dir, out_dir)
    return closing.publish_files_to_transform(lake, lake.read("chunk_results"))


def chunk_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plan for resuming interrupted fetches.

    Returns one row per incomplete chunk, with its next offset and whether to continue, retry or
    abandon it.
    """
    return chunks.build_resume_plan(Lake(spark, data_dir).read("chunk_results"))


def chunk_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly retries recover failed chunks.

    Returns one row per tenant with failed chunks, showing how many later completed and the time
    from first failure to recovery.
    """
    return chunks.recovery_times(Lake(spark, data_dir).read("chunk_results"))


def chunk_metric_facts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Convert chunk results to fact rows for the metric store.

    Returns one row per attempt and metric, with its dimensions and unit, published as
    `chunk_metrics`.
    """
    lake = Lake(spark, data_dir, out_dir)
    return lake.publish(
        "chunk_metrics", chunks.metric_facts(lake.read("chunk_results"))
    )


def job_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize throughput and service API usage for each job.

    Returns one row per job. Falls back to the chunks' record count if the job reported no records.
    """
    lake = Lake(spark, data_dir)
    return runs.compute_job_performance(
        lake.read("processing_jobs"), lake.read("chunk_results")
    )


def tenant_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sync throughput to identify slow tenants.

    Returns one row per tenant and day, with records per minute rated against the target, and API
    calls per record.
    """
    return runs.compute_tenant_throughput(Lake(spark, data_dir).read("chunk_results"))


def tenant_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate run costs to tenants.

    Returns one row per tenant. Shared runs are prorated by record count, so the rows sum to the
    total cost of all runs.
    """
    lake = Lake(spark, data_dir)
    return runs.allocate_cost_by_tenant(
        lake.read("processing_jobs"), lake.read("chunk_results")
    )


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compliance with the SLA that 95 percent of syncs finish on time.

    Returns one row per day and size class. Failed and partially failed runs count as late.
    """
    return runs.compute_daily_sla_compliance(
        Lake(spark, data_dir).read("processing_jobs")
    )


def job_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Predict job durations from historical runs.

    Holds out the last day's syncs, trains on the earlier ones and returns one row per holdout sync.
    The prediction error is published as `duration_error`.
    """
    lake = Lake(spark, data_dir, out_dir)
    scored_df = durations.holdout_predictions(
        lake.read("processing_jobs"), now - timedelta(days=1)
    )
    output_columns = [
        "job_id",
        "table_name",
        "tenant_count",
        "actual_seconds",
        "predicted_seconds",
    ]
    predictions_df = lake.publish(
        "duration_predictions", scored_df.select(*output_columns)
    )
    lake.table("duration_error").replace(durations.prediction_error(predictions_df))
    return predictions_df


def daily_log_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Write the daily report on the previous day's logs.

    The report has three sections: the most frequent errors by type and tenant, duration per
    operation, and memory usage per function.
    """
    lake = Lake(spark, data_dir, out_dir)
    yesterday = now.astimezone(timezone.utc).date() - timedelta(days=1)
    return closing.write_daily_log_report(lake, lake.read("app_logs"), yesterday)


def error_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each tenant's logged errors to separate service, data and platform issues.

    Returns one row per tenant and error category, with its share of errors and when it was first
    and last seen.
    """
    return logs.errors_by_category(Lake(spark, data_dir).read("app_logs"))


def api_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API call performance to identify slow service endpoints.

    Returns one row per endpoint, and one per endpoint and status code, with response times and
    records per second.
    """
    return logs.api_call_stats(Lake(spark, data_dir).read("app_logs"))


def function_memory_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report memory utilization of the fetch functions for right-sizing.

    Returns one row per function and day, with the share of allocated memory used and how often
    usage approached the limit.
    """
    return logs.memory_usage(Lake(spark, data_dir).read("app_logs"))


def slow_operations(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: float = logs.SLOW_THRESHOLD_SECONDS,
    limit: int = 100,
) -> DataFrame:
    """List recent slow operations as a starting point for performance troubleshooting.

    Returns the latest log entries whose operation took longer than `seconds`.
    """
    return logs.latest_slow_operations(
        Lake(spark, data_dir).read("app_logs"), seconds, limit
    )


def metric_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics into time windows for the monitoring charts.

    Returns one row per metric, table and 1-, 5- or 60-minute window, with count, sum, mean, min and
    max.
    """
    return metrics.window_statistics(Lake(spark, data_dir).read("metric_points"))


def metric_percentiles_approx(
    spark: SparkSession, data_dir: str, *, metric: str = "ChunkProcessingTime"
) -> DataFrame:
    """Estimate a metric's tail percentiles to expose slow cases that the mean hides.

    Returns one row per 5-minute, hourly or daily window, with approximate p95 and p99 values.
    """
    return metrics.window_percentiles(
        Lake(spark, data_dir).read("metric_points"), metric
    )


def hourly_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's hourly chunk success rate to show when failures began.

    Returns one row per tenant and hour with activity, including the rate for the immediately
    preceding hour.
    """
    return metrics.success_rate_by_hour(Lake(spark, data_dir).read("metric_points"))


def metric_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = "dev",
    rules_file: str | None = None,
) -> DataFrame:
    """Evaluate the alarm rules against the metric history.

    Returns one row per 5-minute period for each series that has a rule, showing whether the
    threshold is breached and whether the alarm is active.
    """
    rules = (
        read_alarm_rules(spark, rules_file)
        if rules_file
        else metrics.alarm_rules(environment)
    )
    return metrics.evaluate_alarms(Lake(spark, data_dir).read("metric_points"), rules)


def metric_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: int = PERIOD_MINUTES,
    cutoff: float = metrics.ANOMALY_SCORE_THRESHOLD,
) -> DataFrame:
    """Detect metric anomalies to catch incidents that no configured threshold covers.

    Returns one row per series and period, with its expected range, a signed anomaly score and
    `is_anomaly`.
    """
    return metrics.detect_anomalies(
        Lake(spark, data_dir).read("metric_points"), minutes, cutoff
    )
