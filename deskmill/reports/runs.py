"""Run-level throughput, cost and SLA compliance reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import (
    first_match,
    percent,
    safe_divide,
    sum_or_zero,
    translate,
)
from deskmill.functions.times import seconds_between, to_utc_date
from deskmill.reports.chunks import deduplicate_attempts

# Unit prices per workflow state transition and per gigabyte-second of compute.
PRICE_PER_TRANSITION = 0.000025
PRICE_PER_GB_SECOND = 0.0000166667

# Maximum tenant count and maximum run duration in seconds for each SLA class.
SLA_MAX_TENANTS = {
    "single_tenant": 1,
    "multi_tenant_10": 10,
    "multi_tenant_100": float("inf"),
}
SLA_SECONDS = {
    "single_tenant": 1_800,
    "multi_tenant_10": 7_200,
    "multi_tenant_100": 21_600,
}
SLA_TARGET_PERCENT = 95

# Per-tenant throughput target and alert threshold, in records per minute of processing time.
THROUGHPUT_TARGET = 10_000
THROUGHPUT_ALERT_THRESHOLD = 5_000

TERMINAL_STATUSES = ("completed", "partial_success", "failed")


def job_duration_seconds() -> Column:
    """Return the seconds between a job's creation and its last update."""
    return seconds_between("created_at", "updated_at")


def compute_job_performance(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the actual record count, throughput and API efficiency of each job.

    Jobs often report zero records, in which case the total from their chunks is used instead.
    """
    chunk_totals = (
        deduplicate_attempts(
            results, "job_id", "records_processed", "api_calls", "error_count"
        )
        .groupBy("job_id")
        .agg(
            sum_or_zero("records_processed").alias("chunk_records"),
            sum_or_zero("api_calls").alias("api_calls"),
            sum_or_zero("error_count").alias("api_errors"),
        )
    )
    counts_by_source = {
        "job": F.col("total_records_processed"),
        "chunks": F.col("chunk_records"),
    }
    record_count = first_match(
        [(count > 0, count) for count in counts_by_source.values()], 0
    )
    count_source = first_match(
        [(count > 0, name) for name, count in counts_by_source.items()], "none"
    )
    joined_df = jobs.join(chunk_totals, "job_id", "left").fillna(0)
    return joined_df.select(
        "job_id",
        record_count.alias("actual_records"),
        count_source.alias("records_source"),
        *chunk_totals.columns[1:],
        job_duration_seconds().alias("duration_seconds"),
        safe_divide(record_count, job_duration_seconds()).alias("throughput"),
        percent(F.col("api_calls") - F.col("api_errors"), "api_calls").alias(
            "api_efficiency"
        ),
        safe_divide("chunk_records", "api_calls").alias("records_per_call"),
    )


def compute_tenant_throughput(results: DataFrame) -> DataFrame:
    """Compute records per minute of chunk processing and API calls per record, by tenant and day."""
    throughput = F.col("records_per_minute")
    rating = (
        F.when(throughput >= THROUGHPUT_TARGET, "on_target")
        .when(throughput >= THROUGHPUT_ALERT_THRESHOLD, "below_target")
        .when(throughput.isNotNull(), "alert")
    )
    measures = ["records_processed", "processing_time", "api_calls"]
    return (
        deduplicate_attempts(
            results.dropna(subset="tenant_id"), "tenant_id", "ended_at", *measures
        )
        .groupBy("tenant_id", to_utc_date("ended_at").alias("run_day"))
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
        .withColumn(
            "records_per_minute",
            60 * safe_divide("records_processed", "processing_time"),
        )
        .withColumn("calls_per_record", safe_divide("api_calls", "records_processed"))
        .withColumn("rating", rating)
    )


def allocate_cost_by_tenant(
    jobs: DataFrame,
    results: DataFrame,
    price_per_transition: float = PRICE_PER_TRANSITION,
    price_per_gb_second: float = PRICE_PER_GB_SECOND,
) -> DataFrame:
    """Allocate job costs to tenants by record count. A job with no records is billed to its owner."""
    cost = (
        F.col("state_transitions") * price_per_transition
        + F.col("gb_seconds") * price_per_gb_second
    )
    job_costs = jobs.fillna(0).select(
        "job_id", F.col("tenant_id").alias("owner"), cost.alias("cost")
    )
    tenant_shares = (
        deduplicate_attempts(results, "job_id", "tenant_id", "records_processed")
        .filter("tenant_id IS NOT NULL AND records_processed > 0")
        .groupBy("job_id", "tenant_id")
        .agg(F.sum("records_processed").alias("records"))
        .withColumn(
            "share",
            F.col("records") / F.sum("records").over(Window.partitionBy("job_id")),
        )
    )
    return (
        job_costs.join(tenant_shares, "job_id", "left")
        .groupBy(F.coalesce("tenant_id", "owner").alias("tenant_id"))
        .agg(
            F.count("*").alias("job_count"),
            F.sum(F.col("cost") * F.coalesce("share", F.lit(1.0))).alias("total_cost"),
            sum_or_zero("records").alias("total_records"),
        )
        .withColumn("cost_per_record", safe_divide("total_cost", "total_records", 0.0))
    )


def compute_daily_sla_compliance(jobs: DataFrame) -> DataFrame:
    """Compute the percentage of finished syncs that completed within SLA, per day and SLA class."""
    sla_class = first_match(
        (F.col("tenant_count") <= max_tenants, name)
        for name, max_tenants in SLA_MAX_TENANTS.items()
    )
    within_sla = (F.col("status") == "completed") & (
        job_duration_seconds() <= F.col("limit_seconds")
    )
    return (
        jobs.filter(
            (F.col("processing_mode") != "backfill")
            & F.col("status").isin(*TERMINAL_STATUSES)
        )
        .dropna(subset=["updated_at", "tenant_count"])
        .withColumns({"run_day": to_utc_date("created_at"), "sla_class": sla_class})
        .withColumn("limit_seconds", translate("sla_class", SLA_SECONDS))
        .groupBy("run_day", "sla_class", "limit_seconds")
        .agg(
            F.count("*").alias("job_count"), F.count_if(within_sla).alias("within_sla")
        )
        .withColumn("compliance_pct", percent("within_sla", "job_count"))
        .withColumn("meets_target", F.col("compliance_pct") >= SLA_TARGET_PERCENT)
    )
