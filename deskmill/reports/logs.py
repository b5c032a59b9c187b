"""Application log reports. Lines may be delivered more than once, so they are deduplicated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import first_match, percent, safe_divide, sum_or_zero
from deskmill.functions.times import in_date_range, to_utc_date
from deskmill.operators.latest import union_all
from deskmill.operators.sequences import top_n_per_group

SLOW_THRESHOLD_SECONDS = 300
TOP_ERRORS_LIMIT = 50
MEMORY_ALERT_PERCENT = 90

# The error types that make up each category.
ERROR_CATEGORIES = {
    "api_errors": ("timeout", "rate_limit", "authentication"),
    "processing_errors": ("memory_limit", "data_validation"),
    "infrastructure_errors": ("function_limit", "store_throttle", "storage_error"),
}


def has_marker(marker: str) -> Column:
    """Return whether the log message contains `marker` (case-sensitive)."""
    return F.col("message").contains(marker)


def _select_distinct_logs(
    logs: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Select `columns` from matching lines, then deduplicate, so messages are never shuffled."""
    return logs.filter(condition).select("log_id", *columns).distinct()


def daily_report(
    logs: DataFrame, day: date, top_errors: int = TOP_ERRORS_LIMIT
) -> DataFrame:
    """Report a day's top errors, execution time per operation and memory usage per function."""
    logs = logs.filter(in_date_range("logged_at", day, day))

    def summarize(marker: str, group_col: str, value_col: str) -> DataFrame:
        return (
            _select_distinct_logs(
                logs, has_marker(marker), F.col(group_col).alias("subject"), value_col
            )
            .groupBy("subject")
            .agg(
                F.count("*").alias("line_count"),
                F.avg(value_col).alias("avg_value"),
                F.max(value_col).cast("double").alias("max_value"),
            )
        )

    errors = (
        _select_distinct_logs(
            logs, has_marker("ERROR"), F.col("error_type").alias("subject"), "tenant_id"
        )
        .groupBy("subject", "tenant_id")
        .agg(F.count("*").alias("line_count"))
        .orderBy(
            F.desc("line_count"),
            F.asc_nulls_last("subject"),
            F.asc_nulls_last("tenant_id"),
        )
        .limit(top_errors)
    )
    sections = {
        "errors": errors,
        "performance": summarize("PERFORMANCE", "operation", "execution_time"),
        "memory": summarize("REPORT", "function_name", "memory_used"),
    }
    return union_all(
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )


def errors_by_category(logs: DataFrame) -> DataFrame:
    """Count errors by tenant and category, with each category's share of the tenant's total."""
    category = first_match(
        [
            (F.col("error_type").isin(*types), name)
            for name, types in ERROR_CATEGORIES.items()
        ],
        "other",
    )
    tenant_total = F.sum(F.count("*")).over(Window.partitionBy("tenant_id"))
    return (
        _select_distinct_logs(
            logs,
            has_marker("ERROR"),
            "tenant_id",
            category.alias("category"),
            "logged_at",
        )
        .groupBy("tenant_id", "category")
        .agg(
            F.count("*").alias("error_count"),
            percent(F.count("*"), tenant_total).alias("share_pct"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def api_call_stats(logs: DataFrame) -> DataFrame:
    """Aggregate response time and throughput per endpoint, overall and by status code."""
    group_cols = ["endpoint", "status_code"]
    throughput = F.coalesce(safe_divide("record_count", "response_time"), F.lit(0.0))
    aggregates = {
        "call_count": F.count("*"),
        "avg_response": F.avg("response_time"),
        "max_response": F.max("response_time"),
        "total_records": sum_or_zero("record_count"),
        "avg_throughput": F.avg(throughput),
    }
    breakdown = F.when(F.grouping("status_code") == 1, "endpoint").otherwise("status")
    return (
        _select_distinct_logs(
            logs, has_marker("API_CALL"), *group_cols, "response_time", "record_count"
        )
        .groupingSets([["endpoint"], group_cols], *group_cols)
        .agg(
            breakdown.alias("breakdown"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .select("breakdown", *group_cols, *aggregates)
    )


def memory_usage(logs: DataFrame) -> DataFrame:
    """Return the average and peak percentage of allocated memory used, per function and day."""
    used_pct = percent("memory_used", "memory_allocated").alias("share")
    day = to_utc_date("logged_at").alias("log_day")
    return (
        _select_distinct_logs(
            logs, has_marker("REPORT"), "function_name", day, used_pct
        )
        .filter("share IS NOT NULL")
        .groupBy("function_name", "log_day")
        .agg(
            F.count("*").alias("invocations"),
            F.avg("share").alias("avg_used_pct"),
            F.max("share").alias("max_used_pct"),
            F.count_if(F.col("share") > MEMORY_ALERT_PERCENT).alias("near_limit"),
        )
    )


def latest_slow_operations(
    logs: DataFrame, threshold_seconds: float = SLOW_THRESHOLD_SECONDS, limit: int = 100
) -> DataFrame:
    """Return the most recent operations that took longer than `threshold_seconds`."""
    columns = ["logged_at", "tenant_id", "table_name", "operation", "execution_time"]
    slow_logs = _select_distinct_logs(
        logs, F.col("execution_time") > threshold_seconds, *columns
    )
    latest = top_n_per_group(
        slow_logs, [], [F.desc("logged_at"), F.desc("log_id")], limit
    )
    return latest.select("place", *slow_logs.columns)
