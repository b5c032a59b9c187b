"""Health scores (0 to 100) and alerts for the four pipeline stages.

Scores are computed for one or more `runs` in a single pass, with the run timestamp in `run_at`.
The latest run reflects the current state; earlier runs only include data loaded by their run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import (
    percent,
    round_two_decimals,
    sum_or_zero,
    translate,
)
from deskmill.functions.times import SECONDS_PER_HOUR, seconds_between
from deskmill.model import ENTITY_KEY, WAREHOUSE_TABLES
from deskmill.operators.alarms import AlarmRule, AlertRule, Threshold
from deskmill.operators.latest import get_current_rows, union_all

LOOKBACK = timedelta(hours=24)
STALE_AFTER_HOURS = 24
EMPTY_TABLE_AGE_HOURS = 999.0
ALL = "ALL"

# Default alert thresholds.
ALERT_RULES = (
    AlertRule("ingestion", "error_rate", Threshold("above", 5)),
    AlertRule("ingestion", "success_rate", Threshold("below", 95)),
    AlertRule("transformation", "success_rate", Threshold("below", 95)),
    AlertRule("transformation", "mapping_errors", Threshold("above", 0)),
    AlertRule("loading", "duplicate_count", Threshold("above", 50)),
    AlertRule("loading", "scd_violations", Threshold("above", 0)),
    AlertRule("validation", "freshness_hours", Threshold("above", 24)),
    AlertRule("validation", "completeness", Threshold("below", 90)),
    AlertRule(None, "health_score", Threshold("below", 80)),
)


def _explode_runs(df: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    return df.withColumn("run_at", F.explode(F.lit(list(runs))))


def _rows_in_lookback(
    df: DataFrame, time_col: str, runs: Sequence[datetime]
) -> DataFrame:
    """Return each row once per run whose lookback window contains it."""
    recent = _explode_runs(
        df.filter(F.col(time_col).between(min(runs) - LOOKBACK, max(runs))), runs
    )
    return recent.filter(
        seconds_between(time_col, "run_at").between(0, LOOKBACK.total_seconds())
    )


def _current_rows_per_run(table: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Return each current row once per run it was visible to. The latest run includes them all."""
    rows = _explode_runs(get_current_rows(table), runs)
    run_at = F.col("run_at")
    if len(runs) == 1:
        return rows
    is_visible = F.col("ingestion_timestamp") <= run_at
    if "is_current" in table.columns:
        is_visible &= F.col("effective_date") <= run_at
    return rows.filter(is_visible | (run_at == max(runs)))


def _combine_counts(
    runs: Sequence[datetime], tables: Sequence[str] | None, *counts: DataFrame
) -> DataFrame:
    """Left join `counts` onto every run (and table, if given), filling missing counts with zero."""
    combined = _explode_runs(
        counts[0].sparkSession.range(1, numPartitions=1), runs
    ).drop("id")
    if tables is not None:
        combined = combined.withColumn("table_name", F.explode(F.lit(list(tables))))
    join_keys = combined.columns
    for counts_df in counts:
        combined = combined.join(counts_df, join_keys, "left")
    return combined.fillna(0)


def _with_rounded_scores(counts: DataFrame, **scores: Column) -> DataFrame:
    return counts.withColumns(
        {name: round_two_decimals(score) for name, score in scores.items()}
    )


def ingestion_scores(
    jobs: DataFrame, runs: Sequence[datetime], tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Score the last 24 hours per table, weighting job success 70% and record error rate 30%."""
    is_completed = F.col("status") == "completed"
    counts = (
        _rows_in_lookback(jobs, "created_at", runs)
        .groupBy("run_at", "table_name")
        .agg(
            F.count("*").alias("total_jobs"),
            F.count_if(is_completed).alias("successful_jobs"),
            F.count_if(F.col("status") == "failed").alias("failed_jobs"),
            sum_or_zero("total_records_processed", is_completed).alias(
                "records_ingested"
            ),
            sum_or_zero("error_count").alias("ingestion_errors"),
        )
    )
    success_rate = percent("successful_jobs", "total_jobs", 100.0)
    error_rate = percent("ingestion_errors", "records_ingested", 0.0)
    return _with_rounded_scores(
        _combine_counts(runs, tables, counts),
        success_rate=success_rate,
        error_rate=error_rate,
        health_score=0.7 * success_rate
        + 0.3 * (100 - F.least(error_rate, F.lit(100.0))),
    )


def transformation_scores(
    points: DataFrame,
    identities: DataFrame,
    runs: Sequence[datetime],
    tables: Sequence[str] = WAREHOUSE_TABLES,
) -> DataFrame:
    """Score the last 24 hours per table: 60% invocation success and 40% record mapping success."""
    metric = F.col("metric_name")
    invocation_counts = (
        _rows_in_lookback(
            points.filter(metric.isin("Invocations", "Errors")), "ts", runs
        )
        .filter("ts < run_at")
        .groupBy("run_at", "dims.table_name")
        .agg(
            sum_or_zero("metric_value", metric == "Invocations").alias("invocations"),
            sum_or_zero("metric_value", metric == "Errors").alias("errors"),
        )
    )
    record_counts = (
        _rows_in_lookback(identities, "fetched_at", runs)
        .filter("fetched_at < run_at")
        .groupBy("run_at", "table_name")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~F.col("loadable")).alias("mapping_errors"),
        )
    )
    success_rate = percent(F.col("invocations") - F.col("errors"), "invocations", 100.0)
    mapping_rate = percent(
        F.col("raw_rows") - F.col("mapping_errors"), "raw_rows", 100.0
    )
    scores = _with_rounded_scores(
        _combine_counts(runs, tables, invocation_counts, record_counts),
        success_rate=success_rate,
        mapping_success_rate=mapping_rate,
        health_score=0.6 * success_rate + 0.4 * mapping_rate,
    )
    mapping_cols = ["raw_rows", "mapping_errors", "mapping_success_rate"]
    return scores.select(
        *invocation_counts.columns, "success_rate", *mapping_cols, "health_score"
    )


def loading_score(table: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Score a warehouse table by its percentage of duplicate keys."""
    duplicates = F.count_if(F.col("count") > 1)
    violations = (
        duplicates if "is_current" in table.columns else F.lit(0).cast("bigint")
    )
    key_counts = (
        _current_rows_per_run(table, runs).groupBy("run_at", *ENTITY_KEY).count()
    )
    counts = key_counts.groupBy("run_at").agg(
        sum_or_zero("count").alias("total_count"),
        duplicates.alias("duplicate_count"),
        violations.alias("scd_violations"),
    )
    duplicate_pct = percent("duplicate_count", "total_count", 0.0)
    counts = _combine_counts(runs, None, counts)
    return _with_rounded_scores(
        counts, duplicate_percentage=duplicate_pct, health_score=100 - duplicate_pct
    )


def validation_score(table: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Score a warehouse table, weighting key completeness 60% and freshness 40%."""
    time_col = "effective_date" if "is_current" in table.columns else "last_updated"
    counts = (
        _current_rows_per_run(table, runs)
        .groupBy("run_at")
        .agg(
            F.count("*").alias("total_records"),
            F.count_distinct("tenant_id").alias("tenant_count"),
            F.max(time_col).alias("newest"),
            F.count_if(F.col("id") != "").alias("with_id"),
            F.count_if(F.col("tenant_id") != "").alias("with_tenant"),
        )
    )
    age_hours = seconds_between("newest", "run_at") / SECONDS_PER_HOUR
    freshness_hours = F.coalesce(age_hours, F.lit(EMPTY_TABLE_AGE_HOURS))
    fill_rates = [
        percent(count_col, "total_records", 0.0)
        for count_col in ("with_id", "with_tenant")
    ]
    completeness = sum(fill_rates) / len(fill_rates)
    freshness = F.greatest(100 - 100 * freshness_hours / STALE_AFTER_HOURS, F.lit(0.0))
    return _with_rounded_scores(
        _combine_counts(runs, None, counts),
        freshness_hours=freshness_hours,
        completeness=completeness,
        freshness_score=freshness,
        health_score=0.6 * completeness + 0.4 * freshness,
    ).drop("newest", "with_id", "with_tenant")


def unpivot_scores(stage: str, scores: DataFrame) -> DataFrame:
    """Unpivot scores into rows of `stage`, `run_at`, `table_name`, `metric` and `observed`."""
    metrics = scores.unpivot(["run_at", "table_name"], None, "metric", "observed")
    return metrics.select(F.lit(stage).alias("stage"), "*")


def health_rollup(metrics: DataFrame) -> DataFrame:
    """Return the mean health score per stage and table, per stage, per table and overall."""
    return (
        metrics.filter(F.col("metric") == "health_score")
        .cube("stage", "table_name")
        .agg(F.avg("observed").alias("health_score"), F.count("*").alias("score_count"))
        .fillna(ALL)
    )


def alerts(metrics: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES) -> DataFrame:
    """Return one row per metric value and alert rule that it violates."""

    def evaluate_rule(rule: AlertRule) -> Column:
        applies = F.col("metric") == rule.metric
        if rule.stage is not None:
            applies &= F.col("stage") == rule.stage
        return F.struct(
            F.lit(float(rule.threshold.limit)).alias("threshold"),
            F.lit(rule.threshold.direction).alias("direction"),
            (applies & rule.threshold.broken_by(F.col("observed"))).alias("broken"),
        )

    rule_results = metrics.select("*", F.inline(F.array(*map(evaluate_rule, rules))))
    return rule_results.filter("broken").drop("broken")


def alarm_metrics(metrics: DataFrame) -> DataFrame:
    """Aggregate each run's metrics into alarm inputs: `metric_name`, `scope` and `metric_value`."""
    metric = F.col("metric")
    stage = F.col("stage")
    table = F.col("table_name")
    is_health_score = metric == "health_score"
    metric_specs = {
        "OverallHealthScore": (is_health_score, F.lit(ALL), F.avg),
        "RecordsProcessedPerHour": (metric == "records_ingested", F.lit(ALL), F.sum),
        "StageHealthScore": (is_health_score, stage, F.avg),
        "DataQualityScore": (is_health_score, table, F.avg),
        "IngestionErrorRate": (metric == "error_rate", table, F.avg),
        "TransformationSuccessRate": (
            (stage == "transformation") & (metric == "success_rate"),
            table,
            F.avg,
        ),
        "DataFreshness": (metric == "freshness_hours", table, F.avg),
    }
    return union_all(
        metrics.filter(condition)
        .groupBy("run_at", F.lit(name).alias("metric_name"), scope.alias("scope"))
        .agg(agg_func("observed").alias("metric_value"))
        for name, (condition, scope, agg_func) in metric_specs.items()
    )


def evaluate_alarms(metrics: DataFrame, rules: Mapping[str, AlarmRule]) -> DataFrame:
    """Add per-run `breached` and `in_alarm` flags to the `alarm_metrics` rows that have a rule."""
    value = F.round("metric_value", 6)
    series_window = Window.partitionBy("metric_name", "scope")

    def is_in_alarm(rule: AlarmRule) -> Column:
        trailing_window = series_window.orderBy("run_at").rowsBetween(
            1 - rule.periods, 0
        )
        return F.count_if("breached").over(trailing_window) >= rule.breaches

    breach_conditions = {
        name: rule.threshold.broken_by(value) for name, rule in rules.items()
    }
    alarm_conditions = {name: is_in_alarm(rule) for name, rule in rules.items()}
    return (
        metrics.filter(F.col("metric_name").isin(*rules))
        .withColumn("breached", translate("metric_name", breach_conditions))
        .withColumn("in_alarm", translate("metric_name", alarm_conditions))
    )
