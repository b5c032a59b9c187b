"""Time series reports on metric points. Points are aggregated into periods before any sorting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import sum_or_zero, translate
from deskmill.functions.times import SECONDS_PER_HOUR, period_start, to_utc_date
from deskmill.operators.alarms import (
    PERIOD_MINUTES,
    AlarmRule,
    Threshold,
    count_recent_breaches,
)

SERIES_KEY = ["metric_name", "table_name"]

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# The Iglewicz-Hoaglin modified z-score: its outlier threshold, and the factor that converts the
# median absolute deviation (MAD) of normally distributed data to a standard deviation.
ANOMALY_SCORE_THRESHOLD = 3.5
MAD_TO_SIGMA = 1.4826

# An hour of day's median gets 50% weight in the baseline once observed on this many other days.
HOURLY_SHRINKAGE_DAYS = 2

# Alarm thresholds per environment: overall health, table quality, error percent, staleness hours.
ALARM_LIMITS = {
    "dev": (70, 80, 5, 24),
    "staging": (75, 85, 3, 12),
    "prod": (80, 90, 1, 6),
}


def alarm_rules(environment: str = "dev") -> dict[str, AlarmRule]:
    """Return the standard alarm rules for an environment, keyed by metric name."""
    health, quality, error_rate, staleness = ALARM_LIMITS[environment]
    return {
        "OverallHealthScore": AlarmRule(Threshold("below", health), 2, 2),
        "RecordsProcessedPerHour": AlarmRule(Threshold("below", 100), 2, 3),
        "DataQualityScore": AlarmRule(Threshold("below", quality), 2, 2),
        "IngestionErrorRate": AlarmRule(Threshold("above", error_rate), 2, 2),
        "DataFreshness": AlarmRule(Threshold("above", staleness), 1, 1),
    }


def monitor_alarm_rules(environment: str = "dev") -> dict[str, AlarmRule]:
    """Return the standard alarm rules plus those for metrics only the quality monitor publishes."""
    return alarm_rules(environment) | {
        "StageHealthScore": AlarmRule(Threshold("below", 75), 2, 2),
        "TransformationSuccessRate": AlarmRule(Threshold("below", 95), 2, 2),
    }


def _non_null_points(points: DataFrame) -> DataFrame:
    return points.filter("metric_value IS NOT NULL").select("*", "dims.table_name")


def window_statistics(
    points: DataFrame, window_minutes: Sequence[int] = (1, 5, 60)
) -> DataFrame:
    """Compute count, sum, mean, min and max per series over tumbling windows of each size.

    Points are scanned once and pre-aggregated at the greatest common divisor of the window sizes,
    then rolled up to each size.
    """
    partial_aggregates = (
        _non_null_points(points)
        .groupBy(*SERIES_KEY, period_start("ts", math.gcd(*window_minutes)).alias("ts"))
        .agg(
            F.count("*").alias("samples"),
            F.sum("metric_value").alias("sum"),
            F.min("metric_value").alias("min"),
            F.max("metric_value").alias("max"),
        )
    )
    window_start = period_start("ts", F.col("window_minutes")).alias("window_start")
    return (
        partial_aggregates.withColumn(
            "window_minutes", F.explode(F.lit(list(window_minutes)))
        )
        .groupBy("window_minutes", window_start, *SERIES_KEY)
        .agg(
            F.sum("samples").alias("sample_count"),
            F.sum("sum").alias("value_sum"),
            (F.sum("sum") / F.sum("samples")).alias("value_avg"),
            F.min("min").alias("value_min"),
            F.max("max").alias("value_max"),
        )
    )


def window_percentiles(
    points: DataFrame, metric: str, window_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Compute the mean and approximate 95th and 99th percentiles of one metric per window."""
    percentiles = F.percentile_approx("metric_value", [0.95, 0.99], PERCENTILE_ACCURACY)
    window_start = period_start("ts", F.col("window_minutes")).alias("window_start")
    return (
        _non_null_points(points.filter(F.col("metric_name") == metric))
        .withColumn("window_minutes", F.explode(F.lit(list(window_minutes))))
        .groupBy("window_minutes", window_start)
        .agg(
            F.count("*").alias("sample_count"),
            F.avg("metric_value").alias("value_avg"),
            percentiles[0].alias("p95"),
            percentiles[1].alias("p99"),
        )
    )


def success_rate_by_hour(points: DataFrame) -> DataFrame:
    """Return each tenant's hourly chunk success rate alongside the previous hour's rate."""
    metric = F.col("metric_name")
    successful = sum_or_zero("metric_value", metric == "ChunkProcessed")
    failed = sum_or_zero("metric_value", metric == "ProcessingErrors")
    hourly_rates = (
        points.filter(metric.isin("ChunkProcessed", "ProcessingErrors"))
        .groupBy("dims.tenant_id", period_start("ts", 60).alias("hour_start"))
        .agg(
            successful.alias("successful"),
            failed.alias("failed"),
            F.try_divide(100 * successful, successful + failed).alias("success_rate"),
        )
    )
    previous_hour_window = (
        Window.partitionBy("tenant_id")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-SECONDS_PER_HOUR, -SECONDS_PER_HOUR)
    )
    return hourly_rates.withColumn(
        "previous_rate", F.max("success_rate").over(previous_hour_window)
    )


def _period_means(points: DataFrame, minutes: int) -> DataFrame:
    return (
        _non_null_points(points)
        .groupBy(*SERIES_KEY, period_start("ts", minutes).alias("period_start"))
        .agg(F.avg("metric_value").alias("value_avg"))
    )


def evaluate_alarms(points: DataFrame, rules: Mapping[str, AlarmRule]) -> DataFrame:
    """Flag threshold breaches and alarm state for each period of every series that has a rule."""
    mean = F.round("value_avg", 6)
    breached = F.col("breached")
    breach_conditions = {
        name: rule.threshold.broken_by(mean) for name, rule in rules.items()
    }
    breach_counts = {
        name: count_recent_breaches(breached, SERIES_KEY, rule.periods)
        for name, rule in rules.items()
    }
    min_breaches = {name: rule.breaches for name, rule in rules.items()}
    return (
        _period_means(points.filter(F.col("metric_name").isin(*rules)), PERIOD_MINUTES)
        .withColumn("breached", translate("metric_name", breach_conditions))
        .withColumn("breach_count", translate("metric_name", breach_counts))
        .withColumn(
            "in_alarm", F.col("breach_count") >= translate("metric_name", min_breaches)
        )
    )


def detect_anomalies(
    points: DataFrame,
    minutes: int = PERIOD_MINUTES,
    threshold: float = ANOMALY_SCORE_THRESHOLD,
) -> DataFrame:
    """Score each period by its deviation from the series baseline, using a modified z-score.

    The baseline is the hour-of-day median, shrunk toward the series median when there are few days
    of data. Deviations are scaled by the MAD, which is robust to the outliers being detected, and
    the bounds widen for series with few periods. Values are asinh-transformed so that long-tailed
    durations and counts don't cause false positives. A series with a single period has nothing to
    compare against, so its score and `is_anomaly` are null.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    hour = F.pmod(F.floor(F.unix_seconds("period_start") / SECONDS_PER_HOUR), F.lit(24))
    hour_window = Window.partitionBy(*SERIES_KEY, hour)
    other_days = (
        F.size(F.collect_set(to_utc_date("period_start")).over(hour_window)) - 1
    )
    hour_weight = other_days / (other_days + HOURLY_SHRINKAGE_DAYS)
    baseline = F.col("overall") + hour_weight * (
        F.median("level").over(hour_window) - F.col("overall")
    )
    # Small-sample correction: first-order ratio of the Student's t quantile to the normal quantile.
    t_correction = 1 + F.try_divide(
        F.lit((threshold**2 + 1) / 4), F.count("*").over(series_window) - 1
    )

    residual = F.col("level") - F.col("normal")
    # The MAD is zero for a mostly constant series, so fall back to the RMS deviation.
    spread = F.coalesce(
        F.nullifzero(F.median(F.abs(residual)).over(series_window)) * MAD_TO_SIGMA,
        F.sqrt(F.avg(residual * residual).over(series_window)),
    )
    period_stats = (
        _period_means(points, minutes)
        .withColumn("level", F.round(F.asinh("value_avg"), 9))
        .withColumn("overall", F.median("level").over(series_window))
        .withColumn("normal", baseline)
        .withColumn("spread", spread * t_correction)
    )
    score = F.when(F.col("spread") == 0, 0.0).otherwise(
        F.try_divide(residual, "spread")
    )
    margin = threshold * F.col("spread")
    return period_stats.select(
        *SERIES_KEY,
        "period_start",
        "value_avg",
        F.sinh("normal").alias("expected"),
        F.sinh(F.col("normal") - margin).alias("lower_bound"),
        F.sinh(F.col("normal") + margin).alias("upper_bound"),
        score.alias("score"),
        (F.abs(score) > threshold).alias("is_anomaly"),
    )
