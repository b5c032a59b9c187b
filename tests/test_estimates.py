"""Test that sketches stay within their error bounds and trained models generalize to unseen data."""

import math
import random
from datetime import timedelta
from statistics import mean

from pyspark.sql import functions as F

from deskmill.plans import operations
from deskmill.reports import durations, metrics
from deskmill.reports.tables import compute_table_statistics
from tests.builders import make_df, june, collect_sorted_rows


def test_distinct_counts_are_within_five_percent(spark):
    sizes = [1, 2, 40, 3_000, 200_000]
    df = (
        spark.range(max(sizes))
        .withColumn("size", F.explode(F.lit(sizes)))
        .filter("id < size")
    )
    id_expr = "IF(id = 0, '', string(id)) AS id"
    table_df = df.selectExpr("size AS tenant_id", id_expr, "now() AS last_updated")
    estimates = collect_sorted_rows(
        compute_table_statistics(table_df.union(table_df)),
        "tenant_id",
        "unique_entities",
    )
    assert [size for size, _ in estimates] == sizes
    assert all(abs(estimate - size) <= 0.05 * size for size, estimate in estimates)


def test_percentile_rank_error_is_within_half_a_percent(spark):
    sizes = [1, 7, 100, 60_000]
    df = spark.range(1, max(sizes) + 1).withColumn("size", F.explode(F.lit(sizes)))
    points_df = (
        df.filter("id <= size")
        .repartition(9)
        .selectExpr(
            "'m' AS metric_name",
            "double(id) AS metric_value",
            "timestamp_seconds(size * 300) AS ts",
            "named_struct('table_name', 't') AS dims",
        )
    )
    windows = collect_sorted_rows(
        metrics.window_percentiles(points_df, "m", [5]), "sample_count", "p95", "p99"
    )
    assert [size for size, _, _ in windows] == sizes
    for size, *estimates in windows:
        for quantile, rank in zip((0.95, 0.99), estimates):
            assert (
                math.floor((quantile - 0.005) * size)
                <= rank
                <= math.ceil((quantile + 0.005) * size)
            )


def make_job(job_id, day, table_name, tenant_count, duration_seconds):
    timestamps = {
        "created_at": june(day),
        "updated_at": june(day) + timedelta(seconds=duration_seconds),
    }
    features = {
        "table_name": table_name,
        "tenant_count": tenant_count,
        "processing_mode": "multi-tenant",
    }
    return {"job_id": str(job_id), "status": "completed"} | timestamps | features


def test_duration_model_beats_mean_baseline_on_holdout_jobs(site):
    rng = random.Random(2)
    base_seconds = {"companies": 20, "tickets": 90, "ALL": 200}
    jobs, training_durations = [], []
    for job_id in range(400):
        table_name = rng.choice(list(base_seconds))
        tenant_count = rng.randint(1, 40)
        seconds = (
            base_seconds[table_name] * tenant_count**0.8 * rng.lognormvariate(0, 0.2)
        )
        jobs.append(
            make_job(
                job_id, 25 if job_id < 300 else 30.5, table_name, tenant_count, seconds
            )
        )
        training_durations += [seconds] * (job_id < 300)
    edge_case_jobs = [
        make_job("odd-1", 30.5, None, None, 0),
        make_job("odd-2", 30.5, "new", -5, 0),
    ]
    site.put(processing_jobs=jobs + edge_case_jobs)

    predictions = collect_sorted_rows(
        site.run(operations.job_duration_model), "actual_seconds", "predicted_seconds"
    )
    assert len(predictions) == 102 and all(
        0 < predicted < math.inf for _, predicted in predictions
    )
    labeled = [(actual, predicted) for actual, predicted in predictions if actual]
    mae = mean(abs(actual - predicted) for actual, predicted in labeled)
    assert (
        mae < mean(abs(actual - mean(training_durations)) for actual, _ in labeled) / 3
    )
    assert math.isclose(
        site.lake.read("duration_error").first().mean_absolute_error, mae
    )


def test_duration_model_handles_one_or_zero_training_jobs(spark):
    jobs_df = make_df(
        spark,
        "processing_jobs",
        [make_job(1, 1, "t", 1, 50), make_job(2, 9, "u", 3, 70)],
    )
    ((predicted,),) = collect_sorted_rows(
        durations.holdout_predictions(jobs_df, june(5)), "predicted_seconds"
    )
    assert math.isclose(predicted, 50)
    untrained_df = durations.holdout_predictions(jobs_df, june(1))
    assert collect_sorted_rows(untrained_df, "predicted_seconds") == [(None,), (None,)]


def test_detects_injected_anomalies_and_ignores_daily_seasonality(spark):
    rng = random.Random(4)
    periods = range(7 * 288)
    incident_periods = {*range(300, 312), 1500}

    def sample_latency(period):
        is_peak = 9 <= period % 288 / 12 < 17
        return (
            800 if is_peak or period in incident_periods else 100
        ) * rng.lognormvariate(0, 0.15)

    series = {
        "Latency": [sample_latency(period) for period in periods],
        "Errors": [9.0 * (period in incident_periods) for period in periods],
        "Steady": [1.0 for _ in periods],
        "Young": [1.0, 1.0, 500.0],
    }
    points = [
        {
            "metric_name": name,
            "metric_value": value,
            "ts": june(1) + timedelta(minutes=5 * period),
        }
        for name, values in series.items()
        for period, value in enumerate(values)
    ]
    anomalies_df = metrics.detect_anomalies(
        make_df(spark, "metric_points", points)
    ).filter("is_anomaly")
    detected = {
        (name, (start - june(1)) // timedelta(minutes=5))
        for name, start in collect_sorted_rows(
            anomalies_df, "metric_name", "period_start"
        )
    }
    injected = {
        (name, period) for name in ("Latency", "Errors") for period in incident_periods
    }
    assert injected <= detected
    assert len(detected - injected) <= 0.005 * len(periods)


def test_short_series_is_scored_and_single_period_gets_null_flag(spark):
    series = {"Short": [10, 11, 10, 12, 11, 9000], "Lone": [5]}
    points = [
        {
            "metric_name": name,
            "metric_value": value,
            "ts": june(1) + timedelta(minutes=5 * period),
        }
        for name, values in series.items()
        for period, value in enumerate(values)
    ]
    scored_df = metrics.detect_anomalies(make_df(spark, "metric_points", points))
    flags_by_value = dict(collect_sorted_rows(scored_df, "value_avg", "is_anomaly"))
    assert flags_by_value == {5: None, 10: False, 11: False, 12: False, 9000: True}
