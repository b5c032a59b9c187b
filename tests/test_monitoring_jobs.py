import json
from datetime import timedelta
from pathlib import Path

import pytest

from deskmill.jobs.runs import run_history
from deskmill.plans import operations, quality
from tests.builders import (
    NOW,
    make_arrow_table,
    june,
    collect_sorted_rows,
    make_warehouse_row,
)


def test_failed_stages_are_reported_and_excluded_from_average_scores(site, tmp_path):
    site.put(companies=[make_warehouse_row("1", 31), make_warehouse_row("1", 31)])
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"metric": "health_score", "direction": "below", "limit": 100}])
    )

    health_df = site.run(
        quality.quality_monitor_run, tables=["companies"], rules_file=str(rules_path)
    )
    overall_df = health_df.filter("stage = 'ALL' AND table_name = 'ALL'")
    assert collect_sorted_rows(overall_df, "health_score", "score_count") == [(75.0, 2)]
    failures = run_history(site.lake, "monitor")[-1]["counts"]["failures"]
    assert sorted(failures) == ["ingestion", "transformation"]
    assert collect_sorted_rows(
        site.lake.read("quality_alerts"), "stage", "observed"
    ) == [("loading", 50.0)]
    metrics = collect_sorted_rows(
        site.lake.read("quality_metrics"), "metric", "observed", "measured_at"
    )
    assert ("duplicate_count", 1.0, NOW) in metrics

    with pytest.raises(RuntimeError, match="incomplete"):
        site.run(quality.quality_alerts, tables=["companies"])


def test_validation_reports_missing_tables_and_columns(site):
    site.put(
        companies=[make_warehouse_row("1", 1)],
        tickets=make_arrow_table("contacts", [make_warehouse_row("1", 1)]),
    )
    validation_df = site.run(quality.warehouse_validation)
    assert collect_sorted_rows(validation_df, "table_name", "passed") == [
        ("companies", True)
    ]

    (report_path,) = Path(site.out_dir, "warehouse_validation_reports").glob("0*.json")
    report = json.loads(report_path.read_text())
    assert report["overall_status"] == "FAILED"
    assert not report["tables"]["contacts"]["exists"]
    assert "is_current" in report["tables"]["tickets"]["missing_columns"]


def test_daily_log_report_overwrites_only_its_report_day(site):
    def make_error_log(log_id, day):
        return {
            "log_id": log_id,
            "logged_at": june(day),
            "function_name": "f",
            "message": "ERROR",
        }

    site.put(app_logs=[make_error_log(1, 29), make_error_log(2, 30)])
    site.run(operations.daily_log_analysis, now=june(30))
    site.run(operations.daily_log_analysis)
    site.put(app_logs=[make_error_log(3, 30.9)])
    site.run(operations.daily_log_analysis)
    reports_df = site.lake.read("daily_log_reports")
    assert collect_sorted_rows(reports_df, "report_day", "line_count") == [
        ("2025-06-29", 1),
        ("2025-06-30", 2),
    ]


def test_chunk_retry_updates_job_tables(site):
    base_attempt = {"chunk_id": "c", "job_id": "j"}
    site.put(chunk_results=[base_attempt | {"attempt": 1, "status": "failed"}])
    site.run(operations.job_result_rollup)
    site.put(
        chunk_results=[
            base_attempt | {"attempt": 2, "status": "completed", "tenant_id": "a"}
        ]
    )
    site.run(operations.job_result_rollup)
    assert collect_sorted_rows(
        site.lake.read("job_statuses"), "job_id", "job_status"
    ) == [("j", "completed")]
    summaries_df = site.lake.read("job_tenant_summaries")
    assert collect_sorted_rows(summaries_df, "tenant_id", "succeeded") == [("a", True)]


def test_alarm_rules_load_from_config_and_missing_periods_do_not_breach(site, tmp_path):
    rule = {
        "metric": "Lag",
        "direction": "above",
        "limit": 1,
        "breaches": 2,
        "periods": 3,
    }
    rules_path = tmp_path / "alarms.json"
    rules_path.write_text(json.dumps([rule]))
    site.put(
        metric_points=[
            {
                "metric_name": "Lag",
                "metric_value": value,
                "ts": NOW + timedelta(minutes=minute),
            }
            for minute, value in {0: 2.0, 5: 1.0, 10: 2.0, 25: 2.0}.items()
        ]
    )
    states_df = operations.metric_alarms(
        site.spark, site.data_dir, rules_file=str(rules_path)
    )
    _, alarm_flags = zip(*collect_sorted_rows(states_df, "period_start", "in_alarm"))
    assert alarm_flags == (False, False, True, False)


def test_alarms_include_monitor_runs_and_score_each_run_once(site):
    empty_tables = "processing_jobs metric_points raw_records contacts tickets time_entries".split()
    site.put(
        companies=[make_warehouse_row("1", 29.9)], **dict.fromkeys(empty_tables, [])
    )
    site.run(
        quality.quality_monitor_run, now=NOW - timedelta(hours=1), tables=["companies"]
    )
    for _ in range(2):
        states_df = site.run(quality.quality_monitor_alarms, lookback_hours=4)
        assert site.lake.table("quality_metrics").version == 2
    freshness_df = states_df.filter(
        "metric_name = 'DataFreshness' AND scope = 'companies'"
    )
    assert collect_sorted_rows(freshness_df, "metric_value", "in_alarm") == [
        (22.4, False),
        (25.4, True),
        (26.4, True),
    ]
    throughput_states = collect_sorted_rows(
        states_df.filter("metric_name = 'RecordsProcessedPerHour'"),
        "breached",
        "in_alarm",
    )
    assert throughput_states == [(True, False), (True, True), (True, True)]
