"""Read alert and alarm rules from JSON files containing an array with one object per rule."""

from __future__ import annotations

from pyspark.sql import SparkSession

from deskmill.operators.alarms import AlarmRule, AlertRule, Threshold
from deskmill.sources.storage import HadoopDirectory


def _read_rule_entries(spark: SparkSession, path: str) -> list[dict]:
    directory, _, file_name = path.rpartition("/")
    return HadoopDirectory(spark, directory or ".").read_json(file_name)


def _parse_threshold(entry: dict) -> Threshold:
    return Threshold(entry["direction"], entry["limit"])


def read_alert_rules(spark: SparkSession, path: str) -> list[AlertRule]:
    """Read rules with `metric`, `direction`, `limit` and an optional `stage` (default: all)."""
    return [
        AlertRule(entry.get("stage"), entry["metric"], _parse_threshold(entry))
        for entry in _read_rule_entries(spark, path)
    ]


def read_alarm_rules(spark: SparkSession, path: str) -> dict[str, AlarmRule]:
    """Read rules with `metric`, `direction`, `limit`, `breaches` and `periods`, keyed by metric."""
    return {
        entry["metric"]: AlarmRule(
            _parse_threshold(entry), entry["breaches"], entry["periods"]
        )
        for entry in _read_rule_entries(spark, path)
    }
