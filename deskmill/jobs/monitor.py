"""Scheduled data quality monitor: score each pipeline stage, publish metrics and raise alerts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.jobs.runs import job_run
from deskmill.model import WAREHOUSE_TABLES
from deskmill.operators.alarms import AlarmRule
from deskmill.operators.canonical import get_record_identities
from deskmill.operators.latest import union_per_table, union_all
from deskmill.reports import quality
from deskmill.runtime import materialize, scratch_scope, run_concurrently
from deskmill.sources.lake import Lake
from deskmill.sources.table import WriteStep

logger = logging.getLogger(__name__)

_METRICS_TABLE = "quality_metrics"

Stage = Callable[[Lake, Sequence[datetime], Sequence[str]], DataFrame]


def score_ingestion(
    lake: Lake, runs: Sequence[datetime], tables: Sequence[str]
) -> DataFrame:
    """Score ingestion from the fetch job records."""
    return quality.ingestion_scores(lake.read("processing_jobs"), runs, tables)


def score_transformation(
    lake: Lake, runs: Sequence[datetime], tables: Sequence[str]
) -> DataFrame:
    """Score transformation from the invocation metrics and the mapped raw records."""
    identities_df = get_record_identities(
        lake.raw_feeds(), [lake.mappings[name] for name in tables]
    )
    return quality.transformation_scores(
        lake.read("metric_points"), identities_df, runs, tables
    )


def score_loading(
    lake: Lake, runs: Sequence[datetime], tables: Sequence[str]
) -> DataFrame:
    """Score loading from the keys of the warehouse tables."""
    return union_per_table(
        lake.warehouse(tables), lambda df: quality.loading_score(df, runs)
    )


def score_validation(
    lake: Lake, runs: Sequence[datetime], tables: Sequence[str]
) -> DataFrame:
    """Score validation from the freshness and completeness of the warehouse tables."""
    return union_per_table(
        lake.warehouse(tables), lambda df: quality.validation_score(df, runs)
    )


STAGES: dict[str, Stage] = {
    "ingestion": score_ingestion,
    "transformation": score_transformation,
    "loading": score_loading,
    "validation": score_validation,
}


class MonitorResult(NamedTuple):
    """A run's health rollup and alerts, and the error message of each failed stage."""

    health: DataFrame
    alerts: DataFrame
    failures: dict[str, str]


def monitor(
    lake: Lake,
    now: datetime,
    tables: Sequence[str] = WAREHOUSE_TABLES,
    rules: Sequence[quality.AlertRule] = quality.ALERT_RULES,
) -> MonitorResult:
    """Append this run's metrics to `quality_metrics` and its alerts to `quality_alerts`.

    A stage that can't be scored is recorded as a failure and skipped; the others still report.
    """
    with job_run(lake, "monitor", now, tables=list(tables)) as run:
        scores_df, failures = _score_stages(lake, [run.now], tables)
        _append_metrics(lake, scores_df, run.step)
        metrics_df = scores_df.drop("run_at")
        run.counts = {
            "stages_scored": len(STAGES) - len(failures),
            "failures": failures,
        }
        outputs = {
            "quality_health": quality.health_rollup(metrics_df),
            "quality_alerts": quality.alerts(metrics_df, rules),
        }

        def append_output(name: str) -> DataFrame:
            table = lake.table(name)
            output_df = outputs[name].withColumn("measured_at", F.lit(run.now))
            return table.written(table.append(output_df, run.step)).drop("measured_at")

        health_df, alerts_df = run_concurrently(lake.spark, append_output, outputs)
    return MonitorResult(health_df, alerts_df, failures)


def replay_alarms(
    lake: Lake, runs: Sequence[datetime], rules: Mapping[str, AlarmRule]
) -> DataFrame:
    """Backfill scheduled runs missing from `quality_metrics`, then publish `quality_alarm_states`.

    Alarms are evaluated over all stored runs from the earliest to the latest of `runs`, whichever
    job wrote them. A stage that can't be scored raises an error, so the history never has gaps.
    """
    measured_at = F.col("measured_at")
    missing_runs = list(runs)
    if lake.table(_METRICS_TABLE).exists:
        row_counts = (
            lake.read(_METRICS_TABLE)
            .agg(*[F.count_if(measured_at == run_at) for run_at in runs])
            .first()
        )
        missing_runs = [
            run_at for run_at, count in zip(runs, row_counts, strict=True) if not count
        ]
    if missing_runs:
        with scratch_scope(lake.spark):
            # Always score the latest run, so that the earlier runs are treated as historical.
            scores_df, failures = _score_stages(
                lake, sorted({*missing_runs, max(runs)}), WAREHOUSE_TABLES
            )
            if failures:
                raise RuntimeError(f"the monitor's runs can't be replayed: {failures}")
            _append_metrics(lake, scores_df.filter(F.col("run_at").isin(missing_runs)))
    metrics_df = (
        lake.read(_METRICS_TABLE)
        .filter(measured_at.between(min(runs), max(runs)))
        .groupBy(measured_at.alias("run_at"), "stage", "table_name", "metric")
        .agg(F.max_by("observed", F.struct("edition")).alias("observed"))
    )
    states_df = quality.evaluate_alarms(quality.alarm_metrics(metrics_df), rules)
    return lake.publish("quality_alarm_states", states_df)


def _append_metrics(
    lake: Lake, scores_df: DataFrame, step: WriteStep | None = None
) -> None:
    """Append scores to the metrics table. For a rescored run time, the highest `edition` wins."""
    metrics_table = lake.table(_METRICS_TABLE)
    metrics_table.fold()
    metrics_df = scores_df.withColumnRenamed("run_at", "measured_at")
    metrics_table.append(
        metrics_df.withColumn("edition", F.lit(metrics_table.version + 1)), step
    )


def _score_stages(
    lake: Lake, runs: Sequence[datetime], tables: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    failures: dict[str, str] = {}

    def try_score_stage(stage: str) -> DataFrame | None:
        try:
            return materialize(
                quality.unpivot_scores(stage, STAGES[stage](lake, runs, tables))
            )
        except (PySparkException, Py4JJavaError) as error:
            logger.exception("the %s stage could not be scored", stage)
            failures[stage] = str(error)
            return None

    score_dfs = [
        df
        for df in run_concurrently(lake.spark, try_score_stage, STAGES)
        if df is not None
    ]
    if not score_dfs:
        raise RuntimeError(f"no stage could be scored: {failures}")
    return union_all(score_dfs), failures
