"""Plans that measure data quality and the health of the pipeline feeding the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from deskmill.jobs import monitor
from deskmill.jobs.checks import validate_warehouse
from deskmill.model import WAREHOUSE_TABLES
from deskmill.operators.canonical import get_record_identities
from deskmill.operators.latest import union_per_table
from deskmill.plans import SNAPSHOT_TIME
from deskmill.reports.freshness import compute_availability, compute_freshness
from deskmill.reports.metrics import monitor_alarm_rules
from deskmill.reports.quality import ALERT_RULES
from deskmill.reports.reconciliation import find_missing_entities, reconcile
from deskmill.reports.tables import (
    audit_tenant_isolation,
    profile,
    compute_table_statistics,
)
from deskmill.sources.lake import Lake
from deskmill.sources.rules import read_alarm_rules, read_alert_rules


def quality_monitor_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    tables: Sequence[str] = WAREHOUSE_TABLES,
    rules_file: str | None = None,
) -> DataFrame:
    """Run the scheduled health check for ingestion, transformation, loading and validation.

    Publishes metrics and alerts, and returns mean scores per stage and table, with totals labeled
    `ALL`.
    """
    rules = read_alert_rules(spark, rules_file) if rules_file else ALERT_RULES
    return monitor.monitor(Lake(spark, data_dir, out_dir), now, tables, rules).health


def quality_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    tables: Sequence[str] = WAREHOUSE_TABLES,
    rules_file: str | None = None,
) -> DataFrame:
    """Run the health check and return the triggered alerts.

    Returns one row per stage, table and metric that breaches its threshold. Raises `RuntimeError`
    if a stage can't be scored, so an empty result always means the pipeline is healthy.
    """
    rules = read_alert_rules(spark, rules_file) if rules_file else ALERT_RULES
    result = monitor.monitor(Lake(spark, data_dir, out_dir), now, tables, rules)
    if result.failures:
        raise RuntimeError(f"the alerts are incomplete: {result.failures}")
    return result.alerts


def quality_monitor_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    every_hours: int = 4,
    lookback_hours: int = 48,
    environment: str = "dev",
    rules_file: str | None = None,
) -> DataFrame:
    """Check the quality monitor's metrics for sustained breaches, backfilling missed runs.

    Returns one row per run, metric and stage or table, showing whether the threshold is breached
    and whether it has been breached often enough to trigger the alarm. Thresholds come from
    `rules_file` if given, otherwise from the environment's rules.
    """
    run_times = [
        now - timedelta(hours=hours)
        for hours in range(0, lookback_hours + 1, every_hours)
    ]
    rules = (
        read_alarm_rules(spark, rules_file)
        if rules_file
        else monitor_alarm_rules(environment)
    )
    return monitor.replay_alarms(Lake(spark, data_dir, out_dir), run_times, rules)


def _compute_stage_scores(stage: str, lake: Lake, now: datetime) -> DataFrame:
    return monitor.STAGES[stage](lake, [now], WAREHOUSE_TABLES).drop("run_at")


def ingestion_quality(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score ingestion quality over the last day.

    Returns one row per table, scored on job completion rate and errors per record.
    """
    return _compute_stage_scores("ingestion", Lake(spark, data_dir), now)


def transformation_quality(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score transformation quality over the last day.

    Returns one row per table, scored on the share of error-free invocations and of loadable
    records.
    """
    return _compute_stage_scores("transformation", Lake(spark, data_dir), now)


def loading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of the warehouse load.

    Returns one row per table. Each entity with multiple current rows lowers the table's score.
    """
    return _compute_stage_scores(
        "loading", Lake(spark, data_dir), datetime.now(timezone.utc)
    )


def validation_quality(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score the warehouse tables for freshness and completeness.

    Returns one row per table, scored on the age of its latest update and the share of rows that
    have both an ID and a tenant.
    """
    return _compute_stage_scores("validation", Lake(spark, data_dir), now)


def warehouse_validation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the post-load check that each tenant's data conforms to the table's SCD type.

    Returns one row per table and tenant with its validation result. Also writes a JSON report with
    the overall status.
    """
    return validate_warehouse(Lake(spark, data_dir, out_dir))


def zone_reconciliation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Reconcile entity counts across zones to find where entities are dropped.

    Returns one row per tenant and table, counting IDs in the raw input, after mapping and in the
    warehouse.
    """
    lake = Lake(spark, data_dir, out_dir)
    return lake.publish(
        "reconciliation", reconcile(_load_record_identities(lake), lake.warehouse())
    )


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities that need to be reloaded.

    Returns one row per loadable entity that is missing or stale in the warehouse.
    """
    lake = Lake(spark, data_dir)
    return find_missing_entities(_load_record_identities(lake), lake.warehouse())


def _load_record_identities(lake: Lake) -> DataFrame:
    return get_record_identities(
        lake.raw_feeds(), [lake.mappings[name] for name in WAREHOUSE_TABLES]
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored warehouse tables.

    Returns one row per table and column with its null count, plus the table's duplicate row and
    distinct ID counts.
    """
    lake = Lake(spark, data_dir)
    return union_per_table(
        {name: lake.read_as_stored(name) for name in WAREHOUSE_TABLES}, profile
    )


def table_stats_approx(
    spark: SparkSession, data_dir: str, *, exact: bool = False
) -> DataFrame:
    """Compute table size statistics that are cheap enough to collect frequently.

    Returns one row per table and tenant. `unique_entities` is approximate, within about 2 percent,
    unless `exact` is set.
    """
    return union_per_table(
        Lake(spark, data_dir).warehouse(),
        lambda df: compute_table_statistics(df, exact),
    )


def tenant_isolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit where a query without a tenant filter would mix data across tenants.

    Returns one row per table and tenant, showing whether the tenant is registered, IDs shared with
    other tenants, and references to companies that exist only in other tenants.
    """
    lake = Lake(spark, data_dir)
    return audit_tenant_isolation(lake.warehouse(), lake.read("tenant_services"))


def sync_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report current data freshness for each tenant.

    Returns one row per tenant and table, with the time since its latest update and since its last
    completed sync.
    """
    lake = Lake(spark, data_dir)
    return compute_freshness(lake.warehouse(), lake.read("chunk_results"), now)


def data_availability(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME, days: int = 7
) -> DataFrame:
    """Report compliance with the SLA that data is fresh 99.9 percent of the time.

    Returns one row per tenant and table, with the time its data was fresh and its longest stale
    interval in the last `days` days.
    """
    chunk_results_df = Lake(spark, data_dir).read("chunk_results")
    return compute_availability(chunk_results_df, now - timedelta(days=days), now)
