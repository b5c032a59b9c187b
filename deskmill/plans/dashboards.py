"""Plans for the tenant dashboards. If `tenant` is set, only that tenant's data is read."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from deskmill.operators.canonical import loadable_records
from deskmill.plans import SAMPLE_TENANT, SNAPSHOT_TIME
from deskmill.reports import dashboards
from deskmill.reports.tenant_scope import filter_by_tenant
from deskmill.sources.lake import Lake


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Compute the summary counts shown at the top of a dashboard.

    Returns one row per tenant, entity and period, with counts of stored rows, live entities and
    recent entities.
    """
    return dashboards.entity_counts(Lake(spark, data_dir).warehouse(tenant=tenant), now)


def ticket_status_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    chart: bool = False,
) -> DataFrame:
    """Aggregate each tenant's tickets by status.

    Returns one row per tenant, creation period and status, with the ticket count and hours. If
    `chart` is set, rows are reduced to name/value pairs.
    """
    counts_df = dashboards.status_distribution(
        Lake(spark, data_dir).read("tickets", tenant), now
    )
    if chart:
        return dashboards.to_chart_rows(
            counts_df, "status", "ticket_count", ["tenant_id", "period"]
        )
    return counts_df


def top_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    period: str = "30d",
    limit: int = 10,
) -> DataFrame:
    """Rank each tenant's top companies by ticket activity.

    Returns two rankings per tenant: by tickets created in the period and by hours on those tickets.
    """
    lake = Lake(spark, data_dir)
    tickets_df = lake.read("tickets", tenant)
    companies_df = lake.read("companies", tenant)
    return dashboards.busiest_companies(tickets_df, companies_df, now, period, limit)


def time_entry_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    period: str = "30d",
) -> DataFrame:
    """Summarize each tenant's logged and billable hours.

    Returns one row per tenant and member, company or work type with entries in the period.
    """
    time_entries_df = Lake(spark, data_dir).read("time_entries", tenant)
    return dashboards.hours_by_group(time_entries_df, now, period)


def time_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    period: str = "30d",
) -> DataFrame:
    """Aggregate each tenant's logged hours by day.

    Returns one row per tenant and day with time entries, split into billable and non-billable
    hours.
    """
    return dashboards.hours_by_day(
        Lake(spark, data_dir).read("time_entries", tenant), now, period
    )


def ticket_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    days: int = 30,
) -> DataFrame:
    """Compute the daily trend in ticket volume.

    Returns one row per tenant and day with new tickets, including how many of them are closed and
    their average hours.
    """
    return dashboards.tickets_by_day(
        Lake(spark, data_dir).read("tickets", tenant), now, days
    )


def company_analytics(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Compute size metrics for each tenant's customer base.

    Returns one row per tenant, aggregated over companies updated this year. Employee counts and
    revenue come from raw records because the warehouse doesn't store them.
    """
    lake = Lake(spark, data_dir)
    fields = ["status", "number_of_employees", "annual_revenue"]
    raw_df = (
        lake.raw_records()
        if tenant is None
        else filter_by_tenant(lake.raw_records(), tenant)
    )
    companies_df = loadable_records([raw_df], lake.mappings["companies"], fields)
    return dashboards.company_metrics(
        companies_df, datetime(now.year, 1, 1, tzinfo=timezone.utc), now
    )


def kpi_period_change(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    days: int = 30,
) -> DataFrame:
    """Compare KPIs for the last `days` days with the previous period.

    Returns three cards per tenant: tickets created, tickets closed and hours logged, each with its
    period-over-period change and display text.
    """
    lake = Lake(spark, data_dir)
    tickets_df = lake.read("tickets", tenant)
    time_entries_df = lake.read("time_entries", tenant)
    return dashboards.kpi_cards(tickets_df, time_entries_df, now, days)


def tenant_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str = SAMPLE_TENANT,
    now: datetime = SNAPSHOT_TIME,
    period: str = "30d",
    widgets: Sequence[str] = dashboards.WIDGETS,
) -> DataFrame:
    """Build one tenant's full dashboard page in a single request.

    Returns one row per card and chart item: live record counts by entity type, and new tickets by
    status and by company. A migrated tenant is read from its dedicated tables.
    """
    tables = Lake(spark, data_dir).warehouse(tenant=tenant)
    return dashboards.page_widgets(tables, tenant, now, period, widgets)
