"""Dashboard metrics for all tenants. Filter the inputs by tenant to report on a single tenant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.functions.basics import (
    matching_check_names,
    round_two_decimals,
    sum_or_zero,
)
from deskmill.functions.formats import display_number
from deskmill.functions.times import in_range, to_utc_date
from deskmill.model import CLOSED_STATUS, WAREHOUSE_TABLES, entity
from deskmill.operators.latest import (
    get_current_rows,
    summarize_entities,
    get_live_rows,
    get_latest_records,
    union_all,
)
from deskmill.operators.schema import align_to_schema
from deskmill.operators.sequences import top_n_per_group
from deskmill.reports.tenant_scope import assert_tenant_isolation, filter_by_tenant

# Lookback in days for each supported dashboard period.
PERIOD_DAYS = {"7d": 7, "30d": 30, "90d": 90, "1y": 365}

TIME_GROUPS = ("member", "company", "work_type")

WIDGETS = (
    *(f"total_{name}" for name in WAREHOUSE_TABLES),
    "ticket_status",
    "top_companies",
)
_PAGE_SCHEMA = """
    tenant_id string, widget string, place int, company_id string, name string, value bigint"""


def in_period(timestamp: Column | str, period: str, now: datetime) -> Column:
    """Check whether a timestamp is at or after the start of a trailing dashboard period."""
    if period not in PERIOD_DAYS:
        raise ValueError(f"period must be one of {', '.join(PERIOD_DAYS)}")
    return in_range(timestamp, now - timedelta(days=PERIOD_DAYS[period]), None)


def is_billable() -> Column:
    """Check whether `billable_option` is "billable", ignoring case. Never evaluates to null."""
    return F.lower("billable_option").eqNullSafe("billable")


def _hours_aggregates() -> list[Column]:
    return [
        sum_or_zero("actual_hours").alias("total_hours"),
        F.avg("actual_hours").alias("avg_hours"),
    ]


def entity_counts(tables: Mapping[str, DataFrame], now: datetime) -> DataFrame:
    """Count stored, live and recent records per tenant, table and period, including zero counts."""

    def summarize_table(name: str) -> DataFrame:
        activity_date = F.col(entity(name).activity_date or "last_updated").alias(
            "dated"
        )
        return summarize_entities(tables[name], activity_date).withColumn(
            "entity", F.lit(name)
        )

    recent_counts = [
        F.count_if(in_period("live.dated", period, now)) for period in PERIOD_DAYS
    ]
    counts = F.struct(
        F.sum("stored_rows").alias("stored"),
        F.count("live").alias("live"),
        F.array(*recent_counts).alias("recent"),
    )
    tenant_counts = (
        union_all(map(summarize_table, tables))
        .groupBy("tenant_id", "entity")
        .agg(counts.alias("counts"))
        .groupBy("tenant_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("entity", "counts"))).alias(
                "by_entity"
            )
        )
    )
    grid = tenant_counts.withColumn("entity", F.explode(F.lit(list(tables)))).select(
        "*", F.posexplode(F.lit(list(PERIOD_DAYS))).alias("nth", "period")
    )
    table_counts = F.col("by_entity")[F.col("entity")]
    return grid.select(
        "tenant_id",
        "entity",
        "period",
        table_counts["stored"].alias("total_count"),
        table_counts["live"].alias("current_count"),
        table_counts["recent"][F.col("nth")].alias("recent_count"),
    ).fillna(0)


def status_distribution(tickets: DataFrame, now: datetime) -> DataFrame:
    """Aggregate tickets and hours per tenant and status, for each creation period and `all`."""
    period_filters = {
        period: in_period("created_date", period, now) for period in PERIOD_DAYS
    }
    return (
        get_live_rows(tickets)
        .withColumn(
            "period",
            F.explode(matching_check_names(period_filters | {"all": F.lit(True)})),
        )
        .groupBy("tenant_id", "period", "status")
        .agg(F.count("*").alias("ticket_count"), *_hours_aggregates())
    )


def to_chart_rows(
    df: DataFrame, name_col: str, value_col: str, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Project a summary to the `name` and `value` columns that charts expect."""
    return df.select(
        *key_cols,
        F.col(name_col).cast("string").alias("name"),
        F.col(value_col).alias("value"),
    )


def busiest_companies(
    tickets: DataFrame,
    companies: DataFrame,
    now: datetime,
    period: str = "30d",
    limit: int = 10,
) -> DataFrame:
    """Rank each tenant's top companies by new ticket count and by hours spent on those tickets."""
    activity = (
        get_live_rows(tickets)
        .filter(
            F.col("company_id").isNotNull() & in_period("created_date", period, now)
        )
        .groupBy("tenant_id", "company_id")
        .agg(F.count("*").alias("ticket_count"), *_hours_aggregates())
        .withColumn("total_hours", round_two_decimals("total_hours"))
        .withColumn("metric", F.explode(F.lit(["tickets", "hours"])))
        .withColumn(
            "score", F.expr("IF(metric = 'tickets', ticket_count, total_hours)")
        )
    )
    ranked = top_n_per_group(
        activity, ["tenant_id", "metric"], [F.desc("score"), "company_id"], limit
    )
    company_names = get_live_rows(companies).selectExpr(
        "tenant_id", "id AS company_id", "company_name"
    )
    return ranked.join(company_names, ["tenant_id", "company_id"], "left").select(
        "tenant_id",
        "metric",
        "place",
        "company_id",
        "company_name",
        "ticket_count",
        "total_hours",
        "avg_hours",
    )


def hours_by_group(
    entries: DataFrame,
    now: datetime,
    period: str = "30d",
    dimensions: Sequence[str] = TIME_GROUPS,
) -> DataFrame:
    """Sum total and billable hours per member, company or other `<dimension>_id` column."""
    groups = [
        F.struct(
            F.lit(dimension).alias("group_kind"),
            F.col(f"{dimension}_id").alias("group_id"),
            F.col(f"{dimension}_name").alias("group_name"),
        )
        for dimension in dimensions
    ]
    return (
        get_live_rows(entries)
        .filter(in_period("time_start", period, now))
        .select(
            "tenant_id", "actual_hours", "billable_option", F.inline(F.array(*groups))
        )
        .groupBy("tenant_id", "group_kind", "group_id")
        .agg(
            F.max("group_name").alias("group_name"),
            F.count("*").alias("entry_count"),
            *_hours_aggregates(),
            F.count_if(is_billable()).alias("billable_entries"),
            sum_or_zero("actual_hours", is_billable()).alias("billable_hours"),
        )
    )


def hours_by_day(entries: DataFrame, now: datetime, period: str = "30d") -> DataFrame:
    """Sum billable and non-billable hours per tenant and work start date."""
    return (
        get_live_rows(entries)
        .filter(in_period("time_start", period, now))
        .groupBy("tenant_id", to_utc_date("time_start").alias("work_day"))
        .agg(
            F.count("*").alias("entry_count"),
            sum_or_zero("actual_hours").alias("total_hours"),
            sum_or_zero("actual_hours", is_billable()).alias("billable_hours"),
            sum_or_zero("actual_hours", ~is_billable()).alias("non_billable_hours"),
        )
    )


def tickets_by_day(tickets: DataFrame, now: datetime, days: int = 30) -> DataFrame:
    """Count current ticket rows, total and closed, per tenant and creation date."""
    return (
        get_current_rows(tickets)
        .filter(F.col("created_date") >= now - timedelta(days=days))
        .groupBy("tenant_id", to_utc_date("created_date").alias("created_day"))
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if(F.col("status") == CLOSED_STATUS).alias("closed_count"),
            F.avg("actual_hours").alias("avg_hours"),
        )
    )


def company_metrics(records: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Aggregate headcount and revenue of canonical companies last updated from `start` to `end`."""
    return (
        get_latest_records(records)
        .filter(F.col("last_updated").between(start, end))
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("total_companies"),
            F.count_if(F.col("status") == "Active").alias("active_companies"),
            F.avg("number_of_employees").alias("avg_employees"),
            F.sum("annual_revenue").alias("total_revenue"),
        )
    )


def kpi_cards(
    tickets: DataFrame, entries: DataFrame, now: datetime, days: int = 30
) -> DataFrame:
    """Compare tickets created, tickets closed and hours logged with the previous `days` period."""
    period_length = timedelta(days=days)

    def sum_by_period(date_col: str, amount: Column) -> Column:
        period_ends = {"current_value": now, "previous_value": now - period_length}
        return F.struct(
            *[
                round_two_decimals(
                    sum_or_zero(amount, in_range(date_col, end - period_length, end))
                ).alias(name)
                for name, end in period_ends.items()
            ]
        )

    kpis = {
        "tickets_created": sum_by_period("created_date", F.lit(1.0)),
        "tickets_closed": sum_by_period("closed_date", F.lit(1.0)),
        "hours_logged": sum_by_period("time_start", F.col("actual_hours")),
    }
    summaries = [
        summarize_entities(tickets, "created_date", "closed_date"),
        summarize_entities(entries, "time_start", "actual_hours"),
    ]
    cards = (
        union_all(summary.select("tenant_id", "live.*") for summary in summaries)
        .groupBy("tenant_id")
        .agg(*[values.alias(kpi) for kpi, values in kpis.items()])
        .unpivot("tenant_id", list(kpis), "kpi", "card")
        .select("tenant_id", "kpi", "card.*")
    )
    change = F.col("current_value") - F.col("previous_value")
    direction = (
        F.when(change > 0, "increase").when(change < 0, "decrease").otherwise("neutral")
    )
    return cards.withColumns(
        {
            "change_pct": F.try_divide(100 * change, "previous_value"),
            "change_type": direction,
            "display": display_number(F.col("current_value")),
        }
    )


def page_widgets(
    tables: Mapping[str, DataFrame],
    tenant: str,
    now: datetime,
    period: str,
    widgets: Sequence[str],
) -> DataFrame:
    """Return one tenant's rows for the requested `WIDGETS`, each with a rank (`place`) and `value`."""
    if not widgets or set(widgets) - set(WIDGETS):
        raise ValueError(f"choose widgets among {', '.join(WIDGETS)}")
    tenant_tables = {name: filter_by_tenant(df, tenant) for name, df in tables.items()}

    def build_count_card(table: str) -> DataFrame:
        count_df = get_current_rows(tenant_tables[table]).agg(
            F.count_distinct("id").alias("value")
        )
        return count_df.withColumns({"tenant_id": F.lit(tenant), "place": F.lit(1)})

    def build_widget(widget: str) -> DataFrame:
        if widget == "top_companies":
            ranked = busiest_companies(
                tenant_tables["tickets"], tenant_tables["companies"], now, period
            )
            by_tickets = ranked.filter(F.col("metric") == "tickets")
            key_cols = ["tenant_id", "place", "company_id"]
            return to_chart_rows(by_tickets, "company_name", "ticket_count", key_cols)
        if widget == "ticket_status":
            recent = get_live_rows(tenant_tables["tickets"]).filter(
                in_period("created_date", period, now)
            )
            sort_order = [F.desc("count"), F.asc_nulls_last("status")]
            window = Window.partitionBy("tenant_id").orderBy(*sort_order)
            counts = recent.groupBy("tenant_id", "status").count()
            ranked_statuses = counts.withColumn("place", F.row_number().over(window))
            return to_chart_rows(
                ranked_statuses, "status", "count", ["tenant_id", "place"]
            )
        return build_count_card(widget.removeprefix("total_"))

    page = union_all(
        build_widget(name).withColumn("widget", F.lit(name))
        for name in sorted(set(widgets))
    )
    return assert_tenant_isolation(
        align_to_schema(page, StructType.fromDDL(_PAGE_SCHEMA)), tenant
    )
