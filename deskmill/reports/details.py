"""Detail views that join an entity to its related records.

Related rows are aggregated before the join, so a catch-all company or ticket (a hot key) has one
row on each side. For a single tenant or entity, filters are pushed down to all four table scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import sum_or_zero
from deskmill.model import CLOSED_STATUS, ENTITY_KEY
from deskmill.operators.latest import get_current_rows, get_live_rows
from deskmill.operators.sequences import top_n_per_group
from deskmill.operators.skew import KeyGroups, salted_left_join
from deskmill.reports.dashboards import is_billable
from deskmill.reports.lists import charged_ticket_id
from deskmill.reports.tenant_scope import filter_by_tenant

RECENT_TICKETS_LIMIT = 20


def _filter_tables(
    tables: Mapping[str, DataFrame],
    entity_table: str,
    tenant: str | None,
    entity_id: str | None,
) -> dict[str, DataFrame]:
    if tenant is None and entity_id is None:
        return dict(tables)
    filtered = {name: filter_by_tenant(df, tenant) for name, df in tables.items()}
    if entity_id is not None:
        filtered[entity_table] = filtered[entity_table].filter(F.col("id") == entity_id)
    return filtered


def company_details(
    tables: Mapping[str, DataFrame],
    tenant: str | None = None,
    company_id: str | None = None,
) -> DataFrame:
    """Return companies with contact, ticket and time entry totals and their latest ticket ids."""
    tables = _filter_tables(tables, "companies", tenant, company_id)
    company_key = ["tenant_id", "company_id"]
    tickets = get_live_rows(tables["tickets"])
    recent_tickets = top_n_per_group(
        tickets, company_key, [F.desc("created_date"), "id"], RECENT_TICKETS_LIMIT
    )
    summaries = [
        get_live_rows(tables["contacts"])
        .groupBy(*company_key)
        .agg(F.count("*").alias("contact_count")),
        tickets.groupBy(*company_key).agg(
            F.count("*").alias("ticket_count"),
            F.count_if(~F.col("status").eqNullSafe(CLOSED_STATUS)).alias(
                "open_tickets"
            ),
        ),
        get_live_rows(tables["time_entries"])
        .groupBy(*company_key)
        .agg(
            F.count("*").alias("entry_count"),
            sum_or_zero("actual_hours").alias("logged_hours"),
        ),
        recent_tickets.groupBy(*company_key).agg(
            F.sort_array(F.collect_list(F.struct("place", "id")))["id"].alias(
                "recent_ticket_ids"
            )
        ),
    ]
    details = get_live_rows(tables["companies"]).select(
        *ENTITY_KEY, "company_name", "status"
    )
    for summary in summaries:
        details = details.join(
            summary.withColumnRenamed("company_id", "id"), ENTITY_KEY, "left"
        )
    recent_ids = F.coalesce("recent_ticket_ids", F.array())
    return details.fillna(0).withColumn("recent_ticket_ids", recent_ids)


def ticket_details(
    tables: Mapping[str, DataFrame],
    tenant: str | None = None,
    ticket_id: str | None = None,
) -> DataFrame:
    """Return tickets with their current company and contact names and time entry totals."""
    tables = _filter_tables(tables, "tickets", tenant, ticket_id)
    entry_totals = (
        get_live_rows(tables["time_entries"])
        .filter(charged_ticket_id().isNotNull())
        .groupBy("tenant_id", F.col("charge_to_id").alias("id"))
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("member_id").alias("member_count"),
            sum_or_zero("actual_hours").alias("logged_hours"),
            sum_or_zero("actual_hours", is_billable()).alias("billable_hours"),
            F.max("time_start").alias("last_work"),
        )
    )
    tickets = tables["tickets"]
    ticket_cols = [
        *ENTITY_KEY,
        "summary",
        "status",
        "company_id",
        "contact_id",
        "budget_hours",
    ]
    contact_exprs = [
        "first_name AS contact_first_name",
        "last_name AS contact_last_name",
    ]
    details = (
        get_live_rows(tickets)
        .select(*ticket_cols)
        .join(entry_totals, ENTITY_KEY, "left")
    )
    details = _join_live_values(
        details, tickets, "company_id", tables["companies"], "company_name"
    )
    details = _join_live_values(
        details, tickets, "contact_id", tables["contacts"], *contact_exprs
    )

    metric_cols = ["entry_count", "member_count", "logged_hours", "billable_hours"]
    return details.fillna(0, metric_cols).select(
        *ENTITY_KEY,
        "summary",
        "status",
        "company_id",
        "company_name",
        "contact_id",
        "contact_first_name",
        "contact_last_name",
        "budget_hours",
        *metric_cols,
        "last_work",
    )


def contact_details(
    tables: Mapping[str, DataFrame],
    tenant: str | None = None,
    contact_id: str | None = None,
) -> DataFrame:
    """Return contacts with their company's current name."""
    tables = _filter_tables(tables, "contacts", tenant, contact_id)
    contacts = tables["contacts"].drop("company_name")
    companies = tables["companies"]
    details = _join_live_values(
        get_live_rows(contacts), contacts, "company_id", companies, "company_name"
    )
    contact_cols = [
        "first_name",
        "last_name",
        "title",
        "department",
        "relationship",
        "type",
    ]
    company_cols = ["company_id", "company_name"]
    return details.select(
        *ENTITY_KEY, *contact_cols, "inactive_flag", *company_cols, "last_updated"
    )


def time_entry_details(
    tables: Mapping[str, DataFrame],
    tenant: str | None = None,
    entry_id: str | None = None,
) -> DataFrame:
    """Return time entries with the current attributes of their company and charged ticket."""
    tables = _filter_tables(tables, "time_entries", tenant, entry_id)
    entries = (
        tables["time_entries"]
        .drop("company_name")
        .withColumn("ticket_id", charged_ticket_id())
    )
    ticket_exprs = ["summary AS ticket_summary", "status AS ticket_status"]
    details = _join_live_values(
        get_live_rows(entries), entries, "ticket_id", tables["tickets"], *ticket_exprs
    )
    details = _join_live_values(
        details, entries, "company_id", tables["companies"], "company_name"
    )
    lookup_cols = [
        "ticket_id",
        "ticket_summary",
        "ticket_status",
        "company_id",
        "company_name",
    ]
    work_cols = [
        "member_id",
        "member_name",
        "time_start",
        "time_end",
        "hours_deduct",
        "actual_hours",
    ]
    metadata_cols = [
        "billable_option",
        "notes",
        "internal_notes",
        "date_entered",
        "last_updated",
    ]
    return details.select(*ENTITY_KEY, *lookup_cols, *work_cols, *metadata_cols)


def _join_live_values(
    df: DataFrame,
    source: DataFrame,
    join_key: str,
    lookup: DataFrame,
    *select_exprs: str,
) -> DataFrame:
    """Left join columns from the live `lookup` rows, salting hot keys detected in `source`."""
    dimension = get_live_rows(lookup).selectExpr(
        "tenant_id", f"id AS {join_key}", *select_exprs
    )
    return salted_left_join(
        df,
        dimension,
        KeyGroups.measure(get_current_rows(source), ["tenant_id", join_key]),
    )
