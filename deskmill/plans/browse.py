"""Search, paginate and look up entities. Defaults are typical queries against the sample data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.model import CLOSED_STATUS, ENTITY_KEY, METADATA_COLUMNS
from deskmill.operators.latest import insert_order
from deskmill.operators.paging import PAGE_SIZE
from deskmill.plans import SAMPLE_TENANT
from deskmill.reports import details, lists
from deskmill.reports.tenant_scope import query_tenant_rows, format_for_api
from deskmill.sources.lake import Lake

TICKET_RESPONSE_COLUMNS = (
    """summary status priority company_name actual_hours approved created_date
                   last_updated effective_date record_version""".split()
)


def tenant_ticket_query(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str = SAMPLE_TENANT,
    table: str = "tickets",
    where: str | None = None,
    order_by: str = "last_updated",
    descending: bool = True,
    limit: int = 100,
) -> DataFrame:
    """Query one tenant's tickets, or its rows in another `table`.

    Returns the first `limit` current rows that match the SQL predicate `where`, with timestamps
    formatted as API strings. By default, closed tickets are excluded and other tables are
    unfiltered.
    """
    df = Lake(spark, data_dir).read(table, tenant)
    output_columns = df.drop(*ENTITY_KEY, *METADATA_COLUMNS, "row_seq").columns
    if table == "tickets":
        where = where or f"status != '{CLOSED_STATUS}'"
        output_columns = [
            name for name in TICKET_RESPONSE_COLUMNS if name in output_columns
        ]
    sort_columns = [
        F.desc(order_by) if descending else F.asc(order_by),
        insert_order().desc(),
        "id",
    ]
    result_df = query_tenant_rows(df, tenant, where, sort_columns, limit)
    return format_for_api(result_df.select("place", *ENTITY_KEY, *output_columns))


def company_list_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    search: str | None = "tech",
    status: str = "all",
    page: int | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Search companies for one tenant or for each tenant.

    Returns one row per live company whose name or identifier contains the search text, with its
    position and page number when sorted by name.
    """
    companies_df = Lake(spark, data_dir).read("companies", tenant)
    return lists.list_companies(companies_df, search, status, page, limit)


def contact_list_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    search: str | None = None,
    company_id: str | None = None,
    status: str = "all",
    page: int | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """List the contacts of each company.

    Returns one row per live contact that references a company, with its position and page number
    when sorted by name.
    """
    contacts_df = Lake(spark, data_dir).read("contacts", tenant)
    return lists.list_contacts(
        contacts_df, search, company_id, status, page, limit, per_company=True
    )


def ticket_list_page(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    search: str | None = "printer",
    company_id: str | None = None,
    status: str | None = None,
    priorities: Sequence[str] | None = ("High", "Critical"),
    first_day: date | None = date(2024, 7, 1),
    last_day: date | None = date(2025, 6, 30),
    page: int = 1,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Search tickets for one tenant or for each tenant.

    Returns one page of matching live tickets, newest first, with the total match count.
    """
    tickets_df = Lake(spark, data_dir).read("tickets", tenant)
    matches_df = lists.list_tickets(
        tickets_df,
        search,
        company_id,
        status,
        priorities,
        first_day,
        last_day,
        page,
        limit,
    )
    output_columns = [
        "id",
        "summary",
        "status",
        "priority",
        "company_name",
        "created_date",
    ]
    row_number = F.col("place").cast("int")
    return matches_df.select(
        "tenant_id", row_number, *output_columns, "total", "total_pages", "has_next"
    )


def time_entry_list_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    ticket_id: str | None = None,
    member_id: str | None = None,
    company_id: str | None = None,
    first_day: date | None = date(2025, 1, 1),
    last_day: date | None = date(2025, 6, 30),
    billable: bool | None = True,
    page: int | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """List time entries for one tenant or for each tenant.

    Returns one row per matching live entry, with its position and page number, newest first.
    """
    entries_df = Lake(spark, data_dir).read("time_entries", tenant)
    return lists.list_time_entries(
        entries_df,
        ticket_id,
        member_id,
        company_id,
        first_day,
        last_day,
        billable,
        page,
        limit,
    )


def company_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    company_id: str | None = None,
) -> DataFrame:
    """Return company details.

    One row per company, optionally filtered by `company_id`, with its contacts, tickets, hours and
    latest ticket ids.
    """
    tables = Lake(spark, data_dir).warehouse(tenant=tenant)
    return details.company_details(tables, tenant, company_id)


def ticket_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    ticket_id: str | None = None,
) -> DataFrame:
    """Return ticket details.

    One row per ticket, optionally filtered by `ticket_id`, with its logged work. Names come from
    the company and contact tables, because the ticket's denormalized copies go stale.
    """
    tables = Lake(spark, data_dir).warehouse(tenant=tenant)
    return details.ticket_details(tables, tenant, ticket_id)


def contact_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    contact_id: str | None = None,
) -> DataFrame:
    """Return contact details.

    One row per contact, optionally filtered by `contact_id`, with the current name of its company.
    """
    tables = Lake(spark, data_dir).warehouse(["contacts", "companies"], tenant)
    return details.contact_details(tables, tenant, contact_id)


def time_entry_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str | None = None,
    entry_id: str | None = None,
) -> DataFrame:
    """Return time entry details.

    One row per time entry, optionally filtered by `entry_id`, with current ticket and company data.
    """
    tables = Lake(spark, data_dir).warehouse(
        ["time_entries", "tickets", "companies"], tenant
    )
    return details.time_entry_details(tables, tenant, entry_id)
