"""Searchable, paginated lists of the four entities. Filters set to None are not applied."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import all_of, any_of, column, contains_ignoring_case
from deskmill.functions.times import in_date_range
from deskmill.model import TICKET_CHARGE_TYPE
from deskmill.operators.latest import get_current_rows, get_live_rows_where
from deskmill.operators.paging import PAGE_SIZE, paginate
from deskmill.reports.dashboards import is_billable


def charged_ticket_id() -> Column:
    """Return the ID of the ticket a time entry is charged to, or null for other charge types."""
    return F.when(F.col("charge_to_type") == TICKET_CHARGE_TYPE, F.col("charge_to_id"))


def _matches_search(term: str | None, *columns: str) -> Column:
    return (
        any_of(contains_ignoring_case(name, term) for name in columns)
        if term
        else F.lit(True)
    )


def _optional_equals(col: Column | str, value: object) -> Column:
    return F.lit(True) if value is None else column(col) == value


def _has_status(status: str, is_active: Column) -> Column:
    choices = {"all": F.lit(True), "active": is_active, "inactive": ~is_active}
    if status not in choices:
        raise ValueError(f"status must be one of {', '.join(choices)}")
    return choices[status]


def _filter_and_paginate(
    table: DataFrame,
    filters: Sequence[Column],
    columns: Sequence[Column | str],
    order_by: Sequence[Column | str],
    page: int | None,
    limit: int,
    partition_by: Sequence[str] = ("tenant_id",),
) -> DataFrame:
    condition = all_of(filters)
    rows = get_live_rows_where(table, condition).select("tenant_id", "id", *columns)
    return paginate(
        rows,
        partition_by,
        [*order_by, "id"],
        page,
        limit,
        get_current_rows(table).filter(condition),
    )


def list_companies(
    companies: DataFrame,
    search: str | None = None,
    status: str = "all",
    page: int | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """List each tenant's companies sorted by name. `search` matches the name or identifier."""
    filters = [
        _matches_search(search, "company_name", "company_identifier"),
        _has_status(status, F.lower("status").eqNullSafe("active")),
    ]
    columns = ["company_name", "company_type", "status", "city"]
    return _filter_and_paginate(
        companies, filters, columns, [F.asc_nulls_last("company_name")], page, limit
    )


def list_contacts(
    contacts: DataFrame,
    search: str | None = None,
    company_id: str | None = None,
    status: str = "all",
    page: int | None = None,
    limit: int = PAGE_SIZE,
    per_company: bool = False,
) -> DataFrame:
    """List contacts sorted by name, paginated per tenant or, if `per_company`, per company."""
    filters = [
        _matches_search(search, "first_name", "last_name"),
        _optional_equals("company_id", company_id),
        _has_status(status, ~F.col("inactive_flag").eqNullSafe(True)),
    ]
    partition_by = ["tenant_id"]
    if per_company:
        filters.append(F.col("company_id").isNotNull())
        partition_by.append("company_id")
    columns = ["company_id", "last_name", "first_name", "title", "inactive_flag"]
    order_by = [F.asc_nulls_last("last_name"), F.asc_nulls_last("first_name")]
    return _filter_and_paginate(
        contacts, filters, columns, order_by, page, limit, partition_by
    )


def list_tickets(
    tickets: DataFrame,
    search: str | None = None,
    company_id: str | None = None,
    status: str | None = None,
    priorities: Sequence[str] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    page: int | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """List each tenant's tickets, newest first. `search` matches the summary or description."""
    filters = [
        _optional_equals("company_id", company_id),
        _optional_equals("status", status),
        F.col("priority").isin(*priorities) if priorities else F.lit(True),
        in_date_range("created_date", first_day, last_day),
        _matches_search(search, "summary", "description"),
    ]
    columns = ["summary", "status", "priority", "company_name", "created_date"]
    return _filter_and_paginate(
        tickets, filters, columns, [F.desc("created_date")], page, limit
    )


def list_time_entries(
    entries: DataFrame,
    ticket_id: str | None = None,
    member_id: str | None = None,
    company_id: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    billable: bool | None = None,
    page: int | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """List each tenant's time entries, newest first."""
    filters = [
        _optional_equals(charged_ticket_id(), ticket_id),
        _optional_equals("member_id", member_id),
        _optional_equals("company_id", company_id),
        in_date_range("time_start", first_day, last_day),
        _optional_equals(is_billable(), billable),
    ]
    ticket_id_col = charged_ticket_id().alias("ticket_id")
    columns = [ticket_id_col, "company_id", "member_id", "time_start", "actual_hours"]
    return _filter_and_paginate(
        entries, filters, columns, [F.desc("time_start")], page, limit
    )
