from datetime import date

import pytest
from pyspark.sql import functions as F

from deskmill.plans import browse, dashboards
from deskmill.reports import lists
from deskmill.reports.tenant_scope import (
    assert_tenant_isolation,
    get_entity,
    query_tenant_rows,
)
from tests.builders import (
    make_df,
    june,
    collect_sorted_rows,
    make_warehouse_row,
    version,
)


@pytest.fixture
def tickets(spark):
    rows = [
        version(
            "1", 1, 2, summary="Printer on fire", status="Open", created_date=june(1)
        ),
        version("1", 2, summary="Solved", status="Closed", created_date=june(1)),
        version(
            "2",
            3,
            description="the PRINTER (a+b)",
            company_id="c",
            created_date=june(3.99),
        ),
        version("3", 4, summary="printer", status="Open", created_date=june(4)),
        version("1", 9, summary="printer", tenant_id="a-it"),
    ]
    return make_df(spark, "tickets", rows)


def test_query_is_scoped_to_tenant(tickets):
    result_df = query_tenant_rows(
        tickets, "a", "id = '1' OR true", [F.desc("last_updated")], limit=2
    )
    assert collect_sorted_rows(result_df, "place", "id") == [(1, "3"), (2, "2")]
    assert query_tenant_rows(tickets, "a", current_only=False).count() == 4
    assert collect_sorted_rows(get_entity(tickets, "a", "1"), "summary") == [
        ("Solved",)
    ]


def test_rejects_missing_tenant_and_cross_tenant_rows(tickets):
    for tenant in (None, ""):
        with pytest.raises(ValueError, match="tenant is required"):
            query_tenant_rows(tickets, tenant)
    with pytest.raises(Exception, match="another tenant"):
        assert_tenant_isolation(tickets, "a").collect()


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        ({"search": "Printer"}, ["3", "2"]),
        ({"search": "(a+b)"}, ["2"]),
        ({"status": "Open"}, ["3"]),
        ({"company_id": "c"}, ["2"]),
        ({"first_day": date(2025, 6, 2), "last_day": date(2025, 6, 3)}, ["2"]),
        ({"page": 2, "limit": 2}, ["1"]),
        ({"page": 9}, []),
    ],
)
def test_ticket_filters_apply_to_current_rows(tickets, filters, ids):
    result_df = lists.list_tickets(tickets, **filters).filter("tenant_id = 'a'")
    assert [
        ticket_id for _, ticket_id in collect_sorted_rows(result_df, "place", "id")
    ] == ids


def test_status_and_billing_filters(spark):
    contact_rows = [
        make_warehouse_row("1", 1, inactive_flag=True),
        make_warehouse_row("2", 1),
    ]
    active_df = lists.list_contacts(
        make_df(spark, "contacts", contact_rows), status="active"
    )
    assert collect_sorted_rows(active_df, "id") == [("2",)]

    ticket_charge = {"charge_to_type": "ServiceTicket", "charge_to_id": "7"}
    entry_rows = [
        make_warehouse_row("1", 1, billable_option="BILLABLE", **ticket_charge),
        make_warehouse_row("2", 1, **ticket_charge),
        make_warehouse_row("3", 1, charge_to_type="ChargeCode", charge_to_id="7"),
    ]
    non_billable_df = lists.list_time_entries(
        make_df(spark, "time_entries", entry_rows), "7", billable=False
    )
    assert collect_sorted_rows(non_billable_df, "id") == [("2",)]


def test_single_page_matches_same_page_of_full_list(spark, sample_dir):
    all_pages_df = browse.time_entry_list_pages(spark, sample_dir, limit=2)
    second_page = collect_sorted_rows(
        browse.time_entry_list_pages(spark, sample_dir, limit=2, page=2)
    )
    assert second_page and second_page == collect_sorted_rows(
        all_pages_df.filter("page = 2")
    )


@pytest.mark.parametrize(
    ("plan", "parameter"),
    [(browse.company_detail, "company_id"), (browse.ticket_detail, "ticket_id")],
)
def test_lookup_by_id_matches_row_in_full_view(spark, sample_dir, plan, parameter):
    expected = plan(spark, sample_dir).orderBy(F.desc("entry_count")).first()
    result_df = plan(
        spark, sample_dir, tenant=expected.tenant_id, **{parameter: expected.id}
    )
    assert result_df.collect() == [expected]


def test_status_counts_as_chart_rows(site):
    site.put(tickets=[version("1", 1, status="Open"), version("2", 1, status="Open")])
    chart_df = dashboards.ticket_status_distribution(
        site.spark, site.data_dir, chart=True
    )
    assert collect_sorted_rows(chart_df, "period", "name", "value") == [
        ("all", "Open", 2)
    ]
