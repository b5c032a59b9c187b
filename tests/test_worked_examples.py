"""Report tests on small synthetic datasets, with hand-calculated results and boundary cases."""

import json
from datetime import date, timedelta

import pytest

from deskmill.plans.catalog import PLANS
from tests.builders import (
    NOW,
    june,
    make_psa_service,
    make_raw_record,
    make_raw_ticket,
    collect_sorted_rows,
    make_warehouse_row,
    version,
)


@pytest.fixture
def report(site):
    def run(plan_name, *columns, **tables):
        site.put(**tables)
        return collect_sorted_rows(
            PLANS[plan_name](site.spark, site.data_dir), *columns
        )

    return run


def collect_validation_results(report, plan_name, table_name, cases, *columns):
    """Return the validation result for each record body, in input order."""
    records = [make_raw_record(table_name, 1, 1, body) for body, *_ in cases]
    return [
        row[1:]
        for row in report(plan_name, "record_seq", *columns, raw_records=records * 2)
    ]


def test_company_validation_rules(report):
    invalid_dates = {"dateEntered": "", "lastUpdated": "06/01/2025 00:00:00"}
    cases = [
        ({"name": "A", "_info": None}, []),
        ({"id": " ", "name": " "}, ["missing_id", "missing_name"]),
        (
            {"name": "A", "_info": invalid_dates},
            ["bad_created_date", "bad_updated_date"],
        ),
        ({"name": "A", "_info": {"dateEntered": "2025-02-29"}}, ["bad_created_date"]),
    ]
    results = collect_validation_results(
        report, "validate_companies", "companies", cases, "errors", "is_valid"
    )
    assert results == [(errors, not errors) for _, errors in cases]


def test_contact_validation_rules(report):
    emails = [
        "a.b+c@x-y.example.ORG",
        "",
        "a@example.o",
        " a@example.org",
        "é@example.org",
    ]
    bodies = [
        {"Id": "1", "FirstName": " ", "LastName": "L", "Email": email}
        for email in emails
    ]
    payloads = [*map(json.dumps, bodies), '{"Id": "", "FirstName": ""}']
    source = {"service": "crm", "endpoint": "Contact"}
    records = [
        make_raw_record("contacts", 1, 1, payload=payload, **source)
        for payload in payloads
    ]
    results = report("validate_contacts", "record_seq", "errors", raw_records=records)
    missing_field_errors = ["missing_id", "missing_first_name", "missing_last_name"]
    assert [errors for _, errors in results] == [
        [],
        [],
        *[["bad_email"]] * 3,
        missing_field_errors,
    ]


def test_time_entry_validation_rules(report):
    cases = [
        ({"actualHours": 24}, [], False),
        ({"actualHours": " 24.5 "}, [], True),
        ({"actualHours": "0"}, [], False),
        ({"actualHours": 0, "id": ""}, ["missing_id", "missing_hours"], False),
        ({"actualHours": "two"}, ["bad_hours"], False),
        ({"actualHours": -0.25}, ["negative_hours"], False),
    ]
    columns = ["errors", "long_hours_warning"]
    results = collect_validation_results(
        report, "validate_time_entries", "time_entries", cases, *columns
    )
    assert results == [case[1:] for case in cases]


def test_ticket_validation_rules(report):
    valid_fields = {
        "status": {"name": "New"},
        "priority": {"name": "Low"},
        "dateentered": "2025-06-01",
    }
    tickets = [
        make_raw_ticket("1", 1, "s", **valid_fields),
        make_raw_ticket("2", 1, " ", closeddate="", requireddate="06/01/2025 00:00:00"),
        make_raw_ticket("3", 1, "", **valid_fields),
    ]
    columns = [
        "id",
        "is_valid",
        "empty_fields",
        "completeness_score",
        "bad_dates",
        "date_accuracy",
    ]
    assert report("validate_tickets", *columns, raw_tickets=tickets) == [
        ("1", True, [], 1, [], 1),
        (
            "2",
            True,
            ["summary", "status", "priority"],
            0.25,
            ["requireddate", "closeddate"],
            0.5,
        ),
        ("3", False, ["summary"], 0.75, [], 1),
    ]


def test_tenant_config_validation_rules(report):
    services = [
        make_psa_service("A_b-9", company_name=" "),
        make_psa_service("a\n", company_name="", enabled=None),
        make_psa_service("é", company_name="E", enabled=False),
    ]
    assert report(
        "validate_tenant_configs", "tenant_id", "errors", tenant_services=services
    ) == [
        ("A_b-9", []),
        ("a\n", ["bad_tenant_id", "missing_company_name", "missing_enabled"]),
        ("é", ["bad_tenant_id", "not_enabled"]),
    ]


def test_reconciliation_fails_at_exactly_95_percent(report):
    tables = dict.fromkeys(["contacts", "tickets", "time_entries", "raw_tickets"], [])
    tables["raw_records"] = [
        make_raw_record("companies", n, 1, {"name": "N"} if n else {}) for n in range(5)
    ]
    tables["companies"] = [make_warehouse_row(str(n), 1) for n in range(1, 9)]
    columns = [
        "table_name",
        "raw_ids",
        "canonical_ids",
        "warehouse_ids",
        "integrity_score",
    ]
    assert report("zone_reconciliation", *columns, "tenant_score", "passed", **tables)[
        :2
    ] == [
        ("companies", 5, 4, 4, 0.8, pytest.approx(0.95), False),
        ("contacts", 0, 0, 0, 1, pytest.approx(0.95), False),
    ]


def test_freshness_intervals_are_clipped_to_the_week_and_overlaps_merged(report):
    base_chunk = {"tenant_id": "a", "table_name": "tickets", "status": "completed"}
    end_offsets = [(june(24), -10), (june(25), 0), (june(25), 10), (NOW, -5)]
    chunks = [
        base_chunk | {"ended_at": day + timedelta(minutes=minutes)}
        for day, minutes in end_offsets
    ]
    chunks.append(
        base_chunk | {"tenant_id": "b", "status": "failed", "ended_at": june(26)}
    )
    columns = ["tenant_id", "fresh_seconds", "longest_stale_seconds"]
    assert report("data_availability", *columns, chunk_results=chunks) == [
        ("a", (5 + 25 + 5) * 60, 6 * 86_400 - 30 * 60),
        ("b", 0, 7 * 86_400),
    ]


def test_costs_are_allocated_by_record_count(report):
    shared_job = {"job_id": "shared", "tenant_id": "ALL", "state_transitions": 160_000}
    jobs = [shared_job, {"job_id": "idle", "tenant_id": "ALL", "gb_seconds": 60_000}]
    base_chunk = {"job_id": "shared", "attempt": 1}
    record_counts = [("a", 30), ("a", 30), ("b", 10), ("c", 0)]
    chunks = [
        base_chunk
        | {"chunk_id": tenant, "tenant_id": tenant, "records_processed": count}
        for tenant, count in record_counts
    ]
    assert report("tenant_cost", processing_jobs=jobs, chunk_results=chunks) == [
        pytest.approx(("ALL", 1, 1.000002, 0, 0)),
        pytest.approx(("a", 1, 3, 30, 0.1)),
        pytest.approx(("b", 1, 1, 10, 0.1)),
    ]


def test_sla_duration_limit_and_95_percent_target_are_inclusive(report):
    def job(tenant_count, seconds, status="completed", mode="multi-tenant"):
        timestamps = {
            "created_at": june(2),
            "updated_at": june(2) + timedelta(seconds=seconds),
        }
        return {
            "tenant_count": tenant_count,
            "status": status,
            "processing_mode": mode,
        } | timestamps

    jobs = [job(1, 1800)] * 19 + [
        job(1, 1801),
        job(1, 1, mode="backfill"),
        job(1, 1, "running"),
    ]
    jobs += [job(10, 7201), job(2, 1, "partial_success"), job(11, 7201)]
    assert report("sla_compliance", processing_jobs=jobs) == [
        (date(2025, 6, 2), "multi_tenant_10", 7200, 2, 0, 0, False),
        (date(2025, 6, 2), "multi_tenant_100", 21600, 1, 1, 100, True),
        (date(2025, 6, 2), "single_tenant", 1800, 20, 19, 95, True),
    ]


def test_schema_drift_compares_with_last_day_with_records(report):
    daily_payloads = [
        (1, '{"a": 1, "b": 1}'),
        (1, '{"b": null}'),
        (2, "[]"),
        (4, '{"a": 1, "B": 1}'),
    ]
    records = [
        make_raw_record("contacts", 1, 1, payload=payload, fetched_at=june(day))
        for day, payload in daily_payloads
    ]
    columns = ["field_name", "change_type", "record_count", "previous_day"]
    assert report("raw_schema_drift", *columns, raw_records=records * 2) == [
        ("B", "added", 1, date(2025, 6, 1)),
        ("b", "removed", 2, date(2025, 6, 1)),
    ]


def test_kpi_period_boundaries_are_at_midnight(report):
    created_days = [1, 30.9, 31, 0.9, -29, -29.1, -5, -6]
    tickets = [
        version(str(n), 1, created_date=june(day)) for n, day in enumerate(created_days)
    ]
    entries = [make_warehouse_row("1", 1, time_start=june(3), actual_hours=1204.504)]
    assert report("kpi_period_change", tickets=tickets, time_entries=entries) == [
        ("a", "hours_logged", 1204.5, 0, None, "increase", "1,204.5"),
        ("a", "tickets_closed", 0, 0, None, "neutral", "0"),
        ("a", "tickets_created", 2, 4, -50, "decrease", "2"),
    ]


def test_throughput_ratings_change_at_thresholds(report):
    base_chunk = {"attempt": 1, "ended_at": june(1), "processing_time": 60}
    record_counts = {"a": 4999, "b": 5000, "c": 10_000}.items()
    chunks = [
        base_chunk
        | {"chunk_id": tenant, "tenant_id": tenant, "records_processed": count}
        for tenant, count in record_counts
    ]
    ratings = report("tenant_throughput", "tenant_id", "rating", chunk_results=chunks)
    assert ratings == [("a", "alert"), ("b", "below_target"), ("c", "on_target")]


def test_memory_usage_is_near_limit_only_above_90_percent(report):
    base_log = {"function_name": "f", "logged_at": june(1), "message": "REPORT"}
    logs = [
        base_log | {"log_id": n, "memory_used": n, "memory_allocated": 200}
        for n in (80, 180, 190)
    ]
    metrics = report("function_memory_use", app_logs=logs * 2)
    assert metrics == [("f", date(2025, 6, 1), 3, 75, 95, 1)]


def test_lookups_enforce_tenant_isolation(site):
    entry_fields = {"charge_to_id": "7", "company_id": "5", "company_name": "Stale"}
    ticket_entry = make_warehouse_row(
        "1", 1, charge_to_type="ServiceTicket", **entry_fields
    )
    site.put(
        companies=[
            make_warehouse_row("5", 1, company_name="Old"),
            make_warehouse_row("5", 2, company_name="New"),
        ],
        contacts=[
            make_warehouse_row("1", 1, tenant_id=tenant, company_id="5")
            for tenant in "ab"
        ],
        tickets=[
            version("7", 3, 4, summary="Closed version"),
            version("7", 2, summary="Live"),
        ],
        time_entries=[ticket_entry, make_warehouse_row("2", 1, **entry_fields)],
    )

    def look_up(plan_name, *columns, **filters):
        return collect_sorted_rows(
            PLANS[plan_name](site.spark, site.data_dir, **filters), *columns
        )

    assert look_up("contact_detail", "company_name", tenant="a", contact_id="1") == [
        ("New",)
    ]
    assert look_up("contact_detail", "company_name", tenant="b", contact_id="1") == [
        (None,)
    ]
    lookup_args = ["time_entry_detail", "ticket_summary", "company_name"]
    assert look_up(*lookup_args, tenant="a") == [(None, "New"), ("Live", "New")]
    assert look_up(*lookup_args, tenant="b", entry_id="1") == []
