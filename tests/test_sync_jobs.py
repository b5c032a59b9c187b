"""Tests for the output, idempotency and crash recovery of the load jobs."""

import json
import re

import pyarrow.parquet as pq
import pytest

from deskmill.jobs.ingest import ingest
from deskmill.jobs.runs import run_history
from deskmill.plans import canonical, history, raw_zone, warehouse
from deskmill.sources.lake import Lake
from tests.builders import (
    NOW,
    SimulatedCrash,
    june,
    make_psa_service,
    make_raw_record,
    make_raw_ticket,
    collect_sorted_rows,
    make_warehouse_row,
    version,
)

TABLES = ["companies", "tickets"]
TICKET_COLUMNS = [
    "id",
    "record_version",
    "summary",
    "effective_date",
    "expiration_date",
]
EXPECTED_TICKETS = [("1", 1, "old", june(1), NOW), ("1", 2, "new", NOW, None)]
EXPECTED_SYNC_COUNTS = [
    ("a", "companies", 2, 1, 1, 0, 0, 1),
    ("a", "tickets", 2, 1, 0, 1, 0, 1),
    ("b", "companies", 1, 0, 1, 0, 0, 1),
]


@pytest.fixture
def syncable(site):
    site.put(
        tenant_services=[
            make_psa_service("a"),
            make_psa_service("b"),
            make_psa_service("off", enabled=False),
        ],
        raw_records=[
            make_raw_record("companies", 1, 2, {"name": "Of a"}),
            make_raw_record("companies", 1, 2, {"name": "Of b"}, tenant_id="b"),
            make_raw_record("companies", 1, 2, {"name": "Ignored"}, tenant_id="off"),
            make_raw_record("companies", 2, 2, payload='{"id": 2, "na'),
        ],
        raw_tickets=[make_raw_ticket("1", 2, "new"), make_raw_ticket("2", 2, None)],
        tickets=[version("1", 1, summary="old")],
    )
    return site


def test_full_sync_writes_all_zones_and_is_idempotent(syncable):
    assert (
        collect_sorted_rows(syncable.run(warehouse.full_sync_run, tables=TABLES))
        == EXPECTED_SYNC_COUNTS
    )
    lake = syncable.lake
    assert collect_sorted_rows(lake.read("companies"), "company_name") == [
        ("Of a",),
        ("Of b",),
    ]
    assert lake.read("canonical/companies").count() == 2
    assert collect_sorted_rows(
        lake.read("quarantine/companies"), "reason", "raw_record"
    ) == [("broken_payload", '{"id": 2, "na')]
    rejected_row = lake.read("quarantine/tickets").first()
    assert (rejected_row.reason, json.loads(rejected_row.raw_record)["id"]) == (
        "missing_summary",
        "2",
    )

    tenant_b_folders = [
        folder for folder in lake.table("companies").folders if "=b/" in folder
    ]
    rerun_df = syncable.run(warehouse.full_sync_run, tables=TABLES, tenant="a")
    assert (
        collect_sorted_rows(rerun_df, "tenant_id", "inserted", "updated", "skipped")
        == [("a", 0, 0, 1)] * 2
    )
    assert (
        collect_sorted_rows(lake.read("tickets"), *TICKET_COLUMNS) == EXPECTED_TICKETS
    )
    assert tenant_b_folders and set(tenant_b_folders) < set(
        lake.table("companies").folders
    )


def test_sync_counts_canonical_batch_in_one_scan(syncable, scans_of):
    syncable.run(warehouse.full_sync_run, tables=["companies"])
    # One scan computes the counts; the other two find the affected IDs and run the merge.
    assert scans_of("canonical/companies") == 3
    assert scans_of("quarantine/companies") == 1


def test_sync_counts_handle_duplicates_nulls_and_tenants_with_only_rejected_rows(site):
    late_company = make_raw_record("companies", 1, 1, {"name": "Late"})
    stale_ticket = make_raw_ticket("1", 1, "late")
    duplicate_keys = [("a", "1"), ("a", "idle"), ("a", None), ("b", "1")]
    site.put(
        tenant_services=[make_psa_service("a"), make_psa_service("b")],
        raw_records=[
            late_company,
            late_company,
            make_raw_record("companies", 2, 1, {"name": "New"}),
            make_raw_record("companies", 2, 1, {"name": "Nobody's"}, tenant_id=None),
            make_raw_record("companies", None, 1, {"name": "No id"}, tenant_id="b"),
            make_raw_record("companies", 3, 1, payload=None, tenant_id="b"),
        ],
        raw_tickets=[
            stale_ticket,
            stale_ticket,
            *(
                make_raw_ticket(key, day, f"day {day}")
                for key in "234"
                for day in (4, 5)
            ),
        ],
        companies=[
            make_warehouse_row(key, day, tenant_id=tenant)
            for tenant, key in duplicate_keys
            for day in (2, 3)
        ],
        tickets=[
            version("1", 1, until=2),
            version("1", 2),
            version("1", 3),
            version("2", 1),
            version("3", 1, until=2),
            version("4", 1, is_current=None),
            version("idle", 1),
            version(None, 1),
        ],
    )
    assert collect_sorted_rows(
        site.run(warehouse.full_sync_run, tables=[*TABLES, "contacts"])
    ) == [
        ("a", "companies", 3, 0, 1, 0, 1, 3),
        ("a", "tickets", 8, 0, 2, 1, 1, 5),
        ("b", "companies", 2, 2, 0, 0, 0, 1),
    ]
    assert site.lake.read("companies", "a").filter("id = 'idle'").count() == 1
    assert site.lake.read("companies", "b").count() == 2


@pytest.mark.parametrize("table", ["quarantine/tickets", "out/tickets", "sync_counts"])
def test_resumed_full_sync_matches_uninterrupted_run(syncable, stop_before, table):
    stop_before(table)
    with pytest.raises(SimulatedCrash):
        syncable.run(warehouse.full_sync_run, tables=TABLES)
    resumed_df = syncable.run(warehouse.full_sync_run, tables=TABLES, now=june(33))

    lake = syncable.lake
    assert collect_sorted_rows(resumed_df) == EXPECTED_SYNC_COUNTS
    assert (
        collect_sorted_rows(lake.read("tickets"), *TICKET_COLUMNS) == EXPECTED_TICKETS
    )
    assert (
        lake.read("canonical/tickets").count()
        == lake.read("quarantine/tickets").count()
        == 1
    )
    run_log = run_history(lake, "sync")
    assert [entry["status"] for entry in run_log] == [
        "running",
        "failed",
        "running",
        "completed",
    ]
    assert run_log[-1]["counts"]["inserted"] == 2


def test_ingest_commits_watermarks_after_records_and_resumes_without_duplicates(
    site, stop_before
):
    records = [make_raw_record("companies", day, day) for day in (4, 5, 6, 7)]
    site.put(
        tenant_services=[make_psa_service(watermark=june(5))],
        raw_records=records + records,
    )
    stop_before("sync_watermarks")
    with pytest.raises(SimulatedCrash):
        site.run(raw_zone.raw_zone_ingest)
    assert not site.lake.has("sync_watermarks")

    site.put(raw_records=[make_raw_record("companies", 8, 8)])
    resumed_df = site.run(raw_zone.raw_zone_ingest).filter("table_name = 'companies'")
    assert collect_sorted_rows(
        resumed_df, "records_seen", "records_written", "new_watermark"
    ) == [(5, 3, june(8))]
    rerun_df = site.run(raw_zone.raw_zone_ingest).filter("table_name = 'companies'")
    assert collect_sorted_rows(rerun_df, "records_written", "new_watermark") == [
        (0, june(8))
    ]
    assert collect_sorted_rows(site.lake.read("raw_zone"), "changed_at") == [
        (june(d),) for d in (6, 7, 8)
    ]


def test_ingest_respects_max_records_per_file(site):
    site.put(
        tenant_services=[make_psa_service()],
        raw_records=[make_raw_record("contacts", n, 1) for n in range(5)],
    )
    lake = Lake(site.spark, site.data_dir, site.out_dir, max_records_per_file=2)
    ingest(lake, [lake.raw_records()])
    files = [
        file.removeprefix("file://") for file in lake.read("raw_zone").inputFiles()
    ]
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, 2, 2]
    assert all(
        "/tenant_id=a/service=psa/table_name=contacts/" in file for file in files
    )


def test_incremental_sync_loads_records_ingested_by_failed_run(site, stop_before):
    site.put(
        tenant_services=[make_psa_service()],
        raw_records=[make_raw_record("companies", 1, 1, {"name": "A"})],
    )
    stop_before("out/companies")
    with pytest.raises(SimulatedCrash):
        site.run(warehouse.incremental_sync_run)
    site.put(raw_records=[make_raw_record("companies", 2, 2, {"name": "B"})])
    assert collect_sorted_rows(
        site.run(warehouse.incremental_sync_run), "raw_rows", "live_ids"
    ) == [(1, 2)]
    assert collect_sorted_rows(site.lake.read("companies"), "company_name") == [
        ("A",),
        ("B",),
    ]


def test_records_with_invalid_timestamps_load_to_canonical_zone_but_not_warehouse(site):
    invalid_timestamp_body = {"firstName": "Ulo", "_info": {"lastUpdated": "soon"}}
    site.put(
        raw_records=[
            make_raw_record("contacts", 1, 1, invalid_timestamp_body),
            make_raw_record("contacts", 2, 1, {"firstName": ""}),
        ]
    )
    assert collect_sorted_rows(site.run(canonical.transform_contacts), "id") == [
        ("1",),
        ("2",),
    ]
    metadata_columns = ["canonical_table", "source_table", "ingestion_timestamp"]
    canonical_df = site.lake.read("canonical/contacts")
    assert set(collect_sorted_rows(canonical_df, *metadata_columns)) == {
        ("contacts", "company/contacts", NOW)
    }
    assert collect_sorted_rows(site.run(warehouse.load_canonical_contacts), "id") == [
        ("2",)
    ]


def test_append_load_is_idempotent_and_reports_schema_differences(site):
    site.put(
        contacts=[make_warehouse_row("1", 1, first_name="Stored")],
        raw_records=[make_raw_record("contacts", 1, 2, {"firstName": "Fetched"})],
    )
    for _ in range(2):
        site.run(warehouse.append_load_contacts)
        assert collect_sorted_rows(site.lake.read("contacts"), "first_name") == [
            ("Fetched",),
            ("Stored",),
        ]
    column_report = run_history(site.lake, "append")[-1]["counts"]
    assert (
        "default_email_address" in column_report["dropped_columns"]
        and not column_report["missing_columns"]
    )


def test_ticket_scd2_merge_is_idempotent(syncable):
    for updated, skipped in ((1, 0), (0, 1)):
        merged_df = syncable.run(warehouse.merge_tickets_type2)
        assert collect_sorted_rows(merged_df, *TICKET_COLUMNS) == EXPECTED_TICKETS
        counts_df = syncable.lake.read("load_counts/tickets")
        assert collect_sorted_rows(counts_df, "inserted", "updated", "skipped") == [
            (0, updated, skipped)
        ]


@pytest.mark.parametrize(
    "plan", [canonical.transform_companies, canonical.transform_tickets]
)
def test_canonical_hash_is_unique_per_distinct_row(spark, sample_dir, plan):
    rows = collect_sorted_rows(plan(spark, sample_dir).drop("record_seq"))
    assert all(re.fullmatch("[0-9a-f]{32}", row[-1]) for row in rows)
    assert (
        len(set(rows))
        == len({row[-1] for row in rows})
        == len({row[:-1] for row in rows})
    )
    assert len(set(rows)) < len(rows)


def test_record_hash_ignores_timestamp_format_source_file_and_unmapped_columns(site):
    ignored_changes = {
        "_info": {"lastupdated": "06/02/2025 00:00:00"},
        "file_key": "b",
        "tags": ["x"],
    }
    raw_tickets = [
        make_raw_ticket("1", 2, "a"),
        make_raw_ticket("1", 2, "a", **ignored_changes),
        make_raw_ticket("1", 2, "b"),
    ]
    site.put(raw_tickets=raw_tickets)
    changes_df = history.ticket_change_detection(site.spark, site.data_dir)
    _, change_types, hashes = zip(
        *collect_sorted_rows(changes_df, "record_seq", "change_type", "record_hash")
    )
    assert change_types == ("new", "identical", "changed")
    assert hashes[0] == hashes[1] != hashes[2]
