"""Tests for schema changes, maintenance, migration and backfills, including reruns."""

import json
from pathlib import Path

import pytest

from deskmill.jobs import backfill as backfill_job
from deskmill.jobs import migration
from deskmill.jobs.maintenance import compact_table, maintain_history
from deskmill.jobs.runs import run_history
from deskmill.plans import backfill, history, warehouse
from deskmill.plans.catalog import PLANS
from deskmill.sources.layout import PERIOD_COLUMN, assign_storage_periods
from tests.builders import (
    NOW,
    SimulatedCrash,
    make_time_entry,
    make_df,
    june,
    make_psa_service,
    make_raw_record,
    collect_sorted_rows,
    make_warehouse_row,
    version,
)


@pytest.fixture
def stocked(site):
    rows = [
        make_warehouse_row("1", 1),
        make_warehouse_row("1", 2),
        make_warehouse_row("1", 1, tenant_id="a-it"),
    ]
    tickets = [version("1", 1, 2), version("1", 2), version("1", 1, tenant_id="a-it")]
    site.put(companies=rows, contacts=rows, time_entries=rows, tickets=tickets)
    return site


def test_tables_are_only_recreated_on_request(site):
    initial_result = collect_sorted_rows(site.run(warehouse.schema_init))
    assert collect_sorted_rows(site.run(warehouse.schema_init)) == initial_result
    assert PLANS["dashboard_summary"](site.spark, site.out_dir).isEmpty()

    site.put(raw_records=[make_raw_record("companies", 1, 1, {"name": "Kept"})])
    site.run(warehouse.merge_companies_type1)
    site.run(warehouse.schema_init)
    assert collect_sorted_rows(
        site.spark.table("companies_current"), "company_name"
    ) == [("Kept",)]
    assert (
        collect_sorted_rows(site.run(warehouse.schema_init, recreate=True))
        == initial_result
    )
    assert site.spark.table("companies_current").isEmpty()


def test_schema_evolution_is_idempotent(stocked):
    added_columns_df = stocked.run(warehouse.schema_evolve).filter(
        "column_state = 'added'"
    )
    assert ("number_of_employees", "bigint") in collect_sorted_rows(
        added_columns_df, "column_name", "added_type"
    )
    assert (
        collect_sorted_rows(stocked.lake.read("companies"), "annual_revenue")
        == [(None,)] * 3
    )
    assert set(
        collect_sorted_rows(stocked.run(warehouse.schema_evolve), "was_synchronized")
    ) == {(True,)}


def test_maintenance_rewrites_only_affected_tenants_and_is_idempotent(site):
    expired_version = version("2", -4000, -3000)
    site.put(
        tickets=[
            version("1", 1),
            version("1", 2),
            expired_version,
            version("1", 1, tenant_id="ok"),
        ]
    )
    table = site.lake.adopt("tickets")
    unaffected_folders = [folder for folder in table.folders if "=ok/" in folder]

    first_run_actions = collect_sorted_rows(
        site.run(history.scd_maintenance), "tenant_id", "action"
    )
    assert first_run_actions == [("a", "kept"), ("a", "overlap_closed"), ("ok", "kept")]
    assert unaffected_folders and set(unaffected_folders) < set(table.folders)
    assert run_history(site.lake, "maintenance")[-1]["counts"]["deleted_rows"] == 1
    totals_df = site.lake.read("maintenance/tickets/statistics").filter(
        "breakdown = 'total'"
    )
    assert collect_sorted_rows(totals_df, "total_records", "current_records") == [
        (3, 2)
    ]

    version_after_repair = table.version
    assert (
        collect_sorted_rows(site.run(history.scd_maintenance), "action")
        == [("kept",)] * 3
    )
    assert table.version == version_after_repair


def test_maintenance_respects_table_scd_type(stocked):
    assert maintain_history(stocked.lake, "companies", NOW).count() == 3
    assert not stocked.lake.table("companies").exists
    with pytest.raises(ValueError, match="holds a history"):
        compact_table(stocked.lake, "tickets")


def test_migration_resumes_after_crash_during_source_deletion(stocked, stop_before):
    stop_before("out/tickets", skip=1)
    with pytest.raises(SimulatedCrash):
        stocked.run(warehouse.tenant_migration, tenant="a")
    report_df = stocked.run(warehouse.tenant_migration, tenant="a")
    assert set(collect_sorted_rows(report_df.drop("table_name"))) == {
        (3, 2, 1, june(2), 1, 1, True)
    }
    assert collect_sorted_rows(
        stocked.lake.warehouse_table("tickets").read(), "tenant_id"
    ) == [("a-it",)]

    shared_table = stocked.lake.warehouse_table("contacts")
    shared_table.append(
        assign_storage_periods(
            make_df(stocked.spark, "contacts", [make_warehouse_row("late", 3)]),
            "contacts",
        )
    )
    with pytest.raises(migration.MigrationError, match="new rows"):
        migration.migrate_tenant(stocked.lake, "a", ["contacts"])


def test_migration_keeps_source_rows_when_copy_verification_fails(stocked, monkeypatch):
    df = stocked.lake.read("companies")
    assert migration.same_rows(df, df) and not migration.same_rows(df, df.union(df))

    monkeypatch.setattr(
        migration, "same_rows", lambda left, _: "summary" not in left.columns
    )
    with pytest.raises(migration.MigrationError):
        stocked.run(warehouse.tenant_migration, tenant="a")
    assert [df.count() for df in stocked.lake.warehouse().values()] == [3] * 4


def test_resumed_backfill_skips_completed_chunks(site, stop_before, monkeypatch):
    entry_days = [1, 10.5, 11, 25, 26, None]
    site.put(
        raw_records=[make_time_entry(n, 1, day) for n, day in enumerate(entry_days)]
    )
    job_options = {
        "tenant": "a",
        "service": "psa",
        "tables": ["time_entries"],
        "start": june(1),
    }
    job_options |= {"chunk_days": 10, "chunks_per_write": 1, "load": True}

    stop_before("progress/time_entries", skip=1)
    with pytest.raises(SimulatedCrash):
        site.run(backfill.backfill_run, now=june(26), **job_options)
    monkeypatch.setattr(
        backfill_job, "loadable_records", lambda *_: pytest.fail("parsed again")
    )
    resumed_df = site.run(backfill.backfill_run, now=NOW, **job_options)
    assert collect_sorted_rows(resumed_df) == [
        ("a", "psa", "time_entries", False, 3, 3, 4, 2, 2)
    ]
    assert site.lake.read("time_entries").count() == 4

    (backfill_dir,) = Path(site.out_dir, "backfills").iterdir()
    written_df = site.lake.read(f"backfills/{backfill_dir.name}/time_entries")
    assert collect_sorted_rows(written_df, "id", "chunk_number") == [
        ("0", 1),
        ("1", 1),
        ("2", 2),
        ("3", 3),
    ]
    assert len(list(backfill_dir.glob("time_entries/write=*"))) == 3
    (metadata_path,) = backfill_dir.glob("metadata/write=*/*.json")
    assert json.loads(metadata_path.read_text())["records_processed"] == 4


def test_backfill_job_is_created_once_and_retried_only_after_failure(site):
    site.put(
        tenant_services=[make_psa_service(created_at=june(30.5))], processing_jobs=[]
    )
    ((job_id,),) = collect_sorted_rows(site.run(backfill.backfill_detect), "job_id")
    assert site.run(backfill.backfill_detect).isEmpty()

    job_record = {
        "job_id": job_id,
        "tenant_id": "a",
        "service": "psa",
        "processing_mode": "backfill",
    }
    site.put(processing_jobs=[job_record | {"status": "failed"}])
    ((retry_id,),) = collect_sorted_rows(site.run(backfill.backfill_detect), "job_id")
    assert job_id and retry_id != job_id


def test_reprocessing_rewrites_only_affected_month_partitions(site):
    entry_day_by_id = {"tie": 5, "moves in": -10, "newer": 6, "far": -200}
    rows = [
        make_warehouse_row(entry_id, 9, date_entered=june(day), actual_hours=1)
        for entry_id, day in entry_day_by_id.items()
    ]
    records = [
        make_time_entry("tie", 9, 5, 2),
        make_time_entry("moves in", 10, 7, 3),
        make_time_entry("newer", 8, 6, 4),
    ]
    site.put(
        time_entries=rows, raw_records=[*records, make_time_entry("far", 20, -200, 5)]
    )

    for _ in range(2):
        site.run(backfill.backfill_reprocess_window)
        table = site.lake.warehouse_table("time_entries")
        hours = collect_sorted_rows(table.read(), "id", "actual_hours")
        assert hours == [("far", 1), ("moves in", 3), ("newer", 1), ("tie", 2)]
    unaffected_files = {
        file for file in table.read(1).inputFiles() if "period=20/" in file
    }
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())


def test_row_changes_month_partition_then_migrates_with_its_tenant(site):
    rows = [
        make_warehouse_row("1", 1, date_entered=june(-40), tenant_id=tenant)
        for tenant in "ab"
    ]
    site.put(time_entries=rows, raw_records=[make_time_entry(1, 2, -100)])
    site.run(backfill.backfill_reprocess_window)

    site.run(warehouse.merge_time_entries_type1)
    table = site.lake.warehouse_table("time_entries")
    assert collect_sorted_rows(table.read(), "tenant_id", PERIOD_COLUMN) == [
        ("a", "2025-02"),
        ("b", "2025-04"),
    ]
    migration.migrate_tenant(site.lake, "a", ["time_entries"])
    assert collect_sorted_rows(table.read(), "tenant_id") == [("b",)]
