"""Test that consecutive jobs sharing a directory preserve each other's rows and minimize rewrites."""

from pathlib import Path

import pytest

from deskmill.plans import backfill, browse, canonical, dashboards, warehouse
from tests.builders import (
    SimulatedCrash,
    corrupt_last_row_group,
    make_time_entry,
    june,
    make_psa_service,
    make_raw_record,
    make_raw_ticket,
    collect_sorted_rows,
    make_warehouse_row,
    version,
)


def make_company(name, day, entity_id=1, **overrides):
    return make_raw_record("companies", entity_id, day, {"name": name}, **overrides)


def get_rewritten_partitions(site, table_name, plan):
    """Run the plan and return the table partitions that received new files."""
    table = site.lake.warehouse_table(table_name)
    existing_files = set(Path(table.path).rglob("*.parquet"))
    site.run(plan)
    new_files = set(Path(table.path).rglob("*.parquet")) - existing_files
    return {
        tuple(partition_dir.partition("=")[2] for partition_dir in file.parts[-3:-1])
        for file in new_files
    }


def test_schema_init_syncs_and_tenant_migration_in_shared_directory(site):
    def run_sync(**options):
        return site.run(warehouse.full_sync_run, tables=["companies"], **options)

    def concat_names(df):
        return "".join(name for (name,) in collect_sorted_rows(df, "company_name"))

    tenant_b_rows = [
        make_warehouse_row("1", day, tenant_id="b", company_name=name)
        for day, name in enumerate("xy", 1)
    ]
    site.put(companies=[make_warehouse_row("1", 1, company_name="A"), *tenant_b_rows])
    site.put(
        tenant_services=[make_psa_service("a"), make_psa_service("b")],
        raw_records=[make_company("B", 2)],
    )
    site.put(contacts=[], tickets=[], time_entries=[])
    site.run(warehouse.schema_init)
    assert concat_names(site.lake.read("companies")) == "Axy"

    run_sync(tenant="a")
    assert concat_names(site.spark.table("companies_current")) == "Bxy"
    site.put(raw_records=[make_company("C", 3)])
    run_sync(tenant="a")
    site.run(warehouse.tenant_migration, tenant="a")
    assert concat_names(site.spark.table("companies_current")) == "Cxy"

    site.put(
        raw_records=[
            make_company("D", 1, entity_id=2),
            make_company("z", 3, tenant_id="b"),
        ]
    )
    counts = collect_sorted_rows(
        run_sync(), "tenant_id", "inserted", "updated", "skipped", "live_ids"
    )
    assert counts == [("a", 1, 0, 1, 2), ("b", 0, 1, 0, 1)]
    assert concat_names(site.lake.warehouse_table("companies").read()) == "z"
    assert concat_names(site.lake.warehouse_table("companies", "a").read()) == "CD"
    assert concat_names(site.spark.table("companies_current")) == "CDz"

    dashboard_options = {"tenant": "a", "widgets": ["total_companies"]}
    assert collect_sorted_rows(
        dashboards.tenant_dashboard(site.spark, site.out_dir, **dashboard_options),
        "value",
    ) == [(2,)]
    result_df = browse.tenant_ticket_query(
        site.spark, site.out_dir, tenant="a", table="companies"
    )
    assert concat_names(result_df) == "CD"
    with pytest.raises(ValueError, match="a tenant is required"):
        dashboards.tenant_dashboard(site.spark, site.out_dir, tenant=None)


def test_incremental_sync_reads_both_feeds_and_ingests_each_file_once(site):
    site.put(
        tenant_services=[make_psa_service(watermark=june(1.5))],
        raw_records=[make_company("A", 2)],
    )
    site.put(
        raw_tickets=[
            make_raw_ticket("1", 2, "new"),
            make_raw_ticket("2", 1, "before the watermark"),
        ]
    )
    site.run(warehouse.incremental_sync_run)
    assert collect_sorted_rows(site.lake.read("tickets"), "summary") == [("new",)]
    assert site.lake.read("companies").count() == 1

    assert site.run(warehouse.incremental_sync_run).isEmpty()
    assert set(
        collect_sorted_rows(site.lake.read("ingest_report"), "records_seen")
    ) == {(0,)}


def test_merge_rewrites_only_changed_month_partitions(site):
    days_by_id = {"1": 5, "2": -10, "3": -40, "4": -400}
    rows = [
        make_warehouse_row(entry_id, 9, date_entered=june(day), actual_hours=1)
        for entry_id, day in days_by_id.items()
    ]
    site.put(time_entries=[*rows, rows[1] | {"tenant_id": "b"}])
    site.put(
        raw_records=[
            make_time_entry("2", 10, -10, hours=2),
            make_time_entry("3", 8, -40),
            make_time_entry("1", 9, 5, 3),
        ]
    )
    site.lake.adopt("time_entries")

    merge = warehouse.merge_time_entries_type1
    reprocess = backfill.backfill_reprocess_window
    assert get_rewritten_partitions(site, "time_entries", merge) == {("a", "2025-05")}
    assert get_rewritten_partitions(site, "time_entries", merge) == set()
    assert get_rewritten_partitions(site, "time_entries", reprocess) == {
        ("a", "2025-06")
    }
    hours = collect_sorted_rows(site.lake.read("time_entries"), "id", "actual_hours")
    assert hours == [("1", 3), ("2", 1), ("2", 2), ("3", 1), ("4", 1)]


def test_scd2_merge_does_not_rewrite_closed_history(site):
    common_fields = {"created_date": june(1), "summary": "old"}
    site.put(
        tickets=[
            version("1", 1, 2, **common_fields),
            version("1", 2, record_version=2, **common_fields),
        ]
    )
    site.put(raw_tickets=[make_raw_ticket("1", 3, "new", dateentered="2025-06-01")])
    site.lake.adopt("tickets")
    partitions = get_rewritten_partitions(
        site, "tickets", warehouse.merge_tickets_type2
    )
    assert partitions == {("a", "2025-06"), ("a", "closed-2025-07")}
    assert (
        get_rewritten_partitions(site, "tickets", warehouse.merge_tickets_type2)
        == set()
    )
    history = collect_sorted_rows(
        site.lake.read("tickets"), "record_version", "is_current"
    )
    assert history == [(1, False), (2, False), (3, True)]


def test_pending_batches_load_exactly_once_despite_crash_and_corrupt_file(
    site, stop_before
):
    def stage_file(file_key, *records):
        site.put(raw_records=[record | {"file_key": file_key} for record in records])
        site.run(canonical.file_transform_run, table="companies", files=[file_key])

    def load_batches(**options):
        batches_df = site.run(
            warehouse.load_pending_batches, tables=["companies"], **options
        )
        return collect_sorted_rows(
            batches_df, "tenant_id", "batch_rows", "inserted", "updated", "live_ids"
        )

    stage_file(
        "first",
        *(
            make_company("A", 1, tenant_id=tenant, fetched_at=june(2))
            for tenant in "abc"
        )
    )
    stage_file(
        "second",
        make_company("B", 2, fetched_at=june(3)),
        make_company("C", 1, 2, fetched_at=june(3)),
    )
    corrupt_last_row_group(
        *Path(site.out_dir).glob("canonical/companies/*/tenant_id=c/*.parquet")
    )
    assert load_batches(tenant="b") == [("b", 1, 1, 0, 1)]

    stop_before("loaded_batches/companies")
    with pytest.raises(SimulatedCrash):
        load_batches()
    stage_file("third", make_company("D", 3))
    assert load_batches() == [("a", 1, 0, 1, 2), ("a", 1, 1, 0, 1), ("a", 2, 1, 1, 2)]
    assert load_batches() == []
    assert collect_sorted_rows(site.lake.read("companies"), "company_name") == list(
        zip("ACD")
    )
    assert site.lake.read("unreadable_files/canonical/companies").count() == 1


def test_each_batch_that_changes_a_ticket_adds_one_version(site):
    updates = [
        (10, 1, "draft"),
        (10, 2, "a"),
        (11, 2, "b"),
        (12, 2, "b"),
        (13, 1, "late"),
    ]
    raw_tickets = [
        make_raw_ticket("1", update_day, summary, fetched_at=june(fetch_day))
        for fetch_day, update_day, summary in updates
    ]
    site.put(raw_records=[], raw_tickets=raw_tickets)
    batches_df = site.run(warehouse.load_pending_batches, tables=["tickets"])
    assert [row.skipped for row in batches_df.orderBy("batch_day").collect()] == [
        0,
        0,
        1,
        1,
    ]
    history = collect_sorted_rows(
        site.lake.read("tickets"), "record_version", "summary", "is_current"
    )
    assert history == [(1, "a", False), (2, "b", True)]


def test_interrupted_scd_migration_is_idempotent_and_later_loads_use_new_type(
    site, stop_before
):
    changes = [(1, "A"), (2, "loaded twice"), (2, "B")]
    site.put(
        companies=[
            make_warehouse_row("1", day, company_name=name) for day, name in changes
        ]
    )
    stop_before("out/companies")
    with pytest.raises(SimulatedCrash):
        site.run(warehouse.scd_type_migration, to_type_2=["companies"])
    for _ in range(2):
        migrated_df = site.run(warehouse.scd_type_migration, to_type_2=["companies"])
        destinations = collect_sorted_rows(migrated_df, "destination", "record_version")
        assert destinations == [("archive", None), ("table", 1), ("table", 2)]
    assert collect_sorted_rows(site.lake.read("archive/companies"), "company_name") == [
        ("loaded twice",)
    ]

    site.put(raw_records=[make_company("C", 3)])
    site.run(warehouse.merge_companies_type1)
    history = collect_sorted_rows(
        site.lake.read("companies"), "company_name", "record_version", "is_current"
    )
    assert history == [("A", 1, False), ("B", 2, False), ("C", 3, True)]
