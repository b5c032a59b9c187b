import json
import os
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskmill.field_types import infer_type
from deskmill.mappings import Mappings
from deskmill.model import Source
from deskmill.plans import backfill, canonical, operations, raw_zone, warehouse
from deskmill.sources.files import read_files
from tests.builders import (
    NOW,
    make_arrow_table,
    corrupt_last_row_group,
    make_fetched_row,
    make_df,
    june,
    make_raw_record,
    collect_sorted_rows,
)

SCHEMA = "n bigint, name string"


def write_valid_and_corrupt_files(directory: Path) -> None:
    """Good files beside some that are corrupted on purpose."""
    (directory / "deep er").mkdir()
    pq.write_table(
        make_arrow_table(SCHEMA, [{"n": 1}]), directory / "deep er" / "one.PARQUET"
    )
    (directory / "object.json").write_text('{\n"n": 2, "name": "x"\n}')
    (directory / "array.txt").write_text('[{"n": 3}, {"n": 4}]')
    (directory / "cut.json").write_text('[{"n": 5}, {"n": ')
    (directory / "mistyped.json").write_text('[{"n": 6}, {"n": "seven"}]')
    (directory / "fake.parquet").write_text("not parquet at all")
    (directory / "tail.json").write_text('{"n": 7}\n{"n": 8}\n{"n": 9}')
    (directory / "closed.json").write_text('[{"n": 10}],[{"n": 11}]]}')
    large_table = make_arrow_table(
        SCHEMA, [{"n": n, "name": str(n)} for n in range(100, 10_100)]
    )
    pq.write_table(large_table, directory / "pages.parquet", row_group_size=5_000)
    corrupt_last_row_group(directory / "pages.parquet")


def test_reads_valid_files_and_reports_unreadable_files(spark, tmp_path):
    write_valid_and_corrupt_files(tmp_path)
    valid_df, unreadable_df = read_files(
        spark, [str(tmp_path), f"{tmp_path}/absent.json"], SCHEMA
    )
    assert collect_sorted_rows(valid_df, "n") == [(1,), (2,), (3,), (4,)]
    unreadable_names = sorted(Path(row.file).stem for row in unreadable_df.collect())
    assert unreadable_names == [
        "absent",
        "closed",
        "cut",
        "fake",
        "mistyped",
        "pages",
        "tail",
    ]


def test_reads_explicit_paths_and_glob_patterns(spark, tmp_path):
    write_valid_and_corrupt_files(tmp_path)
    result = read_files(
        spark, [f"{tmp_path}/object.json", f"{tmp_path}/*/one.*"], SCHEMA
    )
    assert collect_sorted_rows(result.rows, "n") == [(1,), (2,)]


def test_staging_loads_latest_batch_and_reports_unreadable_files(site, tmp_path):
    source_metadata = {"service": "psa", "endpoint": "x", "fetched_at": NOW.isoformat()}
    file_keys = [
        "2025-06-01T00:00:00_a",
        "2025-06-02T00:00:00_a",
        "2025-06-02T00:00:00_b",
        "undated",
    ]
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    records = [
        make_fetched_row(file_key=file_key, **source_metadata) for file_key in file_keys
    ]
    (landing_dir / "good.json").write_text(json.dumps(records))
    (landing_dir / "bad.parquet").write_text("corrupted on purpose")

    staged_df = site.run(raw_zone.load_latest_batch, sources=[str(landing_dir)])
    assert collect_sorted_rows(staged_df, "file_key", "batch_files") == [
        (file_keys[1], 2),
        (file_keys[2], 2),
    ]
    assert (
        site.lake.read("unreadable_files/staging").first().file.endswith("bad.parquet")
    )


def add_shop_service(site, **endpoint_options) -> None:
    """Add a `shop` service and a `plans` table defined only by JSON config files."""
    mapping = {
        "scd_type": "type_2",
        "field_types": {
            "id": "String",
            "seats": "Nullable(UInt16)",
            "renews": "Bool DEFAULT true",
            "last_updated": "DateTime",
        },
        "shop": {
            "v1/plans": {
                "last_updated": "meta.at",
                "id": "key",
                "seats": "n",
                "renews": None,
            }
        },
    }
    service = {
        "endpoints": {
            "v1/plans": {"enabled": True, "sync_frequency": "2h"} | endpoint_options
        },
        "backfill": {"lookback_days": 20, "chunk_size_days": 5},
    }
    for path, config in {
        "mappings/plans.json": mapping,
        "endpoints/shop.json": service,
    }.items():
        config_file = Path(site.data_dir, path)
        config_file.parent.mkdir()
        config_file.write_text(json.dumps(config, indent=2))
    site.put(tenant_services=[{"tenant_id": "a", "service": "shop", "enabled": True}])


def make_shop_plan(key: int, updated_at: str) -> dict:
    payload = json.dumps({"key": key, "n": "12.9", "meta": {"at": updated_at}})
    return make_fetched_row(service="shop", endpoint="v1/plans", payload=payload)


def test_new_table_and_service_require_only_config_files(site):
    add_shop_service(site, incremental_field="meta.at")
    site.put(raw_records=[make_shop_plan(7, "2025-06-02")])
    assert collect_sorted_rows(site.run(raw_zone.sync_plan), "sync_mode") == [("full",)]
    site.run(warehouse.incremental_sync_run)
    plans_df = site.lake.read("plans")
    assert plans_df.columns[:4] == ["id", "seats", "renews", "last_updated"]
    assert collect_sorted_rows(plans_df, *plans_df.columns[:4], "record_version") == [
        ("7", 12, True, june(2), 1)
    ]
    planned_syncs = collect_sorted_rows(
        site.run(raw_zone.sync_plan), "sync_mode", "watermark", "due_at"
    )
    assert planned_syncs == [("incremental", june(2), june(2 + 2 / 24))]
    assert backfill.backfill_plan(site.spark, site.data_dir).count() == 4

    site.put(
        raw_records=[make_shop_plan(8, "2025-06-03"), make_shop_plan(9, "2025-06-01")]
    )
    site.run(warehouse.incremental_sync_run)
    assert collect_sorted_rows(site.lake.read("plans"), "id") == [("7",), ("8",)]


def test_watermark_without_incremental_field_raises(site):
    site.put(raw_records=[make_shop_plan(7, "2025-06-02")])
    endpoints = [{"path": "v1/plans", "enabled": True, "last_updated": june(1)}]
    service = {
        "tenant_id": "a",
        "service": "shop",
        "enabled": True,
        "endpoints": endpoints,
    }
    site.put(tenant_services=[service])
    with pytest.raises(Exception, match="shop v1/plans needs an incremental_field"):
        site.run(raw_zone.raw_zone_ingest)


def test_history_with_legacy_column_names_is_migrated(site):
    schema = """tenant_id string, id string, is_current boolean,
                effective_start_date timestamp, effective_end_date timestamp"""
    sentinel_end_date = datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    row = {
        "tenant_id": "a",
        "effective_start_date": june(1),
        "effective_end_date": sentinel_end_date,
    }
    site.put(tickets=make_arrow_table(schema, [row]))
    migrated_df = site.lake.adopt("tickets").read()
    scd_columns = ["effective_date", "expiration_date", "record_version"]
    assert collect_sorted_rows(migrated_df, *scd_columns) == [(june(1), None, 1)]


@pytest.fixture
def raw_dir(tmp_path) -> Path:
    """Company files of differing shapes, one of them old and two corrupted on purpose."""
    root = tmp_path / "stored"
    tenant1_dir, tenant2_dir = (
        root / tenant / "raw" / "psa" / "companies" for tenant in ("dorvu labs", "b+c")
    )
    for directory in (tenant1_dir, tenant2_dir):
        directory.mkdir(parents=True)
    row = {"ID": 1, "id": "2", "name": "A", "status": {"name": "On"}}
    pq.write_table(
        make_arrow_table("ID bigint, name string", [row]), tenant1_dir / "1.parquet"
    )
    table_with_status = make_arrow_table(
        "id string, name string, status struct<name: string>", [row]
    )
    for name in ("2.parquet", "pages.parquet"):
        pq.write_table(table_with_status, tenant2_dir / name)
    corrupt_last_row_group(tenant2_dir / "pages.parquet")
    (tenant1_dir / "3.json").write_text('[{"id": 3.50, "name": "C"}, {"id": 4}]')
    (tenant1_dir / "tail.json").write_text(
        '{"id": 5, "name": "E"} {"id": 6, "name": "F"}'
    )
    (tenant1_dir / "old.json").write_text('{"id": 7, "name": "G"}')
    for file in root.rglob("*.*"):
        os.utime(file, (0, june(28 if file.stem == "old" else 30).timestamp()))
    return root


def test_transforms_recent_raw_files_and_reports_unreadable_files(site, raw_dir):
    report_df = site.run(
        canonical.file_transform_run, raw_dir=str(raw_dir), table="companies"
    )
    assert collect_sorted_rows(
        report_df, "file_key", "written_rows", "rejected_rows"
    ) == [
        ("b+c/raw/psa/companies/2.parquet", 1, 0),
        ("dorvu labs/raw/psa/companies/1.parquet", 1, 0),
        ("dorvu labs/raw/psa/companies/3.json", 1, 1),
    ]
    assert collect_sorted_rows(
        site.lake.read("canonical/companies"), "tenant_id", "id", "status"
    ) == [
        ("b+c", "2", "On"),
        ("dorvu labs", "1", None),
        ("dorvu labs", "3.50", None),
    ]
    unreadable_files = site.lake.read("unreadable_files/raw").collect()
    assert {Path(row.file).stem for row in unreadable_files} == {"pages", "tail"}


@pytest.mark.parametrize("stored", [True, False])
def test_transforms_completed_chunk_files_regardless_of_age(site, raw_dir, stored):
    old_key, missing_key = (
        f"dorvu labs/raw/psa/companies/{name}.json" for name in ("old", "absent")
    )
    records = [
        make_raw_record("companies", n, 1, {"name": "G"}, fetched_at=june(1))
        for n in (7, 8)
    ]
    chunk = {
        "chunk_id": "c",
        "attempt": 1,
        "status": "completed",
        "files_written": [old_key, missing_key],
    }
    site.put(
        chunk_results=[chunk],
        raw_records=[records[0] | {"file_key": old_key}, records[1]],
    )
    site.run(operations.chunk_completion_rollup)
    source_options = {
        "file_list": "files_to_transform",
        "raw_dir": str(raw_dir) if stored else None,
    }
    report_df = site.run(
        canonical.file_transform_run, table="companies", **source_options
    )
    assert collect_sorted_rows(report_df, "file_key", "outcome") == [
        (old_key, "written")
    ]
    assert collect_sorted_rows(site.lake.read("unreadable_files/raw")) == [
        (missing_key, "absent")
    ]
    assert collect_sorted_rows(site.lake.read("canonical/companies"), "id") == [("7",)]


def test_decimal_id_preserves_source_formatting(site):
    site.put(
        raw_records=[
            make_raw_record(
                "companies", 1, 1, payload='{"id": 12345678.5, "name": 1.50}'
            )
        ]
    )
    companies_df = site.run(canonical.transform_companies)
    assert collect_sorted_rows(companies_df, "id", "company_name") == [
        ("12345678.5", "1.50")
    ]


def test_string_only_mappings_produce_no_conversion_errors(spark, tmp_path):
    field = {
        "canonical_table": "companies",
        "canonical_field": "id",
        "source_path": "id",
    }
    mapping = field | {
        "service": "psa",
        "endpoint": "company/companies",
        "field_type": "String",
    }
    for name, row in {
        "field_mappings": mapping,
        "raw_records": make_raw_record("companies", 1, 1),
    }.items():
        pq.write_table(make_arrow_table(name, [row]), tmp_path / f"{name}.parquet")
    assert canonical.conform_errors(spark, str(tmp_path)).isEmpty()


def test_timestamp_type_is_inferred_only_from_name_suffix():
    assert (infer_type("date_acquired"), infer_type("acquired_date")) == (
        "string",
        "timestamp",
    )


def test_legacy_company_id_mapping_populates_id(spark):
    row = {
        "canonical_table": "companies",
        "service": "s",
        "endpoint": "e",
        "source_path": "key",
    }
    mappings_df = make_df(
        spark, "field_mappings", [row | {"canonical_field": "company_id"}]
    )
    mappings = Mappings.from_rows(mappings_df)
    assert mappings["companies"].paths[Source("s", "e")]["id"] == "key"
