"""Test that loading pending batches runs each expensive step once and matches daily loads."""

from pathlib import Path

import pyarrow.parquet as pq

from deskmill.operators import scd
from deskmill.operators.schema import LEGACY_HISTORY_COLUMNS
from deskmill.plans import warehouse
from deskmill.runtime import materialize
from deskmill.sources import files
from tests import builders
from tests.builders import (
    NOW,
    make_arrow_table,
    make_df,
    june,
    make_raw_record,
    make_raw_ticket,
    collect_sorted_rows,
    version,
)

BASE_SCHEMA = (
    "tenant_id string, id string, last_updated timestamp, row_seq bigint, text string"
)
HISTORY_SCHEMA = f"""{BASE_SCHEMA}, effective_date timestamp, expiration_date timestamp, is_current boolean,
              record_version int"""


def make_row(day, text, **overrides):
    return {
        "tenant_id": "a",
        "id": "1",
        "last_updated": june(day),
        "text": text,
    } | overrides


def batches(spark, schema, *record_specs):
    records = [
        make_row(day, text, batch=batch, record_seq=record_seq)
        for record_seq, (batch, day, text) in enumerate(record_specs)
    ]
    return make_df(spark, f"{schema}, record_seq bigint, batch int", records)


def make_two_tenant_zone(site):
    zone = site.lake.table("zone", ["tenant_id"])
    rows = [make_row(1, str(i), tenant_id=tenant) for tenant in "ab" for i in range(20)]
    zone.append(make_df(site.spark, BASE_SCHEMA, rows))
    return zone


def test_merge_decisions_are_computed_once_for_counts_and_merge(site, monkeypatch):
    calls, original_action = [], scd._action
    monkeypatch.setattr(
        scd, "_action", lambda *args: calls.append(args) or original_action(*args)
    )
    raw_tickets = [
        make_raw_ticket("1", day, f"day {day}", fetched_at=june(day)) for day in (1, 2)
    ]
    site.put(raw_records=[], raw_tickets=raw_tickets, tickets=[])
    load_counts_df = site.run(warehouse.load_pending_batches, tables=["tickets"])
    assert collect_sorted_rows(load_counts_df, "inserted", "updated") == [
        (0, 1),
        (1, 0),
    ]
    history = collect_sorted_rows(
        site.lake.read("tickets"), "record_version", "summary", "is_current"
    )
    assert history == [(1, "day 1", False), (2, "day 2", True)]
    assert len(calls) == 1


def test_tenants_active_ids_and_version_numbers_need_no_extra_scans(site, scans_of):
    site.put(
        raw_records=[make_raw_record("companies", 1, 2, {"name": "New"})],
        raw_tickets=[make_raw_ticket("1", 2, "new")],
        companies=[builders.make_warehouse_row("1", 1)],
        tickets=[version("1", 1)],
    )
    site.run(warehouse.load_pending_batches, tables=["companies", "tickets"])
    folders = [
        "canonical/companies",
        "canonical/tickets",
        "companies.parquet",
        "tickets.parquet",
    ]
    assert list(map(scans_of, folders)) == [5, 5, 4, 5]


def test_edge_case_rows_do_not_inflate_active_ids_or_break_version_numbers(site):
    duplicate_ticket = make_raw_ticket("twice", 5, "new", fetched_at=june(10))
    site.put(
        raw_records=[],
        raw_tickets=[
            duplicate_ticket,
            duplicate_ticket,
            make_raw_ticket("twice", 6, "newer", fetched_at=june(11)),
            make_raw_ticket("closed", 5, "reopened", fetched_at=june(11)),
            make_raw_ticket("dayless", 5, "new", fetched_at=None),
            make_raw_ticket("dayless and new", 5, "new", fetched_at=None),
            make_raw_ticket("twice", 5, "new", fetched_at=june(10), tenant_id=None),
        ],
        tickets=[
            version("twice", 1),
            version("twice", 2, record_version=2),
            version("closed", 1, until=2, record_version=7),
            version("dayless", 1, record_version=None),
            version("idle", 1, last_updated=None),
            version("idle and closed", 1, until=2),
            version("unflagged", 1, is_current=None),
            version(None, 1),
            version("idle", 1, tenant_id=None),
            version("idle", 1, tenant_id="b"),
        ],
    )
    load_counts_df = site.run(
        warehouse.load_pending_batches, tables=["tickets", "contacts"]
    )
    assert collect_sorted_rows(load_counts_df.drop("table_name")) == [
        ("", june(10).date(), 1, 1, 0, 0, 1),
        ("a", june(10).date(), 1, 0, 1, 0, 3),
        ("a", june(11).date(), 2, 1, 1, 0, 4),
    ]
    new_versions_df = site.lake.read("tickets", "a").filter("row_seq IS NULL")
    assert collect_sorted_rows(new_versions_df, "id", "record_version") == [
        ("closed", 8),
        ("dayless", 1),
        ("dayless and new", 1),
        ("twice", 3),
        ("twice", 4),
    ]


def test_history_without_record_version_continues_at_version_two(site):
    unversioned_table = make_arrow_table(
        "tickets", [version("1", 1, summary="old")]
    ).drop("record_version")
    legacy_table = unversioned_table.rename_columns(
        {new: old for old, new in LEGACY_HISTORY_COLUMNS.items()}
    )
    site.put(
        raw_records=[],
        raw_tickets=[make_raw_ticket("1", 2, "new")],
        tickets=legacy_table,
    )
    site.run(warehouse.load_pending_batches, tables=["tickets"])
    history = collect_sorted_rows(
        site.lake.read("tickets"), "record_version", "summary", "is_current"
    )
    assert history == [(1, "old", False), (2, "new", True)]


def test_valid_files_are_read_without_materializing_their_rows(site, monkeypatch):
    zone = make_two_tenant_zone(site)
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(files, "materialize", materialize_spy)
    valid_df, unreadable_df = zone.salvage(zone.folders)
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(zone.read())
    assert collect_sorted_rows(unreadable_df) == []
    assert sum(df.count() for df in materialized_dfs) <= len(zone.folders)


def test_detects_corruption_limited_to_last_column(site):
    zone = make_two_tenant_zone(site)
    (file,) = Path(zone.path).glob("*/tenant_id=b/*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    # Simulate corruption. Clear the checksum file so that only decoding can detect it.
    file.with_name(f".{file.name}.crc").write_bytes(b"")
    with file.open("r+b") as stream:
        stream.seek(row_group.column(row_group.num_columns - 1).data_page_offset)
        stream.write(b"\xff" * 24)
    valid_df, unreadable_df = zone.salvage(zone.folders)
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(
        zone.read_partitions(["a"])
    )
    assert collect_sorted_rows(unreadable_df, "problem") == [(files.FILE_CORRUPT,)]


def test_timestamp_tie_keeps_last_record_of_first_batch(spark):
    incoming_df = batches(
        spark,
        BASE_SCHEMA,
        (1, 2, "draft"),
        (1, 2, "kept"),
        (2, 2, "tie"),
        (3, 1, "late"),
    )
    merged_df = scd.merge_batches(
        make_df(spark, BASE_SCHEMA, [make_row(1, "old")]), incoming_df, [], NOW
    )
    assert collect_sorted_rows(merged_df, "text", "action") == [("kept", "updated")]


def test_merge_ignores_decisions_for_other_tracked_columns_and_orders_null_batch_first(
    spark,
):
    existing_df = make_df(
        spark, HISTORY_SCHEMA, [make_row(1, "old", is_current=True, record_version=4)]
    )
    incoming_df = batches(
        spark, HISTORY_SCHEMA, (None, 1, "edited"), (1, 2, "new"), (1, 2, "new")
    )
    timestamp_only_decisions = scd.compute_merge_decisions(existing_df, incoming_df, [])
    merged_df = scd.merge_batches(
        existing_df, incoming_df, ["text"], NOW, timestamp_only_decisions
    )
    history = collect_sorted_rows(merged_df, "record_version", "text", "is_current")
    assert history == [(4, "old", False), (5, "edited", False), (6, "new", True)]
