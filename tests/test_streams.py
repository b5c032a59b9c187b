"""Test that streams match batch SQL over the full input, regardless of batching or restarts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deskmill.plans import browse, streams
from deskmill.streaming import canonical, entities
from tests.builders import (
    corrupt_last_row_group,
    make_df,
    june,
    make_raw_record,
    make_raw_ticket,
    collect_sorted_rows,
    make_warehouse_row,
)

# Stream name -> (input table, arrival order column, table at which to inject a failure).
STREAMS = {
    "stream_canonical_transform": ("raw_records", None, "record_outcomes"),
    "stream_upsert_contacts": ("raw_records", None, "out/contacts"),
    "stream_ticket_history": (
        "raw_tickets",
        "fetched_at",
        "live_history_counts/tickets",
    ),
    "stream_ticket_state": ("raw_tickets", None, "ticket_board"),
    "stream_metric_windows": ("metric_points", "received_at", "out/metric_windows"),
    "stream_error_alarm": ("app_logs", None, "out/error_alarms"),
    "stream_job_progress": ("chunk_results", None, "out/job_progress"),
}


def split_into_batches(
    table: pa.Table, table_name: str, order_col: str | None
) -> list[pa.Table]:
    """Split a table into two batches. For deduplicated inputs, the second replays some rows."""
    rows = table.to_pylist()
    random.Random(11).shuffle(rows)
    split_index = len(rows) // 2
    if order_col:
        rows.sort(key=lambda row: row[order_col])
        split_index = [row[order_col] for row in rows].index(
            rows[split_index][order_col]
        )
    duplicates = [] if table_name == "metric_points" else rows[:split_index:3]
    return [
        pa.Table.from_pylist(batch, table.schema)
        for batch in (rows[:split_index], rows[split_index:] + duplicates)
    ]


def test_state_recovers_from_failure_after_upsert(site, monkeypatch):
    original_upsert = entities.KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("made to fail")

    site.put(raw_tickets=[make_raw_ticket("1", 5, "s", fetched_at=june(6))])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(entities.KeyedTable, "upsert", upsert_then_fail)
        site.run(streams.stream_ticket_state)
    site.put(raw_tickets=[make_raw_ticket("1", 4, "s", fetched_at=june(7))])
    board_df = site.run(streams.stream_ticket_state)
    timestamp_columns = ["last_updated", "first_fetched", "last_fetched"]
    assert collect_sorted_rows(board_df, *timestamp_columns) == [
        (june(5), june(6), june(7))
    ]


def test_scd2_stream_with_interval_trigger_records_merge_counts(site):
    changes = [(2, "first"), (2, "first"), (1, "late"), (3, "second")]
    raw_tickets = [
        make_raw_ticket("1", *change, fetched_at=june(10 + n))
        for n, change in enumerate(changes)
    ]
    site.put(raw_tickets=raw_tickets)
    raw_stream = streams.label_nested_tickets(site.lake.stream("raw_tickets"))
    query = entities.start_scd2_history(
        site.lake, "tickets", raw_stream, every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = site.lake.read("live_history_counts/tickets")
    assert collect_sorted_rows(counts_df, "inserted", "versioned", "skipped") == [
        (1, 1, 2)
    ]
    assert collect_sorted_rows(
        site.lake.read("tickets").filter("is_current"), "summary"
    ) == [("second",)]
    other_tenant_keys_df = make_df(
        site.spark, "tenant_id string, id string", [{"tenant_id": "b", "id": "1"}]
    )
    assert (
        not entities.get_live_history_table(site.lake, "tickets")
        .read(other_tenant_keys_df)
        .inputFiles()
    )


def test_contact_upsert_updates_list_pages_without_reading_other_tenants(site):
    contact_fields = {"first_name": "Stored", "company_id": "5"}
    site.put(
        contacts=[
            make_warehouse_row("1", 1, **contact_fields),
            make_warehouse_row("1", 1, tenant_id="b", **contact_fields),
        ]
    )
    (tenant_b_file,) = Path(site.lake.adopt("contacts").path).glob(
        "*/tenant_id=b/*/*.parquet"
    )
    # Corrupt tenant b's file so that any micro-batch that reads it fails.
    corrupt_last_row_group(tenant_b_file)
    site.put(
        raw_records=[
            make_raw_record(
                "contacts", 1, 2, {"firstName": "Streamed", "company": {"id": 5}}
            )
        ]
    )
    site.run(streams.stream_upsert_contacts)
    contacts_df = browse.contact_list_pages(site.spark, site.out_dir, tenant="a")
    assert collect_sorted_rows(contacts_df, "first_name") == [("Streamed",)]


def test_stream_skips_corrupt_files_and_compacts_canonical_zone(site, monkeypatch):
    monkeypatch.setattr("deskmill.sources.table.FOLD_AFTER_WRITES", 1)
    for company_id in range(6):
        site.put(
            raw_records=[make_raw_record("companies", company_id, 1, {"name": "N"})]
        )
    files = sorted(Path(site.data_dir, "raw_records.parquet").iterdir())
    files[1].write_text("corrupted on purpose")
    corrupt_last_row_group(files[2])

    lake = site.lake
    for table_name in set(lake.mappings) - {"companies"}:
        del lake.mappings[table_name]
    query = canonical.start_canonical_transform(
        lake, lake.stream_files("raw_records", 1)
    )
    assert query.awaitTermination(timeout=300)
    assert collect_sorted_rows(lake.read("canonical/companies"), "id") == list(
        zip("0345")
    )
    assert lake.read("unreadable_files/stream").count() == 2
    assert len(lake.table("canonical/companies").folders) <= 2


def test_only_late_metric_points_are_quarantined(site):
    def make_metric_point(*minutes):
        event_time, received_at = (june(1 + minute / 1440) for minute in minutes)
        timestamps = {"ts": event_time, "received_at": received_at}
        return {"metric_name": "m", "metric_value": 1.0} | timestamps

    site.put(
        metric_points=[
            make_metric_point(60, 60),
            make_metric_point(120, 120),
            make_metric_point(9000, 120),
        ]
    )
    site.run(streams.stream_metric_windows)
    site.put(
        metric_points=[
            make_metric_point(60, 120),
            make_metric_point(59, 120),
            make_metric_point(9000, 130),
        ]
    )
    windows = collect_sorted_rows(
        site.run(streams.stream_metric_windows), "window_start", "sample_count"
    )
    assert [sample_count for _, sample_count in windows] == [2, 1, 2]
    assert site.lake.read("late_metric_points").count() == 1


def test_job_is_removed_from_progress_when_its_only_chunk_is_reassigned(site):
    base_attempt = {
        "chunk_id": "c",
        "status": "failed",
        "records_processed": 1,
        "ended_at": june(1),
    }
    for attempt_number, job_id in ((2, "first"), (3, "second"), (1, "first")):
        site.put(
            chunk_results=[base_attempt | {"attempt": attempt_number, "job_id": job_id}]
        )
    progress_df = site.run(streams.stream_job_progress, files_per_batch=1)
    assert len(site.lake.table("seen_attempts").folders) == 3
    assert collect_sorted_rows(progress_df, "job_id", "records_processed") == [
        ("second", 3)
    ]
