"""Test that the canonical stream routes records to their target tables and processes each exactly once."""

import pyarrow as pa
import pyarrow.parquet as pq

from deskmill.plans import streams
from deskmill.streaming import canonical
from tests.builders import june, make_raw_record, collect_sorted_rows


def make_company(entity_id, **overrides):
    return make_raw_record("companies", entity_id, 1, {"name": "Made up"}, **overrides)


def test_each_table_scans_only_files_with_its_records(site, monkeypatch):
    rows_scanned = {}
    original_stamped = canonical.stamped

    def spy_stamped(feeds, table, now):
        (feed,) = feeds
        feed.collect()
        scan = feed._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned[table.name] = scan.metrics().apply("numOutputRows").value()
        return original_stamped(feeds, table, now)

    monkeypatch.setattr(canonical, "stamped", spy_stamped)
    contact = make_raw_record("contacts", 1, 1, {"firstName": "Made up"})
    site.put(
        raw_records=[
            make_company(1),
            contact,
            make_company(2),
            make_company(3, endpoint="unknown"),
        ]
    )
    site.run(streams.stream_canonical_transform)
    assert rows_scanned == {
        "companies": 2,
        "contacts": 1,
        "tickets": 0,
        "time_entries": 0,
    }
    assert site.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_edge_case_records_are_deduplicated_across_tables(site):
    duplicate = make_company(1, record_seq=1)
    records = [
        duplicate,
        duplicate,
        make_raw_record(
            "contacts", 1, 1, {"firstName": "Made up"}, record_seq=1, fetched_at=june(1)
        ),
        make_company(2, record_seq=2, payload=None),
        make_company(3, record_seq=3, endpoint="unknown"),
        make_company(4, record_seq=4, service=None),
        make_company(5, record_seq=5, service=None, endpoint=""),
        make_company(6, record_seq=None),
        make_company(6, record_seq=None),
    ]
    for batch in (records, [duplicate]):
        site.put(raw_records=batch)
        outcomes_df = site.run(streams.stream_canonical_transform)
        assert collect_sorted_rows(
            outcomes_df, "record_seq", "outcome", "canonical_table", "id"
        ) == [
            (None, "written", "companies", "6"),
            (1, "written", "companies", "1"),
            (2, "rejected", "companies", None),
            (3, "unmapped", None, None),
            (5, "unmapped", None, None),
        ]


def test_source_mapped_to_two_tables_is_written_to_both(site):
    path = f"{site.data_dir}/field_mappings.parquet"
    mappings = pq.read_table(path)
    company_mappings = [
        row for row in mappings.to_pylist() if row["canonical_table"] == "companies"
    ]
    account_mappings = [
        row | {"canonical_table": "accounts"} for row in company_mappings
    ]
    pq.write_table(
        pa.Table.from_pylist(company_mappings + account_mappings, mappings.schema), path
    )
    site.put(raw_records=[make_company(1)])
    outcomes_df = site.run(streams.stream_canonical_transform)
    assert collect_sorted_rows(outcomes_df, "canonical_table", "id") == [
        ("accounts", "1"),
        ("companies", "1"),
    ]
