"""Test that older months share a partition only while it stays within the row limit."""

from datetime import UTC, datetime

import pytest

from deskmill.runtime import create_local_df
from deskmill.sources import layout
from deskmill.sources.layout import (
    PERIOD_COLUMN,
    assign_initial_storage_periods,
    assign_storage_periods,
)
from tests.builders import june, collect_sorted_rows


@pytest.fixture(autouse=True)
def share_three_rows(monkeypatch):
    monkeypatch.setattr(layout, "SHARED_PERIOD_ROWS", 3)


def parse_month_start(month):
    return month and datetime.strptime(month, "%Y-%m").replace(tzinfo=UTC)


def test_oversized_partitions_are_split_into_finer_periods(spark):
    cases = [
        ("small", "1999-12", "19"),
        ("small", "2019-03", "20"),
        ("small", "2024-12", "20"),
        ("small", "2025-04", "2025-04"),
        ("small", None, "undated"),
        ("large", "2019-03", "2019"),
        ("large", "2019-04", "2019"),
        *[("large", "2024-01", "2024-01")] * 3,
        ("large", "2024-02", "2024-02"),
        ("large", "2025-03", "2025"),
        ("large", "2025-06", "2025-06"),
    ]
    rows = [
        (n, tenant, parse_month_start(month), june(30))
        for n, (tenant, month, _) in enumerate(cases)
    ]
    schema = (
        "n int, tenant_id string, date_entered timestamp, ingestion_timestamp timestamp"
    )
    entries_df = create_local_df(spark, rows, schema)
    result_df = assign_initial_storage_periods(entries_df, "time_entries")
    expected = [(n, period) for n, (_, _, period) in enumerate(cases)]
    assert result_df.columns == [*entries_df.columns, PERIOD_COLUMN]
    assert sorted(collect_sorted_rows(result_df, "n", PERIOD_COLUMN)) == expected
    assert (
        sorted(
            collect_sorted_rows(
                assign_storage_periods(result_df, "time_entries"), "n", PERIOD_COLUMN
            )
        )
        == expected
    )


def test_oversized_closed_history_partition_is_split(spark):
    expirations = [
        ("small", "2019-03"),
        ("small", None),
        ("large", "2019-03"),
        ("large", None),
    ]
    expirations += [("large", "2024-01")] * 4
    rows = [(tenant, False, parse_month_start(month)) for tenant, month in expirations]
    schema = "tenant_id string, is_current boolean, expiration_date timestamp"
    result_df = assign_initial_storage_periods(
        create_local_df(spark, rows, schema), "tickets"
    )
    assert set(collect_sorted_rows(result_df, "tenant_id", PERIOD_COLUMN)) == {
        ("small", "closed"),
        ("large", "closed-2019"),
        ("large", "closed-2024-01"),
        ("large", "closed-undated"),
    }
