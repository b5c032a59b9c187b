from datetime import timedelta

from deskmill.operators import scd
from deskmill.operators.repair import (
    expire_oldest_first,
    is_past_retention,
    repair_history,
)
from tests.builders import (
    NOW,
    make_df,
    june,
    collect_sorted_rows,
    make_warehouse_row,
    version,
)


def make_incoming_df(spark, table, rows):
    """Build incoming records from warehouse rows, using each row's `row_seq` as `record_seq`."""
    df = make_df(spark, table, rows)
    return df.selectExpr(
        "* EXCEPT (row_seq)", "row_seq AS record_seq", "bigint(NULL) row_seq"
    )


def test_type1_merge(spark):
    existing_rows = [
        make_warehouse_row("same", 5, city="stored"),
        make_warehouse_row("older", 5, city="stored"),
        make_warehouse_row("newer", 5, city="stored"),
        make_warehouse_row("quiet", 4, city="outdated"),
        make_warehouse_row("quiet", 5, city="stored"),
        make_warehouse_row("newer", 5, city="other tenant", tenant_id="b"),
    ]
    incoming_rows = [
        make_warehouse_row("same", 5, city="fetched"),
        make_warehouse_row("older", 4, city="fetched"),
        make_warehouse_row("newer", 6, city=None),
        make_warehouse_row("", 1, city="first copy"),
        make_warehouse_row("", 1, city="second copy"),
    ]
    merged_df = scd.merge_type1(
        make_df(spark, "companies", existing_rows),
        make_incoming_df(spark, "companies", incoming_rows),
    )
    assert collect_sorted_rows(merged_df, "tenant_id", "id", "city", "action") == [
        ("a", "", "second copy", "inserted"),
        ("a", "newer", None, "updated"),
        ("a", "older", "stored", "skipped"),
        ("a", "quiet", "stored", "untouched"),
        ("a", "same", "stored", "skipped"),
        ("b", "newer", "other tenant", "untouched"),
    ]


def test_type2_merge(spark):
    existing_rows = [
        version("busy", 1, 5, record_version=7),
        version("busy", 5, status="Open", record_version=3),
        version("same", 5, status="Open"),
        version("tied", 5, status="Open"),
    ]
    incoming_rows = [
        make_warehouse_row("busy", 4, status="Late"),
        make_warehouse_row("busy", 7, status="Closed"),
        make_warehouse_row("busy", 6, status="Waiting"),
        make_warehouse_row("same", 5, status="Open"),
        make_warehouse_row("tied", 5, status=None),
        make_warehouse_row("new", 2, status="Open"),
    ]
    merged_df = scd.merge_type2(
        make_df(spark, "tickets", existing_rows),
        make_incoming_df(spark, "tickets", incoming_rows),
        ["status", "last_updated"],
        NOW,
    )
    one_second_ago = NOW - timedelta(seconds=1)
    columns = [
        "id",
        "record_version",
        "status",
        "effective_date",
        "expiration_date",
        "action",
    ]
    assert collect_sorted_rows(merged_df, *columns) == [
        ("busy", 3, "Open", june(5), one_second_ago, "expired"),
        ("busy", 7, None, june(1), june(5), "untouched"),
        ("busy", 8, "Waiting", one_second_ago, NOW, "updated"),
        ("busy", 9, "Closed", NOW, None, "updated"),
        ("new", 1, "Open", NOW, None, "inserted"),
        ("same", 1, "Open", june(5), None, "untouched"),
        ("tied", 1, "Open", june(5), NOW, "expired"),
        ("tied", 2, None, NOW, None, "updated"),
    ]


def test_history_creates_one_version_per_change_including_reverts(spark):
    rows = [
        make_warehouse_row("t", day, status=status)
        for day, status in enumerate("AABBA", start=1)
    ]
    history_df = scd.build_history(
        make_incoming_df(spark, "tickets", rows[::-1] + rows), ["status"]
    )
    assert collect_sorted_rows(
        history_df, "record_version", "status", "effective_date", "expiration_date"
    ) == [
        (1, "A", june(1), june(3)),
        (2, "B", june(3), june(5)),
        (3, "A", june(5), None),
    ]


def test_repair_keeps_one_current_row_and_expires_other_versions(spark):
    rows = [
        version("t", 1, is_current=False),
        version("t", 2),
        version("t", 3),
        version("t", 3),
    ]
    repaired_df = repair_history(make_df(spark, "tickets", rows), NOW)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            repaired_df, "row_seq", "expiration_date", "action"
        )
    ] == [
        (NOW, "orphan_closed"),
        (NOW, "overlap_closed"),
        (NOW, "overlap_closed"),
        (None, "kept"),
    ]


def test_single_pass_expires_only_oldest_versions(spark):
    rows = [version("t", day) for day in (1, 2, 3)] + [
        version("tie", 1),
        version("tie", 1),
    ]
    repaired_df = expire_oldest_first(make_df(spark, "tickets", rows), NOW, passes=1)
    assert collect_sorted_rows(
        repaired_df.filter("is_current"), "id", "effective_date"
    ) == [
        ("t", june(2)),
        ("t", june(3)),
    ]


def test_retention_cutoff_is_computed_from_start_of_month(spark):
    cutoff = NOW.replace(year=2018)
    rows = [
        version("gone", 1, 2, expiration_date=cutoff - timedelta(seconds=1)),
        version("edge", 1, 2, expiration_date=cutoff),
        version("current", 1, expiration_date=cutoff.replace(year=2001)),
    ]
    past_retention_df = make_df(spark, "tickets", rows).filter(
        is_past_retention(NOW.replace(day=20))
    )
    assert collect_sorted_rows(past_retention_df, "id") == [("gone",)]
