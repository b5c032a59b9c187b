"""Plans that build, repair and query the SCD Type 2 ticket history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from deskmill.jobs.maintenance import (
    maintain_history,
    rebuild_history,
    repair_oldest_first,
)
from deskmill.model import ENTITY_KEY
from deskmill.operators.canonical import loadable_records
from deskmill.operators.intervals import snapshot_as_of
from deskmill.operators.repair import RETENTION_YEARS
from deskmill.operators.scd import detect_changes
from deskmill.plans import SNAPSHOT_TIME
from deskmill.reports import history
from deskmill.sources.lake import Lake

# Ticket columns included in returned results. The persisted tables contain all columns.
TICKET_OVERVIEW_COLUMNS = [
    "summary",
    "status",
    "priority",
    "company_id",
    "owner_id",
    "actual_hours",
]
VALIDITY_COLUMNS = ["effective_date", "expiration_date", "is_current"]

MID_JUNE = datetime(2025, 6, 15, tzinfo=timezone.utc)


def ticket_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run change detection on the fetched ticket records.

    Returns one row per record with its hash, classified as new, changed, identical or late relative
    to the latest state that arrived before it.
    """
    lake = Lake(spark, data_dir)
    return detect_changes(
        loadable_records([lake.raw_tickets()], lake.mappings["tickets"])
    )


def ticket_history_build(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ticket history from the raw feed alone, using source update timestamps.

    Returns one row per version, with no gaps or overlaps regardless of arrival order.
    """
    lake = Lake(spark, data_dir, out_dir)
    history_df = rebuild_history(lake, "tickets", [lake.raw_tickets()])
    return history_df.select(
        *ENTITY_KEY,
        "record_version",
        "record_seq",
        *TICKET_OVERVIEW_COLUMNS,
        *VALIDITY_COLUMNS,
    )


def scd_integrity(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check the integrity of each tenant's ticket history.

    Returns one row per tenant, counting tickets with multiple current rows, versions missing an
    expiration date, future effective dates and inverted date ranges.
    """
    return history.check_integrity(Lake(spark, data_dir).read("tickets"), now)


def scd_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts for tracking the growth of the ticket history.

    Returns current and historical row counts overall and per tenant, and current row counts per
    version number.
    """
    return history.compute_statistics(Lake(spark, data_dir).read("tickets"))


def scd_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    retention_years: int = RETENTION_YEARS,
) -> DataFrame:
    """Run routine maintenance on the ticket history.

    Closes open-ended historical versions, keeps one current row per ticket and drops versions past
    the retention period. Returns the retained rows with the `action` applied to each.
    """
    retained_df = maintain_history(
        Lake(spark, data_dir, out_dir), "tickets", now, retention_years
    )
    return retained_df.select(
        "row_seq", *ENTITY_KEY, "record_version", "status", *VALIDITY_COLUMNS, "action"
    )


def scd_overlap_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    passes: int | None = None,
) -> DataFrame:
    """Repair tickets with multiple current rows by expiring the oldest first.

    Returns the expired rows with the pass that expired each. Rows with the same effective date are
    expired together.
    """
    expired_df = repair_oldest_first(
        Lake(spark, data_dir, out_dir), "tickets", now, passes
    )
    return expired_df.select(
        "row_seq",
        *ENTITY_KEY,
        "effective_date",
        "expiration_date",
        "pass_no",
        "current_left",
    )


def tickets_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = MID_JUNE
) -> DataFrame:
    """Return a point-in-time snapshot of the tickets as of `moment`.

    Contains one row per ticket with a version valid at that time. `valid_rows` greater than 1
    indicates overlapping versions in the history.
    """
    value_columns = [
        "row_seq",
        "record_version",
        *TICKET_OVERVIEW_COLUMNS,
        "effective_date",
    ]
    return snapshot_as_of(Lake(spark, data_dir).read("tickets"), moment, value_columns)


def time_entries_ticket_at_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join time entries to their ticket's status, priority and owner as of the time of the work.

    Returns one row per live time entry linked to a ticket. `matched` is false if no version was
    valid at the entry's start time.
    """
    lake = Lake(spark, data_dir)
    return history.entries_with_ticket_version(
        lake.read("time_entries"), lake.read("tickets")
    )


def ticket_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail of who changed what on each ticket, and when.

    Returns one row per stored version and audited field that differs from the previous version.
    """
    return history.field_changes(Lake(spark, data_dir).read("tickets"))


def ticket_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long tickets spend in each status.

    Returns one row per tenant and status, with counts of completed and open intervals and the
    duration in hours of the completed ones.
    """
    return history.status_durations(Lake(spark, data_dir).read("tickets"))


def ticket_backlog_daily(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME, days: int = 90
) -> DataFrame:
    """Compute each tenant's daily ticket backlog.

    Returns one row per tenant and day, counting the tickets that were known, open and overdue at
    the start of that day.
    """
    end_date = now.astimezone(timezone.utc).date()
    return history.daily_backlog(Lake(spark, data_dir).read("tickets"), end_date, days)
