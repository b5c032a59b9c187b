"""Integrity checks and historical reports on the SCD Type 2 ticket history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import sum_or_zero
from deskmill.functions.times import (
    SECONDS_PER_HOUR,
    to_epoch_micros,
    start_of_day,
    seconds_between,
)
from deskmill.model import CLOSED_STATUS, ENTITY_KEY, TICKET_CHARGE_TYPE
from deskmill.operators.date_windows import MICROS_PER_DAY
from deskmill.operators.intervals import join_as_of, version_precedence
from deskmill.operators.latest import (
    insert_order,
    latest_by_key,
    get_live_rows,
    union_all,
)
from deskmill.operators.repair import RETENTION_YEARS, is_orphan, is_past_retention
from deskmill.operators.scd import VERSION_KEY
from deskmill.operators.sequences import with_window_measures, next_row, previous_row
from deskmill.operators.skew import KeyGroups

AUDITED_FIELDS = (
    "summary",
    "status",
    "priority",
    "company_id",
    "contact_id",
    "board_id",
    "team_id",
    "owner_id",
)


def check_integrity(
    history: DataFrame, now: datetime, retention_years: int = RETENTION_YEARS
) -> DataFrame:
    """Return issue counts, health status and the number of versions past retention per tenant."""
    row_checks = {
        "orphaned": is_orphan(),
        "future_effective": F.col("effective_date") > now,
        "invalid_ranges": F.col("expiration_date") <= F.col("effective_date"),
    }
    entity_counts = history.groupBy(*ENTITY_KEY).agg(
        F.count_if("is_current").alias("claims"),
        F.count_if(is_past_retention(now, retention_years)).alias("past_retention"),
        *[F.count_if(condition).alias(name) for name, condition in row_checks.items()],
    )
    issue_counts = {"overlapping_current": F.count_if(F.col("claims") > 1)}
    issue_counts |= {name: F.sum(name) for name in row_checks}
    total_issues = sum(issue_counts.values())
    return entity_counts.groupBy("tenant_id").agg(
        *[count.alias(name) for name, count in issue_counts.items()],
        total_issues.alias("total_issues"),
        F.when(total_issues == 0, "healthy")
        .otherwise("issues_found")
        .alias("health_status"),
        F.sum("past_retention").alias("past_retention"),
    )


def compute_statistics(history: DataFrame) -> DataFrame:
    """Count rows in `total`, by `tenant`, and by `version` number (current rows only)."""
    base_counts = history.groupBy("tenant_id", "record_version", "is_current").count()

    def build_breakdown(name: str, df: DataFrame, *keys: str) -> DataFrame:
        totals = df.groupBy(*keys).agg(
            sum_or_zero("count").alias("total_records"),
            sum_or_zero("count", F.col("is_current")).alias("current_records"),
        )
        return totals.withColumn("breakdown", F.lit(name))

    breakdowns = [
        build_breakdown("total", base_counts),
        build_breakdown("tenant", base_counts, "tenant_id"),
        # Filter after aggregating so that all three breakdowns share one scan and shuffle.
        build_breakdown("version", base_counts, "record_version")
        .filter("current_records > 0")
        .withColumn("total_records", F.col("current_records")),
    ]
    return union_all(breakdowns).select(
        "breakdown",
        "tenant_id",
        "record_version",
        "total_records",
        "current_records",
        (F.col("total_records") - F.col("current_records")).alias("historical_records"),
    )


def _with_previous_version(
    history: DataFrame, fields: Sequence[str], key_groups: KeyGroups
) -> DataFrame:
    """Deduplicate by entity and change time, and add the prior version's `fields` as `before`."""
    order_by = [insert_order(), "record_version"]
    versions = latest_by_key(key_groups.colocate(history), VERSION_KEY, order_by)
    return with_window_measures(
        versions, key_groups, ["last_updated"], before=previous_row(*fields)
    )


def field_changes(
    history: DataFrame, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Return an audit trail with one row per field that changed between consecutive versions."""
    version_pairs = _with_previous_version(
        history, fields, KeyGroups.measure(history, ENTITY_KEY)
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"before.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in fields
    ]
    field_values = version_pairs.filter("before IS NOT NULL").select(
        *ENTITY_KEY,
        F.col("last_updated").alias("changed_at"),
        F.inline(F.array(*comparisons)),
        F.col("last_updated_by").alias("changed_by"),
    )
    return field_values.filter("old_value IS DISTINCT FROM new_value")


def status_durations(history: DataFrame) -> DataFrame:
    """Aggregate time in each status. A ticket's last interval is open-ended and has no duration."""
    key_groups = KeyGroups.measure(history, ENTITY_KEY)
    versions = _with_previous_version(history, ["status"], key_groups)
    transitions = versions.filter(
        "before IS NULL OR before.status IS DISTINCT FROM status"
    )
    intervals = with_window_measures(
        transitions, key_groups, ["last_updated"], after=next_row("last_updated")
    )
    hours = seconds_between("last_updated", "after.last_updated") / SECONDS_PER_HOUR
    return intervals.groupBy("tenant_id", "status").agg(
        F.count(hours).alias("finished_stays"),
        F.count_if(hours.isNull()).alias("open_stays"),
        F.sum(hours).alias("total_hours"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


def entries_with_ticket_version(entries: DataFrame, tickets: DataFrame) -> DataFrame:
    """Join each time entry charged to a ticket with that ticket's version as of `time_start`."""
    ticket_entries = (
        get_live_rows(entries)
        .filter(F.col("charge_to_type") == TICKET_CHARGE_TYPE)
        .withColumns({"entry_id": F.col("id"), "id": F.col("charge_to_id")})
        .select("tenant_id", "entry_id", "id", "time_start", "actual_hours")
    )
    ticket_columns = ["record_version", "status", "priority", "owner_id"]
    return (
        join_as_of(ticket_entries, tickets, "time_start", ticket_columns)
        .select(
            *ticket_entries.columns,
            F.col("version").isNotNull().alias("matched"),
            "version.*",
        )
        .withColumnRenamed("id", "ticket_id")
    )


def daily_backlog(tickets: DataFrame, last_day: date, days: int = 90) -> DataFrame:
    """Count known, open and overdue tickets per tenant at the start of the last `days` days.

    To avoid cross joining tickets with days, each range in which a version is effective emits +1
    on its first day and -1 after its last. A running sum of these deltas gives the daily counts.
    """
    first_day = last_day - timedelta(days=days - 1)
    day_ranges = _effective_day_ranges(tickets, start_of_day(first_day), days)
    overdue_day = F.least(F.greatest("begins", "state.overdue_from"), "ends")
    counter_starts = {
        "known_tickets": F.col("begins"),
        "open_tickets": F.when(F.col("state.is_open"), F.col("begins")).otherwise(
            F.col("ends")
        ),
        "overdue_tickets": F.when(F.col("state.is_open"), overdue_day).otherwise(
            F.col("ends")
        ),
    }
    deltas = [
        F.struct(
            F.lit(name).alias("counter"), day.alias("day"), F.lit(delta).alias("change")
        )
        for name, start_day in counter_starts.items()
        for day, delta in ((start_day, 1), (F.col("ends"), -1))
    ]
    daily_deltas = (
        day_ranges.select("tenant_id", F.inline(F.array(*deltas)))
        .groupBy("tenant_id", "day")
        .agg(
            *[
                sum_or_zero("change", F.col("counter") == name).alias(name)
                for name in counter_starts
            ]
        )
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day")
    date_spine = tickets.select("tenant_id").distinct().select("tenant_id", day_offset)
    running_window = Window.partitionBy("tenant_id").orderBy("day")
    return (
        date_spine.join(daily_deltas, ["tenant_id", "day"], "left")
        .fillna(0)
        .select(
            "tenant_id",
            F.date_add(F.lit(first_day.isoformat()).cast("date"), "day").alias(
                "snapshot_day"
            ),
            *[F.sum(name).over(running_window).alias(name) for name in counter_starts],
        )
    )


def _effective_day_ranges(tickets: DataFrame, start: datetime, days: int) -> DataFrame:
    """Split tickets into day offset ranges [`begins`, `ends`) with the top-precedence `state`."""

    def ceil_day_offset(epoch_micros: Column) -> Column:
        day = F.coalesce(
            F.ceil((epoch_micros - to_epoch_micros(start)) / MICROS_PER_DAY),
            F.lit(days),
        )
        return F.least(F.greatest(day, F.lit(0)), F.lit(days)).cast("int")

    state = F.struct(
        version_precedence(),
        (~F.col("status").eqNullSafe(CLOSED_STATUS)).alias("is_open"),
        ceil_day_offset(to_epoch_micros("required_date") + 1).alias("overdue_from"),
    )
    # Keeping one state per (begins, ends) pair bounds each ticket's array to about
    # days * days / 2 elements, regardless of how many versions it has.
    spans = (
        tickets.groupBy(
            *ENTITY_KEY,
            ceil_day_offset(to_epoch_micros("effective_date")).alias("begins"),
            ceil_day_offset(to_epoch_micros("expiration_date")).alias("ends"),
        )
        .agg(F.max(state).alias("state"))
        .filter("begins < ends")
        .groupBy(*ENTITY_KEY)
        .agg(F.collect_list(F.struct("state", "begins", "ends")).alias("spans"))
        .withColumn("cuts", F.sort_array(F.array_union("spans.begins", "spans.ends")))
    )

    def build_range(day: Column, index: Column) -> Column:
        active_spans = F.filter(
            "spans", lambda span: (span["begins"] <= day) & (day < span["ends"])
        )
        return F.struct(
            day.alias("begins"),
            F.get("cuts", index + 1).alias("ends"),
            F.array_max(active_spans)["state"].alias("state"),
        )

    day_ranges = spans.select("tenant_id", F.inline(F.transform("cuts", build_range)))
    return day_ranges.filter("state IS NOT NULL")
