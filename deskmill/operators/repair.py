"""Repair inconsistent SCD Type 2 history and identify versions past the retention period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.model import ENTITY_KEY
from deskmill.operators.intervals import version_precedence
from deskmill.operators.sequences import (
    group_max,
    group_size,
    with_window_measures,
    position,
)
from deskmill.operators.skew import KeyGroups
from deskmill.runtime import materialize

RETENTION_YEARS = 7


def is_orphan() -> Column:
    """Match non-current versions that have no expiration date."""
    return ~F.col("is_current") & F.col("expiration_date").isNull()


def is_past_retention(now: datetime, years: int = RETENTION_YEARS) -> Column:
    """Match versions that expired more than `years` years before the first of the current month."""
    cutoff = now.replace(year=now.year - years, day=1)
    return ~F.col("is_current") & F.coalesce(
        F.col("expiration_date") < cutoff, F.lit(False)
    )


def _expire_versions(history: DataFrame, condition: Column, now: datetime) -> DataFrame:
    return history.withColumns(
        {
            "is_current": F.col("is_current") & ~condition,
            "expiration_date": F.when(condition, now).otherwise(
                F.col("expiration_date")
            ),
        }
    )


def repair_history(history: DataFrame, now: datetime) -> DataFrame:
    """Expire orphaned versions and all but the latest current row per entity, as of `now`.

    Adds `action`: orphan_closed, overlap_closed or kept.
    """
    conflicts_df = (
        history.filter("is_current")
        .groupBy(*ENTITY_KEY)
        .agg(F.count("*").alias("claims"), F.max(version_precedence()).alias("winner"))
        .filter("claims > 1")
        .drop("claims")
    )
    is_superseded = F.col("is_current") & (version_precedence() < F.col("winner"))
    action = (
        F.when(is_orphan(), "orphan_closed")
        .when(is_superseded, "overlap_closed")
        .otherwise("kept")
    )
    classified_df = history.join(
        materialize(conflicts_df), ENTITY_KEY, "left"
    ).withColumn("action", action)
    return _expire_versions(classified_df, F.col("action") != "kept", now).select(
        *history.columns, "action"
    )


def expire_oldest_first(
    history: DataFrame, now: datetime, passes: int | None = None
) -> DataFrame:
    """Repair entities with multiple current rows conservatively, expiring the oldest in each pass.

    Rows tied on `effective_date` expire together, so a row's pass number is the rank of its date
    and any number of passes can be computed at once. Expired rows get that rank as `pass_no`, and
    `current_left`, the number of current rows their entity has left once all passes have run.
    """
    current_df = history.filter("is_current")
    date_counts_df = current_df.groupBy(*ENTITY_KEY, "effective_date").agg(
        F.count("*").alias("tied")
    )
    ranked_df = with_window_measures(
        date_counts_df,
        KeyGroups.measure(current_df, ENTITY_KEY),
        ["effective_date"],
        rank=position(),
        dates=group_size(),
        newest=group_max(F.struct("effective_date", "tied")),
    )
    to_expire_df = ranked_df.filter("rank < dates OR tied > 1").select(
        *ENTITY_KEY,
        "effective_date",
        F.lit(True).alias("is_current"),
        F.col("rank").cast("int").alias("pass_no"),
        (F.col("newest.tied") == 1).cast("int").alias("current_left"),
    )
    if passes is not None:
        to_expire_df = to_expire_df.filter(F.col("pass_no") <= passes)
    flagged_df = history.join(
        materialize(to_expire_df), [*ENTITY_KEY, "effective_date", "is_current"], "left"
    )
    repaired_df = _expire_versions(flagged_df, F.col("pass_no").isNotNull(), now)
    return repaired_df.select(*history.columns, "pass_no", "current_left")
