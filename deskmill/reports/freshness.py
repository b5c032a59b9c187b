"""Current data freshness and historical availability for each tenant's tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import sum_or_zero, translate
from deskmill.functions.times import (
    MICROS_PER_SECOND,
    age_seconds,
    to_epoch_micros,
    seconds_between,
)
from deskmill.operators.latest import union_per_table

# Minutes for which a table is considered fresh after a successful sync.
FRESHNESS_TARGET_MINUTES = {
    "tickets": 15,
    "time_entries": 15,
    "companies": 60,
    "contacts": 60,
}
DEFAULT_FRESHNESS_TARGET_MINUTES = 240
AVAILABILITY_TARGET = 99.9

_SERIES_KEY = ["tenant_id", "table_name"]


def _target_minutes() -> Column:
    return translate(
        "table_name", FRESHNESS_TARGET_MINUTES, DEFAULT_FRESHNESS_TARGET_MINUTES
    )


def compute_freshness(
    tables: Mapping[str, DataFrame], chunks: DataFrame, now: datetime
) -> DataFrame:
    """Return data age, last successful sync age and whether the target is met, per tenant and table."""
    latest_updates = union_per_table(
        tables,
        lambda df: df.groupBy("tenant_id").agg(F.max("last_updated").alias("newest")),
    )
    last_syncs = (
        chunks.filter(F.col("status") == "completed")
        .groupBy(*_SERIES_KEY)
        .agg(F.max("ended_at").alias("last_sync"))
    )
    sync_age_minutes = seconds_between("last_sync", now) / 60
    return latest_updates.join(last_syncs, _SERIES_KEY, "left").select(
        *_SERIES_KEY,
        age_seconds("newest", now).alias("data_age_seconds"),
        "last_sync",
        sync_age_minutes.alias("sync_age_minutes"),
        _target_minutes().alias("target_minutes"),
        F.coalesce(sync_age_minutes < _target_minutes(), F.lit(False)).alias(
            "is_fresh"
        ),
    )


def compute_availability(
    chunks: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the percentage of time each tenant's table was fresh, and its longest stale interval.

    Syncs are grouped into time buckets as long as the freshness target. Fresh intervals within a
    bucket overlap, so they merge into one from the earliest start to the latest end. The window
    function then sorts only one row per bucket, regardless of a tenant's sync volume.
    """
    target_micros = _target_minutes().cast("bigint") * (60 * MICROS_PER_SECOND)
    fresh_start = F.greatest(to_epoch_micros("ended_at"), to_epoch_micros(start))
    fresh_end = F.least(
        to_epoch_micros("ended_at") + target_micros, to_epoch_micros(end)
    )
    is_eligible = (F.col("status") == "completed") & (fresh_start < fresh_end)
    buckets = (
        chunks.dropna(subset=_SERIES_KEY)
        .groupBy(
            *_SERIES_KEY,
            F.when(
                is_eligible, F.floor(to_epoch_micros("ended_at") / target_micros)
            ).alias("slot"),
        )
        .agg(
            F.min(F.when(is_eligible, fresh_start)).alias("begins"),
            F.max(F.when(is_eligible, fresh_end)).alias("ends"),
        )
    )
    previous_end = F.lag("ends").over(Window.partitionBy(*_SERIES_KEY).orderBy("slot"))
    intervals = buckets.withColumn(
        "fresh_until", F.coalesce(previous_end, to_epoch_micros(start))
    )

    fresh_seconds = (
        sum_or_zero(F.col("ends") - F.greatest("begins", "fresh_until"))
        / MICROS_PER_SECOND
    )
    last_gap = to_epoch_micros(end) - F.coalesce(F.max("ends"), to_epoch_micros(start))
    longest_gap = F.greatest(F.max(F.col("begins") - F.col("fresh_until")), last_gap)
    availability_pct = 100 * fresh_seconds / (end - start).total_seconds()
    return intervals.groupBy(*_SERIES_KEY).agg(
        fresh_seconds.alias("fresh_seconds"),
        availability_pct.alias("availability_pct"),
        (longest_gap / MICROS_PER_SECOND).alias("longest_stale_seconds"),
        (availability_pct >= AVAILABILITY_TARGET).alias("meets_target"),
    )
