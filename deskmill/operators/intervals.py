"""Point-in-time lookups on SCD2 history whose intervals may be overlapping, empty or inverted.

A version is valid from `effective_date` (inclusive) to `expiration_date` (exclusive). If several
versions are valid, the latest `effective_date` takes precedence, then the latest insert.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.times import to_epoch_micros
from deskmill.model import ENTITY_KEY
from deskmill.operators.latest import insert_order, union_all
from deskmill.operators.sequences import with_window_measures, max_before
from deskmill.operators.skew import KeyGroups, salted_left_join
from deskmill.runtime import materialize, run_concurrently

# Histories up to this length are searched as an array; longer ones use a sort-based join.
SHORT_HISTORY_MAX_VERSIONS = 64

# Shifts epoch microseconds so that the years 1 to 9999 fall between 0 and `_MAX_INSTANT`.
_EPOCH_OFFSET_MICROS = 2**58
_MAX_INSTANT = 2**60 - 1


def version_precedence() -> Column:
    """Return the sort key for overlapping versions; the highest value takes precedence."""
    return F.struct("effective_date", insert_order(), "record_version").alias(
        "precedence"
    )


def is_valid_at(timestamp: Column | datetime) -> Column:
    """Check whether a version's validity interval contains the timestamp."""
    expiration = F.col("expiration_date")
    return (F.col("effective_date") <= timestamp) & (
        expiration.isNull() | (expiration > timestamp)
    )


def snapshot_as_of(
    history_df: DataFrame, timestamp: datetime, value_cols: Sequence[str]
) -> DataFrame:
    """Return `value_cols` for each entity as of the given timestamp.

    A `valid_rows` count above 1 indicates a corrupt history with overlapping versions.
    """
    return (
        history_df.filter(is_valid_at(timestamp))
        .groupBy(*ENTITY_KEY)
        .agg(
            F.max_by(F.struct(*value_cols), version_precedence()).alias("version"),
            F.count("*").alias("valid_rows"),
        )
        .select(*ENTITY_KEY, "version.*", "valid_rows")
    )


def join_as_of(
    facts_df: DataFrame,
    history_df: DataFrame,
    time_col: str,
    value_cols: Sequence[str],
    max_array_versions: int = SHORT_HISTORY_MAX_VERSIONS,
) -> DataFrame:
    """Add a `version` struct of `value_cols` as of each fact's `time_col`; null if none is valid.

    The join key is `tenant_id` and `id`. Facts are never cross joined with an entity's versions,
    so an entity with millions of both costs about as much as sorting them.
    """
    version = F.struct(
        version_precedence(), "expiration_date", F.struct(*value_cols).alias("values")
    )
    valid_history_df = history_df.filter(is_valid_at(F.col("effective_date")))
    # Both sides are scanned several times, so materialize the few required columns once.
    input_dfs = (
        facts_df,
        valid_history_df.select(*ENTITY_KEY, version.alias("version")),
    )
    facts_df, versions_df = run_concurrently(
        facts_df.sparkSession, materialize, input_dfs
    )

    version_counts_df = versions_df.groupBy(*ENTITY_KEY).count()
    long_keys_df = materialize(
        version_counts_df.filter(F.col("count") > max_array_versions).drop("count")
    )
    if long_keys_df.isEmpty():
        joined_df = _join_via_arrays(facts_df, versions_df, time_col)
    else:
        short_dfs = [
            df.join(long_keys_df, ENTITY_KEY, "left_anti")
            for df in (facts_df, versions_df)
        ]
        long_dfs = [
            df.join(long_keys_df, ENTITY_KEY, "left_semi")
            for df in (facts_df, versions_df)
        ]
        joined_df = _join_via_arrays(*short_dfs, time_col).unionByName(
            _join_via_sort(*long_dfs, time_col)
        )
    return joined_df.select(*facts_df.columns, F.col("version.values").alias("version"))


def _version_covers_time(version: Column, time_col: str) -> Column:
    expiration = version["expiration_date"]
    has_started = version["precedence"]["effective_date"] <= F.col(time_col)
    return F.coalesce(
        has_started & (expiration.isNull() | (expiration > F.col(time_col))),
        F.lit(False),
    )


def _join_via_arrays(
    facts_df: DataFrame, versions_df: DataFrame, time_col: str
) -> DataFrame:
    version_arrays_df = versions_df.groupBy(*ENTITY_KEY).agg(
        F.collect_list("version").alias("versions")
    )
    best_match = F.array_max(
        F.filter("versions", lambda version: _version_covers_time(version, time_col))
    )
    joined_df = salted_left_join(
        facts_df, version_arrays_df, KeyGroups.measure(facts_df, ENTITY_KEY)
    )
    return joined_df.select(*facts_df.columns, best_match.alias("version"))


def _last_valid_instant() -> Column:
    return F.coalesce(
        to_epoch_micros("version.expiration_date") + _EPOCH_OFFSET_MICROS - 1,
        F.lit(_MAX_INSTANT),
    )


def _join_via_sort(
    facts_df: DataFrame, versions_df: DataFrame, time_col: str
) -> DataFrame:
    """Sort facts and versions together and match each fact to the most recently started version.

    This resolves nearly all facts. If that version has expired while an older one is still valid,
    the fact falls back to the interval tree join.
    """
    version_starts_df = versions_df.withColumn(
        time_col, F.col("version.precedence.effective_date")
    )
    events_df = materialize(union_all([version_starts_df, facts_df]))
    running_max_df = with_window_measures(
        events_df,
        KeyGroups.measure(events_df, ENTITY_KEY),
        [time_col, F.col("version").isNull()],
        newest=max_before("version"),
        reach=max_before(F.when(F.col("version").isNotNull(), _last_valid_instant())),
    )
    is_latest_valid = _version_covers_time(F.col("newest"), time_col)
    lookup_df = materialize(
        running_max_df.filter("version IS NULL").select(
            *facts_df.columns,
            F.when(is_latest_valid, F.col("newest")).alias("newest"),
            F.when(
                ~is_latest_valid
                & (F.col("reach") >= to_epoch_micros(time_col) + _EPOCH_OFFSET_MICROS),
                True,
            ).alias("is_open"),
        )
    )
    resolved_df = lookup_df.filter("is_open IS NULL").select(
        *facts_df.columns, F.col("newest").alias("version")
    )
    unresolved_df = lookup_df.filter("is_open").select(*facts_df.columns)
    if unresolved_df.isEmpty():
        return resolved_df
    join_keys = [*ENTITY_KEY, time_col]
    fallback_df = _join_via_interval_tree(
        unresolved_df.select(*join_keys).distinct(), versions_df, time_col
    )
    return resolved_df.unionByName(
        salted_left_join(
            unresolved_df, fallback_df, KeyGroups.measure(unresolved_df, join_keys)
        )
    )


def _join_via_interval_tree(
    timestamps_df: DataFrame, versions_df: DataFrame, time_col: str
) -> DataFrame:
    """Find the highest-precedence valid version at each timestamp, for any nesting of intervals.

    As in the relational interval tree (Kriegel, Pötke and Seidl, VLDB 2000), each interval is split
    at the highest bit in which its endpoints differ. The left part extends to the end of an aligned
    block and the right part begins at the start of the next. When a block is scanned toward the
    split point, intervals only open and never close, so a running maximum finds the match. Each
    timestamp falls in one block per level, and there are at most 60 levels.
    """
    lower = to_epoch_micros("version.precedence.effective_date") + _EPOCH_OFFSET_MICROS
    upper = _last_valid_instant()
    intervals_df = versions_df.withColumn(
        "level", F.length(F.bin(lower.bitwiseXOR(upper))) - 1
    )
    endpoints_df = intervals_df.withColumn("instant", F.explode(F.array(lower, upper)))

    levels_df = intervals_df.groupBy(*ENTITY_KEY).agg(
        F.collect_set("level").alias("levels")
    )
    probes_df = salted_left_join(
        timestamps_df, levels_df, KeyGroups.measure(timestamps_df, ENTITY_KEY)
    ).select(
        *timestamps_df.columns,
        (to_epoch_micros(time_col) + _EPOCH_OFFSET_MICROS).alias("instant"),
        F.explode("levels").alias("level"),
    )

    events_df = materialize(
        union_all([endpoints_df, probes_df]).withColumn(
            "block", F.expr("shiftright(instant, level)")
        )
    )
    scan_order = F.expr("IF(block % 2 = 0, instant, -instant)")
    running_max_df = with_window_measures(
        events_df,
        KeyGroups.measure(events_df, [*ENTITY_KEY, "level", "block"]),
        [scan_order, F.col("version").isNull()],
        best=max_before("version"),
    )
    matches_df = running_max_df.filter("version IS NULL AND best IS NOT NULL")
    return matches_df.groupBy(*timestamps_df.columns).agg(
        F.max("best").alias("version")
    )
