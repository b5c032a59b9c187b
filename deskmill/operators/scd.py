"""Slowly changing dimensions (SCD): merge incoming records into tables and build version history.

`stored_df` is the target warehouse table. `incoming_df` has the same columns plus `record_seq`,
the tiebreaker for records with the same `last_updated`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.hashing import record_hash
from deskmill.functions.times import MICROS_PER_SECOND, to_epoch_micros
from deskmill.model import ENTITY_KEY, HISTORY_COLUMNS, ENTITY_KEY_ID_FIRST
from deskmill.operators.latest import (
    insert_order,
    is_current,
    latest_by_key,
    get_live_rows,
    get_latest_records,
    union_all,
)
from deskmill.operators.sequences import (
    group_max,
    group_size,
    with_window_measures,
    max_before,
    next_row,
    position,
    previous_row,
)
from deskmill.operators.skew import KeyGroups, salted_left_join
from deskmill.runtime import materialize

VERSION_KEY = [*ENTITY_KEY, "last_updated"]


class MergeDecisions(NamedTuple):
    """The merge `action` per entity and batch, and the types of the columns that were compared.

    Each row also has its entity's stored `top_version`. `was_live` is true on exactly one row per
    id that has a live row. A stored entity with no incoming records has one row with a null batch
    and action.
    """

    rows: DataFrame
    compared: dict[str, tuple[str, bool]]


def merge_type1(
    stored_df: DataFrame, incoming_df: DataFrame, incoming_wins_ties: bool = False
) -> DataFrame:
    """Upsert each entity's latest record, overwriting the entire stored row if the record is newer.

    Returns one row per entity. `action` is inserted, updated, skipped (the record was not newer)
    or untouched (no incoming record).
    """
    values = F.struct(*[name for name in stored_df.columns if name not in ENTITY_KEY])
    old_df = get_live_rows(stored_df, ENTITY_KEY_ID_FIRST).select(
        *ENTITY_KEY, values.alias("old")
    )
    new_df = get_latest_records(incoming_df, ENTITY_KEY_ID_FIRST).select(
        *ENTITY_KEY, values.alias("new")
    )

    incoming_ts = F.col("new.last_updated")
    stored_ts = F.col("old.last_updated")
    should_update = (
        incoming_ts >= stored_ts if incoming_wins_ties else incoming_ts > stored_ts
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "untouched")
        .when(should_update, "updated")
        .otherwise("skipped")
    )
    merged_values = F.when(
        F.col("old").isNull() | should_update, F.col("new")
    ).otherwise(F.col("old"))
    merged_df = old_df.join(new_df, ENTITY_KEY_ID_FIRST, "full").withColumns(
        {"winner": merged_values, "action": action}
    )
    return merged_df.select(*ENTITY_KEY, "winner.*", "action").select(
        *stored_df.columns, "action"
    )


def append_versions(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union stored and incoming versions, keeping the last inserted duplicate. Adds `origin`."""
    old_df = stored_df.withColumns(
        {"origin": F.lit("stored"), "record_seq": insert_order()}
    )
    combined_df = old_df.unionByName(
        incoming_df.withColumn("origin", F.lit("incoming"))
    )
    order_by = [F.col("origin") == "incoming", "record_seq"]
    return latest_by_key(combined_df, VERSION_KEY, order_by).drop("record_seq")


def merge_type2(
    stored_df: DataFrame, incoming_df: DataFrame, fields: Sequence[str], now: datetime
) -> DataFrame:
    """Add a version to the history for each record that is neither late-arriving nor identical.

    `action` is inserted for versions of an entity that had no live row, updated for other new
    versions, expired for the current rows they supersede, and untouched for all other rows.
    """
    key_groups = KeyGroups.measure(incoming_df, ENTITY_KEY)
    deduped_df = get_latest_records(key_groups.colocate(incoming_df), VERSION_KEY)
    candidates_df = salted_left_join(
        deduped_df, _aggregate_stored_state(stored_df, fields, ENTITY_KEY), key_groups
    )
    action = _action(F.col("live"), _content(incoming_df, fields))
    changes_df = candidates_df.withColumn("action", action).filter(
        "action != 'skipped'"
    )
    versions_df = _build_new_versions(changes_df, key_groups, ["last_updated"], now)
    versions_df = materialize(
        versions_df.select(*stored_df.columns, "action", "is_first")
    )
    return _apply_new_versions(stored_df, versions_df, versions_df.filter("is_first"))


def classify_batches(
    stored_df: DataFrame, incoming_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the latest record per entity and `batch`, with its `action` if batches load in order.

    This needs only one pass, because the live row after any batch is the latest record so far. A
    record with the same timestamp as the live row replaces it only if it differs in `fields`. A
    stored entity with no incoming records gets one row with a null action, so that the same pass
    can count the whole table.
    """
    # Hash first, so the compared fields are not shuffled unless the caller selects them.
    hashed_df = incoming_df.withColumn("_content", _content(incoming_df, fields))
    latest_df = get_latest_records(hashed_df, [*ENTITY_KEY_ID_FIRST, "batch"])
    state = F.struct("last_updated", "batch", F.col("_content").alias("content"))
    # After deduplication each entity has at most one row per batch, so there are no hot keys.
    windowed_df = with_window_measures(
        latest_df, KeyGroups(ENTITY_KEY_ID_FIRST), ["batch"], earlier=max_before(state)
    )
    stored_is_latest = F.expr(
        "earlier IS NULL OR live.last_updated > earlier.last_updated"
    )
    live = F.when(
        stored_is_latest, F.struct("live.last_updated", "live.content")
    ).otherwise(F.struct("earlier.last_updated", "earlier.content"))
    joined_df = windowed_df.join(
        _aggregate_stored_state(stored_df, fields, ENTITY_KEY_ID_FIRST),
        ENTITY_KEY_ID_FIRST,
        "full",
    )
    action = F.when(F.col("_content").isNotNull(), _action(live, state["content"]))
    return joined_df.withColumn("action", action).drop("_content")


def compute_merge_decisions(
    stored_df: DataFrame, incoming_df: DataFrame, fields: Sequence[str]
) -> MergeDecisions:
    """Return the `classify_batches` decisions without the record values.

    For a Type 2 table, the decisions are materialized so that the merge can reuse them.
    """
    was_live = F.expr("id IS NOT NULL AND live IS NOT NULL AND earlier IS NULL").alias(
        "was_live"
    )
    classified_df = classify_batches(stored_df, incoming_df, fields)
    decisions_df = classified_df.select(
        *ENTITY_KEY, "batch", "action", "top_version", was_live
    )
    result_df = (
        materialize(decisions_df) if "is_current" in stored_df.columns else decisions_df
    )
    return MergeDecisions(result_df, _get_compared_types(stored_df, fields))


def merge_batches(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    fields: Sequence[str],
    now: datetime,
    verdicts: MergeDecisions | None = None,
) -> DataFrame:
    """Merge each `batch` into the table in order. In a Type 2 table, each batch may add a version.

    Pass `verdicts` computed from the same rows to avoid classifying them again. They are
    recomputed if the compared columns or their types differ.
    """
    if "is_current" not in stored_df.columns:
        order_by = [F.desc("last_updated"), "batch", F.desc("record_seq")]
        rank = F.row_number().over(
            Window.partitionBy(*ENTITY_KEY_ID_FIRST).orderBy(*order_by)
        )
        return merge_type1(
            stored_df, incoming_df.withColumn("_rank", rank).filter("_rank = 1")
        )
    if verdicts is None or verdicts.compared != _get_compared_types(stored_df, fields):
        verdicts = compute_merge_decisions(stored_df, incoming_df, fields)
    changes_df = verdicts.rows.filter("action != 'skipped'")
    numbered_df = _build_new_versions(
        changes_df, KeyGroups(ENTITY_KEY_ID_FIRST), ["batch"], now
    )

    # The struct makes the join null-safe on each key column, and the hash speeds up sorting.
    join_keys = {
        "_hash": F.xxhash64(*ENTITY_KEY, "batch"),
        "_key": F.struct(*ENTITY_KEY, "batch"),
    }
    values_df = get_latest_records(
        incoming_df.drop(*HISTORY_COLUMNS).withColumns(join_keys), list(join_keys)
    )
    validity_df = numbered_df.withColumns(join_keys).select(
        *join_keys, *HISTORY_COLUMNS, "action"
    )
    versions_df = values_df.join(validity_df, list(join_keys))
    return _apply_new_versions(stored_df, versions_df, numbered_df.filter("is_first"))


def _get_compared_types(
    stored_df: DataFrame, fields: Sequence[str]
) -> dict[str, tuple[str, bool]]:
    """Return the data type and nullability of each column that affects merge decisions.

    Nullability distinguishes stored version numbers from the defaults added to a legacy table.
    """
    compared_names = {*VERSION_KEY, *HISTORY_COLUMNS, *fields}
    columns = (column for column in stored_df.schema if column.name in compared_names)
    return {
        column.name: (column.dataType.simpleString(), column.nullable)
        for column in columns
    }


def _content(df: DataFrame, fields: Sequence[str]) -> Column:
    """Hash `fields`. Both sides are rehashed, as stored hashes may come from other loaders."""
    return record_hash(df, fields) if fields else F.lit("")


def _aggregate_stored_state(
    stored_df: DataFrame, fields: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    live = F.struct(
        "last_updated", insert_order(), _content(stored_df, fields).alias("content")
    )
    version = (
        F.col("record_version") if "record_version" in stored_df.columns else F.lit(0)
    )
    # The explode forces hashing before the aggregation, which would otherwise sort all the fields.
    hashed_state = F.explode_outer(F.array(F.when(is_current(stored_df), live))).alias(
        "live"
    )
    grouped = stored_df.select(*keys, version.alias("version"), hashed_state).groupBy(
        *keys
    )
    return grouped.agg(
        F.max("version").alias("top_version"), F.max("live").alias("live")
    )


def _action(live: Column, content: Column) -> Column:
    incoming_ts = F.col("last_updated")
    live_ts = live["last_updated"]
    should_update = (incoming_ts > live_ts) | (
        (incoming_ts == live_ts) & (content != live["content"])
    )
    return (
        F.when(live_ts.isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("skipped")
    )


def _apply_new_versions(
    stored_df: DataFrame, versions_df: DataFrame, first_versions_df: DataFrame
) -> DataFrame:
    expirations_df = first_versions_df.select(
        *ENTITY_KEY, F.col("effective_date").alias("ends")
    )
    # Only current rows can change, so the rest of the history bypasses the join.
    current_df = stored_df.filter("is_current").join(
        expirations_df, ENTITY_KEY_ID_FIRST, "left"
    )
    updated_df = current_df.withColumns(
        {
            "is_current": F.col("ends").isNull(),
            "expiration_date": F.coalesce("ends", "expiration_date"),
            "action": F.when(F.col("ends").isNull(), "untouched").otherwise("expired"),
        }
    )
    historical_df = stored_df.filter("NOT is_current").withColumn(
        "action", F.lit("untouched")
    )
    return union_all([historical_df, updated_df, versions_df]).select(
        *stored_df.columns, "action"
    )


def _build_new_versions(
    changes_df: DataFrame, key_groups: KeyGroups, order_by: Sequence[str], now: datetime
) -> DataFrame:
    numbered_df = with_window_measures(
        changes_df, key_groups, order_by, nth=position(), added=group_size()
    )

    # Space a load's versions one second apart, up to `now`, so that no validity range is empty.
    num_later_versions = F.col("added") - F.col("nth")

    def seconds_ago(seconds: Column) -> Column:
        return F.timestamp_micros(to_epoch_micros(now) - seconds * MICROS_PER_SECOND)

    return numbered_df.withColumns(
        {
            "record_version": (F.coalesce("top_version", F.lit(0)) + F.col("nth")).cast(
                "int"
            ),
            "effective_date": seconds_ago(num_later_versions),
            "expiration_date": F.when(
                num_later_versions > 0, seconds_ago(num_later_versions - 1)
            ),
            "is_current": num_later_versions == 0,
            "is_first": F.col("nth") == 1,
        }
    )


def to_history(df: DataFrame, key_groups: KeyGroups) -> DataFrame:
    """Convert each row to a version that is valid until the entity's next version.

    `last_updated` must be unique within each entity.
    """
    return _chain_versions(df, key_groups, "last_updated", F.lit(1))


def build_history(records_df: DataFrame, tracked_fields: Sequence[str]) -> DataFrame:
    """Build a gapless history by source time, adding a version whenever a tracked field changes."""
    key_groups = KeyGroups.measure(records_df, ENTITY_KEY)
    deduped_df = get_latest_records(key_groups.colocate(records_df), VERSION_KEY)
    deduped_df = deduped_df.withColumn(
        "content", record_hash(records_df, tracked_fields)
    )
    lagged_df = with_window_measures(
        deduped_df, key_groups, ["last_updated"], before=previous_row("content")
    )
    changes_df = lagged_df.filter(~F.col("content").eqNullSafe(F.col("before.content")))
    return _chain_versions(
        changes_df.drop("content", "before"), key_groups, "last_updated", F.lit(1)
    )


def classify_arrivals(records_df: DataFrame, key_groups: KeyGroups) -> DataFrame:
    """Compare each record with its baseline, the latest version that arrived before it.

    Adds `change_type` (new, late, identical or changed) and `base_seq`, the baseline's
    `record_seq`.
    """
    state = F.struct("last_updated", "fetched_at", "record_seq", "record_hash")
    with_baseline_df = with_window_measures(
        records_df, key_groups, ["fetched_at", "record_seq"], base=max_before(state)
    )
    change_type = (
        F.when(F.col("base").isNull(), "new")
        .when(F.col("last_updated") < F.col("base.last_updated"), "late")
        .when(F.col("record_hash") == F.col("base.record_hash"), "identical")
        .otherwise("changed")
    )
    change_columns = {"base_seq": F.col("base.record_seq"), "change_type": change_type}
    return with_baseline_df.withColumns(change_columns).drop("base")


def detect_changes(records_df: DataFrame) -> DataFrame:
    """Deduplicate a feed and apply `classify_arrivals`, shuffling only keys, times and hashes."""
    key_groups = KeyGroups.measure(records_df, ENTITY_KEY)
    record_key = ["record_seq", *VERSION_KEY]
    arrivals_df = key_groups.colocate(
        records_df.select(*record_key, "fetched_at", "record_hash")
    ).distinct()
    classified_df = classify_arrivals(arrivals_df, key_groups)
    return classified_df.select(*record_key, "base_seq", "change_type", "record_hash")


def extend_history(current_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Extend a history by arrival time, returning new versions and the current ones they expire.

    `current_df` holds the current versions of the entities in `records_df`, from an earlier call.
    """
    key_groups = KeyGroups.measure(records_df, ENTITY_KEY)
    watermarks_df = current_df.select(*ENTITY_KEY, F.col("fetched_at").alias("since"))
    new_records_df = salted_left_join(records_df, watermarks_df, key_groups).filter(
        "since IS NULL OR fetched_at > since"
    )
    arrivals_df = union_all([new_records_df, current_df]).select(
        *records_df.columns, "record_version"
    )

    deduped_df = get_latest_records(
        key_groups.colocate(arrivals_df), [*ENTITY_KEY, "fetched_at"]
    )
    changes_df = classify_arrivals(deduped_df, key_groups).filter(
        "change_type IN ('new', 'changed')"
    )
    flagged_df = changes_df.select(
        *arrivals_df.columns, F.col("record_version").isNull().alias("is_new")
    )
    versions_df = _chain_versions(
        flagged_df, key_groups, "fetched_at", F.coalesce("record_version", F.lit(1))
    )
    return versions_df.filter("is_new OR NOT is_current").drop("is_new")


def _chain_versions(
    changes_df: DataFrame, key_groups: KeyGroups, time_col: str, start: Column
) -> DataFrame:
    """Number each entity's versions from its maximum `start`, expiring each as the next begins."""
    windowed_df = with_window_measures(
        changes_df,
        key_groups,
        [time_col],
        nth=position(),
        after=next_row(time_col),
        lowest=group_max(start),
    )
    return windowed_df.withColumns(
        {
            "record_version": (F.col("lowest") + F.col("nth") - 1).cast("int"),
            "effective_date": F.col(time_col),
            "expiration_date": F.col("after")[time_col],
            "is_current": F.col("after").isNull(),
        }
    ).drop("nth", "after", "lowest")


def compact(table: DataFrame) -> DataFrame:
    """Deduplicate a table to the live row of each entity.

    Adds `rows_removed` and `version_count`, the number of distinct `last_updated` values.
    """
    counts_df = table.groupBy(*ENTITY_KEY).agg(
        (F.count("*") - 1).alias("rows_removed"),
        F.count_distinct("last_updated").alias("version_count"),
    )
    live_df = get_live_rows(table).join(counts_df, ENTITY_KEY)
    return live_df.select(*table.columns, "rows_removed", "version_count")
