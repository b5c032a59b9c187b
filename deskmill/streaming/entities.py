"""Stream raw records into SCD Type 1 tables, SCD Type 2 histories and the live ticket board."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskmill.functions.basics import sum_or_zero
from deskmill.functions.conversions import to_timestamp
from deskmill.jobs.load import merge_records
from deskmill.jobs.rewrite import rewrite_entities
from deskmill.jobs.runs import JobRun
from deskmill.jobs.schema import ensure_table
from deskmill.model import ENTITY_KEY, HISTORY_COLUMNS, TYPE_2
from deskmill.operators.canonical import loadable_records
from deskmill.operators.latest import (
    insert_order,
    latest_by_key,
    get_latest_records,
    union_all,
)
from deskmill.operators.scd import extend_history
from deskmill.operators.schema import align_to_schema
from deskmill.runtime import materialize
from deskmill.sources.keyed_table import KeyedTable
from deskmill.sources.lake import Lake
from deskmill.sources.table import WriteStep
from deskmill.streaming.runner import start_aggregate_upserts, start_stream

STREAMED_SEQ_COLUMN = "streamed_seq"


def get_live_history_table(lake: Lake, name: str) -> KeyedTable:
    """Return the SCD Type 2 history table maintained by the stream."""
    return lake.keyed_table(
        f"live_history/{name}", [*ENTITY_KEY, "record_version"], ["tenant_id"]
    )


def ticket_board(lake: Lake) -> KeyedTable:
    """Return the table holding the latest state of each ticket."""
    return lake.keyed_table("ticket_board", ENTITY_KEY)


def start_upserts(
    lake: Lake, name: str, raw_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream into an SCD Type 1 warehouse table, making it visible to all reports.

    A record replaces an existing row if it is newer. On a timestamp tie, non-streamed rows take
    precedence, then the highest `record_seq`, so the result is independent of arrival order and
    replays. The table stores each streamed row's sequence number in `streamed_seq` for this.
    """
    mapping = lake.mappings[name]
    if mapping.scd_type == TYPE_2:
        raise ValueError(f"{name} is versioned; stream its history instead")
    ensure_table(lake, mapping)

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        candidates = materialize(get_latest_records(batch_df))
        apply_upserts = partial(
            _resolve_upserts,
            candidates.withColumnRenamed("record_seq", STREAMED_SEQ_COLUMN),
        )
        rewrite_entities(lake, name, apply_upserts, candidates, {"is_new": False}, step)

    records_df = loadable_records([raw_df], mapping)
    timestamped_df = records_df.withColumn("ingestion_timestamp", F.current_timestamp())
    return start_stream(lake, f"upsert_{name}", timestamped_df, write_batch, every)


def _resolve_upserts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    stored = with_streamed_seq(stored)
    combined_df = union_all(
        df.withColumn("is_new", F.lit(is_new))
        for df, is_new in (
            (stored, False),
            (align_to_schema(candidates, stored.schema), True),
        )
    )
    precedence = [
        "last_updated",
        F.col(STREAMED_SEQ_COLUMN).isNull(),
        STREAMED_SEQ_COLUMN,
        ~F.col("is_new"),
    ]
    return latest_by_key(combined_df, ENTITY_KEY, [*precedence, insert_order()])


def with_streamed_seq(df: DataFrame) -> DataFrame:
    """Add a null `streamed_seq` column if missing, as in tables no stream has written to."""
    if STREAMED_SEQ_COLUMN in df.columns:
        return df
    return df.withColumn(STREAMED_SEQ_COLUMN, F.lit(None).cast("bigint"))


def start_scd2_history(
    lake: Lake,
    name: str,
    raw_df: DataFrame,
    every: str | None = None,
    load: bool = True,
) -> StreamingQuery:
    """Maintain an SCD Type 2 history by fetch time. The stream must arrive in fetch-time order.

    Each batch reads only its tenants' partitions and shuffles only its own entities' versions.
    Its inserted, versioned and skipped record counts are appended to `live_history_counts/<name>`.
    If `load` is set, the batch is also merged into the warehouse table used by reports.
    """
    mapping = lake.mappings[name]
    records_df = loadable_records([raw_df], mapping)
    scd_columns = {
        column: F.lit(None).cast(data_type)
        for column, data_type in HISTORY_COLUMNS.items()
    }
    history_table = get_live_history_table(lake, name).ensure(
        records_df.withColumns(scd_columns).schema
    )
    counts_table = lake.table(f"live_history_counts/{name}")

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        batch_df = materialize(batch_df)
        now = datetime.now(timezone.utc)
        entity_keys_df = batch_df.select(*ENTITY_KEY).distinct()
        current_df = materialize(
            history_table.read(entity_keys_df).filter("is_current")
        )
        written_df = history_table.written(
            history_table.upsert(extend_history(current_df, batch_df), step)
        )
        if load:
            timestamped_df = batch_df.withColumn("ingestion_timestamp", F.lit(now))
            merge_records(lake, mapping, timestamped_df, JobRun(step, now))
        counts_table.append(
            _count_history_changes(batch_df, written_df).withColumn(
                "batch", F.lit(step.number)
            ),
            step,
        )
        counts_table.fold()

    return start_stream(lake, f"history_{name}", records_df, write_batch, every)


def _count_history_changes(batch_df: DataFrame, written_df: DataFrame) -> DataFrame:
    input_dfs = [
        batch_df.select("record_seq", F.lit(1).alias("copies")),
        written_df.select("record_seq", "record_version"),
    ]
    record_stats_df = (
        union_all(input_dfs)
        .groupBy("record_seq")
        .agg(F.sum("copies").alias("copies"), F.max("record_version").alias("version"))
    )
    return record_stats_df.filter("copies > 0").agg(
        F.count_if(F.col("version") == 1).alias("inserted"),
        F.count_if(F.col("version") > 1).alias("versioned"),
        (sum_or_zero("copies") - F.count("version")).alias("skipped"),
    )


def start_ticket_board(
    lake: Lake, raw_tickets_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each ticket's latest values in streaming state and upsert those updated by a batch.

    The state is an aggregate, so a hot ticket's records are combined map-side before the shuffle.
    """
    field_paths = {
        "status": "status.name",
        "priority": "priority.name",
        "owner_name": "owner.name",
        "actual_hours": "actualhours",
    }
    value_columns = [F.col(path).alias(name) for name, path in field_paths.items()]
    state = F.struct("last_updated", "record_seq", *value_columns)
    latest_states_df = (
        raw_tickets_df.withColumn(
            "last_updated", to_timestamp(F.col("_info.lastupdated"))
        )
        .dropna(subset=["id", "last_updated"])
        .groupBy(*ENTITY_KEY)
        .agg(
            F.max(state).alias("state"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .select(*ENTITY_KEY, "state.*", "first_fetched", "last_fetched")
        .select(
            *ENTITY_KEY,
            "record_seq",
            *field_paths,
            "last_updated",
            "first_fetched",
            "last_fetched",
        )
    )
    return start_aggregate_upserts(
        lake, "ticket_board", latest_states_df, ticket_board(lake), every
    )
