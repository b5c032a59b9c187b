"""Streaming transform of raw records into canonical tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deskmill.functions.basics import any_of
from deskmill.jobs.transform import (
    canonical_zone,
    quarantine_zone,
    report_unreadable,
    stamped,
    write_canonical,
    write_quarantine,
)
from deskmill.mappings import TableMapping
from deskmill.model import Source
from deskmill.operators.canonical import is_accepted
from deskmill.operators.extract import select_by_source, is_from_source
from deskmill.operators.latest import union_all
from deskmill.operators.schema import align_to_schema
from deskmill.runtime import cached, create_local_df, materialize, run_concurrently
from deskmill.sources.files import read_parquet_files
from deskmill.sources.lake import Lake
from deskmill.sources.ledger import DeduplicatedTable
from deskmill.sources.schemas import RAW_RECORDS_SCHEMA
from deskmill.sources.storage import escape_glob
from deskmill.sources.table import WriteStep, VersionedTable
from deskmill.streaming.runner import start_stream

OUTCOME_SCHEMA = """record_seq bigint, tenant_id string, outcome string, canonical_table string,
              id string, last_updated timestamp, fetched_at timestamp"""

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_PARTITION_COLUMN = "part"
_UNMAPPED_PARTITION = -1


def record_outcomes(lake: Lake) -> VersionedTable:
    """Return the table of each processed record's outcome: written, rejected or unmapped."""
    return lake.table("record_outcomes")


def start_canonical_transform(
    lake: Lake, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Transform a file stream from `Lake.stream_files` into the canonical and quarantine zones.

    Unreadable files are reported in `unreadable_files/stream` and do not block other files.

    Duplicates can arrive arbitrarily far apart, so records are deduplicated against the outcomes
    table rather than streaming state, which would grow unbounded. That table is written last, so
    a replayed batch identifies the same records as new.
    """
    mappings = list(lake.mappings.values())
    is_mapped = any_of(
        is_from_source(source) for mapping in mappings for source in mapping.paths
    )
    # A source that feeds several tables goes in the last table's partition, which they all read.
    partition_ids = {
        source: index
        for index, mapping in enumerate(mappings)
        for source in mapping.paths
    }
    outcomes_table = DeduplicatedTable(
        record_outcomes(lake).ensure(OUTCOME_SCHEMA), ["record_seq"], "fetched_at"
    )

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        # Safe to collect: the stream caps the number of files per batch.
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        records_df, unreadable_files = read_parquet_files(
            lake.spark, paths, StructType.fromDDL(RAW_RECORDS_SCHEMA)
        )
        report_unreadable(lake, "stream", unreadable_files, step)
        new_df = _materialize_by_source(
            outcomes_table.unseen(records_df), partition_ids, batch_df.sparkSession
        )

        def transform(table: TableMapping) -> DataFrame:
            source_df = new_df.filter(
                F.col(_PARTITION_COLUMN).isin(
                    [partition_ids[source] for source in table.paths]
                )
            )
            return _transform_table(
                lake, source_df.drop(_PARTITION_COLUMN), step, table
            )

        mapped_dfs = run_concurrently(lake.spark, transform, mappings)
        remaining_df = new_df.filter(F.col(_PARTITION_COLUMN) == _UNMAPPED_PARTITION)
        unmapped_df = remaining_df.filter(~is_mapped).withColumn(
            "outcome", F.lit("unmapped")
        )
        outcome_dfs = (
            align_to_schema(df, outcomes_table.table.schema)
            for df in [*mapped_dfs, unmapped_df]
        )
        outcomes_table.enter(union_all(outcome_dfs).hint("rebalance"), step)

    return start_stream(lake, "canonical_transform", files, write_batch, every)


def _materialize_by_source(
    records_df: DataFrame, parts: Mapping[Source, int], stream_session: SparkSession
) -> DataFrame:
    """Materialize records partitioned by source, so that each table scans only its own input.

    One concurrent file writer per partition lets Spark skip a second sort on write. This is a
    session-level setting, so it is set on the stream's own session to avoid affecting the caller's.
    """
    labelled_df = records_df.withColumn(
        _PARTITION_COLUMN,
        F.coalesce(select_by_source(parts), F.lit(_UNMAPPED_PARTITION)),
    )
    # Add one because Spark falls back to sorting as soon as it reaches this limit.
    stream_session.conf.set(
        _MAX_FILE_WRITERS_CONF, len({*parts.values(), _UNMAPPED_PARTITION}) + 1
    )
    materialized_df = materialize(
        _rebind_to_session(stream_session, labelled_df), partition_by=_PARTITION_COLUMN
    )
    return _rebind_to_session(records_df.sparkSession, materialized_df)


def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind `rows` to the given session, relying on a union using its left operand's session."""
    return create_local_df(spark, [], rows.schema.toDDL()).union(rows)


def _transform_table(
    lake: Lake, records_df: DataFrame, step: WriteStep, table: TableMapping
) -> DataFrame:
    with cached(stamped([records_df], table, datetime.now(timezone.utc))) as df:
        canonical_version = write_canonical(
            lake, table.name, df.filter(is_accepted()), step
        )
        quarantine_version = write_quarantine(
            lake, table.name, df.filter(~is_accepted()), step
        )
    record_columns = ["record_seq", "tenant_id", "fetched_at"]
    written_df = canonical_zone(lake, table.name).written(canonical_version)
    rejected_df = quarantine_zone(lake, table.name).written(quarantine_version)
    outcome_dfs = [
        written_df.selectExpr(
            *record_columns, "'written' AS outcome", "id", "last_updated"
        ),
        rejected_df.selectExpr(*record_columns, "'rejected' AS outcome"),
    ]
    return union_all(outcome_dfs).withColumn("canonical_table", F.lit(table.name))
