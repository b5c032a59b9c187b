"""Helpers for writing streams to tables in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskmill.runtime import scratch_scope
from deskmill.sources.keyed_table import KeyedTable
from deskmill.sources.lake import Lake
from deskmill.sources.storage import HadoopDirectory
from deskmill.sources.table import WriteStep


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, WriteStep], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `write_batch`.

    `every` sets a trigger interval such as "15 minutes"; without it, the query processes the
    available input and stops. The checkpoint is stored alongside the output tables. On restart,
    Spark replays the last batch with the same step, which tables that already committed it ignore.
    """
    checkpoint = HadoopDirectory(
        lake.spark, f"{lake.out_dir}/stream_checkpoints/{name}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the checkpoint's query ID in the step.
        writer_id = f"{name}-{checkpoint.read_json('metadata')['id']}"
        with scratch_scope(lake.spark):
            write_batch(batch_df, WriteStep(writer_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.path)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def start_aggregate_upserts(
    lake: Lake,
    name: str,
    aggregate_df: DataFrame,
    table: KeyedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into a table."""
    table.ensure(aggregate_df.schema)

    def write_batch(updates_df: DataFrame, step: WriteStep) -> None:
        if table.has_taken(step):
            # Spark only commits a batch's state when its rows are consumed, so use a no-op sink.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, step)

    return start_stream(lake, name, aggregate_df, write_batch, every)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a group of related queries to terminate. If one fails, stop the others."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
