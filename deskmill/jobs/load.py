"""Load canonical records into the warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.jobs.rewrite import SKIPPED, RewriteResult, rewrite_entities
from deskmill.jobs.runs import JobRun, job_run
from deskmill.jobs.schema import ensure_table
from deskmill.jobs.transform import stamped, write_quarantine
from deskmill.mappings import TableMapping
from deskmill.model import ENTITY_KEY, TYPE_2, infer_scd_type
from deskmill.operators.canonical import is_loadable
from deskmill.operators.latest import (
    find_duplicate_current_keys,
    insert_order,
    latest_by_key,
    get_live_rows,
    union_all,
)
from deskmill.operators.scd import (
    VERSION_KEY,
    MergeDecisions,
    append_versions,
    merge_batches,
    merge_type1,
    merge_type2,
)
from deskmill.operators.schema import SchemaDiff, align_to_schema, required_columns
from deskmill.runtime import cached
from deskmill.sources.lake import Lake
from deskmill.sources.layout import PERIOD_COLUMN

logger = logging.getLogger(__name__)

_ORDERING_COLUMNS = ("record_seq", "batch")


def merge_records(
    lake: Lake,
    table: TableMapping,
    records_df: DataFrame,
    run: JobRun,
    incoming_wins_ties: bool = False,
    for_all_tenants: bool = False,
    verdicts: MergeDecisions | None = None,
    tenants: DataFrame | None = None,
) -> RewriteResult:
    """Merge loadable records according to the table's SCD type, annotating rows with `action`.

    Records with a `batch` column are applied batch by batch; pass `verdicts` to reuse precomputed
    merge decisions. Passing `tenants`, a small DataFrame of exactly the records' tenants, avoids
    scanning the records to find them.
    """

    def merge(stored_df: DataFrame) -> DataFrame:
        if infer_scd_type(stored_df.columns) != table.scd_type:
            raise ValueError(
                f"{table.name} is mapped as {table.scd_type}; migrate it first"
            )
        incoming_df = align_to_table_schema(records_df, stored_df)
        tracked_fields = change_detection_fields(table, stored_df)
        if "batch" in records_df.columns:
            return merge_batches(
                stored_df, incoming_df, tracked_fields, run.now, verdicts
            )
        if table.scd_type == TYPE_2:
            return merge_type2(stored_df, incoming_df, tracked_fields, run.now)
        return merge_type1(stored_df, incoming_df, incoming_wins_ties)

    ensure_table(lake, table)
    affected_keys_df = _affected_entities(
        lake, table, records_df, for_all_tenants, tenants
    )
    return rewrite_entities(
        lake, table.name, merge, affected_keys_df, {"action": "untouched"}, run.step
    )


def align_to_table_schema(records_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Align records to the stored table's schema, keeping their ordering columns."""
    return align_to_schema(
        records_df,
        stored_df.schema,
        [name for name in _ORDERING_COLUMNS if name in records_df.columns],
    )


def change_detection_fields(table: TableMapping, stored_df: DataFrame) -> list[str]:
    """Return the fields compared to detect a change when a record has the live row's timestamp."""
    fields = table.canonical_types if table.scd_type == TYPE_2 else ()
    return [name for name in stored_df.columns if name in fields]


def _affected_entities(
    lake: Lake,
    table: TableMapping,
    records_df: DataFrame,
    for_all_tenants: bool,
    tenants: DataFrame | None = None,
) -> DataFrame:
    """Return the incoming entity keys plus, for a type 1 table, the stored keys to deduplicate.

    Only tenants with incoming records are deduplicated, unless the load is `for_all_tenants` and
    has to copy the whole table from the input folder anyway.
    """
    incoming_keys_df = records_df.select(*ENTITY_KEY)
    if table.scd_type == TYPE_2:
        return incoming_keys_df
    is_full_copy = for_all_tenants and not lake.homes(table.name)[-1].is_laid_out
    tenants = incoming_keys_df if tenants is None else tenants
    return incoming_keys_df.union(
        find_duplicate_current_keys(
            lake.read(table.name, None if is_full_copy else tenants)
        )
    )


def compute_load_counts(
    merged_df: DataFrame, records_df: DataFrame | None = None
) -> DataFrame:
    """Count inserted, updated and skipped ids, and the versions written, per tenant.

    `merged_df` holds the rows processed by `merge_records`. These cover every id with an incoming
    record, so `records_df` is needed only if some records may not have reached the merge.
    """
    action = F.col("action")
    is_written = action.isin("inserted", "updated")
    if records_df is None:
        is_scd2 = infer_scd_type(merged_df.columns) == TYPE_2
        is_retained = F.col("is_current") if is_scd2 else action == SKIPPED
        actions_df = merged_df.filter(is_written | is_retained)
    else:
        written_df = merged_df.filter(is_written).select(*ENTITY_KEY, action)
        actions_df = union_all([written_df, records_df.select(*ENTITY_KEY)])
    entity_counts_df = actions_df.groupBy(*ENTITY_KEY).agg(
        F.count_if(action == "inserted").alias("inserts"),
        F.count_if(is_written).alias("changes"),
    )
    return entity_counts_df.groupBy("tenant_id").agg(
        F.count_if(F.expr("inserts > 0")).alias("inserted"),
        F.count_if(F.expr("changes > inserts")).alias("updated"),
        F.count_if(F.expr("changes = 0")).alias("skipped"),
        F.sum("changes").alias("versions_written"),
    )


@contextmanager
def loadable_or_quarantined(
    lake: Lake,
    table: TableMapping,
    run: JobRun,
    feeds: Sequence[DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Map the feeds to canonical rows once, yield the loadable rows and quarantine the rest."""
    with cached(
        stamped(feeds or lake.raw_feeds(table.name), table, run.now)
    ) as canonical_df:
        write_quarantine(
            lake, table.name, canonical_df.filter(~is_loadable()), run.step
        )
        yield canonical_df.filter(is_loadable())


def merge_from_raw(
    lake: Lake, table_name: str, now: datetime, feeds: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Merge raw records directly into a table, and publish counts to `load_counts/<table_name>`."""
    table = lake.mappings[table_name]
    with (
        job_run(lake, "merge", now, table=table_name) as run,
        loadable_or_quarantined(lake, table, run, feeds) as records_df,
    ):
        merge_result = merge_records(lake, table, records_df, run, for_all_tenants=True)
        lake.table(f"load_counts/{table_name}").replace(
            compute_load_counts(merge_result.changed, records_df), run.step
        )
    table_df = merge_result.whole_table()
    return table_df if table.scd_type == TYPE_2 else get_live_rows(table_df)


def append_from_raw(lake: Lake, table_name: str, now: datetime) -> DataFrame:
    """Append raw records to a type 1 table, deduplicating versions and adding an `origin`."""
    table = lake.mappings[table_name]
    if table.scd_type == TYPE_2:
        raise ValueError(f"{table_name} is versioned; merge into it instead")
    ensure_table(lake, table)
    with (
        job_run(lake, "append", now, table=table_name) as run,
        loadable_or_quarantined(lake, table, run) as records_df,
    ):

        def append(stored_df: DataFrame) -> DataFrame:
            incoming_columns = [
                *table.mapped_fields,
                *required_columns(table.scd_type),
                "row_seq",
            ]
            diff = SchemaDiff.between(
                incoming_columns, stored_df.drop(PERIOD_COLUMN).columns
            )
            logger.info(
                "%s: dropping %s, leaving %s null", table_name, diff.extra, diff.missing
            )
            run.counts |= {
                "dropped_columns": diff.extra,
                "missing_columns": diff.missing,
            }
            return append_versions(
                stored_df,
                align_to_schema(records_df, stored_df.schema, keep=["record_seq"]),
            )

        affected_keys_df = _affected_entities(
            lake, table, records_df, for_all_tenants=True
        )
        append_result = rewrite_entities(
            lake, table_name, append, affected_keys_df, {"origin": "stored"}, run.step
        )
    return latest_by_key(append_result.whole_table(), VERSION_KEY, [insert_order()])
