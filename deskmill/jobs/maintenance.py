"""Table maintenance: repair, purge and rebuild type 2 history, and compact type 1 tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import sum_or_zero
from deskmill.jobs.rewrite import rewrite_entities
from deskmill.jobs.runs import job_run
from deskmill.model import ENTITY_KEY
from deskmill.operators.canonical import loadable_records
from deskmill.operators.latest import find_duplicate_current_keys
from deskmill.operators.repair import (
    RETENTION_YEARS,
    expire_oldest_first,
    is_orphan,
    is_past_retention,
    repair_history,
)
from deskmill.operators.scd import build_history, compact
from deskmill.reports.history import check_integrity, compute_statistics
from deskmill.runtime import cached, scratch_scope
from deskmill.sources.lake import Lake

logger = logging.getLogger(__name__)

# A record that differs only in these fields was re-saved without a real change.
UNTRACKED_FIELDS = ("last_updated", "last_updated_by")


def maintain_history(
    lake: Lake, table_name: str, now: datetime, retention_years: int = RETENTION_YEARS
) -> DataFrame:
    """Validate, repair and purge a table. Returns the remaining rows with an `action` column.

    Only affected partitions are rewritten, and type 1 tables are left unchanged. The integrity
    report and the post-maintenance statistics are published under `maintenance/<table_name>`.
    """
    before_df = lake.read_as_stored(table_name)
    if "is_current" not in before_df.columns:
        logger.info("%s is not a type 2 table; nothing to maintain", table_name)
        return _mark_all_kept(before_df)

    with job_run(
        lake, "maintenance", now, table=table_name, retention_years=retention_years
    ) as run:
        integrity_table = lake.table(f"maintenance/{table_name}/integrity")
        version = integrity_table.replace(
            check_integrity(before_df, run.now, retention_years), run.step
        )
        run.counts = _count_pending_actions(integrity_table.read(version))
        should_purge = is_past_retention(run.now, retention_years)

        def repair_and_purge(stored_df: DataFrame) -> DataFrame:
            needs_repair = run.counts["repairable_issues"] > 0
            repaired_df = (
                repair_history(stored_df, run.now)
                if needs_repair
                else _mark_all_kept(stored_df)
            )
            return repaired_df.filter(~should_purge)

        needs_rewrite = run.counts["repairable_issues"] or run.counts["deleted_rows"]
        if needs_rewrite or not lake.homes(table_name)[-1].is_laid_out:
            orphan_or_purge_keys_df = before_df.filter(
                is_orphan() | should_purge
            ).select(*ENTITY_KEY)
            affected_keys_df = orphan_or_purge_keys_df.union(
                find_duplicate_current_keys(before_df)
            )
            after_df = rewrite_entities(
                lake,
                table_name,
                repair_and_purge,
                affected_keys_df,
                {"action": "kept"},
                run.step,
            ).whole_table()
        else:
            after_df = _mark_all_kept(before_df)
        lake.table(f"maintenance/{table_name}/statistics").replace(
            compute_statistics(after_df)
        )
    return after_df


def _mark_all_kept(df: DataFrame) -> DataFrame:
    return df.withColumn("action", F.lit("kept"))


def _count_pending_actions(integrity_df: DataFrame) -> dict[str, int]:
    totals_df = integrity_df.agg(
        sum_or_zero("total_issues").alias("issues"),
        sum_or_zero(F.col("orphaned") + F.col("overlapping_current")).alias(
            "repairable_issues"
        ),
        sum_or_zero("past_retention").alias("deleted_rows"),
    )
    return totals_df.first().asDict()


def repair_oldest_first(
    lake: Lake, table_name: str, now: datetime, passes: int | None = None
) -> DataFrame:
    """Apply the oldest-first overlap repair to a table. Returns the expired rows."""
    repair_fn = partial(expire_oldest_first, now=now, passes=passes)
    annotation_defaults = {"pass_no": None, "current_left": None}
    repair_result = rewrite_entities(
        lake,
        table_name,
        repair_fn,
        find_duplicate_current_keys(lake.read(table_name)),
        annotation_defaults,
    )
    return repair_result.changed.filter("pass_no IS NOT NULL")


def compact_table(lake: Lake, table_name: str) -> DataFrame:
    """Deduplicate a type 1 table to each entity's live row. Returns them with compaction counts."""
    stored_df = lake.read(table_name)
    if "is_current" in stored_df.columns:
        raise ValueError(
            f"{table_name} holds a history, which compaction would discard"
        )
    annotation_defaults = {"rows_removed": 0, "version_count": 1}
    return rewrite_entities(
        lake,
        table_name,
        compact,
        find_duplicate_current_keys(stored_df),
        annotation_defaults,
    ).whole_table()


def rebuild_history(
    lake: Lake, table_name: str, feeds: Sequence[DataFrame]
) -> DataFrame:
    """Rebuild type 2 history from the raw change feeds and publish it as `history/<table_name>`."""
    table = lake.mappings[table_name]
    tracked_fields = [
        field for field in table.canonical_types if field not in UNTRACKED_FIELDS
    ]
    with scratch_scope(lake.spark), cached(
        loadable_records(feeds, table)
    ) as records_df:
        return lake.publish(
            f"history/{table_name}", build_history(records_df, tracked_fields)
        )
