"""Transform raw records into the canonical zone and quarantine the invalid ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.jobs.runs import job_run
from deskmill.mappings import TableMapping
from deskmill.operators.canonical import ORIGIN_COLUMNS, canonicalize, is_accepted
from deskmill.runtime import cached
from deskmill.sources.lake import Lake
from deskmill.sources.table import WriteStep, VersionedTable

logger = logging.getLogger(__name__)


def canonical_zone(lake: Lake, table: str) -> VersionedTable:
    """Return the canonical table, partitioned by tenant. Each run appends one batch."""
    return lake.table(f"canonical/{table}", ["tenant_id"])


def quarantine_zone(lake: Lake, table: str) -> VersionedTable:
    """Return the quarantine table, to which each run appends its rejected records."""
    return lake.table(f"quarantine/{table}")


def stamped(
    feeds: Sequence[DataFrame], table: TableMapping, now: datetime
) -> DataFrame:
    """Canonicalize the feeds and add the table name and ingestion timestamp."""
    metadata_columns = {
        "canonical_table": F.lit(table.name),
        "ingestion_timestamp": F.lit(now),
    }
    return canonicalize(feeds, table).withColumns(metadata_columns)


def write_canonical(lake: Lake, table: str, df: DataFrame, step: WriteStep) -> int:
    """Append rows to the canonical zone as one batch and return its version."""
    zone = canonical_zone(lake, table)
    zone.fold()
    return zone.append(df.drop("defect", "raw_record"), step)


def write_quarantine(lake: Lake, table: str, df: DataFrame, step: WriteStep) -> int:
    """Append rejected rows to quarantine with their `reason` and the original raw record."""
    reason = F.col("defect").alias("reason")
    rejected_df = df.select(
        *ORIGIN_COLUMNS, "ingestion_timestamp", reason, "raw_record"
    )
    zone = quarantine_zone(lake, table)
    zone.fold()
    return zone.append(rejected_df.hint("rebalance"), step)


def report_unreadable(
    lake: Lake, origin: str, files_df: DataFrame, step: WriteStep | None = None
) -> None:
    """Log a warning and append the skipped files, if any, to `unreadable_files/<origin>`."""
    if example := files_df.first():
        logger.warning("passed over unreadable files, such as %s (%s)", *example)
        lake.table(f"unreadable_files/{origin}").append(files_df, step)


def transform(
    lake: Lake, table: str, now: datetime, feeds: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Map the raw tables, or the given `feeds`, to one canonical table. Returns the written batch."""
    with job_run(lake, "transform", now, table=table) as run:
        df = stamped(feeds or lake.raw_feeds(table), lake.mappings[table], run.now)
        with cached(df):
            version = write_canonical(lake, table, df.filter(is_accepted()), run.step)
            write_quarantine(lake, table, df.filter(~is_accepted()), run.step)
    return canonical_zone(lake, table).written(version)
