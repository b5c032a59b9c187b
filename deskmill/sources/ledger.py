"""Deduplicate incoming records against all previously ingested records, regardless of age."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.operators.latest import latest_by_key
from deskmill.runtime import materialize
from deskmill.sources.table import WriteStep, VersionedTable


@dataclass(frozen=True)
class DeduplicatedTable:
    """A table whose records are unique by `keys`.

    Duplicates have the same `time` value, so only a batch's time range has to be scanned.
    """

    table: VersionedTable
    keys: Sequence[str]
    time: str

    def unseen(self, df: DataFrame, distinct: bool = False) -> DataFrame:
        """Return deduplicated rows not yet in the table. Set `distinct` if keys are already unique."""
        deduplicated_df = df if distinct else latest_by_key(df, self.keys, [self.time])
        if not self.table.folders:
            return deduplicated_df
        time_range = df.agg(
            F.unix_micros(F.min(self.time)), F.unix_micros(F.max(self.time))
        ).first()
        min_time, max_time = (
            F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in time_range
        )
        existing_df = self.table.read().filter(
            F.col(self.time).between(min_time, max_time)
        )
        return deduplicated_df.join(
            existing_df.select(*self.keys), list(self.keys), "left_anti"
        )

    def sharing(self, column: str, df: DataFrame) -> DataFrame:
        """Return the stored rows whose value in the string `column` also appears in `df`.

        A min/max filter on those values is pushed down to the scan. The table is sorted by time,
        so IDs that increase over time are clustered and old row groups are skipped.
        """
        values_df = materialize(df.select(column).distinct())
        min_value, max_value = values_df.agg(F.min(column), F.max(column)).first()
        candidates_df = self.table.read().filter(
            F.col(column).between(min_value, max_value)
        )
        return candidates_df.join(values_df, column, "left_semi")

    def enter(self, df: DataFrame, step: WriteStep) -> DataFrame:
        """Append rows already filtered by `unseen`. Return what this step wrote, even on replay."""
        version = self.table.append(df, step)
        self.table.fold(lambda stored_df: stored_df.sortWithinPartitions(self.time))
        return self.table.written(version)
