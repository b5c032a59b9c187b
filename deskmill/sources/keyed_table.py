"""A merge-on-read table that supports frequent small upserts without full rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.sources.table import FOLD_AFTER_WRITES, WriteStep, VersionedTable

_REVISION_COLUMN = "revision"


class KeyedTable:
    """A table with a `key`, where upserts are appended and reads return each key's latest revision.

    Accumulated writes are compacted, so upsert cost scales with the size of the change and read
    cost stays roughly proportional to the size of the table.
    """

    def __init__(self, table: VersionedTable, fold_after: int = FOLD_AFTER_WRITES):
        self.table = table
        self.fold_after = fold_after

    @property
    def exists(self) -> bool:
        return self.table.exists

    def has_taken(self, step: WriteStep) -> bool:
        return self.table.version_of(step) is not None

    def ensure(self, schema: StructType) -> KeyedTable:
        """Create an empty table if it does not exist."""
        self.table.ensure(schema)
        return self

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those matching `keys_df`, whose columns are a subset of the key.

        For a partitioned table, only the partitions of the matching rows are read.
        """
        version = self.table.version
        df = self.table.read(version, like=keys_df if self.table.partition_by else None)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)
        if len(self.table.folders_of(version)) > 1:
            df = self._newest(df)
        return df.drop(_REVISION_COLUMN)

    def upsert(self, df: DataFrame, step: WriteStep | None = None) -> int:
        """Insert `df`, replacing all existing rows with the same keys. Return the new version."""
        version = self.table.append(
            df.withColumn(_REVISION_COLUMN, F.lit(self.table.version + 1)), step
        )
        self.table.fold(self._newest, self.fold_after)
        return version

    def written(self, version: int) -> DataFrame:
        """Return the rows written by the upsert that created `version`."""
        return self.table.written(version).drop(_REVISION_COLUMN)

    def _newest(self, df: DataFrame) -> DataFrame:
        revision_rank = F.rank().over(
            Window.partitionBy(*self.table.key).orderBy(F.desc(_REVISION_COLUMN))
        )
        return df.withColumn("_age", revision_rank).filter("_age = 1").drop("_age")
