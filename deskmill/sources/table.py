"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions: an overwrite that fails midway corrupts the table. Each write
therefore goes to a new directory and is committed by a small numbered manifest listing the table's
directories. Readers see either the old or the new version, and no data is ever deleted.

    <table>/write=<id>/tenant_id=<tenant>/part-*.parquet
    <table>/_versions/0000000001.json
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from deskmill.functions.basics import quoted
from deskmill.sources.files import FileReadResult, read_parquet_in_place
from deskmill.sources.storage import HadoopDirectory, escape_glob, numbered_file_name

MAX_RECORDS_PER_FILE = 2_000_000
FOLD_AFTER_WRITES = 24

# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Values of a table's leading partition columns. A single string refers to the first column.
Partition = str | tuple[str, ...]


class WriteStep(NamedTuple):
    """Idempotency key for the n-th write of a job or stream. Replaying a step is a no-op."""

    writer: str
    number: int


class VersionedTable:
    """A single-writer versioned table. Each write returns the version it committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        max_records_per_file: int = MAX_RECORDS_PER_FILE,
        file_format: str = "parquet",
        key: Sequence[str] = (),
        on_publish: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.max_records_per_file = max_records_per_file
        self.file_format = file_format
        self.key = list(key)
        self._on_publish = on_publish
        self._versions = HadoopDirectory(spark, f"{path}/_versions")

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> VersionedTable | None:
        """Open the table at `path` with its stored layout, or return None if it does not exist."""
        table = cls(spark, path)
        return (
            cls(spark, path, **table._pointer(table.version)["layout"])
            if table.exists
            else None
        )

    @property
    def layout(self) -> dict:
        return {
            "partition_by": self.partition_by,
            "file_format": self.file_format,
            "key": self.key,
        }

    @property
    def version(self) -> int:
        """The current version number, or 0 before the first write."""
        return self._versions.last_number()

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._pointer(self.version)["schema"])

    @property
    def folders(self) -> list[str]:
        """The current version's data directories. Any others are only needed for time travel."""
        return self.folders_of(self.version)

    def folders_of(self, version: int) -> list[str]:
        return self._pointer(version)["folders"] if version else []

    @property
    def last_steps(self) -> dict[str, int]:
        """The last committed step number for each writer."""
        steps = self._pointer(self.version)["steps"] if self.exists else {}
        return {writer: commit["number"] for writer, commit in steps.items()}

    def step_of(self, version: int) -> WriteStep | None:
        """Return the step that committed `version`, if any."""
        for writer, commit in self._pointer(version)["steps"].items():
            if commit["version"] == version:
                return WriteStep(writer, commit["number"])
        return None

    def version_of(self, step: WriteStep | None) -> int | None:
        """Return the version committed by `step` or a later step of the same writer, if any."""
        if step is None or not self.exists:
            return None
        commit = self._pointer(self.version)["steps"].get(step.writer)
        return commit["version"] if commit and commit["number"] >= step.number else None

    def read(
        self, version: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current or a given version, optionally pruned to the partitions in `like`."""
        if like is not None:
            return self.read_partitions(self.partitions_like(like), version)
        manifest = self._pointer(version or self.version)
        # List a write with no replaced partitions from its root directory, which is much faster.
        intact_writes = set(manifest.get("intact", ()))
        roots = {
            _get_write_id(folder) if _get_write_id(folder) in intact_writes else folder
            for folder in manifest["folders"]
        }
        return self._scan(sorted(roots), manifest["schema"], manifest["layout"])

    def read_partitions(
        self, partitions: Collection[Partition], version: int | None = None
    ) -> DataFrame:
        """Read the given partitions without listing the directories of any others."""
        manifest = self._pointer(version or self.version)
        return self._scan(
            _filter_to_partitions(manifest["folders"], partitions),
            manifest["schema"],
            manifest["layout"],
        )

    def partitions_like(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct leading partition values in `df`, at most one per directory."""
        columns = [name for name in self.partition_by if name in df.columns]
        return [
            tuple(map(str, row)) for row in df.select(*columns).distinct().collect()
        ]

    def written(self, version: int) -> DataFrame:
        """Read only the rows added in `version`."""
        manifest = self._pointer(version)
        write_info = manifest["write"]
        return self._scan(
            write_info["folders"], write_info["schema"], manifest["layout"]
        )

    def written_folders(
        self,
        version: int,
        include: Collection[Partition] | None,
        exclude: Collection[Partition],
    ) -> list[str]:
        """List the directories added in `version`, filtered by partition. None includes all."""
        folders = self._pointer(version)["write"]["folders"]
        return _exclude_partitions(
            folders if include is None else _filter_to_partitions(folders, include),
            exclude,
        )

    def salvage(self, folders: Sequence[str]) -> FileReadResult:
        """Read the given table directories, skipping corrupt files."""
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        df, unreadable_files = read_parquet_in_place(
            self.spark, paths, self.schema, basePath=self.path
        )
        decoded_df = df.withColumns(
            _transcode_partition_columns(
                self.schema, self.partition_by, _decode_partition_value
            )
        )
        return FileReadResult(decoded_df, unreadable_files)

    def create(self, schema: StructType, step: WriteStep | None = None) -> int:
        """Create or replace the table as an empty table with the given schema."""
        return self._publish(self.version, schema, kept=[], step=step)

    def ensure(self, schema: StructType | str) -> VersionedTable:
        """Create an empty table if none exists, so that it can be read before the first write."""
        if not self.exists:
            self.create(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        return self

    def add_columns(self, column_types: Mapping[str, str]) -> int:
        """Add nullable columns without rewriting data files. Existing rows read them as null."""
        columns_ddl = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
        )
        schema = StructType(self.schema.fields + StructType.fromDDL(columns_ddl).fields)
        return self._publish(self.version, schema, kept=self.folders)

    def append(self, df: DataFrame, step: WriteStep | None = None) -> int:
        return self.write(df, replacing=(), step=step)

    def replace(self, df: DataFrame, step: WriteStep | None = None) -> int:
        return self.write(df, replacing=None, step=step)

    def drop_partitions(
        self, partitions: Collection[Partition], step: WriteStep | None = None
    ) -> int:
        """Commit a new version without the given partitions."""
        retained_folders = _exclude_partitions(self.folders, partitions)
        return self.version_of(step) or self._publish(
            self.version, self.schema, retained_folders, step=step
        )

    def write(
        self,
        df: DataFrame,
        replacing: Collection[Partition] | None,
        step: WriteStep | None = None,
        gather: bool = True,
        base: int | None = None,
    ) -> int:
        """Write `df`, overwriting the partitions in `replacing`, or the whole table if it is None.

        `gather` rebalances by partition to avoid small files while splitting very large partitions.
        `base` is the version `df` was derived from; the write fails if a newer version exists.
        """
        if committed_version := self.version_of(step):
            return committed_version
        base = self.version if base is None else base
        retained_folders = (
            []
            if replacing is None
            else _exclude_partitions(self.folders_of(base), replacing)
        )
        schema = self._widened(df.schema) if retained_folders else df.schema
        return self._publish(
            base, schema, retained_folders, self._store(df, gather), df.schema, step
        )

    def fold(
        self,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        after: int | None = None,
    ) -> None:
        """Compact the newest writes into one once there are over `after`, applying `merge` if set.

        A write larger than all later writes combined is left in place, so old data is rarely
        rewritten. `written` returns no rows for the resulting version.
        """
        base = self.version
        folders_by_write = {
            write_id: list(folders)
            for write_id, folders in groupby(self.folders_of(base), _get_write_id)
        }
        if len(folders_by_write) <= (after or FOLD_AFTER_WRITES):
            return
        manifest = self._pointer(base)
        sizes = list(map(HadoopDirectory(self.spark, self.path).size, folders_by_write))
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        num_retained = sum(map(len, list(folders_by_write.values())[:compact_from]))
        retained_folders = manifest["folders"][:num_retained]
        folders_to_compact = manifest["folders"][num_retained:]
        df = self._scan(folders_to_compact, manifest["schema"], manifest["layout"])
        self._publish(
            base,
            self.schema,
            retained_folders + self._store(merge(df) if merge else df),
        )

    def _store(self, df: DataFrame, gather: bool = True) -> list[str]:
        """Write `df` to new directories and return their relative paths."""
        write_id = f"write={uuid.uuid4().hex}"
        if gather and self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.withColumns(
            _transcode_partition_columns(df.schema, self.partition_by, F.url_encode)
        ).write.save(
            f"{self.path}/{write_id}",
            self.file_format,
            partitionBy=self.partition_by,
            maxRecordsPerFile=self.max_records_per_file,
        )
        pattern = "/".join([write_id, *[f"{column}=*" for column in self.partition_by]])
        return HadoopDirectory(self.spark, self.path).find(pattern)

    def _widened(self, incoming_schema: StructType) -> StructType:
        """Merge new columns into the stored schema. Old and new files must remain compatible."""
        if self._pointer(self.version)["layout"] != self.layout:
            raise ValueError(f"{self.path} was not written as {self.layout}")
        fields = {field.name: field for field in self.schema}
        for field in incoming_schema:
            stored_field = fields.setdefault(field.name, field)
            if stored_field.simpleString() != field.simpleString():
                raise ValueError(
                    f"{self.path} stores {stored_field.simpleString()}, not {field}"
                )
        return StructType(list(fields.values()))

    def _publish(
        self,
        base: int,
        schema: StructType,
        kept: Sequence[str],
        new_folders: Sequence[str] = (),
        new_schema: StructType | None = None,
        step: WriteStep | None = None,
    ) -> int:
        version = base + 1
        base_manifest = self._pointer(base) if base else {}
        steps = base_manifest.get("steps", {})
        modified_writes = set(
            map(_get_write_id, set(base_manifest.get("folders", ())) - set(kept))
        )
        added_writes = set(map(_get_write_id, [*kept, *new_folders])) - set(
            map(_get_write_id, base_manifest.get("folders", ()))
        )
        if step:
            steps[step.writer] = {"number": step.number, "version": version}
        manifest = {
            "schema": schema.jsonValue(),
            "layout": self.layout,
            "folders": [*kept, *new_folders],
            "intact": sorted(
                set(base_manifest.get("intact", ())) - modified_writes | added_writes
            ),
            "write": {
                "folders": new_folders,
                "schema": (new_schema or schema).jsonValue(),
            },
            "steps": steps,
        }
        self._versions.write_json(numbered_file_name(version), manifest)
        if self._on_publish:
            self._on_publish()
        return version

    def _pointer(self, version: int) -> dict:
        if not version:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._versions.read_json(numbered_file_name(version))

    def _scan(self, folders: list[str], schema_json: dict, layout: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not folders:
            null_row = F.lit(None).cast(schema.toNullable()).alias("row")
            return self.spark.range(0).select(null_row).select("row.*").limit(0)
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        df = self.spark.read.load(
            paths, layout["file_format"], schema, basePath=self.path
        )
        decoded_df = df.withColumns(
            _transcode_partition_columns(
                schema, layout["partition_by"], _decode_partition_value
            )
        )
        return decoded_df.selectExpr(*map(quoted, schema.names))


def _transcode_partition_columns(
    schema: StructType, partition_by: Sequence[str], transcode: Callable[[str], Column]
) -> dict[str, Column]:
    """Encode or decode string partition columns, as not all systems support non-ASCII paths."""
    return {
        name: transcode(name)
        for name in partition_by
        if schema[name].dataType == StringType()
    }


def _decode_partition_value(name: str) -> Column:
    """URL-decode a partition column, restoring empty strings that Spark reads back as null."""
    return F.url_decode(F.coalesce(name, F.lit("")))


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _filter_to_partitions(
    folders: Sequence[str], partitions: Collection[Partition]
) -> list[str]:
    """Return the directories that belong to any of the given partitions."""
    prefixes = {
        (partition,) if isinstance(partition, str) else partition
        for partition in partitions
    }

    def matches_partition(folder: str) -> bool:
        encoded_values = (
            unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
        )
        values = tuple(
            "" if value == _HIVE_DEFAULT_PARTITION else unquote_plus(value)
            for value in encoded_values
        )
        return any(values[: depth + 1] in prefixes for depth in range(len(values)))

    return list(filter(matches_partition, folders))


def _exclude_partitions(
    folders: Sequence[str], partitions: Collection[Partition]
) -> list[str]:
    excluded_folders = set(_filter_to_partitions(folders, partitions))
    return [folder for folder in folders if folder not in excluded_folders]
