"""Locate and access a job's input and output tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.mappings import Mappings
from deskmill.model import NESTED_TICKETS_SOURCE, WAREHOUSE_TABLES, infer_scd_type
from deskmill.operators.latest import get_current_rows, union_all
from deskmill.operators.schema import normalize_legacy_history, with_row_seq
from deskmill.runtime import scratch_folder, scratch_scope
from deskmill.services import DEFAULT_SERVICES, ServiceConfig
from deskmill.sources import documents
from deskmill.sources.keyed_table import KeyedTable
from deskmill.sources.layout import (
    PARTITION_COLUMNS,
    PERIOD_COLUMN,
    assign_initial_storage_periods,
)
from deskmill.sources.schemas import SCHEMAS
from deskmill.sources.storage import HadoopDirectory, escape_glob
from deskmill.sources.table import MAX_RECORDS_PER_FILE, WriteStep, VersionedTable

# Creates an empty, schema-only table that does not shadow a table in the input directory.
DECLARATION_STEP = WriteStep("declaration", 1)
# Writer ID for the write steps that change a table's SCD type.
SCHEMA_EVOLUTION_WRITER = "retyping"

_MIGRATION_WRITER_PREFIX = "migration-"
_VIEW_OWNER_CONF = "spark.deskmill.viewOwner"


def tenant_migration_step(tenant: str) -> WriteStep:
    """Return the write step that removes a tenant from a shared table and records the migration."""
    return WriteStep(_MIGRATION_WRITER_PREFIX + tenant, 1)


class TableLocation(NamedTuple):
    """A physical table backing the warehouse table `name`, with `holds` as its tenant predicate."""

    name: str
    table: VersionedTable
    holds: Column

    @property
    def is_laid_out(self) -> bool:
        """Whether `table` already exists and is partitioned as described in `layout`."""
        return self.table.exists and PERIOD_COLUMN in self.table.schema.names


class Lake:
    """A catalog of named tables in an input directory and an output directory.

    The input directory contains read-only `<name>.parquet` files or directories. Jobs publish
    `<name>/` tables to the output directory, which then take precedence on read. The two
    directories may be the same. The output directory defaults to a new scratch directory.

    Reading a warehouse table unions the shared table with the dedicated tables of migrated tenants.

    Configuration may also be supplied as JSON in the input `mappings/` and `endpoints/` directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        max_records_per_file: int = MAX_RECORDS_PER_FILE,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.out_dir = (out_dir or scratch_folder(spark, "lake")).rstrip("/")
        self.max_records_per_file = max_records_per_file
        self._input = HadoopDirectory(spark, self.data_dir)

    def table(
        self, name: str, partition_by: Sequence[str] = (), file_format: str = "parquet"
    ) -> VersionedTable:
        """Return a handle to an output table, which may not exist yet."""
        path = f"{self.out_dir}/{name}"
        return VersionedTable(
            self.spark, path, partition_by, self.max_records_per_file, file_format
        )

    def keyed_table(
        self, name: str, key: Sequence[str], partition_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a handle to an output table that is updated by upserts."""
        path = f"{self.out_dir}/{name}"
        return KeyedTable(
            VersionedTable(
                self.spark, path, partition_by, self.max_records_per_file, key=key
            )
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read back the written version."""
        table = self.table(name)
        return table.read(table.replace(df))

    def has(self, name: str) -> bool:
        return self._published(name) is not None or self._input.has(f"{name}.parquet")

    def read(self, name: str, tenants: str | DataFrame | None = None) -> DataFrame:
        """Read a table, applying its declared schema to input files.

        `tenants` filters a warehouse table to a single tenant or to the tenants in a DataFrame.
        For a published table, only those tenants' partitions are read.
        """
        if name == "field_mappings" and self._input.has("mappings"):
            return documents.read_mappings(self.spark, f"{self.data_dir}/mappings")
        df = self._read(name, SCHEMAS.get(name), tenants)
        if name == "tenant_services" and self._input.has("endpoints"):
            default_endpoints = documents.read_endpoints(
                self.spark, f"{self.data_dir}/endpoints"
            )
            return documents.with_default_endpoints(df, default_endpoints)
        return with_row_seq(df) if name in WAREHOUSE_TABLES else df

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, for jobs that inspect or rewrite it."""
        return normalize_legacy_history(self._read(name, None))

    def warehouse(
        self, names: Sequence[str] = WAREHOUSE_TABLES, tenant: str | None = None
    ) -> dict[str, DataFrame]:
        return {name: self.read(name, tenant) for name in names}

    @cached_property
    def mappings(self) -> Mappings:
        """The field mappings. If a table's SCD type was changed, it is inferred from the schema."""
        mappings = Mappings.from_rows(self.read("field_mappings"))
        for name, mapping in mappings.items():
            if (
                table := self._published(name)
            ) and SCHEMA_EVOLUTION_WRITER in table.last_steps:
                mapping.scd_type = infer_scd_type(table.schema.names)
        return mappings

    @cached_property
    def services(self) -> dict[str, ServiceConfig]:
        """The configuration of each service. Values in its JSON file override the defaults."""
        return documents.read_services(
            self.spark, f"{self.data_dir}/endpoints", DEFAULT_SERVICES
        )

    def raw_records(self) -> DataFrame:
        """Read the raw records stored as JSON strings."""
        return self._spread("raw_records", self.read("raw_records"))

    def raw_tickets(self) -> DataFrame:
        """Read the raw tickets stored as nested columns, labelled with their source."""
        return label_nested_tickets(
            self._spread("raw_tickets", self.read("raw_tickets"))
        )

    def raw_feeds(self, table: str | None = None) -> list[DataFrame]:
        """Read the raw tables that can feed a canonical table, or all of them if none is given."""
        needs_nested_tickets = (
            table is None or NESTED_TICKETS_SOURCE in self.mappings[table].paths
        )
        if needs_nested_tickets and self.has("raw_tickets"):
            return [self.raw_records(), self.raw_tickets()]
        return [self.raw_records()]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream an input table, reading each file once, oldest first."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.parquet(self._stream_pattern(name))
        return self._spread(name, df) if name.startswith("raw_") else df

    def stream_files(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream only the `path` of each input file, for consumers that handle read errors."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(self._stream_pattern(name), "binaryFile", schema).select(
            "path"
        )

    def _stream_pattern(self, name: str) -> str:
        """Build a glob that also matches a single file; file sources need a directory or glob."""
        return f"{escape_glob(self.data_dir)}/{{{name}.parquet}}"

    def warehouse_table(self, name: str, tenant: str | None = None) -> VersionedTable:
        """Return the shared warehouse table in the output directory, or a tenant's dedicated one."""
        return VersionedTable(
            self.spark,
            _warehouse_path(self.out_dir, name, tenant),
            PARTITION_COLUMNS,
            self.max_records_per_file,
            on_publish=partial(self._refresh_view, name),
        )

    def homes(self, name: str) -> list[TableLocation]:
        """Return the write locations of a warehouse table, with the shared table last."""
        shared_table = self.warehouse_table(name)
        tenant_col = F.col("tenant_id")
        migrated_tenants = _get_migrated_tenants(shared_table)
        dedicated_locations = [
            TableLocation(
                name, self.warehouse_table(name, tenant), tenant_col == tenant
            )
            for tenant in migrated_tenants
        ]
        return [
            *dedicated_locations,
            TableLocation(name, shared_table, ~tenant_col.isin(migrated_tenants)),
        ]

    def rows_in(self, location: TableLocation) -> DataFrame:
        """Read the rows that belong to a location, even if they are still in the input directory."""
        if location.is_laid_out:
            return location.table.read().drop(PERIOD_COLUMN)
        return self.read_as_stored(location.name).filter(location.holds)

    def adopt(self, name: str) -> VersionedTable:
        """Return the shared table, initializing it from the input directory if not yet published."""
        shared_location = self.homes(name)[-1]
        if not shared_location.is_laid_out:
            with scratch_scope(self.spark):
                shared_location.table.replace(
                    assign_initial_storage_periods(self.rows_in(shared_location), name)
                )
        return shared_location.table

    def create_current_view(self, name: str) -> None:
        """Register the current rows as the temp view `<name>_current`, refreshed on every write."""
        get_current_rows(self.read(name)).createOrReplaceTempView(f"{name}_current")
        self.spark.conf.set(f"{_VIEW_OWNER_CONF}.{name}", self.out_dir)

    def _refresh_view(self, name: str) -> None:
        if self.spark.conf.get(f"{_VIEW_OWNER_CONF}.{name}", None) == self.out_dir:
            self.create_current_view(name)

    def _published(self, name: str) -> VersionedTable | None:
        roots = (self.out_dir, self.data_dir)
        tables = [
            table
            for root in roots
            if (table := VersionedTable.find(self.spark, f"{root}/{name}"))
        ]
        if written_tables := [
            table for table in tables if not _is_declaration_only(table)
        ]:
            return written_tables[0]
        return tables[0] if tables and not self._input.has(f"{name}.parquet") else None

    def _read(
        self, name: str, schema: str | None, tenants: str | DataFrame | None = None
    ) -> DataFrame:
        if isinstance(tenants, str) and not tenants:
            raise ValueError("a tenant is required")
        if published_table := self._published(name):
            df = _read_published(published_table, name, tenants)
        else:
            path = escape_glob(f"{self.data_dir}/{name}.parquet")
            df = self.spark.read.load(path, "parquet", schema, mergeSchema=True)
            if isinstance(tenants, DataFrame):
                filtered_df = df.join(
                    tenants.select("tenant_id").distinct(), "tenant_id", "left_semi"
                )
                return filtered_df.select(*df.columns)
        return (
            df.filter(F.col("tenant_id") == tenants) if isinstance(tenants, str) else df
        )

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a single file with too few row groups; mapping costs more than the shuffle."""
        parallelism = self.spark.sparkContext.defaultParallelism
        num_row_groups = self._input.row_groups(f"{name}.parquet")
        return (
            df.repartition(parallelism)
            if num_row_groups and num_row_groups < parallelism / 2
            else df
        )


def _warehouse_path(root: str, name: str, tenant: str | None) -> str:
    base_dir = (
        root if tenant is None else f"{root}/dedicated/tenant-{quote(tenant, safe='')}"
    )
    return f"{base_dir}/{name}"


def _is_declaration_only(table: VersionedTable) -> bool:
    return table.version == 1 and table.version_of(DECLARATION_STEP) is not None


def _get_migrated_tenants(shared_table: VersionedTable) -> list[str]:
    return [
        writer.removeprefix(_MIGRATION_WRITER_PREFIX)
        for writer in shared_table.last_steps
        if writer.startswith(_MIGRATION_WRITER_PREFIX)
    ]


def _read_published(
    table: VersionedTable, name: str, tenants: str | DataFrame | None
) -> DataFrame:
    if table.key:
        return KeyedTable(table).read()
    root = table.path.removesuffix(f"/{name}")
    dedicated_paths = (
        _warehouse_path(root, name, tenant) for tenant in _get_migrated_tenants(table)
    )
    sources = [table, *(VersionedTable(table.spark, path) for path in dedicated_paths)]
    if tenants is None:
        dfs = [source.read() for source in sources]
    else:
        is_single_tenant = isinstance(tenants, str)
        partitions = (
            [tenants]
            if is_single_tenant
            else table.partitions_like(tenants.select("tenant_id"))
        )
        dfs = [source.read_partitions(partitions) for source in sources]
    df = union_all(dfs)
    return df.drop(PERIOD_COLUMN) if PERIOD_COLUMN in table.partition_by else df


def label_nested_tickets(tickets_df: DataFrame) -> DataFrame:
    """Add the `service` and `endpoint` columns that JSON records already have."""
    source = NESTED_TICKETS_SOURCE._asdict()
    return tickets_df.withColumns(
        {name: F.lit(value) for name, value in source.items()}
    )
