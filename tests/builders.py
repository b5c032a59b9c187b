"""Builders for small test tables. All names, addresses and records are synthetic."""

from __future__ import annotations

import itertools
import json
import os
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskmill.sources.lake import Lake
from deskmill.sources.schemas import SCHEMAS

NOW = datetime(2025, 7, 1, tzinfo=timezone.utc)

PSA_ENDPOINTS = {
    "companies": "company/companies",
    "contacts": "company/contacts",
    "tickets": "service/tickets",
    "time_entries": "time/entries",
}

_sequence_counter = itertools.count(1)


class SimulatedCrash(Exception):
    """Raised by a test to simulate a job failure."""


def june(day: float) -> datetime:
    """Return a UTC timestamp in June 2025, where day 1 is June 1 at 00:00."""
    return datetime(2025, 6, 1, tzinfo=timezone.utc) + timedelta(days=day - 1)


def make_warehouse_row(entity_id: str, day: float, **overrides) -> dict:
    """Build a warehouse row with a higher `row_seq` than all previously built rows."""
    row = {
        "row_seq": next(_sequence_counter),
        "tenant_id": "a",
        "id": entity_id,
        "record_hash": "old",
    }
    return (
        row | {"last_updated": june(day), "ingestion_timestamp": june(day)} | overrides
    )


def version(
    entity_id: str, day: float, until: float | None = None, **overrides
) -> dict:
    """Build an SCD Type 2 ticket version, which is current unless `until` is given."""
    validity = {"effective_date": june(day), "expiration_date": until and june(until)}
    version_fields = {"is_current": until is None, "record_version": 1}
    return make_warehouse_row(entity_id, day) | validity | version_fields | overrides


def make_fetched_row(**overrides) -> dict:
    row = {
        "record_seq": next(_sequence_counter),
        "tenant_id": "a",
        "fetched_at": june(30),
    }
    return row | {"file_key": "a/raw/file.json"} | overrides


def make_raw_record(
    table: str, entity_id, day: float, body: dict | None = None, **overrides
) -> dict:
    """Build a raw PSA record with a JSON string payload."""
    payload = {"id": entity_id, "_info": {"lastUpdated": june(day).isoformat()}} | (
        body or {}
    )
    source_fields = {
        "service": "psa",
        "endpoint": PSA_ENDPOINTS[table],
        "payload": json.dumps(payload),
    }
    return make_fetched_row(**source_fields | overrides)


def make_raw_ticket(
    entity_id: str, day: float, summary: str | None, **overrides
) -> dict:
    info = {"lastupdated": june(day).isoformat()}
    return make_fetched_row(
        **{"id": entity_id, "summary": summary, "_info": info} | overrides
    )


def make_psa_service(
    tenant_id: str = "a", watermark: datetime | None = None, **overrides
) -> dict:
    endpoints = [
        {"path": path, "table_name": table, "enabled": True, "last_updated": watermark}
        for table, path in PSA_ENDPOINTS.items()
    ]
    return {
        "tenant_id": tenant_id,
        "service": "psa",
        "enabled": True,
        "endpoints": endpoints,
    } | overrides


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame. `schema` is either an input table name or a DDL string."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_time_entry(
    entry_id, updated_day: float, entered_day: float | None, hours: float = 1
) -> dict:
    """Build a raw time entry record."""
    body = {
        "actualHours": hours,
        "dateEntered": entered_day and june(entered_day).isoformat(),
    }
    return make_raw_record("time_entries", entry_id, updated_day, body)


def corrupt_last_row_group(path: Path) -> None:
    """Corrupt the last row group of a Parquet file, leaving its footer intact."""
    metadata = pq.read_metadata(path)
    offset = metadata.row_group(metadata.num_row_groups - 1).column(0).data_page_offset
    with path.open("r+b") as stream:
        stream.seek(offset)
        stream.write(b"\xff" * 24)


class LakeFixture:
    """A test lake with an input directory seeded with the sample mappings and an output directory."""

    def __init__(self, spark: SparkSession, base_dir: Path, sample_dir: str):
        self.spark = spark
        self.data_dir = str(base_dir / "in")
        self.out_dir = str(base_dir / "out")
        os.makedirs(self.data_dir)
        shutil.copyfile(
            *[f"{root}/field_mappings.parquet" for root in (sample_dir, self.data_dir)]
        )

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.data_dir, self.out_dir)

    def put(self, **tables: list[dict] | pa.Table) -> None:
        """Append one Parquet file to each of the given input tables."""
        for name, rows in tables.items():
            table_dir = Path(self.data_dir, f"{name}.parquet")
            table_dir.mkdir(exist_ok=True)
            table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
            file_number = next(_sequence_counter)
            file_path = table_dir / f"part-{file_number:06d}.parquet"
            pq.write_table(table, file_path)
            # Streams order files by mtime, and two written in the same millisecond would tie.
            os.utime(file_path, (0, NOW.timestamp() + file_number))

    def run(self, pipeline, **parameters) -> DataFrame:
        return pipeline(self.spark, self.data_dir, out_dir=self.out_dir, **parameters)
