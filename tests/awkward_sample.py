"""Generate a synthetic edge-case variant of the sample data for tests.

About a third of the rows are moved to one hot key, nullable values are set to null at random, and
duplicate rows are added to the tables that allow them.
"""

from __future__ import annotations

import random
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deskmill.sources.schemas import SCHEMAS

_WAREHOUSE_REQUIRED_COLUMNS = (
    "row_seq tenant_id id last_updated ingestion_timestamp record_hash"
)
NON_NULL_COLUMNS = {
    "raw_records": "record_seq tenant_id service endpoint file_key fetched_at",
    "raw_tickets": "record_seq tenant_id file_key fetched_at",
    "field_mappings": "canonical_table service endpoint canonical_field source_path",
    "tenant_services": "tenant_id service",
    "companies": _WAREHOUSE_REQUIRED_COLUMNS,
    "contacts": _WAREHOUSE_REQUIRED_COLUMNS,
    "tickets": f"{_WAREHOUSE_REQUIRED_COLUMNS} effective_date is_current record_version",
    "time_entries": _WAREHOUSE_REQUIRED_COLUMNS,
    "processing_jobs": "job_id tenant_id processing_mode status created_at",
    "chunk_results": "chunk_id attempt job_id status started_at ended_at",
    "metric_points": "metric_name ts received_at",
    "app_logs": "log_id logged_at function_name",
}

# Rows that match on these columns are exact duplicates.
DEDUP_KEYS = {
    "raw_records": ["record_seq"],
    "raw_tickets": ["record_seq"],
    "chunk_results": ["chunk_id", "attempt"],
    "app_logs": ["log_id"],
}

SKEWED_VALUES = {
    "raw_tickets": {"id": "1"},
    "companies": {"id": "1"},
    "contacts": {"company_id": "1"},
    "tickets": {"id": "1", "company_id": "1", "contact_id": "1", "is_current": True},
    "time_entries": {"company_id": "1", "charge_to_id": "1"},
    "chunk_results": {"chunk_id": "busy"},
}


def write_edge_case_sample(sample_dir: str, output_dir: Path) -> None:
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in DEDUP_KEYS:
            rows = list(
                {itemgetter(*DEDUP_KEYS[name])(row): row for row in rows}.values()
            )
        nullable_columns = sorted(
            set(table.column_names) - set(NON_NULL_COLUMNS[name].split())
        )
        for index, row in enumerate(rows):
            if name in SKEWED_VALUES and rng.random() < 0.4:
                row |= {"tenant_id": "kelvundo", "attempt": index + 1} | SKEWED_VALUES[
                    name
                ]
            row |= {column: None for column in nullable_columns if rng.random() < 0.06}
        if name in DEDUP_KEYS:
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
