"""Explicit schemas for the input tables, so that jobs do not need schema inference."""

from __future__ import annotations

from deskmill.model import ENTITIES, HISTORY_COLUMNS, METADATA_COLUMNS, TYPE_2, Entity

_REFERENCE_TYPE = "struct<id: bigint, name: string>"

RAW_RECORDS_SCHEMA = """
    record_seq bigint, tenant_id string, service string, endpoint string, file_key string,
    fetched_at timestamp, payload string"""

RAW_TICKETS_SCHEMA = f"""
    record_seq bigint, tenant_id string, file_key string, fetched_at timestamp, id string,
    summary string, initialdescription string, status {_REFERENCE_TYPE}, priority {_REFERENCE_TYPE}, severity string,
    impact string, urgency string, company {_REFERENCE_TYPE}, contact {_REFERENCE_TYPE}, board {_REFERENCE_TYPE}, type {_REFERENCE_TYPE},
    subtype {_REFERENCE_TYPE}, item {_REFERENCE_TYPE}, team {_REFERENCE_TYPE}, owner {_REFERENCE_TYPE}, enteredby string,
    dateentered string, requireddate string, budgethours double, actualhours double,
    approved boolean, closeddate string, closedby string, tags array<string>,
    _info struct<lastupdated: string, updatedby: string>"""

FIELD_MAPPINGS_SCHEMA = """
    canonical_table string, scd_type string, service string, endpoint string,
    canonical_field string, field_no int, field_type string, source_path string"""

TENANT_SERVICES_SCHEMA = """
    tenant_id string, service string, enabled boolean, company_name string, secret_name string,
    created_at timestamp, updated_at timestamp, lookback_days int, chunk_size_days int,
    endpoints array<struct<path: string, table_name: string, canonical_table: string,
                           enabled: boolean, sync_minutes: int, last_updated: timestamp>>"""

PROCESSING_JOBS_SCHEMA = """
    job_id string, tenant_id string, processing_mode string, service string, table_name string,
    status string, tenant_count int, created_at timestamp, updated_at timestamp,
    total_records_processed bigint, error_count bigint, state_transitions bigint,
    gb_seconds double"""

CHUNK_RESULTS_SCHEMA = """
    chunk_id string, attempt int, job_id string, tenant_id string, service string,
    table_name string, status string, start_offset bigint, end_offset bigint,
    records_processed bigint, api_calls bigint, error_count bigint, processing_time double,
    files_written array<string>, started_at timestamp, ended_at timestamp"""

METRIC_POINTS_SCHEMA = """
    metric_name string, dims struct<tenant_id: string, table_name: string, error_type: string>,
    metric_value double, unit string, ts timestamp, received_at timestamp"""

APP_LOGS_SCHEMA = """
    log_id bigint, logged_at timestamp, function_name string, message string, tenant_id string,
    table_name string, operation string, execution_time double, endpoint string, status_code int,
    response_time double, record_count bigint, error_type string, memory_used int,
    memory_allocated int"""


def _build_warehouse_schema(entity: Entity) -> str:
    columns = (
        {"row_seq": "bigint", "tenant_id": "string"} | entity.fields | METADATA_COLUMNS
    )
    if entity.scd_type == TYPE_2:
        columns |= HISTORY_COLUMNS
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


SCHEMAS = {
    "raw_records": RAW_RECORDS_SCHEMA,
    "raw_tickets": RAW_TICKETS_SCHEMA,
    "field_mappings": FIELD_MAPPINGS_SCHEMA,
    "tenant_services": TENANT_SERVICES_SCHEMA,
    "processing_jobs": PROCESSING_JOBS_SCHEMA,
    "chunk_results": CHUNK_RESULTS_SCHEMA,
    "metric_points": METRIC_POINTS_SCHEMA,
    "app_logs": APP_LOGS_SCHEMA,
    **{name: _build_warehouse_schema(entity) for name, entity in ENTITIES.items()},
}
