"""Definitions of the four canonical entities and the columns shared by all warehouse tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field
from typing import NamedTuple

# IDs are only unique within a tenant, so the key must include `tenant_id`.
ENTITY_KEY = ["tenant_id", "id"]
# The same key for large joins and windows: sorts are faster with a high-cardinality column first.
ENTITY_KEY_ID_FIRST = ["id", "tenant_id"]

TYPE_1 = "type_1"
TYPE_2 = "type_2"

METADATA_COLUMNS = {
    "tenant_id": "string",
    "ingestion_timestamp": "timestamp",
    "record_hash": "string",
}
HISTORY_COLUMNS = {
    "effective_date": "timestamp",
    "expiration_date": "timestamp",
    "is_current": "boolean",
    "record_version": "int",
}

CLOSED_STATUS = "Closed"
TICKET_CHARGE_TYPE = "ServiceTicket"
UNKNOWN = "unknown"


class Source(NamedTuple):
    """A data source, identified by service and endpoint."""

    service: str
    endpoint: str


# The only source stored as nested columns instead of JSON strings.
NESTED_TICKETS_SOURCE = Source("psa", "service/tickets")


@dataclass(frozen=True)
class Entity:
    """Definition of a canonical table.

    `fields` are stored in the warehouse and `zone_fields` only in the canonical zone. Records
    missing `required_field` are rejected. `activity_date` names the event date column of a
    transactional table and is None for master data.
    """

    name: str
    scd_type: str = TYPE_1
    required_field: str = "id"
    activity_date: str | None = None
    fields: dict[str, str] = field(
        default_factory=lambda: {"id": "string", "last_updated": "timestamp"}
    )
    zone_fields: dict[str, str] = field(default_factory=dict)


def _string_fields(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


def _reference_fields(names: str) -> dict[str, str]:
    return {
        f"{name}_{suffix}": "string"
        for name in names.split()
        for suffix in ("id", "name")
    }


_LAST_UPDATED_FIELDS = {"last_updated": "timestamp", "last_updated_by": "string"}

COMPANIES = Entity(
    "companies",
    required_field="company_name",
    fields={
        **_string_fields("id company_name company_identifier company_type status"),
        **_string_fields("address_line1 address_line2 city state zip country"),
        **_reference_fields("territory"),
        **_LAST_UPDATED_FIELDS,
    },
    zone_fields={
        **_string_fields("phone_number fax_number website"),
        "annual_revenue": "double",
        "number_of_employees": "bigint",
        "updated_date": "timestamp",
    },
)

CONTACTS = Entity(
    "contacts",
    required_field="first_name",
    fields={
        "id": "string",
        **_reference_fields("company"),
        **_string_fields("first_name last_name title relationship type department"),
        "inactive_flag": "boolean",
        **_LAST_UPDATED_FIELDS,
    },
    zone_fields={
        **_string_fields("address_line1 city state zip country"),
        **_string_fields("default_phone_number default_email_address"),
    },
)

TICKETS = Entity(
    "tickets",
    scd_type=TYPE_2,
    required_field="summary",
    activity_date="created_date",
    fields={
        **_string_fields(
            "id ticket_number summary description status priority severity impact urgency"
        ),
        **_reference_fields("company contact board type subtype item team owner"),
        "created_by": "string",
        "created_date": "timestamp",
        "required_date": "timestamp",
        "budget_hours": "double",
        "actual_hours": "double",
        "approved": "boolean",
        "closed_date": "timestamp",
        "closed_by": "string",
        **_LAST_UPDATED_FIELDS,
    },
)

TIME_ENTRIES = Entity(
    "time_entries",
    required_field="actual_hours",
    activity_date="date_entered",
    fields={
        "id": "string",
        **_reference_fields("company"),
        **_string_fields("charge_to_id charge_to_type"),
        **_reference_fields("member"),
        **_string_fields("location_id business_unit_id"),
        **_reference_fields("work_type work_role agreement"),
        "time_start": "timestamp",
        "time_end": "timestamp",
        "hours_deduct": "double",
        "actual_hours": "double",
        **_string_fields("billable_option notes internal_notes"),
        "date_entered": "timestamp",
        "entered_by": "string",
        **_LAST_UPDATED_FIELDS,
    },
)

ENTITIES = {
    entity.name: entity for entity in (COMPANIES, CONTACTS, TICKETS, TIME_ENTRIES)
}
WAREHOUSE_TABLES = tuple(ENTITIES)


def entity(name: str) -> Entity:
    """Look up an entity by name. Tables defined only in mappings get `id` and `last_updated`."""
    return ENTITIES.get(name, Entity(name))


def infer_scd_type(columns: Collection[str]) -> str:
    """Infer a table's SCD type from the presence of the `is_current` history column."""
    return TYPE_2 if "is_current" in columns else TYPE_1
