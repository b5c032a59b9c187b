"""Configuration for the source services that records are fetched from."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from deskmill.operators.date_windows import CHUNK_DAYS, LOOKBACK_DAYS


@dataclass(frozen=True)
class ServiceConfig:
    """Sync and backfill settings for a service.

    `incremental_field` is the path to a record's last-modified timestamp, and `incremental_fields`
    overrides it per endpoint. `master_tables` have no usable date and are always fully backfilled.
    """

    incremental_field: str | None = None
    incremental_fields: Mapping[str, str] = field(default_factory=dict)
    lookback_days: int = LOOKBACK_DAYS
    chunk_size_days: int = CHUNK_DAYS
    master_tables: Sequence[str] = ()


DEFAULT_SERVICES = {
    "psa": ServiceConfig(
        "_info__lastUpdated", master_tables=("contacts", "companies", "members")
    ),
    "itsm": ServiceConfig(
        "sys_updated_on",
        lookback_days=365,
        chunk_size_days=14,
        master_tables=("contacts", "user_groups"),
    ),
    "crm": ServiceConfig(
        "LastModifiedDate",
        lookback_days=1095,
        chunk_size_days=7,
        master_tables=("contacts", "companies", "users"),
    ),
}
