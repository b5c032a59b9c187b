"""Plans that map raw records to the canonical tables and validate the results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from deskmill.jobs.checks import write_validation_results
from deskmill.jobs.file_transform import FileSelection, transform_files
from deskmill.jobs.transform import transform
from deskmill.plans import SNAPSHOT_TIME
from deskmill.reports import conformance, validation
from deskmill.sources.lake import Lake


def _transform_table(lake: Lake, table: str, now: datetime) -> DataFrame:
    fields = lake.mappings[table].canonical_types
    batch_df = transform(lake, table, now)
    return batch_df.select(
        "tenant_id", "record_seq", "source_system", *fields, "record_hash"
    )


def transform_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Map company records from all services to the canonical schema.

    Returns the batch appended to the canonical zone. Records missing an ID or a name are
    quarantined.
    """
    return _transform_table(Lake(spark, data_dir, out_dir), "companies", now)


def transform_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Map contact records from all services to the canonical schema.

    Returns the batch appended to the canonical zone. Records missing an ID or a first name are
    quarantined.
    """
    return _transform_table(Lake(spark, data_dir, out_dir), "contacts", now)


def transform_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Map nested tickets and JSON incidents to the canonical schema.

    Returns the batch appended to the canonical zone. Records missing an ID or a summary are
    quarantined.
    """
    return _transform_table(Lake(spark, data_dir, out_dir), "tickets", now)


def transform_time_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Map time entries from all services to the canonical schema.

    Returns the batch appended to the canonical zone. Records missing an ID or hours are
    quarantined; unparseable hours become null.
    """
    return _transform_table(Lake(spark, data_dir, out_dir), "time_entries", now)


def file_transform_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = SNAPSHOT_TIME,
    tenant: str | None = None,
    table: str | None = None,
    files: Sequence[str] | None = None,
    file_list: str | None = None,
    max_age_hours: float = 72,
    raw_dir: str | None = None,
) -> DataFrame:
    """Transform the given raw files, or recent ones by default, and report each file's outcome.

    `file_list` names a table of files, such as a completion rollup's `files_to_transform`. If
    `raw_dir` is set, stored files are read instead of the raw tables. Returns one row per file with
    written and rejected row counts. Missing and unreadable files are listed in
    `unreadable_files/raw`.
    """
    selection = FileSelection(
        tenant, table, files, file_list, timedelta(hours=max_age_hours), raw_dir
    )
    return transform_files(Lake(spark, data_dir, out_dir), selection, now)


def mapping_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the field mapping config before it is applied to data.

    Returns one row per canonical table, showing whether it has the expected SCD type and which
    fields have a missing type, an unknown type or no source.
    """
    return conformance.mapping_problems(Lake(spark, data_dir).read("field_mappings"))


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure mapping coverage to find source paths that rarely or never match.

    Returns one row per endpoint and field, counting the records where the path matches exactly,
    matches only case-insensitively, or does not match.
    """
    lake = Lake(spark, data_dir)
    return conformance.path_coverage(lake.raw_records(), lake.mappings.values())


def conform_errors(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report timestamps and numbers that become null during type conversion.

    Returns one row per record and failed value, published as `conversion_errors`.
    """
    lake = Lake(spark, data_dir, out_dir)
    errors_df = conformance.conversion_errors(
        lake.raw_records(), lake.mappings.values()
    )
    return lake.publish("conversion_errors", errors_df)


def conform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered acquisition dates and birthdays.

    Returns one row per company or contact record. Slash-separated dates are parsed month-first
    where possible.
    """
    return conformance.hand_entered_dates(Lake(spark, data_dir).raw_records())


def conform_numbers_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse inconsistently formatted employee counts, revenues and lead flags in company records.

    Returns one row per record, listing the populated fields that could not be parsed.
    """
    return conformance.typed_fields(Lake(spark, data_dir).raw_records())


def normalize_datetimes(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Normalize the update timestamps of raw tickets so they can be compared as strings.

    Returns one row per record with its age in seconds. Values in an unrecognized format are left
    unchanged.
    """
    return conformance.change_times(Lake(spark, data_dir).read("raw_tickets"), now)


def validate_companies(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate company records so tenants can see which ones need fixing.

    Returns one row per record with its errors: missing ID, missing name or invalid date. Invalid
    records are written to `validation/companies`.
    """
    lake = Lake(spark, data_dir, out_dir)
    results_df = validation.check_companies(
        lake.raw_records(), lake.mappings["companies"]
    )
    return write_validation_results(lake, "companies", results_df)


def validate_contacts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate contact records so tenants can see which ones need fixing.

    Returns one row per record with its errors: missing ID, missing name or malformed email. Invalid
    records are written to `validation/contacts`.
    """
    lake = Lake(spark, data_dir, out_dir)
    results_df = validation.check_contacts(
        lake.raw_records(), lake.mappings["contacts"]
    )
    return write_validation_results(lake, "contacts", results_df)


def validate_tickets(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score raw tickets for completeness and date validity.

    Returns one row per record with its blank fields, its invalid dates and a score for each.
    Records missing an ID or a summary fail validation and are written to `validation/tickets`.
    """
    lake = Lake(spark, data_dir, out_dir)
    return write_validation_results(
        lake, "tickets", validation.check_tickets(lake.read("raw_tickets"))
    )


def validate_time_entries(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate time entries to catch records that would distort billing.

    Returns one row per record with its errors, plus a warning if it exceeds 24 hours. Invalid
    records are written to `validation/time_entries`.
    """
    lake = Lake(spark, data_dir, out_dir)
    results_df = validation.check_time_entries(
        lake.raw_records(), lake.mappings["time_entries"]
    )
    return write_validation_results(lake, "time_entries", results_df)


def validate_tenant_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check tenant configs for settings that would prevent a sync.

    Returns one row per tenant and service with its errors: unsafe ID, missing company name, or not
    enabled.
    """
    return validation.validate_tenant_settings(
        Lake(spark, data_dir).read("tenant_services")
    )
