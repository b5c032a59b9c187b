"""Validation rules for raw records and tenant settings.

Every check returns one row per record with `is_valid`. Invalid raw records include `raw_record`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import is_blank, is_empty, matching_check_names
from deskmill.functions.conversions import is_numeric_zero, to_double
from deskmill.functions.scores import completeness, date_accuracy, is_invalid_date
from deskmill.mappings import TableMapping
from deskmill.operators.canonical import raw_record
from deskmill.operators.extract import extract

# Valid formats for email addresses and tenant ids.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
TENANT_ID_PATTERN = r"^[a-zA-Z0-9_-]+\z"

COMPANY_CREATED_PATH = "_info__dateEntered"
HOURS_WARNING_THRESHOLD = 24


def _build_validation_results(
    df: DataFrame, result_columns: Mapping[str, Column], is_valid: Column
) -> DataFrame:
    results_df = df.select(
        "record_seq",
        "tenant_id",
        *[value.alias(name) for name, value in result_columns.items()],
        raw_record(df).alias("whole"),
    )
    status_columns = {
        "is_valid": is_valid,
        "raw_record": F.when(~is_valid, F.col("whole")),
    }
    return results_df.withColumns(status_columns).drop("whole").distinct()


def _has_no_errors() -> Column:
    return F.size("errors") == 0


def check_companies(raw_df: DataFrame, mapping: TableMapping) -> DataFrame:
    """Validate that each company has an id and a name, and that any dates present are valid."""
    paths = {
        source: field_paths | {"created": COMPANY_CREATED_PATH}
        for source, field_paths in mapping.paths.items()
    }
    df, values, _ = extract(
        raw_df, paths, ["id", "company_name", "created", "last_updated"]
    )
    entity_id, name, created, updated = (value.text for value in values.values())
    errors = {
        "missing_id": is_blank(entity_id),
        "missing_name": is_blank(name),
        "bad_created_date": is_invalid_date(created),
        "bad_updated_date": is_invalid_date(updated),
    }
    result_columns = {
        "id": entity_id,
        "name": name,
        "errors": matching_check_names(errors),
    }
    return _build_validation_results(df, result_columns, _has_no_errors())


def check_contacts(raw_df: DataFrame, mapping: TableMapping) -> DataFrame:
    """Validate that each contact has an id, first and last name, and a well-formed email if any."""
    required_fields = ["id", "first_name", "last_name"]
    df, values, _ = extract(
        raw_df, mapping.paths, [*required_fields, "default_email_address"]
    )
    email = values["default_email_address"].text
    errors = {
        f"missing_{name}": is_empty(values[name].text) for name in required_fields
    }
    errors["bad_email"] = (email != "") & ~email.rlike(EMAIL_PATTERN)
    result_columns = {
        "id": values["id"].text,
        "email": email,
        "errors": matching_check_names(errors),
    }
    return _build_validation_results(df, result_columns, _has_no_errors())


def check_time_entries(raw_df: DataFrame, mapping: TableMapping) -> DataFrame:
    """Validate that each time entry has an id and non-negative numeric hours.

    A numeric zero counts as missing. Hours above `HOURS_WARNING_THRESHOLD` only set a warning flag.
    """
    df, values, _ = extract(raw_df, mapping.paths, ["id", "actual_hours"])
    raw_hours = values["actual_hours"]
    hours = to_double(raw_hours.text)
    errors = {
        "missing_id": is_empty(values["id"].text),
        "missing_hours": is_empty(raw_hours.text) | is_numeric_zero(raw_hours),
        "bad_hours": (raw_hours.text != "") & hours.isNull(),
        "negative_hours": hours < 0,
    }
    result_columns = {
        "id": values["id"].text,
        "actual_hours": hours,
        "errors": matching_check_names(errors),
        "long_hours_warning": F.coalesce(hours > HOURS_WARNING_THRESHOLD, F.lit(False)),
    }
    return _build_validation_results(df, result_columns, _has_no_errors())


def check_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Validate that each ticket has an id and a summary.

    Other empty fields and invalid dates only lower its quality scores.
    """
    field_paths = ["id", "summary", "status.name", "priority.name"]
    date_paths = ["dateentered", "requireddate", "closeddate", "_info.lastupdated"]
    completeness_score = completeness(
        {path.split(".")[0]: path for path in field_paths}
    )
    date_score = date_accuracy({path.split(".")[-1]: path for path in date_paths})
    result_columns = {
        "id": F.col("id"),
        "is_valid": ~is_empty("id") & ~is_empty("summary"),
        "empty_fields": completeness_score.failing,
        "completeness_score": completeness_score.share,
        "bad_dates": date_score.failing,
        "date_accuracy": date_score.share,
    }
    return _build_validation_results(raw_tickets, result_columns, F.col("is_valid"))


def validate_tenant_settings(services: DataFrame) -> DataFrame:
    """Validate that each service is enabled and has a path-safe tenant id and a company name."""
    errors = {
        "bad_tenant_id": ~F.col("tenant_id").rlike(TENANT_ID_PATTERN),
        "missing_company_name": is_empty("company_name"),
        "missing_enabled": F.col("enabled").isNull(),
        "not_enabled": ~F.col("enabled"),
    }
    results_df = services.select(
        "tenant_id", "service", matching_check_names(errors).alias("errors")
    )
    return results_df.withColumn("is_valid", _has_no_errors())
