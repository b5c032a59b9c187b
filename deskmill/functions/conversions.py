"""Convert loosely typed source values to Spark types. Unparseable values become null."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.times import (
    MICROS_PER_SECOND,
    format_iso_timestamp,
    to_epoch_micros,
    to_utc_date,
)

# Lowercase strings that parse as false. Any other string parses as true.
FALSE_STRINGS = ("", "false", "0", "no", "off")

# Numbers in these ranges are treated as epoch times; dates outside these years are invalid.
EPOCH_SECONDS_RANGE = (1_000_000_000, 2_147_483_647)
EPOCH_MILLISECONDS_RANGE = (1_000_000_000_000, 2_147_483_647_000)
VALID_YEAR_RANGE = (1900, 2100)

_DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_US_DATETIME_PATTERN = rf"^(\d\d)/(\d\d)/((?!0000)\d{{4}}) ({_TIME_PATTERN})\z"
_UTC_DATETIME_PATTERN = rf"^{_DATE_PATTERN}(T{_TIME_PATTERN}{_FRACTION_PATTERN}Z|[T ]{_TIME_PATTERN})?\z|{_US_DATETIME_PATTERN}"

# Formats of manually entered dates in priority order, as (regex, year-month-day replacement).
DATE_FORMATS = (
    (r"^(\d{4})-(\d\d?)-(\d\d?)\z", "$1-$2-$3"),
    (r"^(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$1-$2"),
    (r"^(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$2-$1"),
    (
        rf"^({_DATE_PATTERN})T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?\z",
        "$1",
    ),
    (r"^(\d{4})/(\d\d?)/(\d\d?)\z", "$1-$2-$3"),
    (r"^(\d\d?)-(\d\d?)-(\d{4})\z", "$3-$2-$1"),
)


class SourceValue(NamedTuple):
    """A value extracted from a raw record as a string.

    `is_text` lazily builds a check for whether the source value was a JSON string. It re-parses
    the record, so it is only called by conversions that must distinguish 0.0 from "0.0".
    """

    text: Column
    is_text: Callable[[], Column]


def to_double(text: Column) -> Column:
    """Parse a finite decimal number, ignoring leading and trailing spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a number and truncate it toward zero. Integer strings keep their full precision."""
    number = to_double(text)
    return F.when(text.rlike(r"^ *[+-]?\d+ *\z"), text.try_cast(data_type)).otherwise(
        (number - number % 1).try_cast(data_type)
    )


def is_numeric_zero(value: SourceValue) -> Column:
    """Check whether the value is the number zero, as opposed to a string such as "0"."""
    return F.when(to_double(value.text) == 0, ~value.is_text()).otherwise(False)


def to_boolean(value: SourceValue) -> Column:
    """Parse numeric zero and `FALSE_STRINGS` as false, and any other non-null value as true."""
    return ~(F.lower(value.text).isin(*FALSE_STRINGS) | is_numeric_zero(value))


def _normalize_iso_timezone(text: Column) -> Column:
    return (
        F.when(
            text.rlike(
                rf"^{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_FRACTION_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"^{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_FRACTION_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )


def to_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset (UTC by default)."""
    return _normalize_iso_timezone(text).try_cast("timestamp")


def to_timestamp(text: Column) -> Column:
    """Parse ISO or `MM/dd/yyyy HH:mm:ss` strings. Padded strings and invalid dates become null."""
    iso_text = F.regexp_replace(text, _US_DATETIME_PATTERN, "$3-$1-$2T$4Z")
    return (
        _normalize_iso_timezone(text)
        .when(text.rlike(_US_DATETIME_PATTERN), iso_text)
        .try_cast("timestamp")
    )


def to_date(value: SourceValue) -> Column:
    """Parse a manually entered date: one of `DATE_FORMATS`, or epoch seconds or milliseconds."""
    text = F.trim(value.text)
    parsed_dates = [
        F.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, replacement).try_cast("date"),
        )
        for pattern, replacement in DATE_FORMATS
    ]
    number = to_double(text)
    seconds = F.when(number.between(*EPOCH_SECONDS_RANGE), number).when(
        number.between(*EPOCH_MILLISECONDS_RANGE), number / 1000
    )
    epoch_date = F.when(
        seconds.isNotNull() & ~value.is_text(),
        to_utc_date(F.timestamp_seconds(seconds)),
    )
    candidates = F.array(F.coalesce(*parsed_dates, epoch_date))
    return F.get(
        F.filter(candidates, lambda day: F.year(day).between(*VALID_YEAR_RANGE)), 0
    )


def convert(value: SourceValue, data_type: str) -> Column:
    """Convert a source value to the given Spark type."""
    match data_type:
        case "string":
            return value.text
        case "timestamp":
            return to_timestamp(value.text)
        case "date":
            return to_date(value)
        case "boolean":
            return to_boolean(value)
        case "double" | "float":
            return to_double(value.text).cast(data_type)
        case "tinyint" | "smallint" | "int" | "bigint" | "decimal(20,0)":
            return to_integer(value.text, data_type)
    raise ValueError(f"no conversion to {data_type}")


def normalize_datetime(text: Column) -> Column:
    """Normalize UTC datetime strings to ISO format, leaving other non-empty strings unchanged."""
    timestamp = to_timestamp(text)
    has_fraction = to_epoch_micros(timestamp) % MICROS_PER_SECOND != 0
    normalized = F.when(has_fraction, format_iso_timestamp(timestamp, 6)).otherwise(
        format_iso_timestamp(timestamp)
    )
    return F.coalesce(
        F.when(text.rlike(_UTC_DATETIME_PATTERN), normalized), F.when(text != "", text)
    )
