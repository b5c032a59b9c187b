"""UTC date and time helpers that use epoch values to stay independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.basics import all_of, column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

TimestampLike = Column | str | datetime


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def to_epoch_micros(timestamp: TimestampLike) -> Column:
    """Convert a timestamp column or timezone-aware datetime to epoch microseconds."""
    if isinstance(timestamp, datetime):
        return F.lit((timestamp - EPOCH) // timedelta(microseconds=1)).cast("bigint")
    return F.unix_micros(timestamp)


def seconds_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return (to_epoch_micros(end) - to_epoch_micros(start)) / MICROS_PER_SECOND


def age_seconds(timestamp: TimestampLike, now: datetime) -> Column:
    """Return the seconds from `timestamp` to `now`, truncated toward zero."""
    return seconds_between(timestamp, now).cast("bigint")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def period_start(timestamp: Column | str, minutes: Column | int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval of `minutes` minutes."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(minutes * 60)))


def in_range(
    timestamp: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in [`start`, `end`). A bound of None is unbounded."""
    timestamp = column(timestamp)
    return all_of(
        ([timestamp >= start] if start else []) + ([timestamp < end] if end else [])
    )


def in_date_range(
    timestamp: Column | str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, allowing predicate pushdown."""
    return in_range(
        timestamp,
        start_date and start_of_day(start_date),
        end_date and start_of_day(end_date) + timedelta(days=1),
    )


def format_iso_timestamp(timestamp: Column | str, fraction_digits: int = 0) -> Column:
    """Format a timestamp in UTC, like 2025-06-30T08:15:00Z, with up to six fractional digits."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    time_parts = (
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    parts = [
        to_utc_date(timestamp).cast("string"),
        F.lit("T"),
        F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in time_parts]),
    ]
    if fraction_digits:
        fraction = F.pmod(to_epoch_micros(timestamp), F.lit(MICROS_PER_SECOND)).cast(
            "string"
        )
        parts += [F.lit("."), F.substring(F.lpad(fraction, 6, "0"), 1, fraction_digits)]
    return F.concat(*parts, F.lit("Z"))
