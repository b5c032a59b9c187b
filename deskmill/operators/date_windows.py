"""Split a date range into consecutive windows for a backfill to load one at a time."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    TimestampLike,
    in_range,
    to_epoch_micros,
)

LOOKBACK_DAYS = 730
CHUNK_DAYS = 30

MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def window_bounds(
    start: TimestampLike, end: TimestampLike, days: Column, window_number: Column
) -> dict[str, Column]:
    """Return the `window_start` and `window_end` columns for a 1-based window number."""
    end_micros = (
        to_epoch_micros(start) + window_number * days.cast("bigint") * MICROS_PER_DAY
    )
    return {
        "window_start": F.timestamp_micros(end_micros - days * MICROS_PER_DAY),
        "window_end": F.timestamp_micros(F.least(end_micros, to_epoch_micros(end))),
    }


@dataclass(frozen=True)
class DateWindows:
    """End-exclusive windows of `days` days from `start`. The last one is truncated at `end`."""

    start: datetime
    end: datetime
    days: int = CHUNK_DAYS

    def __post_init__(self) -> None:
        if self.days < 1 or self.start >= self.end:
            raise ValueError(
                "windows need a positive length and a start before the end"
            )

    @classmethod
    def before(
        cls, end: datetime, lookback_days: int = LOOKBACK_DAYS, days: int = CHUNK_DAYS
    ) -> DateWindows:
        return cls(end - timedelta(days=lookback_days), end, days)

    @property
    def count(self) -> int:
        return math.ceil((self.end - self.start) / timedelta(days=self.days))

    def number_of(self, timestamp: Column | str) -> Column:
        """Compute a timestamp's 1-based window number without a join; null if out of range."""
        index = F.floor(
            (to_epoch_micros(timestamp) - to_epoch_micros(self.start))
            / (self.days * MICROS_PER_DAY)
        )
        return F.when(in_range(timestamp, self.start, self.end), index + 1).cast("int")

    def bounds(self, window_number: Column) -> dict[str, Column]:
        return window_bounds(self.start, self.end, F.lit(self.days), window_number)
