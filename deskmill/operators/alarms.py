"""Threshold rules and alarms that fire when M of the last N periods breach a threshold."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

PERIOD_MINUTES = 5


class Threshold(NamedTuple):
    """A limit that is breached by values strictly above or below it, depending on `direction`."""

    direction: Literal["above", "below"]
    limit: float

    def broken_by(self, value: Column) -> Column:
        if self.direction not in ("above", "below"):
            raise ValueError(f"unknown direction {self.direction!r}")
        return value > self.limit if self.direction == "above" else value < self.limit


class AlertRule(NamedTuple):
    """A threshold on a metric for one stage, or for all stages if `stage` is None."""

    stage: str | None
    metric: str
    threshold: Threshold


class AlarmRule(NamedTuple):
    """Fires when at least `breaches` of the last `periods` periods breach the threshold."""

    threshold: Threshold
    breaches: int
    periods: int


def count_recent_breaches(
    is_breached: Column,
    series_keys: Sequence[str],
    periods: int,
    period_minutes: int = PERIOD_MINUTES,
) -> Column:
    """Count breaches in the last `periods` periods, including the current one.

    The window uses a range frame on `period_start`, so missing periods count as not breaching.
    Expects one row per series and period, regardless of the number of underlying measurements.
    """
    window = Window.partitionBy(*series_keys).orderBy(F.unix_seconds("period_start"))
    trailing_window = window.rangeBetween(
        -(periods - 1) * period_minutes * 60, Window.currentRow
    )
    return F.count_if(is_breached).over(trailing_window).cast("int")
