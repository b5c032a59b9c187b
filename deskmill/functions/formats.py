"""Number formatting for dashboard cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_number(
    value: Column, style: str = "number", unit: str | None = None
) -> Column:
    """Format a value as 1,204.5 (`number`), $1,205 (`currency`) or 12.5% (`percentage`)."""
    if style == "currency":
        prefix = F.when(F.round(value) < 0, "-$").otherwise("$")
        return F.concat(prefix, F.format_number(F.abs(F.round(value)), 0))
    if style not in ("number", "percentage"):
        raise ValueError(f"unknown number style {style!r}")
    formatted = F.call_function(
        "format_number", F.round(value, 2) + 0.0, F.lit("#,##0.##")
    )
    suffix = ("%" if style == "percentage" else "") + (f" {unit}" if unit else "")
    return F.concat(formatted, F.lit(suffix))
