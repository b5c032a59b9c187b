"""Common column expression helpers used throughout the library."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column or field name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def translate(
    key: Column | str, lookup: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map a column's values through a small lookup dictionary."""
    key = column(key)
    return first_match(
        ((key == lookup_key, value) for lookup_key, value in lookup.items()), default
    )


def matching_check_names(checks: Mapping[str, Column]) -> Column:
    """Return an array of the names of true checks, in input order; empty if there are none."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )


def is_empty(text: Column | str) -> Column:
    """Check whether a string is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return is_empty(F.trim(text))


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Check for a substring, ignoring ASCII case only so the result is locale-independent."""
    escaped = "".join(f"\\x{{{ord(character):x}}}" for character in substring)
    return column(text).rlike(f"(?i){escaped}")


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, treating nulls and empty groups as zero."""
    value = column(value) if where is None else F.when(where, column(value))
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(
    numerator: Column | str, denominator: Column | str, otherwise: float | None = None
) -> Column:
    """Return `numerator / denominator` if the denominator is positive, else `otherwise`."""
    denominator = column(denominator)
    return F.when(denominator > 0, column(numerator) / denominator).otherwise(otherwise)


def percent(
    part: Column | str, total: Column | str, otherwise: float | None = None
) -> Column:
    """Return `part` as a percentage of `total` if the total is positive, else `otherwise`."""
    return safe_divide(100.0 * column(part), total, otherwise)


def round_two_decimals(value: Column | str) -> Column:
    """Round half up to two decimals, pre-rounding so floating-point error can't affect ties."""
    return F.round(F.round(value, 9), 2)
