"""Row-level data quality scores: the columns that fail a check and the fraction that pass."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.basics import column, is_blank, matching_check_names
from deskmill.functions.conversions import SourceValue, convert, to_iso_timestamp


class Score(NamedTuple):
    """The names of the failing columns, in input order, and the pass rate from 0 to 1."""

    failing: Column
    share: Column

    @classmethod
    def of(cls, failure_conditions: Mapping[str, Column]) -> Score:
        failing = matching_check_names(failure_conditions)
        return cls(failing, 1 - F.size(failing) / len(failure_conditions))


def is_invalid_date(text: Column | str) -> Column:
    """Check whether a value is non-null but not a valid ISO date or timestamp."""
    return column(text).isNotNull() & to_iso_timestamp(column(text)).isNull()


def completeness(required_columns: Mapping[str, Column | str]) -> Score:
    """Score required columns. Null or blank values fail."""
    return Score.of({name: is_blank(value) for name, value in required_columns.items()})


def date_accuracy(date_columns: Mapping[str, Column | str]) -> Score:
    """Score date columns. Non-null values fail unless they are valid ISO dates or timestamps."""
    return Score.of(
        {name: is_invalid_date(text) for name, text in date_columns.items()}
    )


def type_accuracy(
    values: Mapping[str, SourceValue], expected_types: Mapping[str, str]
) -> Score:
    """Score type validity. Non-blank values fail if they can't be converted to their type."""
    return Score.of(
        {
            name: ~is_blank(values[name].text)
            & convert(values[name], data_type).isNull()
            for name, data_type in expected_types.items()
        }
    )
