"""Extract fields by path from raw records stored as JSON strings or nested columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    StringType,
    StructType,
    TimestampType,
)

from deskmill.functions import json_paths
from deskmill.functions.basics import any_of, first_match, quoted
from deskmill.functions.conversions import SourceValue
from deskmill.functions.json_paths import Path, split_path
from deskmill.functions.times import format_iso_timestamp
from deskmill.model import Source

# A row predicate and the path of each field in the rows that match it.
ExtractionRule = tuple[Column, Mapping[str, str | None]]


class ExtractionResult(NamedTuple):
    """Matching raw rows, with expressions for each field and for whether the record is valid."""

    rows: DataFrame
    values: dict[str, SourceValue]
    is_object: Column


def is_from_source(source: Source) -> Column:
    """Check whether a raw row comes from the given service and endpoint."""
    return (F.col("service") == source.service) & (F.col("endpoint") == source.endpoint)


def select_by_source(values: Mapping[Source, Any]) -> Column:
    """Look up the value for each raw row's source."""
    return first_match(
        (is_from_source(source), value) for source, value in values.items()
    )


def extract(
    raw_df: DataFrame,
    paths: Mapping[Source, Mapping[str, str | None]],
    field_names: Iterable[str],
    verbatim: Collection[str] = (),
) -> ExtractionResult:
    """Filter to the sources in `paths` and extract the given fields. Unmapped fields are null.

    Fields in `verbatim` are read as strings, so numbers keep their original formatting.
    """
    rules = [(is_from_source(source), paths[source]) for source in paths]
    return extract_where(raw_df, rules, field_names, verbatim=verbatim)


def extract_where(
    raw_df: DataFrame,
    rules: list[ExtractionRule],
    field_names: Iterable[str],
    case_sensitive: Collection[str] = (),
    verbatim: Collection[str] = (),
) -> ExtractionResult:
    """Like `extract`, but match rows by arbitrary predicates instead of by source.

    Each row is parsed once. In JSON payloads, fields in `case_sensitive` only match keys with the
    same case.
    """
    rules = rules or [(F.lit(False), {})]
    df = raw_df.filter(any_of(condition for condition, _ in rules))
    if "payload" in raw_df.columns:
        return _extract_from_json(
            df, rules, list(field_names), case_sensitive, verbatim
        )
    return _extract_from_columns(df, rules, list(field_names))


def _select_by_rule(rules: list[ExtractionRule], values: list[Any]) -> Column:
    """Select the value for the first rule that each row matches.

    Rows are already filtered to match some rule, so the last value serves as the default.
    """
    return first_match(
        zip((condition for condition, _ in rules), values[:-1]), values[-1]
    )


def _extract_from_json(
    df: DataFrame,
    rules: list[ExtractionRule],
    field_names: list[str],
    case_sensitive: Collection[str],
    verbatim: Collection[str],
) -> ExtractionResult:
    layouts = [
        [
            None if paths.get(name) is None else split_path(paths[name])
            for name in field_names
        ]
        for _, paths in rules
    ]
    field_indices = (
        list(map(field_names.index, subset)) for subset in (case_sensitive, verbatim)
    )
    raw_values = json_paths.extract_path_values(
        "payload", layouts, "_layout", *field_indices
    )
    df = df.withColumn("_layout", _select_by_rule(rules, list(range(len(rules)))))
    # The generator blocks predicate pushdown, which would re-parse the JSON for every filter.
    df = df.select("*", F.explode_outer(F.array(raw_values)).alias("_texts"))

    def is_string(index: int) -> Column:
        return json_paths.is_string_at(
            "payload", [paths[index] for paths in layouts], "_layout"
        )

    values = {
        name: SourceValue(F.expr(f"_texts[{index}]"), partial(is_string, index))
        for index, name in enumerate(field_names)
    }
    return ExtractionResult(df, values, F.col("_texts").isNotNull())


def _extract_from_columns(
    df: DataFrame, rules: list[ExtractionRule], field_names: list[str]
) -> ExtractionResult:
    def extract_field(name: str) -> SourceValue:
        candidates = [
            _get_nested_value(df.schema, paths.get(name)) for _, paths in rules
        ]
        return SourceValue(
            _select_by_rule(rules, [candidate.text for candidate in candidates]),
            lambda: _select_by_rule(
                rules, [candidate.is_text() for candidate in candidates]
            ),
        )

    return ExtractionResult(
        df, {name: extract_field(name) for name in field_names}, F.lit(True)
    )


def _get_nested_value(schema: StructType, path: str | None) -> SourceValue:
    """Return the value at a nested column path, or null if the path is not in the schema."""
    resolved = None if path is None else _resolve_path(schema, split_path(path))
    if resolved is None:
        return to_source_value(F.expr("CAST(NULL AS string)"), StringType())
    path_parts, data_type = resolved
    return to_source_value(F.expr(".".join(map(quoted, path_parts))), data_type)


def to_source_value(value: Column, data_type: DataType) -> SourceValue:
    """Convert a column of any type to a `SourceValue`."""
    if isinstance(data_type, StringType):
        return SourceValue(value, lambda: F.lit(True))
    if isinstance(data_type, TimestampType):
        return SourceValue(format_iso_timestamp(value, 6), lambda: F.lit(True))
    text = (
        value.cast("string") if isinstance(data_type, AtomicType) else F.to_json(value)
    )
    return SourceValue(text, lambda: F.lit(False))


def _resolve_path(data_type: DataType, path: Path) -> tuple[list[str], DataType] | None:
    path_parts = []
    for key in path:
        field_names = data_type.names if isinstance(data_type, StructType) else []
        matches = (
            [key]
            if key in field_names
            else [name for name in field_names if name.lower() == key.lower()]
        )
        if not matches:
            return None
        path_parts.append(matches[0])
        data_type = data_type[matches[0]].dataType
    return path_parts, data_type
