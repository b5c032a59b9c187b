"""Extract values from JSON strings by path, with case-insensitive key fallback.

Each path segment matches the exact key, or else the first case-insensitive match. Nearly all
records use the same casing as the mapping, so the fast path parses a record against a schema of
only the requested keys. The key-by-key fallback runs only when a missing value could be present
under a differently cased key.

Expressions are built as SQL strings, which is much faster than making hundreds of Column API
calls. `transform(array(x), name -> ...)[0]` evaluates `x` once however often `name` is used.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.functions.basics import quoted

Path = tuple[str, ...]

# For each record layout, the paths to the same set of fields; None if the layout lacks a field.
Layouts = Sequence[Sequence[Path | None]]

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'damage')"""

# Spark ignores trailing content after a complete JSON value, so the input is wrapped in an array
# whose second element has this key. The key is random, so input can't forge the end of the array.
_SENTINEL = f"seal{uuid.uuid4().hex[:16]}"

# Captures the text up to the next unquoted number with a fraction or exponent, then the number.
_NEXT_FLOAT_PATTERN = (
    r"""(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)"""
    r"(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)


def split_path(path: str) -> Path:
    """Split a path written as `a__b` or `a.b` into its keys."""
    return tuple(re.split(r"__|\.", path))


def parse_object(payload_col: str, value_type: str) -> Column:
    """Parse a JSON column into a map; null unless the value is exactly one JSON object."""
    return F.expr(_parse_object_sql(quoted(payload_col), value_type))


def parse_records(text: str, record_schema: StructType) -> Column:
    """Parse a JSON object or array column into records; null if any is malformed or mistyped."""
    text = f"trim(LEADING '\\uFEFF' FROM {quoted(text)})"
    json_array = f"IF({text} RLIKE r'^\\s*\\[', {text}, '[' || {text} || ']')"
    document = f"""'{{"{_SENTINEL}":[' || {json_array} || ',[{{"{_SENTINEL}":1}}]]}}'"""
    record_type = f"struct<{record_schema.toDDL()}, {_SENTINEL} int>"
    schema = _sql_string_literal(
        f"{_SENTINEL} array<array<{record_type}>>, damage string"
    )
    has_sentinel = f"size(parsed.{_SENTINEL}) = 2 AND get(parsed.{_SENTINEL}[1], 0).{_SENTINEL} = 1"
    records = F.expr(
        f"""transform(array(from_json({document}, {schema}, {_STRICT_JSON_OPTIONS})), parsed ->
                IF(parsed.damage IS NULL AND {has_sentinel}, parsed.{_SENTINEL}[0], NULL))[0]"""
    )
    return F.transform(records, lambda record: record.dropFields(_SENTINEL))


def extract_path_values(
    payload_col: str,
    layouts: Layouts,
    layout: str = "0",
    exact: Collection[int] = (),
    verbatim: Collection[int] = (),
) -> Column:
    """Return an array of the string value at each path; null if the payload is not a JSON object.

    `layout` is a SQL expression for the row's index into `layouts`. Paths at the indexes in `exact`
    are matched case-sensitively. The parser normalizes floats (1.50 becomes 1.5), so a row with a
    float at an index in `verbatim` is re-parsed with floats quoted to preserve the original text.
    """
    ignore_case = f"i NOT IN ({', '.join(map(str, exact))})" if exact else "true"
    payload_col = quoted(payload_col)
    when_clauses = " ".join(
        f"WHEN {index} THEN {_extract_by_schema_sql(payload_col, paths)}"
        for index, paths in enumerate(layouts)
    )

    def build_fallback_sql(document: str, known_value: str) -> str:
        return f"""
            transform(array({_parse_members_sql(document)}), top -> IF(top IS NULL, NULL,
                transform({_layouts_literal(layouts)}[{layout}], (path, i) ->
                    coalesce({known_value}, {_resolve_path_sql("path", ignore_case)}.text))))[0]"""

    values_sql = f"""transform(array(CASE {layout} {when_clauses} END), known ->
                    IF(known.is_final, known.texts, {build_fallback_sql(payload_col, "known.texts[i]")}))[0]"""
    if not verbatim:
        return F.expr(values_sql)
    needs_reparse = f"""i IN ({", ".join(map(str, verbatim))}) AND contains(texts[i], '.')
                       AND texts[i] RLIKE r'^-?[0-9]+[.][0-9E-]+$'"""
    with_quoted_floats = f"""regexp_replace({payload_col}, {_sql_string_literal(_NEXT_FLOAT_PATTERN)}, '$1"$2"')"""
    reparsed_sql = build_fallback_sql(
        with_quoted_floats, f"IF({needs_reparse}, NULL, texts[i])"
    )
    return F.expr(
        f"""transform(array({values_sql}), texts ->
                IF(size(filter(texts, (text, i) -> {needs_reparse})) > 0, {reparsed_sql}, texts))[0]"""
    )


def extract_path_value(
    payload_col: str, path: str, default: str | None = None
) -> Column:
    """Return the string value at a single path, or `default` if it is missing or null."""
    return F.coalesce(
        extract_path_values(payload_col, [[split_path(path)]], verbatim=[0])[0],
        F.lit(default),
    )


def is_string_at(
    payload_col: str, paths: Sequence[Path | None], layout: str = "0"
) -> Column:
    """Check whether the value at the layout's path is a JSON string rather than another type."""
    member = _resolve_path_sql(f"{_layouts_literal([paths])}[0][{layout}]")
    return F.expr(
        f"transform(array({_parse_members_sql(quoted(payload_col))}), top -> {_is_string_sql(member)})[0]"
    )


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def _layouts_literal(layouts: Sequence) -> str:
    return f"from_json({_sql_string_literal(json.dumps(layouts))}, 'array<array<array<string>>>')"


def _parse_object_sql(text: str, value_type: str) -> str:
    document = f"""'[' || {text} || ',{{"{_SENTINEL}":1}}]'"""
    items = f"from_json({document}, 'array<map<string,{value_type}>>', {_STRICT_JSON_OPTIONS})"
    has_sentinel = f"size(items) = 2 AND map_contains_key(items[1], '{_SENTINEL}')"
    return f"transform(array({items}), items -> IF({has_sentinel}, items[0], NULL))[0]"


def _extract_by_schema_sql(payload_col: str, paths: Sequence[Path | None]) -> str:
    """Build SQL for a struct of exact-key matches (`texts`) and an `is_final` flag.

    `is_final` means the fallback can't find more. The struct is null on a schema mismatch.
    """
    schema_tree: dict = {}
    schema_paths = [
        path
        for path in dict.fromkeys(paths)
        if path and _add_schema_path(schema_tree, path)
    ]
    value_exprs = [
        _field_reference_sql(path) if path in schema_paths else "string(NULL)"
        for path in paths
    ]
    is_final = (
        _is_conclusive_sql(payload_col, schema_paths)
        if set(paths) <= {None, *schema_paths}
        else "false"
    )
    schema = _sql_string_literal(
        f"{_SENTINEL} array<{_struct_type(schema_tree | {_SENTINEL: None})}>, damage string"
    )
    document = f"""'{{"{_SENTINEL}":[' || {payload_col} || ',{{"{_SENTINEL}":""}}]}}'"""
    result_struct = f"named_struct('texts', array({', '.join(value_exprs)}), 'is_final', {is_final})"
    items = f"parsed.{_SENTINEL}"
    return f"""
        transform(array(from_json({document}, {schema}, {_STRICT_JSON_OPTIONS})), parsed -> IF(
            parsed.damage IS NULL AND size({items}) = 2 AND {items}[1].{_SENTINEL} = '',
            transform(array({items}[0]), item -> IF(item IS NULL, NULL, {result_struct}))[0], NULL))[0]"""


def _field_reference_sql(path: Path) -> str:
    return ".".join(["item", *map(quoted, path)])


def _is_conclusive_sql(payload_col: str, paths: Sequence[Path]) -> str:
    """Build SQL checking that no value is missing, or none can be under a differently cased key."""
    if not paths:
        return "true"
    all_present = " AND ".join(
        f"{_field_reference_sql(path)} IS NOT NULL" for path in paths
    )
    top_level_keys = sorted({path[0] for path in paths})
    has_case_variant = f"""
        exists(json_object_keys({payload_col}), key ->
            key NOT IN ({", ".join(map(_sql_string_literal, top_level_keys))})
            AND lower(key) IN ({", ".join(_sql_string_literal(key.lower()) for key in top_level_keys)}))"""
    nested_null_checks = [
        f"{_field_reference_sql(path)} IS NULL AND {_field_reference_sql(path[:1])} IS NOT NULL"
        for path in paths
        if path[1:]
    ]
    return (
        f"{all_present} OR NOT ({' OR '.join([*nested_null_checks, has_case_variant])})"
    )


def _add_schema_path(tree: dict, path: Path) -> bool:
    """Add a path to the schema tree. Return False if it conflicts with an existing field."""
    key, remaining_keys = path[0], path[1:]
    if key not in tree and key.lower() in map(str.lower, tree):
        return False
    subtree = tree.setdefault(key, {} if remaining_keys else None)
    if not remaining_keys:
        return subtree is None
    return subtree is not None and _add_schema_path(subtree, remaining_keys)


def _struct_type(tree: dict | None) -> str:
    if tree is None:
        return "string"
    fields = (
        f"{quoted(key)}: {_struct_type(subtree)}" for key, subtree in tree.items()
    )
    return f"struct<{', '.join(fields)} >"


def _parse_members_sql(text: str) -> str:
    """Build SQL that maps an object's keys, in source order, to their string and variant values."""
    variant_map = f"coalesce(from_json({text}, 'map<string,variant>'), map())"
    return f"""
        map_zip_with({_parse_object_sql(text, "string")}, {variant_map},
            (name, text, typed) -> named_struct('text', text, 'typed', typed))"""


def _lookup_member_sql(members: str, key: str, ignore_case: str) -> str:
    matches = f"map_filter({members}, (name, member) -> lower(name) = lower({key}))"
    return f"coalesce({members}[{key}], IF({ignore_case}, get(map_values({matches}), 0), NULL))"


def _is_string_sql(member: str) -> str:
    return f"schema_of_variant({member}.typed) = 'STRING'"


def _resolve_path_sql(path: str, ignore_case: str = "true") -> str:
    """Build SQL that resolves a path, starting from the top-level members bound to `top`."""
    child_members = _parse_members_sql("parent.text")
    return f"""
        aggregate(filter({path}, (key, depth) -> depth > 0),
            {_lookup_member_sql("top", f"{path}[0]", ignore_case)},
            (parent, key) -> IF(parent IS NULL OR {_is_string_sql("parent")}, NULL,
                transform(array({child_members}), inside -> {_lookup_member_sql("inside", "key", ignore_case)})[0]))"""
