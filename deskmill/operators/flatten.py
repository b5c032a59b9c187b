"""Flatten nested records into columns (known schema) or key-value rows (unknown schema)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from deskmill.functions.basics import quoted
from deskmill.functions.json_paths import parse_object

SEPARATOR = "__"

_CAST_TO_MAP_SQL = "try_cast({} AS map<string, variant>)"

# Expands one nesting level per iteration. The count of opening braces bounds the nesting depth.
_LEAF_ENTRIES_SQL = f"""
    aggregate(
        array_repeat(0, braces),
        named_struct('leaves', slice(map_entries(inside), 1, 0), 'waiting', map_entries(inside)),
        (state, turn) -> IF(size(state.waiting) = 0, state, named_struct(
            'leaves', state.leaves || filter(
                state.waiting, node -> {_CAST_TO_MAP_SQL.format("node.value")} IS NULL),
            'waiting', flatten(array_compact(transform(state.waiting, node -> transform(
                map_entries({_CAST_TO_MAP_SQL.format("node.value")}),
                child -> named_struct(
                    'key', node.key || '{SEPARATOR}' || child.key, 'value', child.value))))))),
        state -> transform(state.leaves, leaf ->
            named_struct('key', key || '{SEPARATOR}' || leaf.key, 'value', leaf.value)))"""


def flatten_columns(df: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Flatten structs to `parent__child` columns and serialize arrays to JSON (null if empty)."""

    def iter_leaf_columns(
        schema: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, path)
                continue
            value = F.col(".".join(map(quoted, path)))
            if isinstance(field.dataType, ArrayType):
                value = F.when(
                    F.size(value) > 0, F.to_json(value, {"ignoreNullFields": "false"})
                )
            yield value.alias(separator.join(path))

    return df.select(*iter_leaf_columns(df.schema, ()))


def flatten_json(df: DataFrame, json_col: str, keep: Sequence[str]) -> DataFrame:
    """Explode a JSON object into one row per leaf (non-object) value, at any depth.

    Arrays are treated as leaves, and empty arrays as null. Does not require a shuffle.
    """
    entries_df = df.select(
        *keep,
        F.regexp_count(json_col, F.lit(r"\{")).alias("braces"),
        parse_object(json_col, "variant").alias("members"),
    ).select(*keep, "braces", F.explode_outer("members"))
    nested_map = F.expr(_CAST_TO_MAP_SQL.format("value"))
    nested_df = entries_df.filter("key IS NOT NULL").withColumn("inside", nested_map)
    leaves_df = nested_df.select(
        *keep,
        F.inline(
            F.expr(
                f"IF(inside IS NULL, array(struct(key, value)), {_LEAF_ENTRIES_SQL})"
            )
        ),
    )

    typed_df = leaves_df.withColumn("json_type", F.schema_of_variant("value"))
    json_type = F.col("json_type")
    value = F.col("value")
    array_length = F.size(value.try_cast("array<variant>"))
    classified_df = typed_df.withColumn(
        "value_kind",
        F.when(json_type == "STRING", "string")
        .when(json_type == "BOOLEAN", "boolean")
        .when(json_type.isNull() | (json_type == "VOID"), "null")
        .when(
            json_type.startswith("ARRAY"),
            F.when(array_length > 0, "list").otherwise("null"),
        )
        .otherwise("number"),
    )
    value_kind = F.col("value_kind")
    return classified_df.select(
        *keep,
        F.col("key").alias("leaf_path"),
        value_kind,
        F.when(value_kind.isin("string", "boolean"), value.cast("string")).alias(
            "text_value"
        ),
        F.when(value_kind == "number", value.try_cast("double")).alias("number_value"),
        F.when(value_kind == "list", array_length).alias("list_length"),
        F.when(value_kind == "list", value.cast("string")).alias("list_json"),
    )
