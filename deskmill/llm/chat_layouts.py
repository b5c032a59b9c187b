"""Normalize chat records in various layouts to canonical turns using built-in Spark functions.

A record's *fingerprint* is the hash of its nested field paths. Each distinct fingerprint is matched
once to the first layout whose required paths it contains, and that layout defines how to extract
the turns. Canonical turns are an array of structs with non-null `role` and `text`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.columns import let, text_or_empty
from deskmill.llm.scratch import save

TURNS_SCHEMA = "array<struct<role:string,text:string>>"
# Maximum nesting depth when traversing objects and arrays.
MAX_PATH_DEPTH = 6


def make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FieldTurn:
    """Extracts one turn from a field, appending any `appendix` text after a blank line."""

    role: str
    path: str
    appendix: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        text = main_text = _extract_text(record, self.path)
        if self.appendix:
            appendix = _extract_text(record, self.appendix)
            text = F.concat_ws("\n\n", main_text, F.when(appendix != "", appendix))
        return F.when(main_text.isNotNull(), F.array(make_turn(F.lit(self.role), text)))


@dataclass(frozen=True)
class MessageArray:
    """Extracts one turn per object in an array. Speakers not mapped in `roles` are kept as is."""

    path: str
    role_key: str
    text_key: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{key}" for key in (self.role_key, self.text_key)]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            speaker = _extract_text(message, self.role_key)
            mapped_roles = (
                F.when(speaker == name, role) for name, role in self.roles.items()
            )
            text = _extract_text(message, self.text_key)
            return make_turn(
                F.coalesce(*mapped_roles, speaker, F.lit("")),
                F.coalesce(text, F.lit("")),
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


type Layouts = Mapping[str, Sequence[FieldTurn | MessageArray]]

_SYSTEM_TURN = FieldTurn("system", "system", optional=True)
_ROLE_BY_SPEAKER = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Listed in priority order, since a record can match more than one layout.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, MessageArray("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        MessageArray("conversations", "from", "value", _ROLE_BY_SPEAKER),
    ],
    "contents": [MessageArray("contents", "role", "parts", _ROLE_BY_SPEAKER)],
    "turns": [MessageArray("turns", "role", "text")],
    "instruction": [
        _SYSTEM_TURN,
        FieldTurn("user", "instruction", "input"),
        FieldTurn("assistant", "output"),
    ],
    "context": [
        _SYSTEM_TURN,
        FieldTurn("user", "instruction", "context"),
        FieldTurn("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_TURN,
        FieldTurn("user", "prompt"),
        FieldTurn("assistant", "completion"),
    ],
    "response": [
        _SYSTEM_TURN,
        FieldTurn("user", "prompt"),
        FieldTurn("assistant", "response"),
    ],
    "question": [
        _SYSTEM_TURN,
        FieldTurn("user", "question"),
        FieldTurn("assistant", "answer"),
    ],
}


def _extract_text(value: Column, path: str) -> Column:
    """Extract a field as a string. For an array of content parts, concatenate their text."""

    def extract_part_text(part: Column) -> Column:
        is_object = part.try_cast("map<string,variant>").isNotNull()
        nested_text = F.try_variant_get(part, "$.text", "string")
        return F.when(is_object, nested_text).otherwise(part.try_cast("string"))

    parts = F.transform(
        F.try_variant_get(value, f"$.{path}", "array<variant>"), extract_part_text
    )
    return F.coalesce(
        F.array_join(parts, ""), F.try_variant_get(value, f"$.{path}", "string")
    )


def _has_value(variant: Column) -> Column:
    return variant.isNotNull() & ~F.is_variant_null(variant)


def field_paths(record: Column) -> Column:
    """Return the sorted paths of a variant's non-null fields, such as `messages[].role`."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.transform(
            F.map_entries(value.try_cast("map<string,variant>")),
            lambda entry: make_node(
                F.concat_ws(".", path, entry["key"]), entry["value"]
            ),
        )
        items = F.transform(
            value.try_cast("array<variant>"),
            lambda item: make_node(F.concat_ws("", path, F.lit("[]")), item),
        )
        children = F.coalesce(fields, items, F.array())
        return F.filter(children, lambda child: _has_value(child["value"]))

    def collect_paths(parents: Column, depth: int) -> Column:
        def union_descendant_paths(nodes: Column) -> Column:
            return F.array_union(nodes["path"], collect_paths(nodes, depth - 1))

        if not depth:
            return F.array()
        return let(
            F.flatten(F.transform(parents, get_children)), union_descendant_paths
        )

    root = F.array(make_node(F.lit(None).cast("string"), record))
    return F.sort_array(collect_paths(root, MAX_PATH_DEPTH))


def profile_layouts(records_df: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return `paths`, `n_records` and `layout` (null if unmatched) per JSON `record` `fingerprint`."""
    paths = F.col("paths")

    def has_required_paths(extractors: Sequence[FieldTurn | MessageArray]) -> Column:
        required = [
            path for extractor in extractors for path in extractor.required_paths()
        ]
        return F.size(F.array_except(F.lit(required), paths)) == 0

    layout = F.coalesce(
        *(
            F.when(has_required_paths(extractors), name)
            for name, extractors in layouts.items()
        )
    )
    return (
        records_df.groupBy(field_paths(F.try_parse_json("record")).alias("paths"))
        .agg(F.count("*").alias("n_records"))
        .withColumns({"fingerprint": F.xxhash64(paths), "layout": layout})
    )


def normalize_turns(records_df: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Convert rows of `conv_id` and JSON `record` to `conv_id`, `fingerprint`, `layout` and `turns`.

    A message's missing role or text becomes an empty string. Null, malformed and unmatched records
    are retained with a null layout and null turns; use `profile_layouts` to inspect their fields.
    """
    record = F.try_parse_json("record")

    def to_turns(parsed: Column) -> Column:
        def extract_turns(extractors: Sequence[FieldTurn | MessageArray]) -> Column:
            return F.concat(
                *(
                    F.coalesce(extractor.turns(parsed), F.array())
                    for extractor in extractors
                )
            )

        return F.coalesce(
            *(
                F.when(F.col("layout") == name, extract_turns(extractors))
                for name, extractors in layouts.items()
            )
        )

    layout_lookup_df = save(
        profile_layouts(records_df, layouts).select("fingerprint", "layout")
    )
    return (
        records_df.select(
            "conv_id", "record", F.xxhash64(field_paths(record)).alias("fingerprint")
        )
        .join(layout_lookup_df, "fingerprint", "left")
        .select(
            "conv_id",
            "fingerprint",
            "layout",
            let(record, to_turns).cast(TURNS_SCHEMA).alias("turns"),
        )
    )


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into a `turns` array per `conv_id`.

    Duplicate rows are preserved. Turns are sorted by number (nulls last), with ties broken by role
    and text. Null roles and texts become empty strings. A conversation is one training example, so
    it must fit in a single row.
    """
    message = make_turn(text_or_empty("role"), text_or_empty()).alias("said")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", message))
    )
    return turns_df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))
