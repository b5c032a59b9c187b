"""Resolve the type names used in mappings to Spark types."""

from __future__ import annotations

import re
from typing import NamedTuple

# Base types used in mappings. Spark has no unsigned integers, so those use the next wider type.
SPARK_TYPES = {
    "String": "string",
    "Bool": "boolean",
    "UInt8": "smallint",
    "UInt16": "int",
    "UInt32": "bigint",
    "UInt64": "decimal(20,0)",
    "Int8": "tinyint",
    "Int16": "smallint",
    "Int32": "int",
    "Int64": "bigint",
    "Float32": "float",
    "Float64": "double",
    "Date": "date",
    "DateTime": "timestamp",
    "UUID": "string",
}

# Type inference rules for undeclared fields. The first pattern that matches the name applies.
TYPES_BY_NAME = (
    (r"^number_of_employees$", "bigint"),
    (r"_id$", "string"),
    (r"_flag$", "boolean"),
    (r"_date$", "timestamp"),
    (r"_hours$", "double"),
    (r"_count$", "bigint"),
    (r"revenue|amount", "double"),
)

NULLABLE_WRAPPER = r"^Nullable\((.*)\)$"
DEFAULT_MARKER = " DEFAULT "


class FieldType(NamedTuple):
    """A declared type such as `Nullable(Float64)` or `Bool DEFAULT true`, taken apart."""

    base: str
    nullable: bool
    default: str | None

    @classmethod
    def parse(cls, declaration: str) -> FieldType:
        nullable_match = re.match(NULLABLE_WRAPPER, declaration)
        base, _, default = (
            nullable_match[1] if nullable_match else declaration
        ).partition(DEFAULT_MARKER)
        return cls(base, bool(nullable_match), default or None)

    @property
    def is_known(self) -> bool:
        return self.base in SPARK_TYPES

    @property
    def data_type(self) -> str:
        """The Spark type. Unknown types fall back to string to avoid data loss."""
        return SPARK_TYPES.get(self.base, "string")


def infer_type(field_name: str) -> str:
    """Infer a Spark type from a field name, defaulting to string."""
    matching_types = (
        data_type
        for pattern, data_type in TYPES_BY_NAME
        if re.search(pattern, field_name)
    )
    return next(matching_types, "string")
