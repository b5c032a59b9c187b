"""Field mappings from source endpoint paths to canonical table columns."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deskmill.field_types import FieldType, infer_type
from deskmill.functions.basics import quoted
from deskmill.model import (
    COMPANIES,
    ENTITIES,
    HISTORY_COLUMNS,
    METADATA_COLUMNS,
    TYPE_1,
    TYPE_2,
    Entity,
    Source,
    entity,
)

# Mappings are compiled into column expressions, so the table must stay config-sized.
MAX_MAPPING_ROWS = 100_000


@dataclass
class TableMapping:
    """Mapping configuration for one canonical table.

    `paths` holds the path of each field per source. `declared` and `places` hold each field's
    warehouse type and column position. `typed_by` holds, per source, the fields whose type is
    declared in that source's own mapping rows.
    """

    name: str
    scd_type: str = TYPE_1
    paths: dict[Source, dict[str, str | None]] = field(default_factory=dict)
    declared: dict[str, FieldType] = field(default_factory=dict)
    typed_by: dict[Source, set[str]] = field(default_factory=dict)
    places: dict[str, int] = field(default_factory=dict)

    @property
    def entity(self) -> Entity:
        return entity(self.name)

    @property
    def mapped_fields(self) -> list[str]:
        """Sorted names of the fields mapped by any endpoint."""
        return sorted(
            {name for field_paths in self.paths.values() for name in field_paths}
        )

    def type_of(self, name: str) -> str:
        """Return a field's declared type, or infer the type from its name."""
        return (
            self.declared[name].data_type if name in self.declared else infer_type(name)
        )

    @property
    def canonical_types(self) -> dict[str, str]:
        """Canonical zone types by field: the entity's fields, then any added by mappings."""
        base_types = self.entity.fields | self.entity.zone_fields
        mapped_names = (
            name
            for name in self.mapped_fields
            if name in self.declared or name not in base_types
        )
        return base_types | {name: self.type_of(name) for name in mapped_names}

    @property
    def defaults(self) -> dict[str, str]:
        """Default SQL expressions for missing values, by field name."""
        return {
            name: field_type.default
            for name, field_type in self.declared.items()
            if field_type.default
        }

    def warehouse_schema(self) -> StructType:
        """Build the schema: declared fields in mapping order, metadata, then any SCD2 columns."""
        field_names = sorted(
            self.declared, key=lambda name: (self.places.get(name, math.inf), name)
        )
        types = {
            name: self.declared[name].data_type for name in field_names
        } | METADATA_COLUMNS
        if self.scd_type == TYPE_2:
            types |= HISTORY_COLUMNS
        nullable = {name for name in field_names if self.declared[name].nullable} | {
            "expiration_date"
        }
        return StructType.fromDDL(
            ", ".join(
                f"{quoted(name)} {data_type}{'' if name in nullable else ' NOT NULL'}"
                for name, data_type in types.items()
            )
        )


class Mappings(dict[str, TableMapping]):
    """Table mappings by table name. A standard table with no sources gets an empty mapping."""

    def __missing__(self, name: str) -> TableMapping:
        return TableMapping(name, ENTITIES[name].scd_type)

    @classmethod
    def from_rows(cls, field_mappings_df: DataFrame) -> Mappings:
        """Load the `field_mappings` table, raising `ValueError` above `MAX_MAPPING_ROWS` rows."""
        sort_cols = ["canonical_table", "service", "endpoint", "canonical_field"]
        rows = (
            field_mappings_df.orderBy(*sort_cols).limit(MAX_MAPPING_ROWS + 1).collect()
        )
        if len(rows) > MAX_MAPPING_ROWS:
            raise ValueError(f"field_mappings has more than {MAX_MAPPING_ROWS} rows")
        mappings = cls()
        for row in rows:
            mapping = mappings.setdefault(
                row.canonical_table, TableMapping(row.canonical_table)
            )
            source = Source(row.service, row.endpoint)
            mapping.paths.setdefault(source, {})[row.canonical_field] = row.source_path
            mapping.typed_by.setdefault(source, set())
            if row.scd_type == TYPE_2:
                mapping.scd_type = TYPE_2
            if row.field_type is not None:
                mapping.declared[row.canonical_field] = FieldType.parse(row.field_type)
                mapping.typed_by[source].add(row.canonical_field)
            if row.field_no is not None:
                mapping.places[row.canonical_field] = row.field_no
        # Legacy company mappings use `company_id` instead of `id`.
        for field_paths in mappings[COMPANIES.name].paths.values():
            if "company_id" in field_paths:
                field_paths.setdefault("id", field_paths["company_id"])
        return mappings
