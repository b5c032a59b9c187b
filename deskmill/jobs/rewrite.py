"""Update selected entities in a warehouse table, rewriting only the partitions that changed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import all_of
from deskmill.model import ENTITY_KEY, ENTITY_KEY_ID_FIRST
from deskmill.operators.latest import union_all
from deskmill.operators.schema import with_row_seq
from deskmill.runtime import materialize, scratch_scope
from deskmill.sources.lake import TableLocation, Lake
from deskmill.sources.layout import (
    PARTITION_COLUMNS,
    assign_initial_storage_periods,
    assign_storage_periods,
)
from deskmill.sources.table import WriteStep, VersionedTable

RowTransform = Callable[[DataFrame], DataFrame]
AuditColumns = Mapping[str, str | int | None]

# Audit value for a row that was compared with an incoming record but not replaced.
SKIPPED = "skipped"


@dataclass(frozen=True)
class RewriteResult:
    """The result of a rewrite. `changed` holds the rows of all targeted entities, modified or not."""

    lake: Lake
    name: str
    notes: AuditColumns
    changed: DataFrame

    def whole_table(self) -> DataFrame:
        """Return the full table after the rewrite, including the audit columns."""
        stored_df = with_row_seq(self.lake.read_as_stored(self.name))
        untouched_df = stored_df.join(
            self.changed.select(*ENTITY_KEY), ENTITY_KEY, "left_anti"
        )
        audit_defaults = {
            column: F.lit(default) for column, default in self.notes.items()
        }
        return union_all([self.changed, untouched_df.withColumns(audit_defaults)])


def rewrite_entities(
    lake: Lake,
    name: str,
    transform: RowTransform,
    entities_df: DataFrame,
    audit_columns: AuditColumns,
    step: WriteStep | None = None,
) -> RewriteResult:
    """Apply `transform` to the stored rows of the given entities, across all table locations.

    `audit_columns` maps each column in which `transform` records its action to the default value
    for unchanged rows. The output is logged to `changes/<table>/<version>`. Cost scales with the
    size of the change: only these entities' tenants are read, and no rows are rewritten if none differ.
    """
    changed_dfs = [
        _rewrite_table(lake, location, transform, entities_df, audit_columns, step)
        for location in lake.homes(name)
    ]
    return RewriteResult(lake, name, audit_columns, union_all(changed_dfs))


def _rewrite_table(
    lake: Lake,
    location: TableLocation,
    transform: RowTransform,
    entities_df: DataFrame,
    audit_columns: AuditColumns,
    step: WriteStep | None,
) -> DataFrame:
    table = location.table

    def get_change_log(version: int) -> VersionedTable:
        return lake.table(f"changes{table.path.removeprefix(lake.out_dir)}/{version}")

    if version := table.version_of(step):
        return get_change_log(version).read()
    base_version = table.version
    with scratch_scope(lake.spark):
        keys_df = materialize(
            entities_df.filter(location.holds).select(*ENTITY_KEY).distinct()
        )
        is_partitioned = location.is_laid_out
        stored_df = (
            table.read(like=keys_df.select("tenant_id"))
            if is_partitioned
            else lake.rows_in(location)
        )
        stored_df = with_row_seq(stored_df)
        before_df = stored_df.join(keys_df, ENTITY_KEY_ID_FIRST, "left_semi").select(
            *stored_df.columns
        )
        change_log = get_change_log(base_version + 1)
        change_log.replace(
            assign_storage_periods(
                transform(before_df).filter(location.holds), location.name
            )
        )
        after_df = change_log.read()

        if is_partitioned:
            partitions_df = materialize(
                _changed_partitions(before_df, after_df, audit_columns)
            )
            overwrite_partitions = table.partitions_like(partitions_df)
            stored_df = table.read(like=partitions_df)
            updates_df = after_df.join(
                partitions_df, PARTITION_COLUMNS, "left_semi"
            ).select(*after_df.columns)
        else:
            overwrite_partitions, updates_df = None, after_df
        output_df = union_all(
            [
                updates_df.drop(*audit_columns),
                stored_df.join(keys_df, ENTITY_KEY_ID_FIRST, "left_anti"),
            ]
        )
        if not is_partitioned:
            output_df = assign_initial_storage_periods(
                output_df, location.name, like=union_all([stored_df, after_df])
            )
        table.write(output_df, overwrite_partitions, step, base=base_version)
    return after_df


def _changed_partitions(
    before_df: DataFrame, after_df: DataFrame, audit_columns: AuditColumns
) -> DataFrame:
    """Return the partitions with at least one inserted, updated or deleted row."""
    is_unchanged = all_of(
        F.col(column).eqNullSafe(default)
        | F.col(column).cast("string").eqNullSafe(SKIPPED)
        for column, default in audit_columns.items()
    )
    before_counts_df = before_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("stored")
    )
    after_counts_df = after_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("kept"), F.count_if(is_unchanged).alias("idle")
    )
    counts_df = before_counts_df.join(
        after_counts_df, PARTITION_COLUMNS, "full"
    ).fillna(0)
    return counts_df.filter("idle != stored OR idle != kept").select(*PARTITION_COLUMNS)
