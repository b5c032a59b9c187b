"""Change a stored table's SCD type, either building its history or archiving it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.model import ENTITY_KEY, HISTORY_COLUMNS, TYPE_1, TYPE_2, infer_scd_type
from deskmill.operators.latest import insert_order, union_all
from deskmill.operators.scd import VERSION_KEY, to_history
from deskmill.operators.schema import with_row_seq
from deskmill.operators.sequences import with_window_measures, position
from deskmill.operators.skew import KeyGroups
from deskmill.runtime import scratch_scope
from deskmill.sources.lake import SCHEMA_EVOLUTION_WRITER, TableLocation, Lake
from deskmill.sources.layout import PERIOD_COLUMN, assign_initial_storage_periods
from deskmill.sources.table import WriteStep

# Partition column of the archive, which has one partition per SCD type change.
_RETYPE_STEP = "retyping"


def change_scd_type(lake: Lake, table_name: str, target_type: str) -> DataFrame:
    """Convert a table, and return every row with its `destination`: `table` or `archive`.

    Rows that the new type doesn't retain are written to `archive/<table>` before the table is
    replaced. The replacement also records the new type, which overrides the mappings in later
    loads. A table that already has the target type is left unchanged.
    """
    if target_type not in (TYPE_1, TYPE_2):
        raise ValueError(f"the SCD type must be {TYPE_1} or {TYPE_2}")
    return union_all(
        _convert_table(lake, location, target_type)
        for location in lake.homes(table_name)
    )


def _convert_table(lake: Lake, location: TableLocation, target_type: str) -> DataFrame:
    archive_table = lake.table(
        f"archive{location.table.path.removeprefix(lake.out_dir)}", [_RETYPE_STEP]
    )
    stored_df = lake.rows_in(location)
    step_number = location.table.last_steps.get(SCHEMA_EVOLUTION_WRITER, 0)
    if infer_scd_type(stored_df.columns) != target_type:
        step_number += 1
        with scratch_scope(lake.spark):
            converted_df, archive_df = (
                _to_scd2(stored_df) if target_type == TYPE_2 else _to_scd1(stored_df)
            )
            archive_table.write(
                archive_df.withColumn(_RETYPE_STEP, F.lit(step_number)),
                [str(step_number)],
            )
            partitioned_df = assign_initial_storage_periods(
                converted_df, location.name, like=stored_df
            )
            stored_df = location.table.read(
                location.table.replace(
                    partitioned_df, WriteStep(SCHEMA_EVOLUTION_WRITER, step_number)
                )
            )
    outputs = {"table": stored_df.drop(PERIOD_COLUMN)}
    if step_number and archive_table.exists:
        outputs["archive"] = archive_table.read_partitions([str(step_number)]).drop(
            _RETYPE_STEP
        )
    return union_all(
        df.withColumn("destination", F.lit(destination))
        for destination, df in outputs.items()
    )


def _to_scd2(stored_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a history with one version per entity and change time, and duplicates to archive."""
    versions_df, duplicates_df = _split_latest(stored_df, VERSION_KEY)
    history_df = to_history(versions_df, KeyGroups.measure(stored_df, ENTITY_KEY))
    return history_df.select(*stored_df.columns, *HISTORY_COLUMNS), duplicates_df


def _to_scd1(stored_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each entity's live row, and all other rows to archive."""
    live_df, duplicates_df = _split_latest(stored_df.filter("is_current"), ENTITY_KEY)
    return live_df.drop(*HISTORY_COLUMNS), duplicates_df.union(
        stored_df.filter("is_current IS NOT TRUE")
    )


def _split_latest(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into the latest row per key and the rest.

    The row hash breaks ties deterministically, because Spark computes the two results separately.
    """
    order_by = [F.desc("last_updated"), insert_order().desc(), F.xxhash64(*df.columns)]
    ranked_df = with_window_measures(
        with_row_seq(df), KeyGroups.measure(df, keys), order_by, _rank=position()
    )
    return tuple(
        ranked_df.filter(condition).select(*df.columns)
        for condition in ("_rank = 1", "_rank > 1")
    )
