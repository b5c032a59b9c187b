"""Skew-tolerant window functions over ordered groups.

A standard window sorts an entire group in one task. Here, regular keys still use a standard window,
but hot keys are range-partitioned into slices. Each slice is windowed independently and then
adjusted with a one-row summary of the slices before or after it, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskmill.operators.skew import KeyGroups
from deskmill.runtime import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_ORDINAL = "_ordinal"


class WindowMeasure(NamedTuple):
    """A window function and the expressions that combine its partial results across slices."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=F.count("*"),
        across=lambda slice_size, slice_window: F.sum(slice_size).over(
            _preceding_frame(slice_window)
        ),
        combine=lambda row_number, offset: row_number + F.coalesce(offset, F.lit(0)),
    )


def group_size() -> WindowMeasure:
    """Return a measure for the number of rows in the group."""
    return WindowMeasure(
        within=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=F.count("*"),
        across=lambda slice_size, slice_window: F.sum(slice_size).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda _, total_count: total_count,
    )


def group_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum value in the group."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_unbounded_frame(window)),
        summary=F.max(value),
        across=lambda slice_max, slice_window: F.max(slice_max).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda _, overall_max: overall_max,
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum value over the preceding rows."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=F.max(value),
        across=lambda slice_max, slice_window: F.max(slice_max).over(
            _preceding_frame(slice_window)
        ),
        combine=F.greatest,
    )


def previous_row(*values: Column | str) -> WindowMeasure:
    """Return a lag measure: the previous row's `values` as a struct, null only on the first row."""
    return WindowMeasure(
        within=lambda window: F.lag(F.struct(*values)).over(window),
        summary=F.max_by(F.struct(*values), _ORDINAL),
        across=lambda last_row, slice_window: F.lag(last_row).over(slice_window),
        combine=F.coalesce,
    )


def next_row(*values: Column | str) -> WindowMeasure:
    """Return a lead measure: the next row's `values` as a struct, null only on the last row."""
    return WindowMeasure(
        within=lambda window: F.lead(F.struct(*values)).over(window),
        summary=F.min_by(F.struct(*values), _ORDINAL),
        across=lambda first_row, slice_window: F.lead(first_row).over(slice_window),
        combine=F.coalesce,
    )


def with_window_measures(
    df: DataFrame,
    key_groups: KeyGroups,
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, computed over each group's rows in the given order."""
    window = Window.partitionBy(*key_groups.keys).orderBy(*order_by)
    window_columns = {
        name: measure.within(window) for name, measure in measures.items()
    }
    if not key_groups.hot:
        return df.withColumns(window_columns)
    non_skewed_df = df.filter(~key_groups.is_hot).withColumns(window_columns)
    return non_skewed_df.unionByName(
        _with_sliced_measures(
            df.filter(key_groups.is_hot), key_groups, order_by, measures
        )
    )


def _with_sliced_measures(
    df: DataFrame,
    key_groups: KeyGroups,
    order_by: Sequence[Column | str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    sort_columns = [*key_groups.keys, *order_by]
    num_partitions = sum(key_groups.hot.values())
    partitioned_df = df.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    # Range boundaries are nondeterministic, so materialize the slices before reading them twice.
    sliced_df = materialize(
        partitioned_df.select(
            "*",
            F.struct(*key_groups.keys).alias("_group"),
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias(_ORDINAL),
        )
    )

    summaries_df = sliced_df.groupBy("_group", "_slice").agg(
        *[measure.summary.alias(name) for name, measure in measures.items()]
    )
    slice_window = Window.partitionBy("_group").orderBy("_slice")
    carry_columns = [
        measure.across(F.col(name), slice_window).alias(name)
        for name, measure in measures.items()
    ]
    # Safe to broadcast: one row per slice and hot key, which is a small multiple of the shuffle
    # partition count at any data size.
    carry_df = F.broadcast(
        summaries_df.select(
            "_group", "_slice", F.struct(*carry_columns).alias("_carry")
        )
    )

    window = Window.partitionBy("_group", "_slice").orderBy(_ORDINAL)
    combined_columns = {
        name: measure.combine(measure.within(window), F.col("_carry")[name])
        for name, measure in measures.items()
    }
    joined_df = sliced_df.repartitionById(num_partitions, "_slice").join(
        carry_df, ["_group", "_slice"]
    )
    return joined_df.withColumns(combined_columns).drop(
        "_group", "_slice", "_carry", _ORDINAL
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, or overall if `keys` is empty, numbered as `place`.

    Spark applies small limits before the shuffle. Limits above its window group limit threshold
    use the skew-tolerant window instead.
    """
    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        keyed_df = df.withColumn("_list", F.struct(F.lit(0), *keys))
        numbered_df = with_window_measures(
            keyed_df, KeyGroups.measure(keyed_df, ["_list"]), order_by, place=position()
        )
    else:
        candidates_df = df if keys else df.orderBy(*order_by).limit(limit)
        window = Window.partitionBy(*keys).orderBy(*order_by)
        numbered_df = candidates_df.withColumn("place", F.row_number().over(window))
    row_number = F.col("place")
    return numbered_df.filter(row_number <= limit).select(
        *df.columns, row_number.cast("int")
    )
