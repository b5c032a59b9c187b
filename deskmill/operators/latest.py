"""Deduplicate rows by key and union multiple tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import column
from deskmill.model import ENTITY_KEY

_MAX_ROW_SEQ = 2**63 - 1


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key.

    Spark plans this as a window group limit that also runs before the shuffle, so even a heavily
    skewed key shuffles only one row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[column(col).desc() for col in order_by]
    )
    ranked_df = df.withColumn("_rank", F.row_number().over(window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def insert_order() -> Column:
    """Return a row's insert sequence number. Rows added by a merge have none and rank as latest."""
    return F.coalesce("row_seq", F.lit(_MAX_ROW_SEQ)).alias("insert_order")


def is_current(df: DataFrame) -> Column:
    """Return the `is_current` flag for an SCD2 table, or a literal true for any other table."""
    return F.col("is_current") if "is_current" in df.columns else F.lit(True)


def get_current_rows(df: DataFrame) -> DataFrame:
    """Filter to current rows without deduplicating; a corrupt entity may appear more than once."""
    return df.filter(is_current(df))


def get_live_rows(df: DataFrame, keys: Sequence[str] = tuple(ENTITY_KEY)) -> DataFrame:
    """Deduplicate a warehouse table to each entity's live row, i.e. its latest current row."""
    return latest_by_key(get_current_rows(df), keys, ["last_updated", insert_order()])


def get_live_rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Return the live rows that match a condition, ignoring older rows that match it.

    The condition is evaluated before the shuffle, so large text columns used only by the condition
    are not shuffled.
    """
    return (
        get_live_rows(df.withColumn("_wanted", condition))
        .filter("_wanted")
        .drop("_wanted")
    )


def summarize_entities(df: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Return each entity's `stored_rows` count and the `value_cols` of its `live` row, if any."""
    candidate = F.struct(
        F.col("last_updated").alias("changed"), insert_order(), *value_cols
    )
    return df.groupBy(*ENTITY_KEY).agg(
        F.count("*").alias("stored_rows"),
        F.max(F.when(is_current(df), candidate)).alias("live"),
    )


def find_duplicate_current_keys(df: DataFrame) -> DataFrame:
    """Return the keys that have more than one current row."""
    return (
        get_current_rows(df)
        .groupBy(*ENTITY_KEY)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str] = tuple(ENTITY_KEY)
) -> DataFrame:
    """Deduplicate fetched records, keeping the latest for each entity."""
    return latest_by_key(df, keys, ["last_updated", "record_seq"])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_per_table(
    tables: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each table and union the results, adding a `table_name` column."""
    return union_all(
        transform(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
