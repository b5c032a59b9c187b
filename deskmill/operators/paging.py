"""Paginate ordered groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.operators.sequences import (
    top_n_per_group,
    group_size,
    with_window_measures,
    position,
)
from deskmill.operators.skew import KeyGroups

PAGE_SIZE = 20


def paginate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    page: int | None = None,
    limit: int = PAGE_SIZE,
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Paginate each `keys` group at `limit` rows per page, returning all pages or only `page`.

    Adds `place`, `page`, `total`, `total_pages`, `has_prev` and `has_next`. Hot keys are detected
    from `sizing_df` if given, which can be a cheaper DataFrame with roughly the same rows.
    """
    if limit < 1 or (page is not None and page < 1):
        raise ValueError("page and limit count from 1")
    if page is None:
        key_groups = KeyGroups.measure(df if sizing_df is None else sizing_df, keys)
        numbered_df = with_window_measures(
            df, key_groups, order_by, place=position(), total=group_size()
        )
    else:
        totals_df = df.groupBy(*keys).agg(F.count("*").alias("total"))
        top_n_df = top_n_per_group(df, keys, order_by, page * limit)
        numbered_df = top_n_df.filter(F.col("place") > (page - 1) * limit).join(
            totals_df, list(keys)
        )

    page_number = F.ceil(F.col("place") / limit)
    total_pages = F.ceil(F.col("total") / limit)
    return numbered_df.select(
        *df.columns,
        F.col("place").cast("bigint"),
        page_number.alias("page"),
        "total",
        total_pages.alias("total_pages"),
        (page_number > 1).alias("has_prev"),
        (page_number < total_pages).alias("has_next"),
    )
