"""Queries on behalf of one tenant, which must never show another tenant's rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.times import format_iso_timestamp
from deskmill.operators.latest import get_current_rows, get_live_rows
from deskmill.operators.sequences import top_n_per_group

# Matches the measure columns for which the API returns null instead of zero.
ZERO_AS_NULL_PATTERN = r"_hours$|_count$|revenue|amount|^record_version$"


def filter_by_tenant(table: DataFrame, tenant_id: str) -> DataFrame:
    """Return one tenant's rows. On a published table, only that tenant's partition is read."""
    if not tenant_id:
        raise ValueError("a tenant is required")
    return table.filter(F.col("tenant_id") == tenant_id)


def assert_tenant_isolation(df: DataFrame, tenant_id: str) -> DataFrame:
    """Make the query fail rather than return a row of another tenant."""
    isolation_error = F.raise_error(
        F.lit(f"a row of another tenant reached the result for {tenant_id}")
    )
    return df.filter(
        F.when(F.col("tenant_id") == tenant_id, True).otherwise(isolation_error)
    )


def query_tenant_rows(
    table: DataFrame,
    tenant_id: str,
    where: Column | str | None = None,
    order_by: Sequence[Column | str] = (),
    limit: int | None = None,
    current_only: bool = True,
) -> DataFrame:
    """Return a tenant's rows matching `where`. With `limit`, keep the top N, ranked in `place`."""
    df = filter_by_tenant(get_current_rows(table) if current_only else table, tenant_id)
    if where is not None:
        df = df.filter(where)
    if limit is not None:
        df = top_n_per_group(df, [], order_by or ["id", "row_seq"], limit)
    elif order_by:
        df = df.orderBy(*order_by)
    return assert_tenant_isolation(df, tenant_id)


def get_entity(table: DataFrame, tenant_id: str, entity_id: str) -> DataFrame:
    """Return the live row for an entity, if one exists."""
    return get_live_rows(
        filter_by_tenant(table, tenant_id).filter(F.col("id") == entity_id)
    )


def format_for_api(df: DataFrame) -> DataFrame:
    """Format timestamps as UTC strings with milliseconds and replace zero measures with null."""
    formatted_columns = {}
    for name, data_type in df.dtypes:
        if data_type == "timestamp":
            formatted_columns[name] = format_iso_timestamp(name, fraction_digits=3)
        elif data_type != "string" and re.search(ZERO_AS_NULL_PATTERN, name):
            formatted_columns[name] = F.when(F.col(name) != 0, F.col(name))
    return df.withColumns(formatted_columns)
