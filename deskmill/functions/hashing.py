"""Deterministic serialization and hashing of record values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.basics import quoted

# Plain JSON serialization would truncate timestamps to milliseconds and distinguish -0.0 from 0.0.
_CANONICAL_SQL_BY_TYPE = {"timestamp": "unix_micros({})", "double": "{} + 0.0D"}


def serialize_columns(df: DataFrame, columns: Iterable[str]) -> Column:
    """Serialize columns to canonical JSON that matches only for rows with equal values.

    Null is distinct from "". Columns are sorted by name and nulls are omitted, so reordering
    columns or adding an all-null column does not change the result.
    """
    dtypes = dict(df.dtypes)
    fields_sql = ", ".join(
        f"{_CANONICAL_SQL_BY_TYPE.get(dtypes[name], '{}').format(quoted(name))} AS {quoted(name)}"
        for name in sorted(columns)
    )
    return F.to_json(F.expr(f"struct({fields_sql})"), {"ignoreNullFields": "true"})


def record_hash(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return the MD5 hash of the given columns as a 32-character hex string."""
    return F.md5(serialize_columns(df, columns))
