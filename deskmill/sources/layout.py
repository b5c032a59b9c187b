"""Partitioning scheme for warehouse tables, designed to limit write amplification.

All tables are partitioned by tenant and storage period. A current row's period is the month of its
activity date, or `undated` for master data. A closed version's is `closed-` plus its expiry month.

Old rows rarely change, and monthly partitions would produce tiny files for most tenants. So on a
full table write, a tenant's months that are past the late-data window share a century partition,
such as `20`, and its closed versions share `closed`. A partition that would be too large to rewrite
for a single change is split by year, and a year that is still too large is split by month. A row
stays in its partition as long as that period is a prefix of the row's monthly period.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import quoted
from deskmill.functions.times import to_utc_date
from deskmill.model import entity
from deskmill.runtime import materialize

PERIOD_COLUMN = "storage_period"
PARTITION_COLUMNS = ["tenant_id", PERIOD_COLUMN]

# A month keeps its own partition for this long after it ends.
LATE_DATA_WINDOW = timedelta(days=90)
# Maximum combined row count for months to share a partition.
SHARED_PERIOD_ROWS = 100_000

_CLOSED, _UNDATED = "closed", "undated"


def assign_storage_periods(df: DataFrame, name: str) -> DataFrame:
    """Assign storage periods to new and updated rows, keeping an existing one if still valid."""
    month = _monthly_period(df, name)
    existing_period = (
        F.col(PERIOD_COLUMN) if PERIOD_COLUMN in df.columns else F.lit(None)
    )
    return df.withColumn(
        PERIOD_COLUMN,
        F.when(month.startswith(existing_period), existing_period).otherwise(month),
    )


def assign_initial_storage_periods(
    df: DataFrame, name: str, like: DataFrame | None = None
) -> DataFrame:
    """Assign a storage period to every row for a full table write.

    Row counts and the reference date (the latest ingestion date) come from `like` if given, or
    else from `df`. Pass `like` when it is cheaper to read.
    """
    if not {entity(name).activity_date, "is_current"} & set(df.columns):
        return df.withColumn(PERIOD_COLUMN, F.lit(_UNDATED))
    yearly_stats_df = _compute_yearly_stats(like or df, name)
    last_load_date = yearly_stats_df.agg(to_utc_date(F.max("last_load"))).first()[0]
    cutoff_month = (
        f"{last_load_date - LATE_DATA_WINDOW:%Y-%m}" if last_load_date else ""
    )

    month = _monthly_period(df, name)
    can_share_partition = month.startswith(_CLOSED) | (month < cutoff_month)
    period = (
        F.when(~can_share_partition | (F.col("_year_rows") > SHARED_PERIOD_ROWS), month)
        .when(F.col("_year_rows").isNotNull(), F.col("_year"))
        .otherwise(_period_prefix(month))
    )
    split_years_df = yearly_stats_df.filter(
        F.col("era_rows") > SHARED_PERIOD_ROWS
    ).drop("era_rows", "last_load")
    with_counts_df = df.withColumn("_year", _year(month)).join(
        split_years_df, ["tenant_id", "_year"], "left"
    )
    return with_counts_df.select(
        *map(quoted, df.drop(PERIOD_COLUMN).columns), period.alias(PERIOD_COLUMN)
    )


def _compute_yearly_stats(df: DataFrame, name: str) -> DataFrame:
    """Compute the row count, period-prefix total and latest ingestion time per tenant and year."""
    has_ingestion_time = "ingestion_timestamp" in df.columns
    ingestion_time = (
        F.col("ingestion_timestamp")
        if has_ingestion_time
        else F.lit(None).cast("timestamp")
    )
    yearly_stats_df = df.groupBy(
        "tenant_id", _year(_monthly_period(df, name)).alias("_year")
    ).agg(F.count("*").alias("_year_rows"), F.max(ingestion_time).alias("last_load"))
    prefix_window = Window.partitionBy("tenant_id", _period_prefix(F.col("_year")))
    return materialize(
        yearly_stats_df.withColumn("era_rows", F.sum("_year_rows").over(prefix_window))
    )


def _period_prefix(period: Column) -> Column:
    return F.regexp_extract(period, rf"^({_CLOSED}|\d\d|.*)", 0)


def _year(month: Column) -> Column:
    return F.regexp_replace(month, r"-\d\d$", "")


def _monthly_period(df: DataFrame, name: str) -> Column:
    def format_month(time_column: str | None) -> Column:
        if time_column not in df.columns:
            return F.lit(_UNDATED)
        return F.coalesce(
            to_utc_date(time_column).cast("string").substr(1, 7), F.lit(_UNDATED)
        )

    activity_period = format_month(entity(name).activity_date)
    if "is_current" not in df.columns:
        return activity_period
    closed_period = F.concat(F.lit(f"{_CLOSED}-"), format_month("expiration_date"))
    return F.when(F.col("is_current"), activity_period).otherwise(closed_period)
