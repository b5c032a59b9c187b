"""Reports on raw zone contents and schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import sum_or_zero
from deskmill.functions.json_paths import parse_object
from deskmill.functions.times import to_utc_date
from deskmill.model import ENTITY_KEY, UNKNOWN
from deskmill.operators.latest import latest_by_key, union_all
from deskmill.operators.paging import paginate
from deskmill.runtime import materialize

TENANT_SOURCE_KEY = ["tenant_id", "service", "endpoint"]
RECENT_WINDOW = timedelta(hours=72)

# Files written by the same sync share a timestamp, such as 2025-06-30T11:53:18, in their names.
BATCH_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def summarize_raw_files(raw_dfs: Sequence[DataFrame], now: datetime) -> DataFrame:
    """Return total and recent file and record counts, and the latest file, per tenant and source."""
    is_recent = F.col("time") > now - RECENT_WINDOW
    latest = F.max(F.struct("time", "file_key"))
    return (
        union_all(
            df.select(*TENANT_SOURCE_KEY, "file_key", "fetched_at") for df in raw_dfs
        )
        .groupBy(*TENANT_SOURCE_KEY, "file_key")
        .agg(F.count("*").alias("records"), F.max("fetched_at").alias("time"))
        .groupBy(*TENANT_SOURCE_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("records").alias("record_count"),
            latest["file_key"].alias("latest_file"),
            latest["time"].alias("latest_time"),
            F.count_if(is_recent).alias("recent_files"),
            sum_or_zero("records", is_recent).alias("recent_records"),
        )
    )


def get_latest_batch(raw_df: DataFrame) -> DataFrame:
    """Return the rows of each source's latest file batch, adding `batch` and `batch_files`.

    Files with no timestamp in their name form the `unknown` batch, which is selected only if no
    other batch exists.
    """
    file_timestamp = F.regexp_substr(
        F.substring_index("file_key", "/", -1), F.lit(BATCH_PATTERN)
    )
    latest_batches = (
        raw_df.select(*TENANT_SOURCE_KEY, "file_key")
        .distinct()
        .groupBy(*TENANT_SOURCE_KEY, file_timestamp.alias("batch"))
        .agg(F.count("*").alias("batch_files"))
        .groupBy(*TENANT_SOURCE_KEY)
        .agg(F.max(F.struct("batch", "batch_files")).alias("newest"))
        .select(*TENANT_SOURCE_KEY, "newest.*")
        .fillna({"batch": UNKNOWN})
    )
    file_format = F.when(F.lower("file_key").endswith(".parquet"), "parquet").otherwise(
        "json"
    )
    batch = F.coalesce(file_timestamp, F.lit(UNKNOWN))
    labelled_df = raw_df.withColumns({"batch": batch, "file_format": file_format})
    return labelled_df.join(materialize(latest_batches), [*TENANT_SOURCE_KEY, "batch"])


def limit_tickets_per_tenant(raw_tickets: DataFrame, limit: int) -> DataFrame:
    """Return each tenant's first `limit` tickets by numeric id, as a record-limited sync would."""
    numeric_id_df = raw_tickets.filter(F.col("id").rlike(r"^[0-9]+\z")).select(
        *ENTITY_KEY,
        "record_seq",
        "fetched_at",
        "summary",
        F.col("status.name").alias("status"),
    )
    tickets = latest_by_key(numeric_id_df, ENTITY_KEY, ["fetched_at", "record_seq"])
    return paginate(
        tickets, ["tenant_id"], [F.length("id"), "id"], page=1, limit=limit
    ).select(
        "tenant_id",
        F.col("place").cast("int").alias("fetch_no"),
        "id",
        "record_seq",
        "summary",
        "status",
        F.col("total").alias("available"),
    )


def detect_schema_drift(raw_df: DataFrame) -> DataFrame:
    """Find top-level keys added to or removed from a source between consecutive days with data."""
    source_day_key = [*TENANT_SOURCE_KEY, "day"]
    payload_keys = F.array_compact(
        F.array(F.map_keys(parse_object("payload", "string")))
    )
    # Records have few distinct key sets, so aggregate by key set before exploding the keys.
    field_counts = materialize(
        raw_df.withColumn("day", to_utc_date("fetched_at"))
        .select(*source_day_key, "record_seq", F.explode(payload_keys).alias("shape"))
        .groupBy(*source_day_key, "shape")
        .agg(F.count_distinct("record_seq").alias("records"))
        .withColumn("field_name", F.explode_outer(F.array_distinct("shape")))
        .groupBy(*source_day_key, "field_name")
        .agg(F.sum("records").alias("record_count"))
    )

    def get_adjacent_days(*partition_cols: str) -> Column:
        window = Window.partitionBy(*TENANT_SOURCE_KEY, *partition_cols).orderBy("day")
        previous_day = F.lag("day").over(window)
        next_day = F.lead("day").over(window)
        return F.struct(previous_day.alias("before"), next_day.alias("after"))

    fetch_days = (
        field_counts.select(*source_day_key)
        .distinct()
        .withColumn("fetched", get_adjacent_days())
    )
    field_days = field_counts.dropna(subset="field_name").withColumn(
        "seen", get_adjacent_days("field_name")
    )
    changes = field_days.join(fetch_days, source_day_key).selectExpr(
        *TENANT_SOURCE_KEY,
        "field_name",
        "record_count",
        """stack(2,
            'added', day, fetched.before, fetched.before IS DISTINCT FROM seen.before,
            'removed', fetched.after, day, fetched.after IS DISTINCT FROM seen.after
        ) AS (change_type, fetch_day, previous_day, happened)""",
    )
    return changes.filter("happened").select(
        *TENANT_SOURCE_KEY,
        "fetch_day",
        "field_name",
        "previous_day",
        "change_type",
        "record_count",
    )
