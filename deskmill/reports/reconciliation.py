"""Reconcile raw entities with the warehouse. `identities` comes from `get_record_identities`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.basics import safe_divide
from deskmill.model import ENTITY_KEY
from deskmill.operators.latest import union_per_table

PASSING_SCORE = 0.95

_TABLE_ENTITY_KEY = ["table_name", *ENTITY_KEY]


def _get_stored_entities(tables: Mapping[str, DataFrame]) -> DataFrame:
    df = union_per_table(
        tables, lambda table: table.select(*ENTITY_KEY, "last_updated")
    )
    return df.groupBy(*_TABLE_ENTITY_KEY).agg(
        F.max("last_updated").alias("stored_last_updated")
    )


def reconcile(identities: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the counts of raw, successfully mapped and stored ids per tenant and table."""
    funnel = F.struct(
        F.count("id").alias("raw_ids"),
        F.count_if("accepted").alias("canonical_ids"),
        F.count(F.when(F.col("accepted"), F.col("stored_last_updated"))).alias(
            "warehouse_ids"
        ),
    )
    counts = (
        identities.groupBy(*_TABLE_ENTITY_KEY)
        .agg(F.bool_or("accepted").alias("accepted"))
        .join(_get_stored_entities(tables), _TABLE_ENTITY_KEY, "left")
        .groupBy("tenant_id", "table_name")
        .agg(funnel.alias("funnel"))
        .groupBy("tenant_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("table_name", "funnel"))).alias(
                "funnels"
            )
        )
        .withColumn("table_name", F.explode(F.lit(list(tables))))
        .withColumn("funnel", F.col("funnels")[F.col("table_name")])
        .select("tenant_id", "table_name", "funnel.*")
        .fillna(0)
    )
    ratios = [
        safe_divide("canonical_ids", "raw_ids"),
        safe_divide("warehouse_ids", "canonical_ids"),
    ]
    return (
        counts.withColumn("integrity_score", F.coalesce(F.least(*ratios), F.lit(1.0)))
        .withColumn(
            "tenant_score",
            F.avg("integrity_score").over(Window.partitionBy("tenant_id")),
        )
        .withColumn("passed", F.round("tenant_score", 9) > PASSING_SCORE)
    )


def find_missing_entities(
    identities: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find loadable entities that are absent (`missing`) or outdated (`stale`) in the warehouse."""
    raw_entities = (
        identities.filter("loadable")
        .groupBy(*_TABLE_ENTITY_KEY)
        .agg(
            F.max("last_updated").alias("raw_last_updated"),
            F.min("fetched_at").alias("first_fetched"),
        )
    )
    stored_ts = F.col("stored_last_updated")
    problem = F.when(stored_ts.isNull(), "missing").when(
        F.col("raw_last_updated") > stored_ts, "stale"
    )
    return (
        raw_entities.join(_get_stored_entities(tables), _TABLE_ENTITY_KEY, "left")
        .select(
            *_TABLE_ENTITY_KEY,
            problem.alias("problem"),
            "raw_last_updated",
            stored_ts,
            "first_fetched",
        )
        .filter("problem IS NOT NULL")
    )
