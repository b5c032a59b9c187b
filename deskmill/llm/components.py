"""Connected components of a graph stored in DataFrames.

A *labels* DataFrame maps `node` to `component`. A component's id is its smallest node id, and that
root node does not need a row of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.scratch import save


def empty_labels(spark: SparkSession) -> DataFrame:
    """Return an empty labels DataFrame, representing a graph with no edges."""
    return (
        spark.range(0)
        .select(F.col("id").alias("node"), F.col("id").alias("component"))
        .limit(0)
    )


def with_component(
    df: DataFrame, labels: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the component id of the node in `node_col`."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_component")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the updated labels after adding `edges`, whose endpoints are columns `a` and `b`.

    Each iteration attaches every component to its smallest neighbour, then contracts the edges onto
    the merged components. The number of components that still have edges at least halves every two
    iterations.
    """
    while True:
        for endpoint in ("a", "b"):
            edges = with_component(edges, labels, endpoint, endpoint)
        cross_edges = edges.filter(F.col("a") != F.col("b"))
        edges = save(
            cross_edges.select(
                F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
            )
        )
        if edges.isEmpty():
            return labels
        new_parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("component")
        )
        labels = _compress_paths(save(labels.unionByName(new_parents)))


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        before = parents.withColumn("parent", F.col("component"))
        after = with_component(before, parents, "component", "component")
        if after.filter(F.col("component") != F.col("parent")).count() == 0:
            return parents
        parents = save(after.select("node", "component"))
