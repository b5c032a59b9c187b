"""Build a SparkSession with this library's recommended settings. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The ticket board keeps streaming state for every ticket, which may not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The JVM does not JIT-compile larger methods, and codegen for 40-column rows easily exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One sync generates several hundred classes; the default cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column operation dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, list directories without a Spark job and use every core even for small writes.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("deskmill").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and is_local(master):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether `master` is a local-mode URL, such as `local` or `local[8]`."""
    return master.split("[")[0] == "local"
