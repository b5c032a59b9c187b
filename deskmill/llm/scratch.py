"""Materialize intermediate tables of long-running jobs in the executors' shared scratch space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.runtime import scratch_folder, scratch_scope

_INPUT_BYTES_PER_FILE = 2 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small table to avoid writing one tiny file per shuffle partition.

    A session sized for the full corpus has far more shuffle partitions than later stages need.
    Partitions are merged whole, so a retried task sends its rows to the same file.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_sizes = (
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )
    n_files = sum(input_sizes) // _INPUT_BYTES_PER_FILE + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    should_compact = (
        4 * max(n_files, spark.sparkContext.defaultParallelism) <= shuffle_partitions
    )
    return df.repartitionById(n_files, F.spark_partition_id()) if should_compact else df


def save(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet directory (in scratch space by default) and read it back.

    The table survives executor loss, so Spark can delete the upstream shuffle files immediately.
    Its size is also known, so a join broadcasts it only if it is small, and otherwise shuffles it
    and splits skewed keys.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark, "rows")
    with _shuffle_cleanup_enabled(spark):
        _compact_partitions(df).write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def keeps_only_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        spark = next(arg for arg in all_args if isinstance(arg, DataFrame)).sparkSession
        path = scratch_folder(spark, "result")
        with scratch_scope(spark):
            return save(compute(*args, **kwargs), path)

    return wrapper
