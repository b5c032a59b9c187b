"""Detect hot keys and mitigate data skew in joins with salting."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session setting for the minimum row count of a hot key. Smaller keys are not worth splitting.
HOT_KEY_SETTING = "spark.deskmill.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key at the hot key threshold. Sets the sampling fraction.
_HOT_KEY_SAMPLE_HITS = 500


@dataclass(frozen=True)
class KeyGroups:
    """Key columns and their hot keys, stored as a mapping from key hash to task count.

    This only affects how work is distributed. Results do not depend on which keys are marked hot.
    """

    keys: list[str]
    hot: dict[int, int] = field(default_factory=dict)

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> KeyGroups:
        """Detect keys with more rows than the average shuffle partition.

        There are fewer such keys than partitions, which bounds what is collected to the driver.
        Pass the cheapest DataFrame that has the keys, such as a table before deduplication.
        """
        min_rows = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / min_rows)
        sample_df = df.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=0)
        counts_df = (
            sample_df.rollup("key").count().filter(F.col("count") > min_rows * fraction)
        )
        key_sizes = dict(
            counts_df.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
        )
        avg_partition_size = key_sizes.pop(None, 0) / num_partitions
        hot_keys = {
            key: 4 * math.ceil(size / avg_partition_size)
            for key, size in key_sizes.items()
            if size > avg_partition_size
        }
        return cls(list(keys), hot_keys)

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by key once, so that subsequent per-key operations share a single shuffle.

        If there are hot keys, `df` is returned unchanged and each operation pre-aggregates or
        splits them first.
        """
        return df if self.hot else df.repartition(*self.keys)

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.hot))

    @property
    def tasks(self) -> Column:
        """The number of tasks to distribute the row's key across."""
        tasks_by_key = F.from_json(F.lit(json.dumps(self.hot)), "map<string,int>")
        return F.when(
            self.is_hot, tasks_by_key[F.xxhash64(*self.keys).cast("string")]
        ).otherwise(1)


def salted_left_join(
    fact_df: DataFrame, dimension_df: DataFrame, key_groups: KeyGroups
) -> DataFrame:
    """Left-join a dimension that has one row per key, salting hot keys.

    Fact rows with a hot key are salted, and the dimension row is replicated for each salt value.
    Adaptive query execution can't handle this skew when the dimension was just deduplicated on the
    join key.
    """
    if not key_groups.hot:
        return fact_df.join(dimension_df, key_groups.keys, "left")
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.hash(*fact_df.columns), key_groups.tasks)
    )
    replicated_df = dimension_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), key_groups.tasks - 1))
    )
    return salted_df.join(replicated_df, [*key_groups.keys, "_salt"], "left").drop(
        "_salt"
    )
