"""Detect hot keys and check whether adaptive query execution (AQE) can handle the skew itself."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from shopstrata.functions.sql import Sql, quote_identifiers

# A key is hot if its row count exceeds both this setting and half of an average shuffle partition.
HOT_KEY_ROWS_SETTING = "spark.shopstrata.crowdedGroupRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Lower bound on the hot key share threshold, regardless of the number of shuffle partitions.
MIN_HOT_KEY_SHARE = 1 / 4096

# A key with more rows than this setting is hot regardless of its share.
OVERSIZED_ROWS_SETTING = "spark.shopstrata.oversizedGroupRows"
DEFAULT_OVERSIZED_ROWS = 20_000_000

# Approximate maximum rows per task for steps that set their own shuffle partition count.
TASK_ROWS_SETTING = "spark.shopstrata.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# The sampling fraction is chosen to yield about this many rows for the smallest hot key.
_TARGET_SAMPLE_HITS = 100


def key_hash(key: Sequence[str]) -> Sql:
    return f"xxhash64({', '.join(quote_identifiers(*key))})"


def has_hash_in(key: Sequence[str], hashes: Iterable[int]) -> Sql:
    return f"{key_hash(key)} IN ({', '.join(f'{value}L' for value in hashes)})"


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(df: DataFrame) -> int | None:
    """Count the rows and return the number of tasks needed, or None if they fit in one and any number works.

    AQE cannot determine this: it uses compressed size, and never adds tasks to an aggregation or a window.
    """
    spark = df.sparkSession
    required_tasks = math.ceil(
        df.count() / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(required_tasks, get_shuffle_partitions(spark))
        if required_tasks > 1
        else None
    )


def estimate_hot_key_shares(df: DataFrame, key: Sequence[str]) -> dict[int, float]:
    """Map the `key_hash` of each hot key to its share of the rows, estimated from a small sample.

    The estimate only selects each key's execution path. Both paths process all its rows and give the same result.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    min_share = max(0.5 / get_shuffle_partitions(spark), MIN_HOT_KEY_SHARE)
    fraction = min(1.0, _TARGET_SAMPLE_HITS / min_rows)
    sample = df.selectExpr(f"{key_hash(key)} AS hash").sample(fraction, seed=0)
    key_counts = sample.rollup("hash").count().filter(f"count > {min_rows * fraction}")
    top_counts = dict(key_counts.orderBy(desc("count")).take(int(1 / min_share) + 1))
    sample_size = top_counts.pop(None, 0)
    oversized_threshold = (
        int(spark.conf.get(OVERSIZED_ROWS_SETTING, str(DEFAULT_OVERSIZED_ROWS)))
        * fraction
    )
    if oversized_threshold < min_share * sample_size:
        oversized = key_counts.filter(
            f"hash IS NOT NULL AND count > {oversized_threshold}"
        )
        return {value: count / sample_size for value, count in oversized.collect()}
    return {
        value: count / sample_size
        for value, count in top_counts.items()
        if count > min_share * sample_size
    }


def can_split_skewed_joins(spark: SparkSession) -> bool:
    """Return whether AQE skew join handling is enabled and able to detect skewed partitions.

    With thousands of partitions a map task reports only its average block size, which hides a hot
    key unless `spark.shuffle.accurateBlockSkewedFactor` was set when the application started.
    """
    conf = spark.conf
    if any(
        conf.get(f"spark.sql.adaptive.{name}").lower() != "true"
        for name in ("enabled", "skewJoin.enabled")
    ):
        return False
    if float(conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0:
        return True
    return get_shuffle_partitions(spark) <= int(
        conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
