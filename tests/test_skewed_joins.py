"""Tests that a hot key with a third of the fact rows is distributed across tasks under any session config."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from shopstrata.operators.joins import lookup_join
from shopstrata.operators.skew import HOT_KEY_ROWS_SETTING
from tests.compare import assert_same_rows, executed_plan
from tests.rows import values
from tests.sessions import with_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}
SESSION_CONFIGS = {
    "adaptive": {**SMALL_PARTITIONS, "spark.sql.shuffle.partitions": "32"},
    "thousands of partitions": {
        **SMALL_PARTITIONS,
        "spark.sql.shuffle.partitions": "2100",
    },
    "not adaptive": {**AQE_DISABLED, "spark.sql.shuffle.partitions": "32"},
}


@pytest.mark.parametrize("settings", SESSION_CONFIGS)
def test_hot_key_is_distributed_across_tasks(spark, settings):
    session = with_settings(spark, NO_BROADCAST | SESSION_CONFIGS[settings])
    ids_df = session.range(0, 180_000, numPartitions=8)
    fact_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS fact")
    dimension_df = ids_df.groupBy(col("id").alias("key")).count()
    joined_df = lookup_join(fact_df, dimension_df, "key").withColumn(
        "task", spark_partition_id()
    )
    hot_rows_per_task = values(
        joined_df.groupBy("task").agg(
            expr("count_if(key = 0 AND count = 1 AND fact != 0) AS hot")
        ),
        "hot",
    )
    assert sum(hot_rows_per_task) == 60_000 and max(hot_rows_per_task) < 25_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    """Cover matched, unmatched and null hot keys, with many duplicate fact rows."""
    session = with_settings(
        spark, NO_BROADCAST | AQE_DISABLED | {HOT_KEY_ROWS_SETTING: "3"}
    )
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    fact_df = session.range(0, 200, numPartitions=5).selectExpr(
        key_expr, "id % 3 AS fact"
    )
    dimension_df = session.range(100).selectExpr(
        "nullif(id, 99) AS key", "id * 2 AS detail"
    )
    salted_df = lookup_join(fact_df, dimension_df, "key", how)
    assert "_salt" in executed_plan(salted_df)
    assert_same_rows(
        salted_df.collect(), fact_df.join(dimension_df, "key", how).collect()
    )
