"""Test skew-resistant operators against plain Python, with a hot key holding at least a third of the rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from shopstrata.operators.components import connected_components
from shopstrata.operators.frames import literal_table
from shopstrata.operators.ingest import conform_to_schema
from shopstrata.operators.joins import as_of_join, broadcast_if_small, lookup_join
from shopstrata.operators.ordered import (
    OrderedGroups,
    lead_columns,
    group_max,
    group_sum,
    last_non_null,
    row_number,
    lag_columns,
    running_max,
    running_min,
    running_sum,
    scan_distinct,
)
from shopstrata.operators.quantiles import build_histogram, compute_quantiles
from shopstrata.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    OVERSIZED_ROWS_SETTING,
    estimate_hot_key_shares,
)
from shopstrata.schema import ITEMS, SELLERS, UPDATED_AT
from tests.compare import assert_same_rows, executed_plan
from tests.rows import day, create_dataframe, row, values
from tests.sessions import with_settings


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    """Return a session for each code path: standard windows, and hot keys split across partitions."""
    return request.getfixturevalue(request.param)


def generate_skewed_rows(count: int = 240) -> list[dict]:
    rng = Random(1)
    keys = ["hot"] * 12 + [None] * 6 + [f"k{i}" for i in range(18)]
    return [
        {
            "key": rng.choice(keys),
            "step": step,
            "amount": rng.choice([None, None, rng.randrange(-9, 40)]),
        }
        for step in rng.sample(range(count), count)
    ]


def group_by_key(rows: list[dict]) -> dict[str | None, list[dict]]:
    groups = defaultdict(list)
    for record in sorted(rows, key=lambda record: record["step"]):
        groups[record["key"]].append(record)
    return groups


def test_scans_match_python_reference(any_spark):
    rows = generate_skewed_rows()
    expected = []
    for key, group in group_by_key(rows).items():
        steps, amounts = [record["step"] for record in group], [
            record["amount"] for record in group
        ]
        for i, step in enumerate(steps):
            non_null = [amount for amount in amounts[: i + 1] if amount is not None]
            lag_and_lead = [None, *steps, None][i : i + 3 : 2]
            running_values = [
                i + 1,
                sum(steps[: i + 1]),
                [None, *non_null][-1],
                max(non_null, default=None),
            ]
            expected.append(
                (key, step, *lag_and_lead, *running_values, sum(steps), max(steps))
            )

    df = literal_table(any_spark, rows, "key string, step int, amount int")
    scans = {
        "place": row_number(),
        "sum_so_far": running_sum("step"),
        "known": last_non_null("amount"),
        "max_so_far": running_max("amount"),
        "total": group_sum("step"),
        "last_step": group_max("step"),
    }
    groups = OrderedGroups(df, ["key"])
    result_df = groups.scan(
        df, ["step"], before=lag_columns("step"), after=lead_columns("step"), **scans
    )
    assert_same_rows(
        result_df.selectExpr(
            "key", "step", "before.step", "after.step", *scans
        ).collect(),
        expected,
    )


def test_scan_distributes_hot_key_across_tasks(spark):
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(90_000).selectExpr("if(id < 30000, 0, id) AS key", "id")
    result_df = OrderedGroups(df, ["key"]).scan(df, ["id"], place=row_number())
    by_task = (
        result_df.withColumn("task", spark_partition_id())
        .filter("key = 0 AND place = id + 1")
        .groupBy("task")
    )
    row_counts = values(by_task.count(), "count")
    assert sum(row_counts) == 30_000 and max(row_counts) < 15_000


def test_scan_distinct_removes_duplicates(any_spark):
    rows = generate_skewed_rows()
    expected = [
        (key, record["step"], row_num, group[0]["step"])
        for key, group in group_by_key(rows).items()
        for row_num, record in enumerate(group, start=1)
    ]
    df = literal_table(
        any_spark,
        [*rows, *rows[::3], *[rows[0]] * 100],
        "key string, step int, amount int",
    )
    result_df = scan_distinct(
        df, ["key"], ["step"], place=row_number(), first=running_min("step")
    )
    assert_same_rows(result_df.drop("amount").collect(), expected)


def test_quantiles_match_numpy(any_spark):
    rows = [
        *generate_skewed_rows(),
        {"key": "only nulls", "step": -1, "amount": None},
        {"key": "one", "step": -2, "amount": 7},
    ]
    probabilities = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    expected = []
    for key, group in group_by_key(rows).items():
        amounts = [record["amount"] for record in group if record["amount"] is not None]
        expected.append(
            (
                key,
                *(
                    float(np.quantile(amounts, p)) if amounts else None
                    for p in probabilities.values()
                ),
            )
        )

    histogram_df = build_histogram(
        literal_table(any_spark, rows, "key string, amount int"), ["key"], col("amount")
    )
    assert_same_rows(
        compute_quantiles(histogram_df, ["key"], probabilities).collect(), expected
    )


def test_as_of_join_uses_effective_version_and_preserves_nulls(any_spark):
    states = {2: "AA", 4: None, 6: "BB"}
    history = [
        row(SELLERS, seller_id="s", updated_at=day(n), seller_state=state)
        for n, state in states.items()
    ]
    facts = [{"no": n, "seller_id": "s", "at": day(n)} for n in range(1, 8)]
    facts += [
        {"no": 8, "seller_id": None, "at": day(9)},
        {"no": 9, "seller_id": "absent", "at": day(9)},
    ]
    joined_df = as_of_join(
        literal_table(any_spark, facts, "no int, seller_id string, at timestamp_ntz"),
        create_dataframe(any_spark, SELLERS, history * 2),
        key="seller_id",
        at="at",
        fact_key=["no"],
        value="seller_state",
        label="state",
    )
    as_of_states = [None, "AA", "AA", None, None, "BB", "BB", None, None]
    assert values(joined_df, "no", "state_then", "state_now") == list(
        zip(range(1, 10), as_of_states, ["BB"] * 7 + [None] * 2)
    )


def test_lookup_join_allows_aqe_skew_join_with_aggregated_dimension(spark):
    session = with_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        },
    )
    facts_df = session.range(30_000, numPartitions=8).selectExpr(
        "if(rand(1) < 0.34, 0, id) AS key", "md5(string(id)) x"
    )
    joined_df = lookup_join(
        facts_df, session.range(30_000).groupBy(expr("id + 0 AS key")).count(), "key"
    )
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(F.max("x"), F.sum("count")).filter("rand() < 0.01")
    )


def test_broadcast_if_small_respects_row_limit(strained_spark, monkeypatch):
    monkeypatch.setattr("shopstrata.operators.joins.MAX_BROADCAST_ROWS", 3)
    for row_count, strategy in ((3, "BroadcastHashJoin"), (4, "SortMergeJoin")):
        joined_df = strained_spark.range(9).join(
            broadcast_if_small(strained_spark.range(row_count)), "id"
        )
        assert strategy in executed_plan(joined_df) and joined_df.count() == row_count


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(2).sample(range(60), 60)
    expected = [chain, list(range(100, 140)), [200, 201], [300]]
    edges = [
        *pairwise(chain),
        *((139, leaf) for leaf in expected[1]),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    edges_df = literal_table(
        spark, [{"a": a, "b": b} for a, b in edges], "a int, b int"
    )
    actual = defaultdict(list)
    for node, component in values(connected_components(edges_df), "node", "component"):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_conform_to_schema_fills_defaults_sets_timestamp_and_rejects_overflow(spark):
    result_df = conform_to_schema(
        spark.sql("SELECT 'o' AS order_id, '7.125' AS price"), ITEMS, day(5)
    )
    assert result_df.columns == ITEMS.columns
    assert values(result_df, "string(price)", "seller_id", UPDATED_AT) == [
        ("7.13", None, day(5))
    ]
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        conform_to_schema(
            spark.sql("SELECT 100000000 AS price"), ITEMS, day(5)
        ).collect()


def test_scan_distinct_deduplicates_on_group_and_sort_keys_only(any_spark):
    df = any_spark.range(200).selectExpr("'hot' AS key", "id DIV 2 AS step", "id")
    assert values(
        scan_distinct(df, ["key"], ["step"], place=row_number()), "place"
    ) == list(range(1, 101))


def test_oversized_group_is_hot_key_regardless_of_share(spark):
    def count_hot_keys(settings: dict[str, str]) -> int:
        session = with_settings(spark, {HOT_KEY_ROWS_SETTING: "3", **settings})
        return len(
            estimate_hot_key_shares(
                session.range(5000).selectExpr("if(id < 100, id % 2, id) AS key"),
                ["key"],
            )
        )

    assert (count_hot_keys({}), count_hot_keys({OVERSIZED_ROWS_SETTING: "40"})) == (
        0,
        2,
    )


def test_broadcast_if_small_respects_byte_limit(strained_spark, monkeypatch):
    monkeypatch.setattr("shopstrata.operators.joins.MAX_BROADCAST_BYTES", 1000)
    keys_df = strained_spark.range(3)
    for width, is_broadcast in ((10, True), (1000, False)):
        joined_df = keys_df.join(
            broadcast_if_small(
                keys_df.selectExpr("id", f"repeat('x', {width}) AS text")
            ),
            "id",
        )
        assert ("Broadcast" in executed_plan(joined_df)) == is_broadcast
