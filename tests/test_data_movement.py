"""Tests for shuffle volume and skew when tables are too large to broadcast."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, length

from shopstrata.bronze.audits import (
    compute_commit_lags,
    cursor_health_profile,
    lookback_coverage,
    count_versions_at_risk,
)
from shopstrata.functions.sql import timestamp_ntz_literal
from shopstrata.operators import joins
from shopstrata.operators.frames import distinct_per_table
from shopstrata.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from shopstrata.schema import (
    ALL_TABLES,
    COMMITTED_AT,
    CUSTOMERS,
    GEOLOCATION,
    UPDATED_AT,
    Table,
)
from shopstrata.seed.verify import verify_row_counts
from shopstrata.sinks.store import PAGE_SKIPPING_ROWS, Store
from tests.rows import day, values, write_rows
from tests.sessions import (
    measure_shuffle_write_bytes,
    measure_max_task_shuffle_rows,
    with_settings,
)

NOTES = Table("notes", key=("id",))
# Enough rows for the store to treat the table as large.
NOTE_COUNT, NOTE_BYTES = PAGE_SKIPPING_ROWS, 512

POINT_COUNT, CUSTOMER_COUNT = 40_000, 20_000


@pytest.fixture
def session(spark) -> SparkSession:
    return with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def create_notes_df(
    spark: SparkSession, start: int, end: int, updated_at: datetime
) -> DataFrame:
    """Create a DataFrame with a long text column that does not compress in a shuffle."""
    text_expr = " || ".join(
        f"sha2(concat(id, ':{i}'), 512)" for i in range(NOTE_BYTES // 128)
    )
    return spark.range(start, end, 1, 2).selectExpr(
        "id",
        f"{text_expr} AS text",
        f"{timestamp_ntz_literal(updated_at)} AS {UPDATED_AT}",
    )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(session):
    store, actual = Store(session), []
    store.replace_tables({NOTES.name: create_notes_df(session, 0, NOTE_COUNT, day(1))})
    store.commit(
        [
            store.stage_upsert(
                NOTES.name,
                create_notes_df(session, -10, 30, day(2)),
                NOTES.key,
                expr("id >= 25"),
            )
        ]
    )
    counts_df = store.read(NOTES.name).groupBy(UPDATED_AT, length("text")).count()
    assert (
        0
        < measure_shuffle_write_bytes(session, lambda: actual.extend(values(counts_df)))
        < NOTE_COUNT * NOTE_BYTES / 100
    )
    assert actual == [(day(1), NOTE_BYTES, NOTE_COUNT - 30), (day(2), NOTE_BYTES, 35)]


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_anti_join_handles_nulls_duplicates_and_bloom_false_positives(
    session, monkeypatch, key_type
):
    monkeypatch.setattr(joins, "_BLOOM_ADDRESS_BITS", 1)
    left_df = session.range(400).selectExpr(
        "id AS detail", "nullif(id % 200, 0) AS key"
    )
    right_df = session.range(60).selectExpr(f"{key_type}(nullif(id * 3, 0)) AS key")
    expected_df = left_df.join(right_df, "key", "left_anti").select(left_df.columns)
    assert values(joins.anti_join(left_df, right_df, ["key"])) == values(expected_df)


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory) -> tuple[SparkSession, str]:
    """Return a session tuned to the data size and an archive with all rows duplicated.

    The table with the most rows has the shortest keys.
    """
    folder = tmp_path_factory.mktemp("lopsided")
    timestamp_exprs = [
        f"{timestamp_ntz_literal(day(1))} AS {name}"
        for name in (UPDATED_AT, COMMITTED_AT)
    ]
    long_id_expr = " || ".join(f"sha2(concat(id, ':{i}'), 512)" for i in range(4))
    table_specs = {
        GEOLOCATION: (POINT_COUNT, "id"),
        CUSTOMERS: (CUSTOMER_COUNT, long_id_expr),
    }
    for table in ALL_TABLES:
        if table in table_specs:
            row_count, key_expr = table_specs[table]
            df = spark.range(row_count).selectExpr(
                f"{key_expr} AS {table.key[0]}", *timestamp_exprs
            )
            df.union(df).coalesce(1).write.parquet(f"{folder}/{table.name}.parquet")
        else:
            write_rows(folder / f"{table.name}.parquet", table.name, [])
    settings = {"minPartitionSize": "1k", "minPartitionNum": "8"}
    aqe_settings = {
        f"spark.sql.adaptive.coalescePartitions.{name}": value
        for name, value in settings.items()
    }
    return with_settings(spark, aqe_settings), str(folder)


def test_verify_row_counts_distributes_largest_table_across_tasks(lopsided):
    actual = []
    counts_df = (
        verify_row_counts(*lopsided)
        .filter("row_count > 0")
        .select("table_name", "row_count")
    )
    assert (
        0
        < measure_max_task_shuffle_rows(
            lopsided[0], lambda: actual.extend(values(counts_df))
        )
        < POINT_COUNT / 2
    )
    assert actual == [(CUSTOMERS.name, CUSTOMER_COUNT), (GEOLOCATION.name, POINT_COUNT)]


def test_cursor_profile_distributes_largest_table_across_tasks(lopsided):
    actual = []

    def collect_profile() -> None:
        actual.extend(
            values(
                cursor_health_profile(*lopsided).filter("versions > 0"),
                "table_name",
                "largest_tie",
            )
        )

    assert (
        0
        < measure_max_task_shuffle_rows(lopsided[0], collect_profile)
        < POINT_COUNT / 2
    )
    assert actual == [(CUSTOMERS.name, CUSTOMER_COUNT), (GEOLOCATION.name, POINT_COUNT)]


def test_lookback_coverage_distributes_largest_table_across_tasks(lopsided):
    actual = []

    def collect_report() -> None:
        actual.extend(values(lookback_coverage(*lopsided, lookback_minutes=[5])))

    assert (
        0 < measure_max_task_shuffle_rows(lopsided[0], collect_report) < POINT_COUNT / 2
    )
    assert actual == [
        (CUSTOMERS.name, 5, CUSTOMER_COUNT, 0),
        (GEOLOCATION.name, 5, POINT_COUNT, 0),
    ]


@pytest.mark.parametrize("rows_per_task", [2_000, 4_000])
def test_lookback_coverage_limits_rows_per_task(spark, lopsided, rows_per_task):
    session = with_settings(spark, {TASK_ROWS_SETTING: str(rows_per_task)})
    actual = []

    def collect_report() -> None:
        actual.extend(
            values(lookback_coverage(session, lopsided[1], lookback_minutes=[5]))
        )

    assert (
        0 < measure_max_task_shuffle_rows(session, collect_report) < 1.2 * rows_per_task
    )
    assert actual == [
        (CUSTOMERS.name, 5, CUSTOMER_COUNT, 0),
        (GEOLOCATION.name, 5, POINT_COUNT, 0),
    ]


def test_sorting_many_commits_limits_rows_per_task(spark):
    session = with_settings(spark, {TASK_ROWS_SETTING: "2000"})
    actual = []
    # One commit per second; every 100th row has a ten-minute commit lag.
    history_df = session.range(0, POINT_COUNT, 1, 4).selectExpr(
        f"id AS {GEOLOCATION.key[0]}",
        f"timestampadd(SECOND, id, {timestamp_ntz_literal(day(1))}) AS {COMMITTED_AT}",
        f"timestampadd(SECOND, id - if(id % 100 = 99, 600, 0), {timestamp_ntz_literal(day(1))}) AS {UPDATED_AT}",
    )
    report_df = count_versions_at_risk(
        compute_commit_lags({GEOLOCATION: history_df}), [9, 10]
    )
    assert (
        0
        < measure_max_task_shuffle_rows(
            session, lambda: actual.extend(values(report_df))
        )
        < 3_000
    )
    assert actual == [
        (GEOLOCATION.name, 9, POINT_COUNT, POINT_COUNT // 100),
        (GEOLOCATION.name, 10, POINT_COUNT, 0),
    ]


def test_deduplication_does_not_shuffle_all_duplicates_to_one_task(spark):
    session = with_settings(spark, {TASK_ROWS_SETTING: "4000"})
    actual = []
    df = session.range(0, 60_000, 1, 4).selectExpr("if(id % 2 = 0, -1, id) AS id")

    def collect_counts() -> None:
        actual.extend(
            values(distinct_per_table({NOTES.name: df}).groupBy("table_name").count())
        )

    assert 0 < measure_max_task_shuffle_rows(session, collect_counts) < 4_000
    assert actual == [(NOTES.name, 30_001)]


@pytest.mark.parametrize("crowded_rows", ["3", "10000"])
def test_distributed_deduplication_preserves_nulls_and_rows_shared_across_tables(
    spark, crowded_rows
):
    session = with_settings(
        spark, {TASK_ROWS_SETTING: "100", HOT_KEY_ROWS_SETTING: crowded_rows}
    )
    df = session.range(0, 600, 1, 3).selectExpr(
        "if(id < 300, nullif(id % 7, 0), NULL) AS a",
        "if(id < 300, nullif(id % 5, 0), NULL) AS b",
        "nullif(id % 2, 0) AS kept",
    )
    tables = {
        "pairs": df,
        "twin": df,
        "texts": df.selectExpr("string(a)", "kept"),
        "empty": df.limit(0),
    }
    counts_df = (
        distinct_per_table(tables, keep=["kept"])
        .groupBy("table_name")
        .agg(count("*"), count("kept"))
    )
    assert values(counts_df) == [("pairs", 70, 35), ("texts", 14, 7), ("twin", 70, 35)]
