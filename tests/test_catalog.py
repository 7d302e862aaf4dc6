"""Test that published catalog views expose commits atomically to readers that query them by name."""

from __future__ import annotations

import uuid

import pytest

from shopstrata.sinks import catalog
from shopstrata.sinks.maintenance import compact
from shopstrata.sinks.store import Store
from tests.compare import executed_plan
from tests.rows import values


@pytest.fixture
def schema() -> str:
    return f"shop_{uuid.uuid4().hex}"


def test_views_reflect_upserts_schema_evolution_compaction_and_dropped_tables(
    spark, store, schema
):
    def read_view(table: str):
        return spark.newSession().sql(f"SELECT * FROM {schema}.{table}")

    store.commit(
        [
            store.stage_upsert("t", spark.range(9), ["id"]),
            store.stage("empty", spark.range(0)),
        ]
    )
    store.publish_as(schema)
    assert (values(read_view("t")), read_view("empty").dtypes) == (
        list(range(9)),
        [("id", "bigint")],
    )

    reopened_store = Store(spark, store.root)
    for label in ("first", "second"):
        changes_df = spark.range(1, 10).selectExpr("id", f"'{label}' AS `new column`")
        reopened_store.commit(
            [
                reopened_store.stage_upsert(
                    "t", changes_df, ["id"], remove=changes_df.id > 1
                )
            ]
        )
    assert values(read_view("t")) == [(0, None), (1, "second")]

    compact(reopened_store, "t")
    reopened_store.commit(retire=reopened_store.parts("empty"))
    assert values(read_view("t")) == [(0, None), (1, "second")]
    assert "EqualTo(id,1)" in executed_plan(read_view("t").filter("id = 1"))
    assert not spark.catalog.tableExists(f"{schema}.empty")


def test_readers_never_see_partial_commits(spark, store, schema, monkeypatch):
    observed_counts = []

    def run_sequentially(session, func, items):
        for item in items:
            func(item)
            observed_counts.append(
                tuple(
                    spark.table(f"{schema}.{table}").count()
                    for table in ("orders", "items")
                )
            )

    store.replace_tables({"orders": spark.range(1), "items": spark.range(1)})
    store.publish_as(schema)
    monkeypatch.setattr(catalog, "concurrently", run_sequentially)
    store.replace_tables({"orders": spark.range(2), "items": spark.range(2)})
    assert observed_counts == [(1, 1), (1, 1), (2, 2), (2, 2)]

    version = store.version
    store.publish_as(schema)
    assert (len(observed_counts), store.version) == (4, version)
