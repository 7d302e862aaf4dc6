"""Tests for commits, merges, compaction and scratch tables."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, lit

from shopstrata.operators.frames import literal_table
from shopstrata.schema import ORDERS, UPDATED_AT
from shopstrata.sinks.files import Folder
from shopstrata.sinks.maintenance import compact, list_unused_folders
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import RECENT_REPORT_LINES, CommitConflict, Store
from tests.rows import day, create_dataframe, order, values


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.root)


def create_labelled_df(store: Store, start: int, end: int, label: str):
    return store.spark.range(start, end, numPartitions=1).withColumn(
        "label", lit(label)
    )


def test_staged_tables_become_visible_atomically_on_commit(spark, store):
    parts = store.stage_all({"left": spark.range(2), "right": spark.range(3)})
    assert reopen_store(store).tables == []

    store.commit(parts, progress={"step": 1}, reports={"job": [{"rows": 5}]})
    reader = reopen_store(store)
    assert (values(reader.read("left")), values(reader.read("right"))) == (
        [0, 1],
        [0, 1, 2],
    )
    assert reader.progress("step") == 1
    assert values(reader.reports("job", "rows int")) == [5]


def test_new_store_has_no_reports_or_tables(store):
    assert values(store.reports("job", "rows int")) == []
    with pytest.raises(KeyError):
        store.read("absent")


def test_failed_write_leaves_tables_unchanged(spark, store):
    store.replace_tables({"left": spark.range(1), "right": spark.range(1)})
    failing_df = spark.range(1).filter("isnull(raise_error('disk full'))")
    with pytest.raises(Exception, match="disk full"):
        store.replace_tables({"left": spark.range(5), "right": failing_df})
    assert values(reopen_store(store).read("left")) == [0]


def test_stale_writer_cannot_overwrite_commit(store):
    stale_writer = reopen_store(store)
    store.commit(progress={"writer": "first"})
    with pytest.raises(CommitConflict):
        stale_writer.commit(progress={"writer": "second"})
    assert reopen_store(store).progress("writer") == "first"


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store.replace_tables({"numbers": spark.range(2)})
    snapshot_df = reopen_store(store).read("numbers")
    store.replace_tables({"numbers": spark.range(0)})
    assert (values(snapshot_df), values(store.read("numbers"))) == ([0, 1], [])


def test_part_schemas_are_merged_by_column_name(spark, store):
    store.commit([store.stage("t", spark.sql("SELECT 1 AS a, 'x' AS b"))])
    store.commit([store.stage("t", spark.sql("SELECT true AS c, 3000000000L AS a"))])
    assert values(store.read("t"), "a", "b", "c") == [
        (1, "x", None),
        (3_000_000_000, None, True),
    ]


def test_scan_from_prunes_older_parts(spark, store):
    for day_number in (1, 2, 3):
        store.commit(
            [
                store.stage(
                    "t",
                    create_dataframe(spark, ORDERS, [order("a", day(day_number))]),
                    track=[UPDATED_AT],
                )
            ]
        )
    assert store.newest("t", UPDATED_AT) == day(3)
    assert len(store.scan_from("t", UPDATED_AT, day(2)).inputFiles()) == 2
    assert store.scan_from("t", UPDATED_AT, day(4)) is None


def test_read_matching_applies_upserts_and_deletes(spark, store):
    store.commit(
        [store.stage_upsert("t", create_labelled_df(store, 0, 9, "base"), ["id"])]
    )
    patch = store.stage_upsert(
        "t", create_labelled_df(store, 1, 9, "patched"), ["id"], remove=expr("id = 2")
    )
    assert (
        values(store.read_matching("t", spark.range(3), "id"), "label") == ["base"] * 3
    )
    assert values(store.read_matching("t", spark.range(3), "id", patch)) == [
        (0, "base"),
        (1, "patched"),
    ]


def test_compaction_preserves_committed_rows_and_deletes_no_files(store):
    for start in range(3):
        store.commit(
            [
                store.stage(
                    "t",
                    create_labelled_df(store, start, start + 2, "kept"),
                    track=["id"],
                )
            ]
        )
    store.stage("t", create_labelled_df(store, 0, 1, "uncommitted"))
    snapshot_df = store.read("t")

    assert (compact(store, "t"), compact(store, "t")) == (3, 0)
    assert values(reopen_store(store).read("t")) == values(snapshot_df)
    assert len(store.read("t").inputFiles()) == 1
    assert (store.peak("t", "id"), len(list_unused_folders(store))) == (3, 4)


def test_compaction_skips_large_parts(store):
    for start in range(2):
        store.commit(
            [store.stage("t", create_labelled_df(store, start, start + 1, "x"))]
        )
    assert compact(store, "t", small_bytes=1) == 0


def test_compaction_combines_small_patches_and_merges_large_patches_into_base(store):
    store.commit(
        [store.stage_upsert("t", create_labelled_df(store, 0, 40, "base"), ["id"])]
    )
    store.commit(
        [
            store.stage_upsert(
                "t",
                create_labelled_df(store, 0, 3, "first"),
                ["id"],
                remove=expr("id < 2"),
            )
        ]
    )
    store.commit(
        [store.stage_upsert("t", create_labelled_df(store, 1, 2, "second"), ["id"])]
    )
    expected = [
        (1, "second"),
        (2, "first"),
        *((row_id, "base") for row_id in range(3, 40)),
    ]
    assert values(store.read("t")) == expected

    compact(store, "t")
    assert (len(store.parts("t")), values(store.read("t"))) == (2, expected)

    store.commit(
        [
            store.stage_upsert(
                "t", create_labelled_df(store, 3, 40, "gone"), ["id"], remove=lit(True)
            )
        ]
    )
    compact(store, "t")
    assert (len(store.parts("t")), values(store.read("t"))) == (1, expected[:2])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1))
    with pytest.raises(RuntimeError), scratch_scope():
        inner_df = materialize(spark.range(1))
        assert exists(inner_df)
        raise RuntimeError
    assert (exists(outer_df), exists(inner_df)) == (True, False)


def test_opening_store_and_reading_reports_avoids_full_commit_log_scan(
    store, monkeypatch
):
    for number in range(600):
        store.commit(reports={"job": [{"number": number}]})

    accessed_files = []
    for method in ("has", "read_text"):
        original = getattr(Folder, method)
        monkeypatch.setattr(
            Folder,
            method,
            lambda self, name, original=original: accessed_files.append(name)
            or original(self, name),
        )
    monkeypatch.delattr(Folder, "names_descending")
    reader = reopen_store(store)
    report_df = reader.reports("job", "number int")
    assert (reader.version, values(report_df)) == (600, list(range(600)))
    assert len(accessed_files) < 25 and len(report_df.inputFiles()) == 1

    reader.commit(reports={"job": [{"number": -1}] * (RECENT_REPORT_LINES + 1)})
    assert set(values(reader.reports("job", "number int", this_run=True))) == {-1}


def test_key_pushdown_handles_arbitrary_strings(spark, store, monkeypatch):
    monkeypatch.setattr("shopstrata.sinks.store.PAGE_SKIPPING_ROWS", 1)
    keys = ["", "${spark.app.name}", "back\\slash", "it's", "line\nbreak"]
    keys_df = literal_table(spark, [{"key": key} for key in keys], "key string")
    store.commit(
        [
            store.stage_upsert(
                "t", keys_df.union(spark.range(300).selectExpr("string(id)")), ["key"]
            )
        ]
    )
    assert values(store.read_matching("t", keys_df, "key")) == keys
    assert store.read_matching("t", keys_df.limit(0), "key").count() == 0
    assert store.read_matching("t", store.read("t"), "key").count() == 305
