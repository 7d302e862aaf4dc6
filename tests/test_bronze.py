"""Test cursor-based incremental loading with watermark ties, late commits, failures and restarts."""

from __future__ import annotations

from datetime import timedelta

import pytest

from shopstrata.bronze import loader
from shopstrata.bronze.backfill import backfill, read_backfilled_rows
from shopstrata.bronze.loader import LOAD_ID, ROW_HASH, Bronze, Cursor, LoadFailedError
from shopstrata.bronze.overlap import find_new_rows
from shopstrata.bronze.reconcile import audit_reload, reconcile
from shopstrata.bronze.replay import replay
from shopstrata.bronze.volumes import item_load_totals
from shopstrata.operators.frames import literal_table
from shopstrata.schema import ITEMS, ORDERS, PAYMENTS, TRANSLATIONS, UPDATED_AT, Table
from shopstrata.sinks import maintenance
from shopstrata.sinks.maintenance import compact
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import Archive
from shopstrata.sources.base import filter_from_cursor
from shopstrata.sources.drift import detect_schema_drift
from shopstrata.sources.snapshot import SnapshotSource
from tests.compare import executed_plan
from tests.rows import (
    BULK_LOAD_TIMESTAMP,
    day,
    create_dataframe,
    make_item,
    order,
    make_payment,
    values,
    write_archive,
    write_rows,
)


@pytest.fixture
def order_archive(spark, tmp_path):
    return lambda *orders: Archive(
        spark, write_archive(tmp_path / "archive", shop_orders=orders)
    )


def test_row_at_watermark_is_loaded_once_and_rerun_is_idempotent(order_archive):
    archive = order_archive(
        order("early", day(2)), order("tied", day(2), committed_at=day(4))
    )
    bronze = replay(archive, None, [day(3), None, None], [ORDERS])
    assert values(bronze.read(ORDERS), "order_id", LOAD_ID) == [
        ("early", 1),
        ("tied", 2),
    ]
    assert values(bronze.report(), "load_id", "rows_read", "rows_new") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 2, 0),
    ]


def test_auto_compaction_preserves_load_ids_and_watermark(order_archive, monkeypatch):
    monkeypatch.setattr(maintenance, "COMPACT_EVERY", 2)
    archive = order_archive(order("a", day(2)), order("a", day(3)), order("b", day(4)))
    bronze = replay(archive, None, [day(2), day(3), day(4), None], [ORDERS])
    assert values(bronze.read(ORDERS), "order_id", LOAD_ID) == [
        ("a", 1),
        ("a", 2),
        ("b", 3),
    ]
    assert (len(bronze.store.parts(ORDERS.name)), bronze.watermark(ORDERS)) == (
        1,
        day(4),
    )


def test_rows_at_watermark_are_fully_read_only_when_new_keys_exist(strained_spark):
    def find_new_orders(*order_ids: str):
        df = create_dataframe(strained_spark, ORDERS, map(order, order_ids))
        return find_new_rows(
            store,
            ORDERS,
            lambda since: filter_from_cursor(df, UPDATED_AT, since),
            UPDATED_AT,
            BULK_LOAD_TIMESTAMP,
        )

    store = Store(strained_spark)
    Bronze(store).append(
        ORDERS, create_dataframe(strained_spark, ORDERS, map(order, "ab"))
    )
    unchanged = find_new_orders("b", "a")
    assert (unchanged.known, values(unchanged.rows)) == (2, [])
    assert "Exchange" not in executed_plan(unchanged.rows)

    with_new_key = find_new_orders("a", "c")
    assert (with_new_key.known, values(with_new_key.rows, "order_id")) == (1, ["c"])


def test_bronze_duplicates_do_not_inflate_reconciliation_counts(
    spark, store, order_archive
):
    bronze = Bronze(store)
    bronze.append(ORDERS, create_dataframe(spark, ORDERS, map(order, "abab")))
    assert values(
        reconcile(bronze, order_archive(order("a"), order("b")), [ORDERS])
    ) == [(ORDERS.name, 2, 0, 0, 2, 4)]


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp", "date"])
def test_table_without_schema_requires_only_name_key_and_cursor(
    spark, store, tmp_path, time_type
):
    visits = Table("visits", key=("id",), cursor="seen")
    bronze = Bronze(store)
    initial_rows = [
        (1, day(1), "a"),
        (1, day(1), "a"),
        (None, day(2), "no key"),
        (2, None, "no time"),
    ]
    later_rows = [
        *initial_rows,
        (3, day(2), "tied"),
        (3, day(2), "TIED"),
        (4, day(3), "new"),
    ]
    for snapshot_no, rows in enumerate([initial_rows, later_rows, later_rows]):
        records = [dict(zip(["id", "seen", "page name"], row)) for row in rows]
        df = literal_table(
            spark, records, "id int, seen timestamp_ntz, `page name` string"
        )
        df.withColumn("seen", df.seen.cast(time_type)).write.parquet(
            f"{tmp_path}/{snapshot_no}/visits.parquet"
        )
        bronze.load(
            SnapshotSource(spark, f"{tmp_path}/{snapshot_no}"), [visits]
        ).raise_on_failure()

    stored = values(bronze.read(visits), LOAD_ID, "`page name`")
    assert stored == [(1, "a"), (1, "no key"), (2, "TIED"), (2, "new"), (2, "tied")]
    assert values(bronze.report(), "load_id", "rows_new", "rows_null_cursor") == [
        (1, 2, 1),
        (2, 3, 1),
        (3, 0, 1),
    ]
    with pytest.raises(LoadFailedError, match="not a time column"):
        Bronze(Store(spark)).load(
            SnapshotSource(spark, f"{tmp_path}/0"), [visits], Cursor("id")
        ).raise_on_failure()


def test_reload_audit_detects_changes_despite_hash_collisions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(loader, "row_hash", lambda columns: "0L")
    bronze = Bronze(store)
    bronze.append(
        ORDERS,
        create_dataframe(spark, ORDERS, [order("a", status="shipped"), order("b")]),
    )
    reload = bronze.append(
        ORDERS,
        create_dataframe(
            spark, ORDERS, [order("a", day(9), "Shipped"), order("b", day(9))]
        ),
    )
    assert values(
        audit_reload(bronze, reload.load_id, [ORDERS]), "unchanged_rows", "changed_rows"
    ) == [(1, 1)]


def test_keeps_all_observed_versions_when_content_reverts(order_archive):
    archive = order_archive(
        order("a", day(2), "shipped"), order("a", day(3)), order("a", day(4), "shipped")
    )
    bronze = replay(archive, None, [day(2), day(3), day(4)], [ORDERS])
    first, second, third = (
        row_hash for _, row_hash in values(bronze.read(ORDERS), UPDATED_AT, ROW_HASH)
    )
    assert first == third != second


def test_lookback_and_reconciliation_recover_late_commits(order_archive):
    archive = order_archive(
        order("on time", day(5)),
        order("within", day(4), committed_at=day(7)),
        order("beyond", day(3), committed_at=day(7)),
        order("stale", day(2)),
        order("stale", day(3), committed_at=day(7)),
    )
    bronze = replay(
        archive, None, [day(6), None], [ORDERS], Cursor(lookback=timedelta(days=1))
    )
    assert values(bronze.read(ORDERS).filter(f"{LOAD_ID} = 2"), "order_id") == [
        "within"
    ]

    assert values(reconcile(bronze, archive, [ORDERS])) == [
        (ORDERS.name, 4, 1, 1, 2, 5)
    ]
    repairs_df = bronze.store.read("shop_orders_repairs")
    assert values(repairs_df, "order_id", "state") == [
        ("beyond", "missing"),
        ("stale", "stale"),
    ]
    assert values(reconcile(bronze, archive, [ORDERS])) == [
        (ORDERS.name, 4, 0, 0, 4, 5)
    ]
    assert bronze.watermark(ORDERS) == day(5)


def test_failed_table_keeps_watermark_while_other_tables_commit(spark, store, tmp_path):
    bronze, tables = Bronze(store), [ORDERS, PAYMENTS]

    def load_snapshot(snapshot_no: int, available_tables: list[str]):
        rows_by_table = {
            ORDERS.name: [order(f"o{i}", day(i)) for i in range(1, snapshot_no + 1)],
            PAYMENTS.name: [
                make_payment(f"o{i}", updated_at=day(i))
                for i in range(1, snapshot_no + 1)
            ],
        }
        for name in available_tables:
            write_rows(
                tmp_path / str(snapshot_no) / f"{name}.parquet",
                name,
                rows_by_table[name],
            )
        return bronze.load(
            SnapshotSource(spark, str(tmp_path / str(snapshot_no))), tables
        )

    load_snapshot(1, [ORDERS.name, PAYMENTS.name]).raise_on_failure()
    with pytest.raises(LoadFailedError, match=PAYMENTS.name):
        load_snapshot(2, [ORDERS.name]).raise_on_failure()
    assert list(map(bronze.watermark, tables)) == [day(2), day(1)]

    load_snapshot(3, [ORDERS.name, PAYMENTS.name]).raise_on_failure()
    assert values(bronze.read(PAYMENTS), LOAD_ID) == [1, 3, 3]
    failed_run_report = values(
        bronze.report().filter("NOT run_ok"),
        "table_name",
        "status",
        "error IS NOT NULL",
    )
    assert failed_run_report == [
        (PAYMENTS.name, "failed", True),
        (ORDERS.name, "ok", False),
    ]


def test_staged_load_is_invisible_and_cannot_commit_after_newer_load(
    spark, store, order_archive
):
    archive = order_archive(order("a", day(2)), order("a", day(3)))
    bronze = Bronze(store)
    staged_load = bronze.stage(archive.at(day(2)), [ORDERS])
    assert not Store(spark, store.root).has(ORDERS.name)

    bronze.load(archive, [ORDERS])
    with pytest.raises(ValueError, match="staged before"):
        bronze.commit(staged_load)
    assert values(bronze.read(ORDERS), UPDATED_AT, LOAD_ID) == [(day(3), 1)]


def test_backfill_resumes_without_rewriting_and_next_load_is_incremental(
    spark, store, tmp_path
):
    items = [
        make_item(order_id, item_id) for order_id in "ab" for item_id in (1, 2, 10)
    ] + [make_item("c", updated_at=day(9))]
    archive = Archive(spark, write_archive(tmp_path / "archive", order_items=items))
    items_df = archive.at(day(8)).extract(ITEMS)
    assert not backfill(Bronze(store), ITEMS, items_df, slices=3, stop_after=1)

    resumed = Bronze(Store(spark, store.root))
    assert backfill(resumed, ITEMS, items_df, slices=3)
    assert resumed.store.parts(ITEMS.name)[0] == store.parts(ITEMS.name)[0]
    assert values(read_backfilled_rows(resumed, ITEMS), "slice_no") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert resumed.load(archive, [ITEMS]).tables[0].part.rows == 1


def test_incremental_load_fails_while_backfill_is_incomplete(store, order_archive):
    archive = order_archive(order("a"), order("b"))
    bronze = Bronze(store)
    backfill(bronze, ORDERS, archive.extract(ORDERS), slices=2, stop_after=1)
    with pytest.raises(LoadFailedError, match="backfill"):
        bronze.load(archive, [ORDERS]).raise_on_failure()
    backfill(bronze, ORDERS, archive.extract(ORDERS), slices=2)
    assert values(bronze.read(ORDERS), "order_id") == ["a", "b"]


def test_backfill_must_be_first_load(spark, store):
    orders_df = create_dataframe(spark, ORDERS, [order("a")])
    Bronze(store).append(ORDERS, orders_df)
    with pytest.raises(ValueError, match="first load"):
        backfill(Bronze(store), ORDERS, orders_df, slices=2)


def test_reload_audit_reports_unchanged_rows_and_deleted_keys(spark, store):
    bronze = Bronze(store)
    bronze.append(
        ORDERS,
        create_dataframe(
            spark,
            ORDERS,
            [order("same"), order("undone", status="shipped"), order("gone")],
        ),
    )
    reload = bronze.append(
        ORDERS,
        create_dataframe(
            spark, ORDERS, [order("same", day(9)), order("undone", day(9))]
        ),
    )
    assert values(audit_reload(bronze, reload.load_id, [ORDERS])) == [
        (ORDERS.name, 3, 2, 0, 1, 1, 1)
    ]
    assert values(store.read("shop_orders_vanished")) == ["gone"]


def test_compaction_preserves_load_ids_and_watermark(spark, store):
    bronze = Bronze(store)
    for n in (2, 3):
        bronze.append(
            ITEMS,
            create_dataframe(
                spark,
                ITEMS,
                [make_item("a", item_id, updated_at=day(n)) for item_id in range(n)],
            ),
        )
    assert compact(store, ITEMS.name) == 2
    assert values(item_load_totals(store), "load_id", "row_count", "price_total") == [
        (1, 2, 20),
        (2, 3, 30),
    ]
    assert (bronze.watermark(ITEMS), bronze.last_load_id) == (day(3), 2)


def test_schema_drift_reports_missing_extra_and_changed_columns(spark):
    source_df = spark.sql(
        "SELECT 'a' AS product_category_name, DATE '2019-01-01' AS updated_at, int(NULL) AS `odd name`"
    )
    assert values(
        detect_schema_drift({TRANSLATIONS: source_df}),
        "column_name",
        "verdict",
        "filled_rows",
    ) == [
        ("odd name", "extra", 0),
        ("product_category_name", "same", 1),
        ("product_category_name_english", "missing", None),
        ("updated_at", "changed", 1),
    ]
