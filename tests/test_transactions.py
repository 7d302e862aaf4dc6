"""Tests for order batch commits, upserts and sampling of shipped orders."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from shopstrata.operators.frames import union_all
from shopstrata.schema import CUSTOMERS, ORDER_TABLES, UPDATED_AT
from shopstrata.sinks.store import Store
from shopstrata.transactions.batches import order_batch_commit
from shopstrata.transactions.candidates import sample_by_hash, shipped_order_sample
from shopstrata.transactions.upsert import (
    SKIPPED_WRITES,
    order_batch_upsert,
    order_status_update,
)
from tests.rows import (
    BULK_LOAD_TIMESTAMP,
    day,
    make_item,
    message,
    order,
    make_payment,
    make_review,
    row,
    update,
    values,
    write_archive,
)


def make_full_message(
    message_id: int, batch_id: int, order_id: str, **overrides
) -> dict:
    child_rows = {
        "item_rows": [make_item("")],
        "payment_rows": [make_payment("")],
        "review_row": make_review(f"r{message_id}", ""),
    }
    return message(
        message_id, batch_id, order_id, order_status="created", **child_rows | overrides
    )


def test_batch_commit_is_atomic_across_tables_and_idempotent(spark, tmp_path):
    folder = write_archive(
        tmp_path / "archive",
        customers=[row(CUSTOMERS)],
        shop_orders=[
            order("updated", status="shipped"),
            order("spared", status="shipped"),
        ],
        incoming_orders=[
            *[make_full_message(1, 1, "accepted")] * 2,
            make_full_message(2, 2, "sound itself"),
            make_full_message(
                3, 2, "unknown seller", item_rows=[make_item("", seller_id="nobody")]
            ),
            make_full_message(4, 3, "spared"),
        ],
        status_updates=[
            update(1, 1, "updated", "delivered"),
            update(2, 2, "spared", "delivered"),
        ],
    )
    root = str(tmp_path / "store")
    for _ in range(2):
        log_df = order_batch_commit(spark, folder, root)
        assert values(log_df, "batch_id", "faults", "new_items") == [
            (1, 0, 1),
            (2, 1, 0),
            (3, 1, 0),
        ]

    orders_df, *child_dfs = (
        Store(spark, root).read(table.name) for table in ORDER_TABLES
    )
    assert values(orders_df, "order_id", "order_status", UPDATED_AT) == [
        ("accepted", "created", day(61)),
        ("spared", "shipped", BULK_LOAD_TIMESTAMP),
        ("updated", "delivered", day(61)),
    ]
    assert (
        values(union_all(child_dfs), "order_id", UPDATED_AT)
        == [("accepted", day(61))] * 3
    )


def test_upsert_applies_writes_in_transaction_order_and_logs_skipped_writes(
    spark, tmp_path
):
    folder = write_archive(
        tmp_path / "archive",
        shop_orders=[order("replaced", status="shipped")],
        incoming_orders=[
            message(1, 2, "new"),
            message(2, 2, "replaced", order_status="invoiced"),
            message(3, 2, None),
        ],
        status_updates=[
            update(1, 1, "new", "too early"),
            update(2, 2, "new", "same batch"),
            update(3, 1, "replaced", "overwritten"),
            update(4, 3, "replaced", "x" * 21),
        ],
    )
    merged_df = order_batch_upsert(spark, folder, str(tmp_path / "store"))
    assert values(merged_df, "order_status", "outcome") == [
        ("invoiced", "updated"),
        ("same batch", "inserted"),
    ]
    assert values(
        Store(spark, str(tmp_path / "store")).read(SKIPPED_WRITES),
        "kind",
        "write_id",
        "reasons",
    ) == [
        ("message", 3, "not_null:order_id"),
        ("update", 1, "unknown_order"),
        ("update", 4, "max_length:order_status"),
    ]


def test_status_update_can_set_null_always_updates_timestamp_and_is_idempotent(
    spark, tmp_path
):
    folder = write_archive(
        tmp_path / "archive",
        shop_orders=[
            order("cleared", order_delivered_customer_date=day(1)),
            order("same"),
        ],
        status_updates=[
            update(1, 1, "cleared", "created"),
            update(2, 1, "same", "created"),
        ],
    )
    for _ in range(2):
        orders_df = order_status_update(spark, folder, str(tmp_path / "store"))
        assert (
            values(orders_df, "order_delivered_customer_date", UPDATED_AT)
            == [(None, day(61))] * 2
        )


def test_sample_selects_currently_shipped_orders_regardless_of_duplicates_and_row_order(
    spark, tmp_path
):
    shipped_orders = [order(f"o{i}", status="shipped") for i in range(8)]
    delivered_order_versions = [
        order("gone", status="shipped"),
        order("gone", BULK_LOAD_TIMESTAMP + timedelta(days=1), "delivered"),
    ]
    baseline_archive = write_archive(
        tmp_path / "plain", shop_orders=shipped_orders + delivered_order_versions
    )
    reordered_archive = write_archive(
        tmp_path / "reordered",
        shop_orders=delivered_order_versions
        + shipped_orders[::-1]
        + shipped_orders[:1] * 20,
    )

    sampled_ids = values(
        shipped_order_sample(spark, baseline_archive, seed=7), "order_id"
    )
    assert len(set(sampled_ids)) == 5
    assert (
        values(shipped_order_sample(spark, reordered_archive, seed=7), "order_id")
        == sampled_ids
    )
    assert values(
        shipped_order_sample(spark, baseline_archive, size=99), "order_id"
    ) == [record["order_id"] for record in shipped_orders]


def test_hash_sampling_is_approximately_uniform(spark):
    keys_df = spark.range(1000, numPartitions=1).selectExpr(
        "string(id) AS key", "id DIV 250 AS quarter"
    )
    bucket_counts = Counter(
        bucket
        for seed in range(4)
        for bucket in values(sample_by_hash(keys_df, "key", 250, seed), "quarter")
    )
    assert all(200 < bucket_counts[bucket] < 300 for bucket in range(4))
