"""Tests that streams reach the same final state regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shopstrata.bronze.loader import LOAD_ID, Bronze
from shopstrata.bronze.volumes import daily_volumes
from shopstrata.functions.sql import timestamp_ntz_literal
from shopstrata.schema import ITEMS, ORDERS, REVIEWS, UPDATED_AT
from shopstrata.sinks import maintenance
from shopstrata.sinks.store import Store
from shopstrata.streaming.fanout import ORDER_FANOUT, REJECTED, get_message_receipts
from shopstrata.streaming.ingest import bronze_ingest, distinct_versions, silver_upsert
from shopstrata.streaming.matching import (
    OPEN_ORDERS,
    ORDER_ARRIVALS,
    PAYMENT_MATCHING,
    PENDING_REVIEWS,
    REVIEWS_AWAIT_ORDERS,
    get_review_states,
)
from shopstrata.streaming.monitors import (
    ALERTS,
    COUNTERS,
    QUALITY_COUNTERS,
    STATUS_ALERTS,
)
from shopstrata.streaming.runner import LandingZone, StreamJob, batch_report, run
from tests.rows import (
    SCHEMAS,
    day,
    create_dataframe,
    make_item,
    message,
    order,
    make_payment,
    make_review,
    values,
    write_rows,
)
from tests.sessions import count_rows_scanned, with_settings


class StreamingJobHarness:
    """Writes files to the landing zone and runs a job on them, simulating a process restart on each run."""

    def __init__(self, store: Store, folder: Path):
        self.store = store
        self.folder = folder
        self.drops = 0
        self.landing = LandingZone(store.spark, str(folder))
        for name in SCHEMAS:
            (folder / name).mkdir(parents=True)

    def land(self, **tables: list[dict]) -> None:
        self.drops += 1
        for name, rows in tables.items():
            staging_path = self.folder / f"{name}.draft"
            write_rows(staging_path, name, rows)
            staging_path.rename(self.folder / name / f"{self.drops}.parquet")

    def deliver(self, job: StreamJob, **tables: list[dict]) -> Store:
        self.land(**tables)
        reopened_store = Store(self.store.spark, self.store.root)
        run([job], reopened_store, self.landing)
        return reopened_store


@pytest.fixture
def feed(store, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(store, tmp_path / "landing")


def test_bronze_ingests_rows_exactly_once_after_crash(feed):
    job = bronze_ingest(ORDERS)

    def crash_before_commit(store, batch):
        job.step(store, batch)
        raise RuntimeError("power cut")

    feed.deliver(job, shop_orders=[order("a", day(5))] * 2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed.deliver(
            StreamJob(job.name, job.read, crash_before_commit),
            shop_orders=[order("late", day(2))],
        )
    feed.deliver(job)
    store = feed.deliver(job)

    assert values(store.read(ORDERS.name), "order_id", LOAD_ID) == [
        ("a", 1),
        ("a", 1),
        ("late", 2),
    ]
    assert values(batch_report(store), "batch_id", "rows_written") == [(0, 2), (1, 1)]
    assert values(daily_volumes(store, [ORDERS]), "row_count", "order_count") == [
        (1, 1),
        (2, 1),
    ]
    assert Bronze(store).last_load_id == 2


def test_committed_batch_is_skipped_on_replay(spark, store):
    for batch_id in (0, 1, 1):
        bronze_ingest(ORDERS).apply(
            store, create_dataframe(spark, ORDERS, [order(f"o{batch_id}")]), batch_id
        )
    assert values(store.read(ORDERS.name), "order_id") == ["o0", "o1"]


def test_running_stream_ingests_new_files_and_compacts_periodically(
    feed, store, monkeypatch
):
    monkeypatch.setattr(maintenance, "COMPACT_EVERY", 2)
    query = bronze_ingest(ORDERS).start(store, feed.landing, interval_seconds=0)
    try:
        for order_id in "ab":
            feed.land(shop_orders=[order(order_id)])
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(ORDERS.name), "order_id", LOAD_ID) == [("a", 1), ("b", 2)]
    assert len(store.parts(ORDERS.name)) == 1


def test_deduplication_drops_late_duplicates_and_keeps_unseen_versions(feed):
    old_version = make_item("a", updated_at=day(2))
    new_version = make_item("a", updated_at=day(300))
    feed.deliver(
        distinct_versions(ITEMS), order_items=[old_version, new_version, new_version]
    )
    store = feed.deliver(
        distinct_versions(ITEMS),
        order_items=[old_version, make_item("a", updated_at=day(1))],
    )
    assert values(store.read(ITEMS.name), UPDATED_AT) == [day(1), day(2), day(300)]


def test_silver_upsert_replaces_entire_row_with_newer_version(feed):
    job = silver_upsert(REVIEWS)
    feed.deliver(
        job,
        reviews=[
            make_review("kept", "o", 4, updated_at=day(3)),
            make_review("cleared", "o", 4),
        ],
    )
    store = feed.deliver(
        job,
        reviews=[
            make_review("kept", "o", 1),
            make_review("cleared", "o", None, updated_at=day(3)),
        ],
    )
    assert values(store.read(REVIEWS.name), "review_id", "review_score") == [
        ("cleared", None),
        ("kept", 4),
    ]


def test_fanout_accepts_or_rejects_each_message_atomically(feed):
    valid_message = message(
        1,
        1,
        "good",
        item_rows=[make_item("", 1), make_item("", 2)],
        review_row=make_review("r", ""),
    )
    invalid_message = message(
        2, 1, "bad", item_rows=[make_item("")], payment_rows=[None]
    )
    feed.deliver(ORDER_FANOUT, incoming_orders=[valid_message])
    store = feed.deliver(
        ORDER_FANOUT, incoming_orders=[valid_message, invalid_message, invalid_message]
    )
    assert values(get_message_receipts(store)) == [
        (1, "good", True, 2, 0, 1, 20),
        (2, "bad", False, 0, 0, 0, 0),
    ]
    assert values(store.read(ORDERS.name), "order_id", UPDATED_AT) == [
        ("good", day(61))
    ]
    assert values(store.read(REJECTED), "reasons") == ["bad_payment"]


def test_late_versions_create_update_and_retract_alerts(feed):
    def ingest_and_get_alerts(*orders: dict) -> list:
        store = feed.deliver(STATUS_ALERTS, shop_orders=list(orders))
        return values(store.read(ALERTS), UPDATED_AT, "previous_status")

    assert ingest_and_get_alerts(order("a", day(9), "created")) == []
    assert ingest_and_get_alerts(order("a", day(2), "shipped")) == [(day(9), "shipped")]
    assert ingest_and_get_alerts(order("a", day(4), "delivered")) == [
        (day(9), "delivered")
    ]
    assert ingest_and_get_alerts(order("a", day(6), "canceled")) == []


def test_quality_counters_count_each_version_once(feed):
    unscored_review = make_review("r1", "o", None)
    feed.deliver(
        QUALITY_COUNTERS,
        reviews=[unscored_review],
        order_items=[make_item("o", price="4999.99")],
    )
    store = feed.deliver(
        QUALITY_COUNTERS, reviews=[unscored_review, make_review("r2", "o")]
    )
    counters = values(store.read(COUNTERS), "rule", "checked", "failed")
    assert counters == [("missing_score", 2, 1), ("outlier_price", 1, 0)]


def test_payment_matching_closes_and_reopens_order(feed):
    def ingest_and_get_open_orders(**tables: list[dict]) -> list:
        return values(feed.deliver(PAYMENT_MATCHING, **tables).read(OPEN_ORDERS))

    assert ingest_and_get_open_orders(order_payments=[make_payment("a")]) == [
        ("a", None, 10)
    ]
    assert ingest_and_get_open_orders(order_items=[make_item("a", price="10.01")]) == []
    assert ingest_and_get_open_orders(
        order_items=[make_item("a", price="15.00", updated_at=day(3))]
    ) == [("a", 15, 10)]


def test_review_stays_pending_across_restarts_until_order_arrives(feed):
    def ingest_and_get_states(**tables: list[dict]) -> list:
        return values(
            get_review_states(feed.deliver(REVIEWS_AWAIT_ORDERS, **tables)),
            "review_score",
            "state",
            "ready_at",
        )

    assert ingest_and_get_states(
        reviews=[make_review("r", "a", 2, updated_at=day(3))]
    ) == [(2, "pending", None)]
    assert ingest_and_get_states(shop_orders=[order("a", day(8))]) == [
        (2, "released", day(8))
    ]
    assert ingest_and_get_states(
        shop_orders=[order("a", day(5))], reviews=[make_review("r", "a", 1)]
    ) == [(2, "released", day(5))]


def test_immediately_matched_review_is_not_written_to_pending_table(feed):
    feed.deliver(
        REVIEWS_AWAIT_ORDERS,
        reviews=[make_review("early", "a", 2), make_review("orphan", "c", 1)],
    )
    store = feed.deliver(
        REVIEWS_AWAIT_ORDERS,
        shop_orders=[order("a"), order("b")],
        reviews=[make_review("prompt", "b", 3)],
    )
    states = values(get_review_states(store), "review_id", "state")
    assert states == [
        ("early", "released"),
        ("orphan", "pending"),
        ("prompt", "released"),
    ]
    assert values(store.scan(store.parts(PENDING_REVIEWS)), "review_id") == [
        "early",
        "early",
        "orphan",
    ]


def test_order_arrival_is_rewritten_only_for_earlier_timestamp(feed):
    for updated_at in (day(5), day(5), day(8), day(2)):
        store = feed.deliver(REVIEWS_AWAIT_ORDERS, shop_orders=[order("a", updated_at)])
    assert (values(store.read(ORDER_ARRIVALS)), store.written_rows(ORDER_ARRIVALS)) == (
        [("a", day(2))],
        2,
    )


# Micro-batch columns for each streaming job, in addition to order_id and updated_at.
BATCH_COLUMNS = {
    STATUS_ALERTS: ["'shipped' AS order_status"],
    PAYMENT_MATCHING: ["true AS is_item", "1 AS position", "10.00 AS amount"],
    REVIEWS_AWAIT_ORDERS: [
        "if(id % 2 = 0, 'r', NULL) AS review_id",
        "5S AS review_score",
        "updated_at AS arrived_at",
    ],
}


def create_micro_batch(
    spark, job: StreamJob, start: int, end: int, updated_at: datetime
):
    """Create a micro-batch with two rows per order."""
    ids_df = spark.range(start, end, numPartitions=1)
    base_df = ids_df.selectExpr(
        "id",
        "md5(string(id DIV 2)) AS order_id",
        f"{timestamp_ntz_literal(updated_at)} AS {UPDATED_AT}",
    )
    return base_df.selectExpr("*", *BATCH_COLUMNS[job]).drop("id")


@pytest.mark.parametrize("job", BATCH_COLUMNS, ids=lambda job: job.name)
def test_late_batch_for_one_order_scans_small_fraction_of_state(spark, job):
    # A single partition produces files with many Parquet pages, as in a large table.
    session = with_settings(
        spark,
        {"spark.sql.codegen.wholeStage": "true", "spark.sql.shuffle.partitions": "1"},
    )
    store = Store(session)
    job.apply(store, create_micro_batch(session, job, 0, 400_000, day(9)), 0)
    state_row_count = sum(map(store.written_rows, store.tables))
    late_df = create_micro_batch(session, job, 776, 778, day(2))
    assert (
        0
        < count_rows_scanned(session, lambda: job.apply(store, late_df, 1))
        < 0.05 * state_row_count
    )
