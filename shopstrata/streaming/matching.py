"""Stream matching jobs that handle out-of-order and arbitrarily late data on either side.

A stream-stream join would match every pair of versions and its state would grow without bound. These
jobs store one row per key instead, and recompute only the orders affected by each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from shopstrata.concurrency import run_concurrently
from shopstrata.functions.money import item_amount, has_payment_mismatch, total
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.versions import get_earliest_records
from shopstrata.schema import COMMITTED_AT, ITEMS, ORDERS, PAYMENTS, REVIEWS, UPDATED_AT
from shopstrata.sinks.merge import stage_newest
from shopstrata.sinks.scratch import materialize
from shopstrata.sinks.store import Part, Store
from shopstrata.streaming.runner import LandingZone, StreamJob

ORDER_LINES = "order_lines"
OPEN_ORDERS = "open_orders"
ORDER_ARRIVALS = "order_arrivals"
PENDING_REVIEWS = "pending_reviews"
RELEASED_REVIEWS = "released_reviews"

# Stored rows are sorted by their first key column, and batches look up reviews by order_id.
_REVIEW_BY_ORDER = ("order_id", "review_id")


def _read_lines(landing: LandingZone) -> DataFrame:
    return union_all(
        landing.versions(table).select(
            "order_id",
            *alias_columns(
                is_item=table is ITEMS, position=col(table.key[1]), amount=amount
            ),
            UPDATED_AT,
        )
        for table, amount in ((ITEMS, item_amount()), (PAYMENTS, col("payment_value")))
    )


def _reconcile_orders(store: Store, batch: DataFrame) -> list[Part]:
    staged_lines = stage_newest(
        store, ORDER_LINES, batch, ["order_id", "is_item", "position"]
    )
    totals = (
        store.read_matching(
            ORDER_LINES, store.scan([staged_lines]), "order_id", staged_lines
        )
        .groupBy("order_id")
        .agg(
            total(expr("if(is_item, amount, NULL)")).alias("items_total"),
            total(expr("if(is_item, NULL, amount)")).alias("paid_total"),
        )
    )
    is_reconciled = ~has_payment_mismatch(col("items_total"), col("paid_total"))
    return [
        staged_lines,
        store.stage_upsert(OPEN_ORDERS, totals, ORDERS.key, remove=is_reconciled),
    ]


PAYMENT_MATCHING = StreamJob("payment_matching", _read_lines, _reconcile_orders)


def _read_reviews_and_orders(landing: LandingZone) -> DataFrame:
    """Union reviews and orders into one stream. Order rows have a null `review_id`."""
    arrived_at = col(COMMITTED_AT).alias("arrived_at")
    reviews = landing.versions(REVIEWS).select(
        *REVIEWS.version_key, "review_score", arrived_at
    )
    return union_all([reviews, landing.versions(ORDERS).select("order_id", arrived_at)])


def _aggregate_by_review_key(versions: DataFrame, **aggregates: Column) -> DataFrame:
    return versions.groupBy(*REVIEWS.key).agg(
        *alias_columns(
            updated_at=F.max(UPDATED_AT),
            review_score=max_by("review_score", UPDATED_AT),
            arrived_at=F.min("arrived_at"),
            **aggregates,
        )
    )


def _release_reviews(store: Store, batch: DataFrame) -> list[Part]:
    """Stage upserts that release reviews whose order has arrived and keep the rest pending.

    Released reviews are updated too, since late data can still change a score or the earliest arrival time.
    Only previously pending reviews are deleted from the pending table, so immediate releases do not grow it.
    """
    batch = materialize(_aggregate_by_review_key(batch))

    def union_with_stored(new_rows: DataFrame, *tables: str) -> DataFrame:
        stored = [
            store.read_matching(name, batch, "order_id")
            for name in tables
            if store.has(name)
        ]
        return union_all([new_rows, *stored])

    new_orders = batch.filter("review_id IS NULL").select("order_id", "arrived_at")
    all_arrivals = union_with_stored(
        new_orders.withColumn("is_new", lit(True)), ORDER_ARRIVALS
    )
    first_arrivals = materialize(
        get_earliest_records(
            all_arrivals, ORDERS.key, "arrived_at", "is_new NULLS FIRST"
        )
    )
    orders = first_arrivals.selectExpr("order_id", "arrived_at AS order_arrived_at")
    new_reviews = batch.filter("review_id IS NOT NULL").withColumn("state", lit("new"))
    versions = union_with_stored(new_reviews, PENDING_REVIEWS, RELEASED_REVIEWS)
    reviews = _aggregate_by_review_key(
        versions, has_waited=expr("bool_or(state = 'pending')")
    )
    review_states = materialize(
        lookup_join(reviews, orders, "order_id").selectExpr(
            *reviews.columns,
            "if(order_arrived_at IS NULL, 'pending', 'released') AS state",
            "if(order_arrived_at IS NULL, NULL, greatest(arrived_at, order_arrived_at)) AS ready_at",
        )
    )
    is_released = expr("state = 'released'")
    released = review_states.filter(is_released).drop("has_waited")
    pending_changes = review_states.filter(~is_released | col("has_waited")).drop(
        "has_waited"
    )
    return run_concurrently(
        store.spark,
        lambda: store.stage_upsert(
            ORDER_ARRIVALS, first_arrivals.filter("is_new").drop("is_new"), ORDERS.key
        ),
        lambda: store.stage_upsert(RELEASED_REVIEWS, released, _REVIEW_BY_ORDER),
        lambda: store.stage_upsert(
            PENDING_REVIEWS, pending_changes, _REVIEW_BY_ORDER, remove=is_released
        ),
    )


REVIEWS_AWAIT_ORDERS = StreamJob(
    "reviews_await_orders", _read_reviews_and_orders, _release_reviews
)


def get_review_states(store: Store) -> DataFrame:
    """Return every review seen so far with its state: 'released' (with `ready_at`) or 'pending'."""
    reviews = union_all([store.read(RELEASED_REVIEWS), store.read(PENDING_REVIEWS)])
    return reviews.select(*REVIEWS.key, "review_score", "state", "ready_at")
