"""Set-based upserts and keyed updates for the orders table.

A message overwrites every column and an update always sets the same two. Only the latest message and
the latest update per order can therefore affect the result, and both are found by map-side reduction.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, struct

from shopstrata.concurrency import run_concurrently
from shopstrata.functions.sql import Sql, concat_matching_labels
from shopstrata.operators.frames import union_all
from shopstrata.operators.ingest import conform_to_schema
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.versions import get_latest_records
from shopstrata.schema import ORDERS, UPDATED_AT
from shopstrata.sinks.maintenance import compact_when_due
from shopstrata.sinks.store import Part, Store
from shopstrata.sources.archive import Archive
from shopstrata.transactions.messages import (
    ORDER_IS_INVALID,
    ORDER_RULES,
    UPDATE_IS_INVALID,
    UPDATE_RULES,
    UPDATED_COLUMNS,
)

SKIPPED_WRITES = "skipped_writes"


def compute_order_upserts(
    stored: DataFrame, messages: DataFrame | None, updates: DataFrame
) -> DataFrame:
    """Return the final row for each order affected by the given valid messages and updates.

    Writes apply by `batch_ts`, with messages before updates, then in send order. Each sets `updated_at`
    even if no value changes. An update may set null, and is a no-op if its order does not exist yet.
    """
    change = struct(*UPDATED_COLUMNS, col("batch_ts").alias(UPDATED_AT))
    latest_updates = get_latest_records(
        updates, ORDERS.key, "batch_ts", "update_id"
    ).select("order_id", change.alias("change"))
    orders = stored.select(ORDERS.columns).join(latest_updates, "order_id")
    if messages is not None:
        incoming = conform_to_schema(
            get_latest_records(messages, ORDERS.key, "batch_ts", "message_id"),
            ORDERS,
            col("batch_ts"),
        )
        incoming = incoming.join(latest_updates, "order_id", "left").withColumn(
            "change", expr(f"if(change.{UPDATED_AT} >= {UPDATED_AT}, change, NULL)")
        )
        orders = orders.join(
            messages.select("order_id").distinct(), "order_id", "left_anti"
        ).unionByName(incoming)
    update_exprs = {
        name: expr(f"if(change IS NULL, {name}, change.{name})")
        for name in (*UPDATED_COLUMNS, UPDATED_AT)
    }
    return orders.withColumns(update_exprs).select(ORDERS.columns)


def find_skipped_writes(
    stored: DataFrame, messages: DataFrame | None, updates: DataFrame
) -> DataFrame:
    """Return messages and updates that fail validation, plus updates whose order did not exist yet."""
    known_orders = stored.selectExpr("order_id", "TIMESTAMP_NTZ '0001-01-01' AS since")
    reports = []
    if messages is not None:
        inserts = messages.filter(f"NOT {ORDER_IS_INVALID}").selectExpr(
            "order_id", "batch_ts AS since"
        )
        known_orders = (
            known_orders.unionByName(inserts)
            .groupBy("order_id")
            .agg(F.min("since").alias("since"))
        )
        reports.append(_format_skipped_writes(messages, "message", ORDER_RULES))
    error_rules = {**UPDATE_RULES, "unknown_order": "since IS NULL OR since > batch_ts"}
    reports.append(
        _format_skipped_writes(
            lookup_join(updates, known_orders, "order_id"), "update", error_rules
        )
    )
    return union_all(reports).filter("reasons != ''").distinct()


def _format_skipped_writes(
    writes: DataFrame, kind: str, error_rules: Mapping[str, Sql]
) -> DataFrame:
    return writes.selectExpr(
        "batch_id",
        "order_id",
        f"'{kind}' AS kind",
        f"{kind}_id AS write_id",
        f"{concat_matching_labels(error_rules)} AS reasons",
    )


def merge_writes(store: Store, messages: DataFrame | None, updates: DataFrame) -> Part:
    """Merge valid writes into the stored orders and record the rest in the `skipped_writes` table, in one commit.

    Returns the part containing the upserted rows. The merge is idempotent.
    """
    stored = store.read_matching(ORDERS.name, updates, "order_id")
    valid_messages = (
        None if messages is None else messages.filter(f"NOT {ORDER_IS_INVALID}")
    )
    upserts = compute_order_upserts(
        stored, valid_messages, updates.filter(f"NOT {UPDATE_IS_INVALID}")
    )
    orders_part, skipped_part = run_concurrently(
        store.spark,
        lambda: store.stage_upsert(ORDERS.name, upserts, ORDERS.key),
        lambda: store.stage(
            SKIPPED_WRITES, find_skipped_writes(stored, messages, updates)
        ),
    )
    store.commit([orders_part, skipped_part], retire=store.parts(SKIPPED_WRITES))
    compact_when_due(store, ORDERS.name)
    return orders_part


def _init_order_store(archive: Archive, root: str | None) -> Store:
    store = Store(archive.spark, root)
    if not store.has(ORDERS.name):
        store.replace_tables({ORDERS.name: archive.current(ORDERS)})
    return store


def order_batch_upsert(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge incoming orders and status updates into the stored orders, and return all orders with their `outcome`."""
    archive = Archive(spark, folder)
    store = _init_order_store(archive, root)
    existing_orders = store.read(ORDERS.name).selectExpr(
        "order_id", "'updated' AS outcome"
    )
    upserted = store.scan(
        [merge_writes(store, archive.incoming_orders(), archive.status_updates())]
    )
    outcomes = (
        upserted.select("order_id")
        .join(existing_orders, "order_id", "left")
        .fillna({"outcome": "inserted"})
    )
    return (
        store.read(ORDERS.name)
        .join(outcomes, "order_id", "left")
        .fillna({"outcome": "untouched"})
    )


def order_status_update(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update the status and delivery time of stored orders, and return all orders with their valid update count."""
    archive = Archive(spark, folder)
    store = _init_order_store(archive, root)
    updates = archive.status_updates()
    merge_writes(store, None, updates)
    updates_by_order = updates.filter(f"NOT {UPDATE_IS_INVALID}").groupBy("order_id")
    counts = updates_by_order.agg(count_distinct("update_id").alias("matched_updates"))
    return (
        store.read(ORDERS.name)
        .join(counts, "order_id", "left")
        .fillna({"matched_updates": 0})
    )
