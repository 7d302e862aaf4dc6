"""Apply each order batch atomically to the four order tables.

A batch's validity does not depend on whether other batches are accepted. All batches in a run are
therefore validated together, and the accepted ones are written in a single commit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from shopstrata.concurrency import concurrently, run_concurrently
from shopstrata.functions.sql import Sql, any_of
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.schema import CUSTOMERS, ORDER_TABLES, ORDERS, PRODUCTS, SELLERS, Table
from shopstrata.sinks.maintenance import compact_when_due
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import Part, Store
from shopstrata.sources.archive import Archive
from shopstrata.transactions.messages import (
    MESSAGE_ERROR_RULES,
    UPDATE_IS_INVALID,
    unnest_messages,
)
from shopstrata.transactions.upsert import compute_order_upserts

BATCH_LOG = "batch_log"

# For each parent table, the SQL expression that extracts a message's foreign keys as an array.
_FOREIGN_KEY_EXPRS = {
    CUSTOMERS: "array(customer_id)",
    PRODUCTS: "item_rows.product_id",
    SELLERS: "item_rows.seller_id",
}
PARENT_TABLES = tuple(_FOREIGN_KEY_EXPRS)

_COUNTS = ("new_orders", "new_items", "new_payments", "new_reviews", "updates")


def apply_batches(
    store: Store,
    messages: DataFrame,
    updates: DataFrame,
    parents: Mapping[Table, DataFrame],
) -> None:
    """Insert the messages and then apply the updates of every valid batch, and log all batches.

    `parents` holds the customers, products and sellers that messages may reference. Batches already
    in `batch_log` are skipped, so reruns are idempotent.
    """
    spark = store.spark

    def filter_unprocessed(df: DataFrame) -> DataFrame:
        if not store.has(BATCH_LOG):
            return df
        return lookup_join(
            df, store.read(BATCH_LOG).select("batch_id"), "batch_id", "left_anti"
        )

    with scratch_scope():
        new_messages, new_updates = run_concurrently(
            spark,
            lambda: materialize(
                filter_unprocessed(messages).dropDuplicates(["message_id"])
            ),
            lambda: materialize(
                filter_unprocessed(updates).dropDuplicates(["update_id"])
            ),
        )
        conflicts = union_all(
            [
                _find_unknown_references(new_messages, parents),
                _find_duplicate_order_ids(store, new_messages, messages),
            ]
        )
        staged_log = store.stage(
            BATCH_LOG, _validate_batches(new_messages, conflicts, new_updates)
        )

        accepted_ids = store.scan([staged_log]).filter("committed").select("batch_id")
        inserts, changes = (
            lookup_join(df, accepted_ids, "batch_id", "left_semi")
            for df in (new_messages, new_updates)
        )
        target_orders = store.read_matching(ORDERS.name, new_updates, "order_id")
        rows_by_table = {
            **unnest_messages(inserts),
            ORDERS: compute_order_upserts(target_orders, inserts, changes),
        }

        def stage_table(table: Table) -> Part:
            if table is ORDERS:
                return store.stage_upsert(table.name, rows_by_table[table], table.key)
            return store.stage(table.name, rows_by_table[table], sort_by="order_id")

        store.commit([staged_log, *concurrently(spark, stage_table, ORDER_TABLES)])
    compact_when_due(store, BATCH_LOG, *(table.name for table in ORDER_TABLES))


def _find_unknown_references(
    messages: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    foreign_keys = union_all(
        messages.selectExpr(
            "message_id", f"'{table.name}' AS parent", f"explode({keys_expr}) AS key"
        )
        for table, keys_expr in _FOREIGN_KEY_EXPRS.items()
    )
    parent_keys = union_all(
        parents[table].selectExpr(f"'{table.name}' AS parent", f"{table.key[0]} AS key")
        for table in PARENT_TABLES
    )
    unmatched = lookup_join(
        foreign_keys.filter("key IS NOT NULL"),
        parent_keys.distinct(),
        ["parent", "key"],
        "left_anti",
    )
    return unmatched.select("message_id")


def _find_duplicate_order_ids(
    store: Store, messages: DataFrame, all_messages: DataFrame
) -> DataFrame:
    """Return the ids of messages whose `order_id` is already stored or used by an earlier message, accepted or not."""
    first_messages = all_messages.groupBy("order_id").agg(
        F.min("message_id").alias("message_id")
    )
    stored = (
        store.read_matching(table.name, messages, "order_id").select("order_id")
        for table in ORDER_TABLES
    )
    existing_order_ids = union_all(stored).distinct()
    non_duplicates = first_messages.join(existing_order_ids, "order_id", "left_anti")
    return messages.select("message_id").join(non_duplicates, "message_id", "left_anti")


def _has_duplicate_sequence_number(array_column: str, sequence_field: str) -> Sql:
    return (
        f"size(array_distinct({array_column}.{sequence_field})) < size({array_column})"
    )


def _validate_batches(
    messages: DataFrame, conflicts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one row per batch with its invalid record count, commit flag and write counts (zero if rejected)."""
    error_conditions = [
        *MESSAGE_ERROR_RULES.values(),
        _has_duplicate_sequence_number("item_rows", "order_item_id"),
        _has_duplicate_sequence_number("payment_rows", "payment_sequential"),
        "conflicts",
    ]
    flagged = messages.join(
        conflicts.distinct().selectExpr("*", "true AS conflicts"), "message_id", "left"
    )
    insert_counts = flagged.selectExpr(
        "batch_id",
        f"{any_of(error_conditions)} AS faulty",
        "1 AS new_orders",
        "array_size(item_rows) AS new_items",
        "array_size(payment_rows) AS new_payments",
        "int(review_row IS NOT NULL) AS new_reviews",
    )
    update_counts = updates.selectExpr(
        "batch_id", f"{UPDATE_IS_INVALID} AS faulty", "1 AS updates"
    )
    batches = union_all([insert_counts, update_counts]).groupBy("batch_id")
    totals = batches.agg(
        *alias_columns(
            faults=count_if("faulty"), **{name: F.sum(name) for name in _COUNTS}
        )
    )
    write_count_exprs = [
        f"if(faults = 0, coalesce({name}, 0), 0) AS {name}" for name in _COUNTS
    ]
    return totals.selectExpr(
        "batch_id", "faults", "faults = 0 AS committed", *write_count_exprs
    )


def order_batch_commit(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Apply each incoming batch atomically to the four order tables and return the batch log."""
    archive = Archive(spark, folder)
    store = Store(spark, root)
    if not store.has(ORDERS.name):

        def stage_table(table: Table) -> Part:
            return store.stage(table.name, archive.current(table), sort_by="order_id")

        store.commit(concurrently(spark, stage_table, ORDER_TABLES))
    parents = {table: archive.history(table) for table in PARENT_TABLES}
    apply_batches(store, archive.incoming_orders(), archive.status_updates(), parents)
    return store.read(BATCH_LOG)
