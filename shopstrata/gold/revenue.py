"""An incrementally maintained daily revenue table.

Backdated orders and status changes affect days far in the past. Instead of re-aggregating those days,
a refresh retracts each affected order's previous contribution and adds its current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit

from shopstrata.concurrency import run_concurrently
from shopstrata.functions.clock import day_of
from shopstrata.functions.money import item_amount, amount_or_zero, total
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.schema import ITEMS, ORDERS
from shopstrata.sinks.maintenance import compact_when_due
from shopstrata.sinks.merge import stage_newest
from shopstrata.sinks.store import Part, Store
from shopstrata.sources.archive import START_OF_FEBRUARY, Archive, OptionalTimestamp

DAILY_REVENUE = "daily_revenue"

_ORDERS_TABLE = "daily_revenue_orders"
_ITEMS_TABLE = "daily_revenue_items"
_REPORT_KEY = ["purchase_day", "order_status"]


def refresh_daily_revenue(
    store: Store, order_versions: DataFrame, item_versions: DataFrame
) -> None:
    """Merge a load's order and item versions into the report. Reprocessing the same versions is a no-op."""
    purchase_day = day_of("order_purchase_timestamp").alias("purchase_day")
    orders = order_versions.select(*ORDERS.version_key, purchase_day, "order_status")
    items = item_versions.select(*ITEMS.version_key, item_amount().alias("amount"))
    staged_orders, staged_items = run_concurrently(
        store.spark,
        lambda: stage_newest(store, _ORDERS_TABLE, orders, ORDERS.key),
        lambda: stage_newest(store, _ITEMS_TABLE, items, ITEMS.key),
    )
    if store.has(DAILY_REVENUE):
        updates = _recompute_affected_rows(store, staged_orders, staged_items)
    else:
        updates = _aggregate_contributions(
            _order_contributions(
                store.scan([staged_orders]), store.scan([staged_items])
            )
        )
    staged_report = store.stage_upsert(
        DAILY_REVENUE, updates, _REPORT_KEY, remove=expr("order_count = 0")
    )
    store.commit([staged_orders, staged_items, staged_report])
    compact_when_due(store, _ORDERS_TABLE, _ITEMS_TABLE, DAILY_REVENUE)


def _recompute_affected_rows(
    store: Store, staged_orders: Part, staged_items: Part
) -> DataFrame:
    """Return updated totals for the report rows that affected orders contribute to, before or after this load."""
    affected_ids = union_all(
        store.scan([part]).select("order_id") for part in (staged_orders, staged_items)
    )

    def read_affected(table: str, *staged: Part) -> DataFrame:
        return store.read_matching(table, affected_ids, "order_id", *staged)

    previous = _order_contributions(
        read_affected(_ORDERS_TABLE), read_affected(_ITEMS_TABLE)
    )
    current = _order_contributions(
        read_affected(_ORDERS_TABLE, staged_orders),
        read_affected(_ITEMS_TABLE, staged_items),
    )
    retractions = previous.selectExpr(
        *_REPORT_KEY, "-order_count AS order_count", "-revenue AS revenue"
    )
    deltas = retractions.unionByName(current).withColumn("touched", lit(True))
    totals = _aggregate_contributions(
        union_all([deltas, store.read(DAILY_REVENUE)]), touched=bool_or("touched")
    )
    return totals.filter("touched").drop("touched")


def _order_contributions(orders: DataFrame, items: DataFrame) -> DataFrame:
    amounts = items.groupBy("order_id").agg(F.sum("amount").alias("amount"))
    return orders.join(amounts, "order_id", "left").select(
        *_REPORT_KEY, *alias_columns(order_count=1, revenue=amount_or_zero("amount"))
    )


def _aggregate_contributions(
    contributions: DataFrame, **aggregates: Column
) -> DataFrame:
    agg_exprs = alias_columns(
        order_count=F.sum("order_count"), revenue=total("revenue"), **aggregates
    )
    return contributions.groupBy(_REPORT_KEY).agg(*agg_exprs)


def daily_revenue_incremental(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    first_load: OptionalTimestamp = START_OF_FEBRUARY,
) -> DataFrame:
    """Run an initial load and an incremental refresh, and return each row's revenue before and after the refresh."""
    archive = Archive(spark, folder)
    store = Store(spark, root)
    refresh_daily_revenue(store, *map(archive.at(first_load).history, (ORDERS, ITEMS)))
    previous_revenue = store.read(DAILY_REVENUE).selectExpr(
        *_REPORT_KEY, "revenue AS previous_revenue"
    )
    refresh_daily_revenue(
        store,
        archive.history(ORDERS, after=first_load),
        archive.history(ITEMS, after=first_load),
    )
    return store.read(DAILY_REVENUE).join(previous_revenue, _REPORT_KEY, "left")
