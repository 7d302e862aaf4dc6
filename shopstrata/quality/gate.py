"""Data quality gate that audits orders before they are published."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, expr, isnull, when

from shopstrata.functions.anomalies import ORDER_EVENTS, has_outlier_price
from shopstrata.functions.money import has_payment_mismatch
from shopstrata.functions.sql import any_of
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.schema import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from shopstrata.silver.orders import order_totals
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import Archive

PUBLISHED = "published_orders"
QUARANTINED = "quarantined_orders"


def audit_orders(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add `reasons` to each order: a comma-separated list of failed checks, or an empty string if all pass."""
    totals = order_totals(items, payments, has_outlier=bool_or(has_outlier_price()))
    customer_keys = customers.selectExpr("customer_id", "true AS has_customer")
    checks = {
        "chronology": expr(
            any_of(
                f"{later} < {earlier}"
                for earlier, later in combinations(ORDER_EVENTS, 2)
            )
        ),
        "no_customer": isnull("has_customer"),
        "no_items": isnull("items_total"),
        "no_payment": isnull("paid_total"),
        "outlier_price": col("has_outlier"),
        "payment_mismatch": has_payment_mismatch(col("items_total"), col("paid_total")),
    }
    enriched = lookup_join(
        orders.join(totals, "order_id", "left"), customer_keys, "customer_id"
    )
    reasons = concat_ws(
        ",", *[when(failed, reason) for reason, failed in checks.items()]
    )
    return enriched.select(*orders.columns, reasons.alias("reasons"))


def publish(store: Store, audited: DataFrame) -> None:
    """Replace the published and quarantined tables together. Each order is written to exactly one of them."""
    with scratch_scope():
        audited = materialize(audited)
        store.replace_tables(
            {
                PUBLISHED: audited.filter("reasons = ''").drop("reasons"),
                QUARANTINED: audited.filter("reasons != ''"),
            }
        )


def order_quality_gate(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the current orders that pass the audit, quarantine the rest, and return both sets."""
    store = Store(spark, root)
    publish(
        store,
        audit_orders(
            *map(Archive(spark, folder).current, (ORDERS, CUSTOMERS, ITEMS, PAYMENTS))
        ),
    )
    return union_all(
        [
            store.read(PUBLISHED).select(
                "order_id", "order_status", *alias_columns(reasons="", published=True)
            ),
            store.read(QUARANTINED).select(
                "order_id", "order_status", "reasons", *alias_columns(published=False)
            ),
        ]
    )
