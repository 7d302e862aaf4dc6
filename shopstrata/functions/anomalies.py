"""Business rule predicates shared by the batch and streaming checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, expr, isnull, lit

from shopstrata.functions.clock import hours
from shopstrata.schema import UPDATED_AT

BACKDATED_THRESHOLD_HOURS = 48
OUTLIER_PRICE_THRESHOLD = 5000

# Position of each status in the order lifecycle. Other statuses are unranked.
STATUS_RANKS = {
    "created": 0,
    "processing": 1,
    "invoiced": 1,
    "shipped": 2,
    "delivered": 3,
}
TERMINAL_STATUSES = ("canceled", "unavailable")

# An order's event timestamp columns, in expected chronological order.
ORDER_EVENTS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def is_backdated() -> Column:
    """True if the delay from purchase to write exceeds the threshold. Applies to an order's first version only."""
    return col(UPDATED_AT) - col("order_purchase_timestamp") > hours(
        BACKDATED_THRESHOLD_HOURS
    )


def is_missing_score() -> Column:
    return isnull("review_score")


def has_outlier_price() -> Column:
    return col("price") >= OUTLIER_PRICE_THRESHOLD


def is_created_with_delivery() -> Column:
    """True if a 'created' order has a delivery date, which reveals a status regression from a single version."""
    return expr(
        "order_status = 'created' AND order_delivered_customer_date IS NOT NULL"
    )


def is_status_regression(old_status: Column, new_status: Column) -> Column:
    """True if both statuses are ranked and the new status ranks lower than the old one."""
    ranks = create_map(*[lit(value) for pair in STATUS_RANKS.items() for value in pair])
    return coalesce(ranks[new_status] < ranks[old_status], lit(False))
