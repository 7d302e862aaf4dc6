"""Exact money arithmetic. Amounts use decimal types from the source through to the reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

TOTAL_TYPE = "decimal(20,2)"

# Splitting a total across several payments can introduce a one-cent rounding difference.
PAYMENT_TOLERANCE = Decimal("0.01")


def item_amount() -> Column:
    """Return the amount due for an order item, including freight."""
    return expr("price + freight_value")


def total(amount: Column | str) -> Column:
    return F.sum(amount).cast(TOTAL_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def has_payment_mismatch(items_total: Column, paid_total: Column) -> Column:
    """True if the totals differ by more than the tolerance; null if either is null."""
    return F.abs(paid_total - items_total) > lit(PAYMENT_TOLERANCE)
