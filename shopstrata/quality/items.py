"""Detect order items with anomalous prices, freight or shipping deadlines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from shopstrata.functions.anomalies import has_outlier_price
from shopstrata.functions.clock import days
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import lookup_join, semi_join
from shopstrata.operators.quantiles import build_histogram, compute_quantiles
from shopstrata.schema import ITEMS, MONEY, ORDERS, PRODUCTS
from shopstrata.silver.products import with_category
from shopstrata.sinks.scratch import materialize
from shopstrata.sources.archive import Archive

# Shipping terms: freight-to-price ratio, minimum freight, and days from purchase to carrier handover.
FREIGHT_RATIO_RANGE = (Decimal("0.12"), Decimal("0.28"))
MINIMUM_FREIGHT = Decimal("5.00")
SHIPPING_LIMIT_DAYS = (3, 10)


def find_outlier_prices(items: DataFrame) -> DataFrame:
    """Return items priced at or above the outlier threshold, with their product's median non-outlier price."""
    items = materialize(items.select(*ITEMS.key, "product_id", "seller_id", "price"))
    outliers = items.filter(has_outlier_price())
    inliers = semi_join(items.filter(~has_outlier_price()), outliers, "product_id")
    medians = compute_quantiles(
        build_histogram(inliers, ["product_id"], col("price")),
        ["product_id"],
        {"usual_price": 0.5},
    )
    return lookup_join(outliers, medians, "product_id").select(
        *items.columns, "usual_price"
    )


def find_category_outliers(
    items: DataFrame, products: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return items priced more than `iqr_multiplier` interquartile ranges above their category's upper quartile.

    In cents, the quartiles are multiples of 0.25, which doubles represent exactly, so a price equal
    to the upper Tukey fence is never misclassified.
    """
    prices = materialize(
        with_category(items, products).select(*ITEMS.key, "category", "price")
    )
    cents = expr("bigint(price * 100)")
    quartiles = compute_quantiles(
        build_histogram(prices, ["category"], cents),
        ["category"],
        {"q1": 0.25, "q3": 0.75},
    )
    fences = materialize(
        quartiles.selectExpr("*", f"q3 + {iqr_multiplier:d} * (q3 - q1) AS fence")
    )
    outliers = lookup_join(prices, fences, "category", "inner").filter(
        cents > col("fence")
    )
    return outliers.selectExpr(
        *prices.columns, *[f"{name} / 100 AS {name}" for name in ("q1", "q3", "fence")]
    )


def find_shipping_violations(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return items whose freight or shipping deadline is out of range. `limit_ok` is null if the order is missing."""

    def compute_freight(ratio: Decimal) -> Column:
        return greatest(
            F.round(col("price") * lit(ratio), 2), lit(MINIMUM_FREIGHT)
        ).cast(MONEY)

    min_freight, max_freight = map(compute_freight, FREIGHT_RATIO_RANGE)
    min_deadline, max_deadline = (
        col("order_purchase_timestamp") + days(offset) for offset in SHIPPING_LIMIT_DAYS
    )
    checks = alias_columns(
        freight_low=min_freight,
        freight_high=max_freight,
        freight_ok=col("freight_value").between(min_freight, max_freight),
        limit_from=min_deadline,
        limit_to=max_deadline,
        limit_ok=col("shipping_limit_date").between(min_deadline, max_deadline),
    )
    enriched = lookup_join(
        items, orders.select("order_id", "order_purchase_timestamp"), "order_id"
    )
    return enriched.select(*ITEMS.key, *checks).filter("NOT freight_ok OR NOT limit_ok")


def outlier_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Report items priced at 5000 or more, with their product's median non-outlier price."""
    return find_outlier_prices(Archive(spark, folder).current(ITEMS))


def category_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Report items priced far above the upper quartile of their category."""
    archive = Archive(spark, folder)
    return find_category_outliers(archive.current(ITEMS), archive.current(PRODUCTS))


def item_terms_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report items whose freight or shipping deadline is outside the allowed range."""
    archive = Archive(spark, folder)
    return find_shipping_violations(archive.current(ITEMS), archive.current(ORDERS))
