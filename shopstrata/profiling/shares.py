"""Categorical distributions and their drift from the expected shares."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shopstrata.operators.frames import (
    explode_rows,
    literal_table,
    alias_columns,
    union_all,
)
from shopstrata.operators.joins import with_share
from shopstrata.schema import (
    CUSTOMERS,
    ITEMS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Table,
)
from shopstrata.sources.archive import Archive

# The expected weight of each class. A dimension's weights need not add up to 100.
EXPECTED_WEIGHTS = {
    "order_status": {
        "delivered": 97.0,
        "shipped": 1.1,
        "canceled": 0.6,
        "unavailable": 0.6,
        "invoiced": 0.3,
        "processing": 0.3,
    },
    "payment_type": {
        "credit_card": 73.9,
        "boleto": 19.0,
        "voucher": 5.6,
        "debit_card": 1.5,
    },
    "review_score": {1: 11.5, 2: 3.2, 3: 8.2, 4: 19.3, 5: 57.8},
    "items_per_order": {1: 90.1, 2: 7.6, 3: 1.3, 4: 0.5, 5: 0.5},
    "payment_installments": {
        1: 40,
        2: 15,
        3: 10,
        4: 8,
        5: 6,
        6: 5,
        7: 4,
        8: 3,
        9: 3,
        10: 3,
        11: 2,
        12: 1,
    },
}


def _unpivot_dimensions(df: DataFrame, **dimensions: str) -> DataFrame:
    """Unpivot to one row per input row and dimension, dropping those whose SQL expression is null."""
    pairs = (
        {"dimension": name, "class_value": F.expr(f"string({expr})")}
        for name, expr in dimensions.items()
    )
    return df.select(explode_rows(pairs)).filter("class_value IS NOT NULL")


def compute_class_shares(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute counts and shares by status, payment type, score, state and whether a delivered order has a review."""
    reviewed = reviews.selectExpr("order_id", "'yes' AS reviewed").distinct()
    classes = union_all(
        [
            _unpivot_dimensions(
                orders.join(reviewed, "order_id", "left"),
                order_status="order_status",
                reviewed="if(order_status = 'delivered', coalesce(reviewed, 'no'), NULL)",
            ),
            _unpivot_dimensions(payments, payment_type="payment_type"),
            _unpivot_dimensions(
                reviews, review_score="coalesce(string(review_score), 'missing')"
            ),
            _unpivot_dimensions(customers, customer_state="customer_state"),
        ]
    )
    counts = classes.groupBy("dimension", "class_value").agg(
        count("*").alias("row_count")
    )
    return with_share(counts, "dimension", "row_count", "share")


def compute_distribution_drift(
    classes: DataFrame, weights: Mapping[str, Mapping[object, float]]
) -> DataFrame:
    """Compare observed and expected shares for each `dimension` and `class_value` present in either input."""
    expected = literal_table(
        classes.sparkSession,
        (
            {
                "dimension": dimension,
                "class_value": str(value),
                "expected_share": weight / sum(class_weights.values()),
            }
            for dimension, class_weights in weights.items()
            for value, weight in class_weights.items()
        ),
        "dimension string, class_value string, expected_share double",
    )
    counts = (
        union_all([classes, expected])
        .groupBy("dimension", "class_value")
        .agg(
            F.expr("count_if(expected_share IS NULL) AS observed"),
            F.expr("coalesce(max(expected_share), 0) AS expected_share"),
        )
    )
    shares = with_share(
        counts, "dimension", "observed", "observed_share", total="total"
    )
    return shares.selectExpr(
        "dimension",
        "class_value",
        "observed",
        "observed_share",
        "expected_share",
        "abs(observed_share - expected_share) AS abs_difference",
        "try_divide(pow(observed - total * expected_share, 2), total * expected_share) AS chi_square",
    )


def compute_child_cardinality(
    orders: DataFrame, children: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count orders by their number of distinct child keys, for each child table."""
    child_keys = union_all(
        df.select(*table.key)
        .distinct()
        .select("order_id", *alias_columns(table_name=table.name))
        for table, df in children.items()
    )
    per_order = (
        union_all([child_keys, orders.select("order_id")])
        .groupBy("order_id")
        .agg(
            F.expr("bool_or(table_name IS NULL) AS is_order"),
            *[
                F.expr(f"count_if(table_name = '{table.name}') AS {table.name}")
                for table in children
            ],
        )
        .filter("is_order")
    )
    child_counts = explode_rows(
        {"child_table": table.name, "child_count": col(table.name)}
        for table in children
    )
    counts = (
        per_order.select(child_counts)
        .groupBy("child_table", "child_count")
        .agg(count("*").alias("order_count"))
    )
    return with_share(counts, "child_table", "order_count", "share")


def value_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Report the shares of statuses, payment types, scores and states, and the review rate of delivered orders."""
    return compute_class_shares(
        *map(Archive(spark, folder).current, (ORDERS, PAYMENTS, REVIEWS, CUSTOMERS))
    )


def share_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare statuses, payment types, scores, basket sizes and installments with their expected distributions."""
    orders, items, payments, reviews = map(Archive(spark, folder).current, ORDER_TABLES)
    classes = [
        _unpivot_dimensions(orders, order_status="order_status"),
        _unpivot_dimensions(items.groupBy("order_id").count(), items_per_order="count"),
        _unpivot_dimensions(
            payments,
            payment_type="payment_type",
            payment_installments="if(payment_type = 'credit_card', payment_installments, NULL)",
        ),
        _unpivot_dimensions(reviews, review_score="review_score"),
    ]
    return compute_distribution_drift(union_all(classes), EXPECTED_WEIGHTS)


def children_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of items, payments and reviews per order, including orders with none."""
    archive = Archive(spark, folder)
    children = {table: archive.history(table) for table in (ITEMS, PAYMENTS, REVIEWS)}
    return compute_child_cardinality(archive.history(ORDERS), children)
