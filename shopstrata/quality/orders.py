"""Data quality checks for invalid order timestamps and statuses."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from shopstrata.functions.anomalies import (
    ORDER_EVENTS,
    TERMINAL_STATUSES,
    is_backdated,
    is_created_with_delivery,
    is_status_regression,
)
from shopstrata.functions.clock import micros_between, whole_days_between
from shopstrata.operators.frames import explode_rows, alias_columns, union_all
from shopstrata.operators.ordered import lag_columns, scan_distinct
from shopstrata.operators.versions import is_after_bulk_load, get_earliest_records
from shopstrata.schema import ORDERS, REVIEWS, UPDATED_AT, Table
from shopstrata.sources.archive import Archive

# One rule for each pair of consecutive `ORDER_EVENTS`.
CHRONOLOGY_RULES = (
    "approved_before_purchase",
    "carrier_before_approved",
    "delivered_before_carrier",
)
REVIEW_EVENTS = ("review_creation_date", "review_answer_timestamp")


def with_previous_status(order_history: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate order versions and add the previous status and `updated_at` (null for the first version)."""
    versions = order_history.select(*ORDERS.version_key, "order_status", *columns)
    return scan_distinct(
        versions,
        ORDERS.key,
        [UPDATED_AT],
        before=lag_columns("order_status", UPDATED_AT),
    ).selectExpr(
        *versions.columns,
        "before.order_status AS previous_status",
        f"before.{UPDATED_AT} AS previous_updated_at",
    )


def find_backdated(order_history: DataFrame) -> DataFrame:
    """Return backdated orders, excluding the bulk load.

    Only the first version is checked, because later updates advance `updated_at` on old orders.
    """
    backdated = get_earliest_records(order_history, ORDERS.key).filter(
        is_after_bulk_load(order_history) & is_backdated()
    )
    return backdated.select(
        "order_id",
        col(UPDATED_AT).alias("first_seen_at"),
        "order_purchase_timestamp",
        whole_days_between("order_purchase_timestamp", UPDATED_AT).alias("days_back"),
    )


def find_status_regressions(order_history: DataFrame) -> DataFrame:
    """Return versions that regress in status, leave a terminal status, or start as 'created' with a delivery date."""
    previous_status = col("previous_status")
    status = col("order_status")
    kind = (
        when(is_status_regression(previous_status, status), "backwards")
        .when(
            previous_status.isin(*TERMINAL_STATUSES) & (previous_status != status),
            "left_terminal",
        )
        .when(isnull("previous_updated_at") & is_created_with_delivery(), "implied")
    )
    versions = with_previous_status(order_history, "order_delivered_customer_date")
    return versions.select(
        *ORDERS.version_key, previous_status, status, kind.alias("kind")
    ).filter("kind IS NOT NULL")


def find_out_of_order_events(orders: DataFrame) -> DataFrame:
    """Return one row per order and pair of consecutive events whose timestamps are out of order."""
    checks = explode_rows(
        {"rule": rule, "early_micros": micros_between(later, earlier)}
        for rule, (earlier, later) in zip(
            CHRONOLOGY_RULES, pairwise(ORDER_EVENTS), strict=True
        )
    )
    violations = orders.select("order_id", "order_status", checks).filter(
        "early_micros > 0"
    )
    return violations.select("order_id", "rule", "order_status", "early_micros")


def find_future_events(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per event timestamp that is later than its row's `updated_at`."""

    def unpivot_events(
        df: DataFrame, table: Table, columns: tuple[str, ...]
    ) -> DataFrame:
        event_times = explode_rows(
            {"column_name": name, "event_time": col(name)} for name in columns
        )
        return df.select(
            *alias_columns(table_name=table.name),
            "order_id",
            "review_id",
            event_times,
            UPDATED_AT,
        )

    order_events = unpivot_events(
        orders.withColumn("review_id", lit("")), ORDERS, ORDER_EVENTS
    )
    return union_all(
        [order_events, unpivot_events(reviews, REVIEWS, REVIEW_EVENTS)]
    ).filter(f"event_time > {UPDATED_AT}")


def find_status_time_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders with a missing or unexpected carrier or delivery timestamp.

    Delivered orders must have both, shipped orders only the carrier timestamp, and all others neither.
    """

    def check_timestamp(column: str, *statuses: str) -> Column:
        is_required = col("order_status").isin(*statuses)
        return (
            when(is_required == isnotnull(column), "ok")
            .when(is_required, "missing")
            .otherwise("unexpected")
        )

    checks = alias_columns(
        carrier_check=check_timestamp(
            "order_delivered_carrier_date", "shipped", "delivered"
        ),
        delivery_check=check_timestamp("order_delivered_customer_date", "delivered"),
    )
    return orders.select("order_id", "order_status", *checks).filter(
        "carrier_check != 'ok' OR delivery_check != 'ok'"
    )


def backdated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return new orders whose purchase timestamp is more than 48 hours before their first write."""
    return find_backdated(Archive(spark, folder).history(ORDERS))


def status_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Return order versions whose status regressed, even if the earlier version was never captured."""
    return find_status_regressions(Archive(spark, folder).history(ORDERS))


def impossible_chronology(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders approved before purchase, shipped before approval, or delivered before shipping."""
    return find_out_of_order_events(Archive(spark, folder).current(ORDERS))


def future_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return order and review events dated after their row was written."""
    archive = Archive(spark, folder)
    return find_future_events(archive.current(ORDERS), archive.current(REVIEWS))


def status_time_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose carrier and delivery timestamps are inconsistent with their status."""
    return find_status_time_mismatches(Archive(spark, folder).current(ORDERS))
