"""Streaming data quality monitors: order status regression alerts and hourly anomaly counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from shopstrata.functions.anomalies import (
    has_outlier_price,
    is_created_with_delivery,
    is_missing_score,
    is_status_regression,
)
from shopstrata.functions.clock import truncate_to_hour
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.ordered import OrderedGroups, lag_columns
from shopstrata.schema import ITEMS, ORDERS, REVIEWS, UPDATED_AT, Table
from shopstrata.sinks.merge import stage_unseen
from shopstrata.sinks.scratch import materialize
from shopstrata.sinks.store import Part, Store
from shopstrata.streaming.runner import LandingZone, StreamJob

STATUS_HISTORY = "status_history"
ALERTS = "status_alerts"
CHECKED_VERSIONS = "checked_versions"
COUNTERS = "quality_counters"


def _read_statuses(landing: LandingZone) -> DataFrame:
    return landing.versions(ORDERS).select(*ORDERS.version_key, "order_status")


def _update_alerts(store: Store, batch: DataFrame) -> list[Part]:
    """Check new versions for status regressions, and recheck stored versions that directly follow a late arrival."""
    staged_versions = stage_unseen(store, STATUS_HISTORY, batch, ORDERS.key)
    versions = store.scan([staged_versions]).withColumn("is_new", lit(True))
    if store.has(STATUS_HISTORY):
        stored_versions = materialize(
            store.read_matching(STATUS_HISTORY, versions, "order_id")
        )
        versions = versions.unionByName(
            stored_versions.withColumn("is_new", lit(False))
        )
    with_previous = OrderedGroups(versions, ORDERS.key).scan(
        versions, [UPDATED_AT], before=lag_columns("order_status", UPDATED_AT, "is_new")
    )
    is_regression = is_status_regression(col("previous_status"), col("order_status"))
    alert_changes = (
        with_previous.selectExpr(
            "*",
            "before.order_status AS previous_status",
            f"before.{UPDATED_AT} AS previous_updated_at",
        )
        .filter(when(col("is_new"), is_regression).otherwise(col("before.is_new")))
        .drop("is_new", "before")
    )
    return [
        staged_versions,
        store.stage_upsert(
            ALERTS, alert_changes, ORDERS.version_key, remove=~is_regression
        ),
    ]


STATUS_ALERTS = StreamJob("status_alerts", _read_statuses, _update_alerts)


def _read_checks(landing: LandingZone) -> DataFrame:
    def evaluate_rule(rule: str, table: Table, is_violation: Column) -> DataFrame:
        row_key = to_json(array(*[col(name).cast("string") for name in table.key]))
        return landing.versions(table).select(
            *alias_columns(rule=rule, row_key=row_key, fails=is_violation), UPDATED_AT
        )

    return union_all(
        [
            evaluate_rule("missing_score", REVIEWS, is_missing_score()),
            evaluate_rule("outlier_price", ITEMS, has_outlier_price()),
            evaluate_rule("created_with_delivery", ORDERS, is_created_with_delivery()),
        ]
    )


def _increment_counters(store: Store, batch: DataFrame) -> list[Part]:
    """Count previously unchecked versions per rule and hour, and add the counts to the stored counters."""
    staged_versions = stage_unseen(store, CHECKED_VERSIONS, batch, ["rule", "row_key"])
    counter_key = ["rule", "hour_start"]
    counts = store.scan([staged_versions]).groupBy(
        "rule", truncate_to_hour(UPDATED_AT).alias("hour_start")
    )
    counts = counts.agg(*alias_columns(checked=count("*"), failed=count_if("fails")))
    if store.has(COUNTERS):
        stored = store.read(COUNTERS).select(
            *counter_key, struct("checked", "failed").alias("stored")
        )
        counts = counts.join(stored, counter_key, "left").selectExpr(
            *counter_key,
            *[
                f"{name} + coalesce(stored.{name}, 0) AS {name}"
                for name in ("checked", "failed")
            ],
        )
    return [
        staged_versions,
        store.stage_upsert(
            COUNTERS, counts.selectExpr("*", "failed / checked AS rate"), counter_key
        ),
    ]


QUALITY_COUNTERS = StreamJob("quality_counters", _read_checks, _increment_counters)
