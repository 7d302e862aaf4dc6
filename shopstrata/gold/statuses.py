"""Order status transition and backlog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count_if,
    date_add,
    datediff,
    lag,
    lead,
)

from shopstrata.functions.clock import day_of, hours_between
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import with_share
from shopstrata.operators.quantiles import build_histogram, compute_quantiles
from shopstrata.operators.versions import get_latest_records
from shopstrata.schema import ORDERS, UPDATED_AT
from shopstrata.silver.history import collapse_to_periods
from shopstrata.sinks.scratch import materialize
from shopstrata.sources.archive import Archive


def status_transitions(order_history: DataFrame) -> DataFrame:
    """Return the transition count and time spent in the previous status for each pair of statuses."""
    periods = collapse_to_periods(order_history, ORDERS.key, ["order_status"]).filter(
        "valid_to IS NOT NULL"
    )
    transitions = periods.selectExpr(
        "order_status AS from_status",
        "next.order_status AS to_status",
        "valid_from",
        "valid_to",
    )
    group_keys = ["from_status", "to_status"]
    histogram = build_histogram(
        transitions, group_keys, hours_between("valid_from", "valid_to")
    )
    profile = compute_quantiles(
        histogram,
        group_keys,
        {"median_hours": 0.5},
        transitions=F.sum("weight"),
        max_hours=F.max("value"),
    )
    return with_share(profile, "from_status", "transitions", "share").select(
        *group_keys, "transitions", "share", "median_hours", "max_hours"
    )


def status_backlog(order_history: DataFrame) -> DataFrame:
    """Return end-of-day order counts per status, and how many orders entered it, for each day with a write.

    Orders are never exploded by day: a status's count is the running sum of its daily deltas, forward-filled
    until its next change. Each window partition and the broadcast table have at most one row per calendar day.
    """
    deltas = materialize(_daily_status_deltas(order_history))
    status_window = Window.partitionBy("order_status").orderBy("report_day")
    exclusive_end_date = date_add(deltas.agg(F.max("report_day")).scalar(), 1)
    next_change_date = coalesce(
        lead("report_day").over(status_window), exclusive_end_date
    )
    running_counts = deltas.withColumns(
        {
            "order_count": F.sum("change").over(status_window),
            "days_held": datediff(next_change_date, "report_day"),
        }
    )
    daily_counts = running_counts.filter("order_count > 0").selectExpr(
        "*", "explode(sequence(0, days_held - 1)) AS offset"
    )
    report = daily_counts.selectExpr(
        "date_add(report_day, offset) AS report_day",
        "order_status",
        "order_count",
        "if(offset = 0, entered, 0) AS entered",
    )
    return report.join(
        broadcast(deltas.select("report_day").distinct()), "report_day", "left_semi"
    )


def _daily_status_deltas(order_history: DataFrame) -> DataFrame:
    """Compute daily deltas: each order's end-of-day version counts +1 for its status and -1 for its previous one."""
    end_of_day = get_latest_records(
        order_history.withColumn("report_day", day_of(UPDATED_AT)),
        ["order_id", "report_day"],
    )
    previous_status = lag("order_status").over(
        Window.partitionBy("order_id").orderBy("report_day")
    )
    deltas = end_of_day.withColumn("before", previous_status).selectExpr(
        "report_day",
        "stack(2, order_status, 1, NOT before <=> order_status, before, -1, false) AS (order_status, change, enters)",
    )
    grouped = deltas.filter("order_status IS NOT NULL").groupBy(
        "report_day", "order_status"
    )
    return grouped.agg(
        *alias_columns(change=F.sum("change"), entered=count_if("enters"))
    )


def status_transition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile order status transitions and the time spent in a status before each transition."""
    return status_transitions(Archive(spark, folder).history(ORDERS))


def daily_status_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders in each status at the end of each day."""
    return status_backlog(Archive(spark, folder).history(ORDERS))
