"""Checks of order lifecycle step durations against their expected ranges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shopstrata.functions.clock import month_of
from shopstrata.functions.sql import array_of_structs
from shopstrata.operators.frames import union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.schema import ORDERS, REVIEWS
from shopstrata.sources.archive import Archive


@dataclass(frozen=True)
class Step:
    name: str
    start: str
    end: str
    shortest: str
    longest: str


# Expected duration range for each step. Both bounds are inclusive.
ORDER_STEPS = (
    Step(
        "approval",
        "order_purchase_timestamp",
        "order_approved_at",
        "5 minutes",
        "120 minutes",
    ),
    Step(
        "estimate",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "10 days",
        "30 days",
    ),
    Step(
        "handover",
        "order_approved_at",
        "order_delivered_carrier_date",
        "1 day",
        "5 days",
    ),
    Step(
        "delivery",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "1 day",
        "7 days",
    ),
)
REVIEW_STEPS = (
    Step(
        "review",
        "order_delivered_customer_date",
        "review_creation_date",
        "1 day",
        "30 days",
    ),
    Step(
        "answer", "review_creation_date", "review_answer_timestamp", "0 days", "7 days"
    ),
)


def count_duration_violations(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count checked, too short and too long durations per step and start month, skipping null timestamps."""

    def compute_durations(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
        step_structs = array_of_structs(
            {
                "step": f"'{step.name}'",
                "started": step.start,
                "span": f"{step.end} - {step.start}",
                "shortest": f"INTERVAL {step.shortest}",
                "longest": f"INTERVAL {step.longest}",
            }
            for step in steps
        )
        return df.selectExpr(f"inline({step_structs})")

    joined = lookup_join(
        reviews, orders.select("order_id", "order_delivered_customer_date"), "order_id"
    )
    durations = union_all(
        [
            compute_durations(orders, ORDER_STEPS),
            compute_durations(joined, REVIEW_STEPS),
        ]
    ).filter("span IS NOT NULL")
    return durations.groupBy("step", month_of("started").alias("start_month")).agg(
        expr("count(1) AS checked"),
        expr("count_if(span < shortest) AS too_short"),
        expr("count_if(span > longest) AS too_long"),
    )


def order_step_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-of-range durations for the approval, estimate, handover, delivery, review and answer steps."""
    archive = Archive(spark, folder)
    return count_duration_violations(archive.current(ORDERS), archive.current(REVIEWS))
