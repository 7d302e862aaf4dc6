"""Data quality checks for reviews with no score or no matching delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, max_by, when

from shopstrata.functions.anomalies import is_missing_score
from shopstrata.functions.clock import day_of
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import lookup_join
from shopstrata.schema import ORDERS, REVIEWS, UPDATED_AT
from shopstrata.sources.archive import Archive


def find_missing_scores(review_history: DataFrame) -> DataFrame:
    """Return reviews whose latest version has no score, with their last known score, if any."""
    has_comment = expr(
        "coalesce(review_comment_title != '' OR review_comment_message != '', false)"
    )
    reviews = review_history.groupBy(*REVIEWS.key).agg(
        *alias_columns(
            updated_at=F.max(UPDATED_AT),
            last_known_score=max_by(
                "review_score", when(~is_missing_score(), col(UPDATED_AT))
            ),
            has_comment=max_by(has_comment, UPDATED_AT),
            is_unscored=max_by(is_missing_score(), UPDATED_AT),
        )
    )
    return reviews.filter("is_unscored").drop("is_unscored")


def find_undelivered_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return reviews whose order is missing, not delivered, or delivered on a later day than the review."""
    delivery_col = "order_delivered_customer_date"
    reason = (
        when(isnull("order_status"), "no_order")
        .when(col("order_status") != "delivered", "not_delivered")
        .when(day_of("review_creation_date") < day_of(delivery_col), "before_delivery")
    )
    joined = lookup_join(
        reviews, orders.select("order_id", "order_status", delivery_col), "order_id"
    )
    classified = joined.select(
        *REVIEWS.key, "review_score", "order_status", reason.alias("reason")
    )
    return classified.filter("reason IS NOT NULL")


def reviews_without_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews with no preceding delivery, which distort seller scores."""
    archive = Archive(spark, folder)
    return find_undelivered_reviews(archive.current(REVIEWS), archive.current(ORDERS))


def missing_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews with a missing score, along with their last known score, if any."""
    return find_missing_scores(Archive(spark, folder).history(REVIEWS))
