"""Predict an order's delivery time in days from features available at purchase."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    dayofweek,
    expr,
    hypot,
    isnotnull,
    log1p,
    percentile_approx,
    when,
)

from shopstrata.functions.clock import days_between, literal
from shopstrata.gold.logistics import with_position
from shopstrata.learning.regression import (
    fit_and_predict,
    mean_absolute_error,
    publish_predictions,
)
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import lookup_join
from shopstrata.schema import CUSTOMERS, GEOLOCATION, ORDERS
from shopstrata.silver.locations import median_points
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import Archive

PREDICTIONS = "delivery_time_predictions"

# Longer delivery times are treated as data errors and left unlabeled.
MAX_DAYS = 120

# Fallback prediction when there is no training data.
DEFAULT_DAYS = 10.0


def build_delivery_examples(
    orders: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build one example per order with the `actual_days` label, estimated delivery time and customer location."""
    purchase_col = "order_purchase_timestamp"
    actual_days = days_between(purchase_col, "order_delivered_customer_date")
    estimated_days = days_between(purchase_col, "order_estimated_delivery_date")
    return lookup_join(
        orders, with_position(customers, "customer", locations), "customer_id"
    ).select(
        "order_id",
        purchase_col,
        "customer_state",
        *alias_columns(
            actual_days=when(
                expr("order_status = 'delivered'") & actual_days.between(0, MAX_DAYS),
                actual_days,
            ),
            promise=when(estimated_days.between(0, MAX_DAYS), log1p(estimated_days)),
            lat=col("customer_lat"),
            lng=col("customer_lng"),
            weekday=dayofweek(purchase_col).cast("string"),
        ),
    )


def predict_delivery_days(
    store: Store, examples: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on orders purchased before `cutoff`, then store and return predictions for those at or after it.

    Ridge regression on the log-transformed days approximates the conditional median, which keeps
    the absolute error low. The normal equation solver needs only one pass over the data.
    """
    with scratch_scope():
        examples = materialize(examples)
        is_before_cutoff = col("order_purchase_timestamp") < literal(cutoff)
        is_training = is_before_cutoff & isnotnull("actual_days")
        medians = [
            percentile_approx(name, 0.5).alias(name)
            for name in ("actual_days", "promise", "lat", "lng")
        ]
        train_stats = (
            examples.filter(is_training).agg(count("*").alias("rows"), *medians).first()
        )
        baseline = (
            DEFAULT_DAYS if train_stats.actual_days is None else train_stats.actual_days
        )

        encoded = _encode_features(
            examples,
            train_stats.promise or 0.0,
            train_stats.lat or 0.0,
            train_stats.lng or 0.0,
        )
        predictions = fit_and_predict(
            LinearRegression(solver="normal", regParam=0.01),
            encoded.filter(is_training).withColumn("label", log1p("actual_days")),
            train_stats.rows,
            encoded.filter(~is_before_cutoff),
            fallback=math.log1p(baseline),
        )
        return publish_predictions(
            store,
            PREDICTIONS,
            predictions.selectExpr(
                "order_id",
                "actual_days",
                f"greatest(0D, least({MAX_DAYS}D, expm1(prediction))) AS predicted_days",
            ),
            actual=col("actual_days"),
            predicted=col("predicted_days"),
            baseline=baseline,
            error=mean_absolute_error,
        )


def _encode_features(
    examples: DataFrame,
    median_log_estimate: float,
    median_lat: float,
    median_lng: float,
) -> DataFrame:
    """Build the feature vector. Numeric features are median-centered, so nulls are imputed with 0 and flagged."""
    lat_offset = col("lat") - median_lat
    lng_offset = col("lng") - median_lng
    numeric_features = {
        "promise_offset": col("promise") - median_log_estimate,
        "no_promise": expr("double(promise IS NULL)"),
        "north": lat_offset,
        "east": lng_offset,
        "remoteness": hypot(lat_offset, lng_offset),
        "log_remoteness": log1p(hypot(lat_offset, lng_offset)),
        "no_position": expr("double(lat IS NULL)"),
    }
    imputed = examples.withColumns(numeric_features).fillna(0.0, list(numeric_features))
    hasher = FeatureHasher(
        inputCols=["customer_state", "weekday"], outputCol="classes", numFeatures=256
    )
    return VectorAssembler(
        inputCols=[*numeric_features, "classes"], outputCol="features"
    ).transform(hasher.transform(imputed))


def delivery_time_model(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cutoff: datetime = datetime(2018, 10, 1),
) -> DataFrame:
    """Train a delivery time model on orders before a cutoff, and score the orders at or after it."""
    archive = Archive(spark, folder)
    locations = median_points(archive.current(GEOLOCATION))
    examples = build_delivery_examples(
        archive.current(ORDERS), archive.current(CUSTOMERS), locations
    )
    return predict_delivery_days(Store(spark, root), examples, cutoff)
