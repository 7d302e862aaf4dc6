"""Predict review scores from comment text and delivery performance."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    right,
    signum,
    stddev_pop,
    when,
)

from shopstrata.functions.clock import days_between
from shopstrata.learning.regression import (
    fit_and_predict,
    publish_predictions,
    root_mean_squared_error,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.schema import ORDERS, REVIEWS
from shopstrata.sinks.scratch import materialize, materialize_measured, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import Archive

PREDICTIONS = "review_score_predictions"

# Select the holdout set by review id suffix, so a review linked to several orders stays in a single split.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")

# Fallback prediction when there are no labelled reviews to train on.
DEFAULT_SCORE = 3.0

# Number of hash buckets for word and categorical features, which use separate feature spaces.
WORD_WEIGHTS, FACT_WEIGHTS = 1 << 16, 1 << 12

# L2 regularization strength as an approximate pseudo-count of reviews, so rare words contribute but cannot dominate.
PRIOR_REVIEWS = 10


def build_review_examples(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each review with the `words` of its full title and message, and categorical order features in `facts`."""
    delivered_col = "order_delivered_customer_date"
    order_features = array(
        _categorical_feature("status", col("order_status")),
        _categorical_feature(
            "late",
            _signed_log_bucket(
                days_between("order_estimated_delivery_date", delivered_col)
            ),
        ),
        _categorical_feature(
            "took",
            _signed_log_bucket(days_between("order_purchase_timestamp", delivered_col)),
        ),
    )
    text = lower(concat_ws(" ", "review_comment_title", "review_comment_message"))
    words = array_distinct(
        regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
    )
    tokenized = reviews.select(*REVIEWS.key, "review_score", words.alias("words"))
    return lookup_join(
        tokenized, orders.select("order_id", order_features.alias("facts")), "order_id"
    ).selectExpr(
        *REVIEWS.key,
        "review_score",
        "words",
        "coalesce(facts, array('order=absent')) AS facts",
    )


def _categorical_feature(name: str, value: Column) -> Column:
    return concat_ws("=", lit(name), coalesce(value.cast("string"), lit("")))


def _signed_log_bucket(days: Column) -> Column:
    """Bucket days on a signed log2 scale: up to 1, up to 3, up to 7 and so on."""
    return signum(days) * ceil(log2(F.abs(days) + 1))


def _encode_features(examples: DataFrame) -> DataFrame:
    for col_name, num_features in (("words", WORD_WEIGHTS), ("facts", FACT_WEIGHTS)):
        hasher = HashingTF(
            inputCol=col_name,
            outputCol=f"hashed_{col_name}",
            numFeatures=num_features,
            binary=True,
        )
        examples = hasher.transform(examples)
    assembled = VectorAssembler(
        inputCols=["hashed_words", "hashed_facts"], outputCol="features"
    ).transform(examples)
    # Clear VectorAssembler's per-feature column metadata, which every task would otherwise load on every iteration.
    return materialize(
        assembled.select(
            *REVIEWS.key, "review_score", "label", "features"
        ).withMetadata("features", {})
    )


def predict_scores(store: Store, examples: DataFrame) -> DataFrame:
    """Write and return predicted scores for held-out and unscored reviews.

    The model is a ridge regression on all word and categorical features.
    """
    is_holdout = right("review_id", lit(1)).isin(*HOLDOUT_SUFFIXES)
    valid_score = expr("if(review_score BETWEEN 1 AND 5, double(review_score), NULL)")
    with scratch_scope():
        examples, label_stats = materialize_measured(
            examples.withColumn("label", when(~is_holdout, valid_score)),
            {
                "labels": count("label"),
                "mean": avg("label"),
                "deviation": stddev_pop("label"),
            },
        )
        baseline = label_stats["mean"] or DEFAULT_SCORE
        # Compensate for Spark dividing regParam by the standard deviation of the labels.
        reg_param = (
            PRIOR_REVIEWS
            * (label_stats["deviation"] or 0.0)
            / max(label_stats["labels"], 1)
        )
        encoded = _encode_features(examples)
        predictions = fit_and_predict(
            LinearRegression(
                solver="l-bfgs", regParam=reg_param, standardization=False, tol=1e-3
            ),
            encoded.filter("label IS NOT NULL"),
            label_stats["labels"],
            encoded.filter(is_holdout | isnull("review_score")),
            fallback=baseline,
        )
        clamped_score = "greatest(1D, least(5D, prediction)) AS predicted_score"
        return publish_predictions(
            store,
            PREDICTIONS,
            predictions.selectExpr(*REVIEWS.key, "review_score", clamped_score),
            actual=valid_score,
            predicted=col("predicted_score"),
            baseline=baseline,
            error=root_mean_squared_error,
        )


def review_score_model(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Predict missing review scores from comment text and delivery data, and evaluate on held-out reviews."""
    archive = Archive(spark, folder)
    return predict_scores(
        Store(spark, root),
        build_review_examples(archive.current(REVIEWS), archive.current(ORDERS)),
    )
