"""Shared helpers to fit a regression model, generate predictions and report holdout error."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, sqrt

from shopstrata.operators.frames import alias_columns
from shopstrata.sinks.store import Store

log = logging.getLogger(__name__)


def mean_absolute_error(difference: Column) -> Column:
    return avg(F.abs(difference))


def root_mean_squared_error(difference: Column) -> Column:
    return sqrt(avg(difference * difference))


def fit_and_predict(
    estimator: Estimator,
    train_df: DataFrame,
    train_count: int,
    inference_df: DataFrame,
    fallback: float,
) -> DataFrame:
    """Fit on `train_df` and add `prediction` to `inference_df`, using `fallback` if there are no training rows."""
    if not train_count:
        return inference_df.withColumn("prediction", lit(fallback))
    return estimator.fit(train_df).transform(inference_df)


def publish_predictions(
    store: Store,
    table_name: str,
    predictions: DataFrame,
    *,
    actual: Column,
    predicted: Column,
    baseline: float,
    error: Callable[[Column], Column],
) -> DataFrame:
    """Write the predictions, and record the errors of the model and a constant `baseline` in `<table_name>_errors`."""
    predictions_part = store.stage(table_name, predictions)
    metrics = store.scan([predictions_part]).agg(
        *alias_columns(
            metric=error.__name__,
            labelled_rows=count(actual),
            model_error=error(predicted - actual),
            baseline=baseline,
            baseline_error=error(actual - baseline),
        )
    )
    metrics_part = store.stage(
        f"{table_name}_errors", metrics, track=["model_error", "baseline_error"]
    )
    store.commit(
        [predictions_part, metrics_part],
        retire=[*store.parts(predictions_part.table), *store.parts(metrics_part.table)],
    )
    log.info(
        "%s, %s on held-out rows: %s", table_name, error.__name__, metrics_part.peaks
    )
    return store.read(table_name)
