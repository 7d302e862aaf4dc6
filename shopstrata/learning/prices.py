"""Fit a log-normal price distribution per category using sigma clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit, log

from shopstrata.operators.frames import union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.quantiles import build_histogram
from shopstrata.schema import ITEMS, PRODUCTS
from shopstrata.silver.products import with_category
from shopstrata.sinks.scratch import materialize_measured
from shopstrata.sources.archive import Archive

# Prevents floating-point error from clipping values that lie exactly on the threshold.
EPSILON = 1e-9


def fit_with_sigma_clipping(
    items: DataFrame,
    products: DataFrame,
    num_sigmas: float = 3.0,
    max_iterations: int = 10,
) -> DataFrame:
    """Fit the mean and standard deviation of log prices, removing outliers until convergence or `max_iterations`.

    Items are scanned once to build a price histogram per category. The inliers always form an interval,
    so each iteration needs only one row of state per category, and converged categories are skipped.
    """
    histogram = build_histogram(
        with_category(items.filter("price > 0"), products), ["category"], log("price")
    )
    threshold = f"{num_sigmas!r}D * sigma + {EPSILON!r}D"
    has_outliers = expr(f"greatest(high - mu, mu - low) > {threshold}")

    unconverged = histogram.groupBy("category").agg(
        *map(
            expr,
            (
                "sum(weight) AS item_count",
                "min(value) AS low",
                "max(value) AS high",
                "min(value) AS mu",
            ),
        ),
        lit(float("inf")).alias("sigma"),
    )
    converged = []
    for iteration in range(max_iterations + 1):
        inliers = lookup_join(histogram, unconverged, "category", "inner").filter(
            f"value BETWEEN low AND high AND abs(value - mu) <= {threshold}"
        )
        fits, metrics = materialize_measured(
            _compute_moments(inliers, iteration), {"unsettled": count_if(has_outliers)}
        )
        if iteration == max_iterations or not metrics["unsettled"]:
            break
        converged.append(fits.filter(~has_outliers))
        unconverged = fits.filter(has_outliers)
    return union_all([*converged, fits]).drop("low", "high")


def _compute_moments(inliers: DataFrame, iteration: int) -> DataFrame:
    """Compute the mean and standard deviation, centering on the previous mean to avoid catastrophic cancellation."""
    moments = inliers.groupBy("category", "item_count", "mu").agg(
        expr("sum(weight) AS kept_count"),
        expr("sum(weight * (value - mu)) / sum(weight) AS shift"),
        expr("sum(weight * pow(value - mu, 2)) / sum(weight) AS spread"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    return moments.selectExpr(
        "category",
        "item_count",
        "kept_count",
        f"{iteration} AS rounds",
        "mu + shift AS mu",
        "if(low = high, 0D, sqrt(greatest(spread - shift * shift, 0D))) AS sigma",
        "low",
        "high",
    )


def price_clipped_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a log-normal price distribution per category, removing outliers iteratively."""
    archive = Archive(spark, folder)
    return fit_with_sigma_clipping(archive.current(ITEMS), archive.current(PRODUCTS))
