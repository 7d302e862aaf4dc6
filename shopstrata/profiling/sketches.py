"""Approximate profiles from bounded-size sketches, for when shuffling every distinct value is too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from shopstrata.concurrency import concurrently
from shopstrata.functions.clock import day_of
from shopstrata.operators.frames import explode_rows, alias_columns, union_all
from shopstrata.schema import (
    COMMITTED_AT,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    UPDATED_AT,
)
from shopstrata.silver.products import with_category
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import Archive
from shopstrata.sources.base import filter_from_cursor

# 2^14 HyperLogLog buckets: 16 KB per sketch and a standard error of 0.8 %.
SKETCH_BITS = 14

DISTINCT_MEASURES = {
    "customers": (ORDERS, "customer_id"),
    "products": (ITEMS, "product_id"),
    "reviews": (REVIEWS, "review_id"),
}
JOIN_KEYS = {
    "geolocation_zip_code_prefix": GEOLOCATION,
    "seller_id": ITEMS,
    "product_id": ITEMS,
    "customer_id": ORDERS,
}


def build_daily_sketches(df: DataFrame, measure: str, column: str) -> DataFrame:
    """Build a HyperLogLog sketch of `column` per day. Values are hashed first because sketches skip empty strings."""
    hashed = when(isnotnull(column), xxhash64(column))
    per_day = df.groupBy(*alias_columns(measure=measure, stamp_day=day_of(UPDATED_AT)))
    return per_day.agg(
        hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch"),
        F.max(COMMITTED_AT).alias(COMMITTED_AT),
    )


def update_sketches(store: Store, archive: Archive) -> DataFrame:
    """Append sketches of the rows committed since the last run, and return all stored sketches."""
    new_sketches = {}
    for measure, (table, column) in DISTINCT_MEASURES.items():
        name = f"{measure}_sketches"
        new_rows = filter_from_cursor(
            archive.history(table), COMMITTED_AT, store.newest(name, COMMITTED_AT)
        )
        new_sketches[name] = build_daily_sketches(new_rows, measure, column)
    store.commit(store.stage_all(new_sketches, track=[COMMITTED_AT]))
    return union_all(map(store.read, new_sketches))


def estimate_running_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts from the sketches alone.

    Merging sketches never double-counts a value, so new loads can append theirs even for days and
    rows that are already covered. The window holds one sketch per day.
    """
    daily_sketches = sketches.groupBy("measure", "stamp_day").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    running_window = (
        Window.partitionBy("measure")
        .orderBy("stamp_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sketches.select(
        "measure",
        "stamp_day",
        hll_sketch_estimate("sketch").alias("day_distinct"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "running_distinct"
        ),
    )


def estimate_price_percentiles(
    items: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Return an observed price per category and percentile, with a relative rank error up to about 1/`accuracy`."""
    prices = percentile_approx("price", [pct / 100 for pct in percentiles], accuracy)
    stats = (
        with_category(items, products)
        .groupBy("category")
        .agg(*alias_columns(item_count=count("*"), prices=prices))
    )
    exploded = explode_rows(
        {"pct": pct, "price": get("prices", index)}
        for index, pct in enumerate(percentiles)
    )
    return stats.select("*", exploded).select("category", "pct", "item_count", "price")


def find_heavy_hitters(
    tables: Mapping[str, DataFrame], min_percent: int = 1
) -> DataFrame:
    """For each column name and its table, find the values in at least `min_percent` of the non-null rows.

    A frequent-items sketch yields a few hundred candidates that include every heavy hitter. A second
    scan counts those and groups the rest into one bucket, so neither pass shuffles the long tail.
    """
    spark = next(iter(tables.values())).sparkSession

    def label_candidates(column: str) -> DataFrame:
        values = tables[column].select(column).dropna()
        (candidates,) = values.freqItems([column], min_percent / 200).first()
        key_value = when(col(column).isin(candidates), col(column).cast("string"))
        return values.select(*alias_columns(column_name=column, key_value=key_value))

    grouped = union_all(concurrently(spark, label_candidates, tables)).groupBy(
        "column_name", "key_value"
    )
    return (
        grouped.agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter(
            f"key_value IS NOT NULL AND estimated_rows * 100 >= total_rows * {min_percent:d}"
        )
    )


def approx_distinct_keys(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches of customers, products and reviews, and derive running distinct counts from them."""
    return estimate_running_distinct(
        update_sketches(Store(spark, root), Archive(spark, folder))
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quantiles per category with a bounded rank error."""
    archive = Archive(spark, folder)
    return estimate_price_percentiles(archive.current(ITEMS), archive.current(PRODUCTS))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the zip prefixes, sellers, products and customers that account for a large share of the raw rows."""
    archive = Archive(spark, folder)
    return find_heavy_hitters(
        {column: archive.history(table) for column, table in JOIN_KEYS.items()}
    )
