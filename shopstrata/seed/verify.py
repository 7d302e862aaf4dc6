"""Verify table row counts against expected values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from shopstrata.functions.sql import array_of_structs
from shopstrata.operators.frames import distinct_per_table, alias_columns, union_all
from shopstrata.schema import TABLES
from shopstrata.sources.archive import Archive

# Rows per table in the shop's complete historical export.
EXPECTED_ROWS = {
    "customers": 99_441,
    "geolocation": 1_000_163,
    "order_items": 112_650,
    "order_payments": 103_886,
    "shop_orders": 99_441,
    "product_category_name_translation": 71,
    "products": 32_951,
    "reviews": 99_224,
    "sellers": 3_095,
}


def count_rows(tables: Mapping[str, DataFrame], distinct: bool = False) -> DataFrame:
    """Return `table_name` and `row_count` for each non-empty table. With `distinct`, duplicates count once."""
    if distinct:
        combined = distinct_per_table(tables)
    else:
        combined = union_all(
            df.select(*alias_columns(table_name=name)) for name, df in tables.items()
        )
    return combined.groupBy("table_name").agg(count("*").alias("row_count"))


def compare_row_counts(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int], distinct: bool = False
) -> DataFrame:
    """Return actual and expected row counts per table. `all_ok`, repeated on every row, is true if all tables match."""
    counts = count_rows(tables, distinct).agg(
        *[
            expr(
                f"coalesce(sum(row_count) FILTER (WHERE table_name = '{name}'), 0) AS `{name}`"
            )
            for name in tables
        ]
    )
    all_ok = " AND ".join(f"`{name}` = {expected[name]}" for name in tables)
    count_structs = array_of_structs(
        {
            "table_name": f"'{name}'",
            "row_count": f"`{name}`",
            "expected_rows": f"{expected[name]:d}L",
        }
        for name in tables
    )
    return counts.selectExpr(
        f"inline({count_structs})", f"{all_ok} AS all_ok"
    ).selectExpr(
        "table_name",
        "row_count",
        "expected_rows",
        "row_count - expected_rows AS difference",
        "row_count = expected_rows AS ok",
        "all_ok",
    )


def verify_row_counts(
    spark: SparkSession, folder: str, expected: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Compare each archived table's number of distinct keys with its expected row count."""
    archive = Archive(spark, folder)
    keys_by_table = {
        name: archive.history(TABLES[name]).select(*TABLES[name].key)
        for name in expected
    }
    return compare_row_counts(keys_by_table, expected, distinct=True)
