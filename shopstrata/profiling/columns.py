"""Exact column-level profiles: nulls, duplicates and distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from shopstrata.functions.sql import Sql, array_of_structs
from shopstrata.operators.frames import (
    explode_rows,
    literal_table,
    alias_columns,
    union_all,
)
from shopstrata.operators.quantiles import build_histogram, compute_quantiles
from shopstrata.operators.versions import get_latest_records
from shopstrata.schema import (
    ALL_TABLES,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    TEXT,
    Field,
    Table,
)
from shopstrata.sources.archive import Archive

# Columns that look like keys but are not.
CANDIDATE_KEYS = {
    REVIEWS: ("review_id", "order_id"),
    CUSTOMERS: ("customer_unique_id",),
    ORDERS: ("customer_id",),
    ITEMS: ("order_id", "product_id"),
    GEOLOCATION: ("geolocation_zip_code_prefix",),
}
MONEY_COLUMNS = {ITEMS: ("price", "freight_value"), PAYMENTS: ("payment_value",)}
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def count_nulls(history: DataFrame, table: Table) -> DataFrame:
    """Count nulls and, for text, empty strings in each declared column of the latest records, in one pass.

    Before deduplication, each value is reduced to a flag: null if null, true if empty, otherwise false.
    """

    def empty_flag(field: Field) -> Sql:
        return (
            f"{field.name} = ''"
            if field.type == TEXT
            else f"if({field.name} IS NULL, NULL, false)"
        )

    flags = [f"{empty_flag(field)} AS empty_{field.name}" for field in table.fields]
    latest = get_latest_records(
        history.selectExpr(*table.version_key, *flags), table.key
    )
    column_stats = array_of_structs(
        {
            "column_name": f"'{field.name}'",
            "null_count": f"count(1) - count(empty_{field.name})",
            "empty_count": (
                f"count_if(empty_{field.name})"
                if field.type == TEXT
                else "bigint(NULL)"
            ),
        }
        for field in table.fields
    )
    counts = latest.selectExpr("count(1) AS row_count", f"{column_stats} AS columns")
    return counts.selectExpr("row_count", "inline(columns)").selectExpr(
        f"'{table.name}' AS table_name",
        "column_name",
        "row_count",
        "null_count",
        "try_divide(null_count, row_count) AS null_share",
        "empty_count",
    )


def count_duplicate_values(
    tables: Mapping[Table, DataFrame], columns: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Count each column's non-null rows, distinct values and duplicated values, and find its most frequent value."""
    group_key = ["table_name", "column_name"]
    values = union_all(
        tables[table].select(
            *alias_columns(table_name=table.name),
            explode_rows(
                {"column_name": name, "value": expr(f"string({name})")}
                for name in names
            ),
        )
        for table, names in columns.items()
    )
    # Pre-aggregate values with the same frequency to keep the final aggregation small.
    counts = (
        values.filter("value IS NOT NULL")
        .groupBy(*group_key, "value")
        .agg(count("*").alias("copies"))
    )
    histogram = counts.groupBy(*group_key, "copies").agg(
        *alias_columns(values=count("*"), first_value=F.min("value"))
    )
    profiled_columns = literal_table(
        values.sparkSession,
        (
            {"table_name": table.name, "column_name": name}
            for table, names in columns.items()
            for name in names
        ),
        "table_name string, column_name string",
    )
    profile = union_all([histogram, profiled_columns]).groupBy(group_key)
    return profile.agg(
        expr("sum(copies * values) AS value_rows"),
        expr("sum(values) AS distinct_values"),
        expr("sum(values) FILTER (WHERE copies > 1) AS repeated_values"),
        expr("max(copies) AS max_copies"),
        expr("max_by(first_value, copies) AS top_value"),
    ).fillna(0)


def describe_amounts(
    tables: Mapping[Table, DataFrame], columns: Mapping[Table, Sequence[str]]
) -> DataFrame:
    """Compute count, min, max, mean, population standard deviation and exact percentiles per money column."""
    amounts = union_all(
        tables[table].select(
            explode_rows({"column_name": name, "amount": col(name)} for name in names)
        )
        for table, names in columns.items()
    )
    histogram = build_histogram(amounts, ["column_name"], col("amount"))
    # One row per profiled column, so the broadcast does not grow with the data.
    means = histogram.groupBy("column_name").agg(
        expr("double(sum(value * weight)) / sum(weight) AS mean")
    )
    stats = compute_quantiles(
        histogram.join(broadcast(means), "column_name"),
        ["column_name"],
        PERCENTILES,
        value_count=F.sum("weight"),
        min_value=F.min("value"),
        max_value=F.max("value"),
        mean_value=F.max("mean"),
        stddev=expr("sqrt(sum(weight * pow(value - mean, 2)) / sum(weight))"),
    )
    names = [
        {"column_name": name}
        for table_columns in columns.values()
        for name in table_columns
    ]
    profile = literal_table(amounts.sparkSession, names, "column_name string").join(
        stats, "column_name", "left"
    )
    return profile.fillna({"value_count": 0}).select(
        "column_name",
        "value_count",
        "min_value",
        "max_value",
        "mean_value",
        "stddev",
        *PERCENTILES,
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and empty strings in every column of the nine tables."""
    archive = Archive(spark, folder)
    return union_all(count_nulls(archive.history(table), table) for table in ALL_TABLES)


def duplicate_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact duplicate counts for the candidate key columns."""
    archive = Archive(spark, folder)
    return count_duplicate_values(
        {table: archive.current(table) for table in CANDIDATE_KEYS}, CANDIDATE_KEYS
    )


def money_distribution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the distributions of price, freight and payment value, with exact quantiles."""
    archive = Archive(spark, folder)
    return describe_amounts(
        {table: archive.current(table) for table in MONEY_COLUMNS}, MONEY_COLUMNS
    )
