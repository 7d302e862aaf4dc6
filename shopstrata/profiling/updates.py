"""Profile which columns updates change. The source sets `updated_at` on every write, including no-op updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from shopstrata.concurrency import concurrently
from shopstrata.functions.identity import changed_columns
from shopstrata.operators.frames import union_all
from shopstrata.operators.ordered import lag_columns, scan_distinct
from shopstrata.schema import ALL_TABLES, UPDATED_AT, Table
from shopstrata.sources.archive import Archive


def count_update_patterns(history: DataFrame, table: Table) -> DataFrame:
    """Count updates by the set of columns that changed between consecutive versions.

    `changed_columns` is an empty string for a timestamp-only update, which adds a bronze row but no new data.
    """
    lagged = scan_distinct(
        history.select(table.columns),
        table.key,
        [UPDATED_AT],
        old=lag_columns(*table.content),
    )
    updates = lagged.filter("old IS NOT NULL").select(
        "old", struct(*table.content).alias("new")
    )
    patterns = updates.selectExpr(
        f"'{table.name}' AS table_name",
        f"{changed_columns('old', 'new', table.content)} AS changed_columns",
    )
    return patterns.groupBy(patterns.columns).agg(count("*").alias("updates"))


def update_pattern_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns of each table change together, and how many updates change only the timestamp."""
    archive = Archive(spark, folder)
    patterns = concurrently(
        spark,
        lambda table: count_update_patterns(archive.history(table), table),
        ALL_TABLES,
    )
    return union_all(patterns)
