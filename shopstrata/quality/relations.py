"""Referential integrity checks: late-arriving or missing parents, sequence gaps and missing translations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, isnotnull, zeroifnull

from shopstrata.functions.clock import next_daily_run
from shopstrata.functions.money import amount_or_zero
from shopstrata.functions.sql import array_of_structs
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ordered import lead_columns, scan_distinct
from shopstrata.schema import (
    ALL_TABLES,
    COMMITTED_AT,
    ITEMS,
    PAYMENTS,
    PRODUCTS,
    TRANSLATIONS,
    Table,
)
from shopstrata.sinks.scratch import materialize
from shopstrata.sources.archive import Archive


def find_early_arriving_references(
    histories: Mapping[Table, DataFrame], parent_hour: int = 0, child_hour: int = 1
) -> DataFrame:
    """Return foreign keys whose parent arrives in a later day's extract, or never arrives.

    Tables are extracted one by one, so a child can reach bronze first. That is 'pending', not an
    error; only an 'orphan' stays unresolved. A single aggregation over keys and timestamps finds
    the few late-arriving parents, and only their children are then counted.
    """
    join_keys = ["parent_table", "parent_key"]
    references = union_all(
        _extract_foreign_keys(history, table)
        for table, history in histories.items()
        if table.references
    )
    parent_commits = [
        history.selectExpr(
            f"'{table.name}' AS parent_table",
            f"{table.key[0]} AS parent_key",
            COMMITTED_AT,
        )
        for table, history in histories.items()
        if any(table.name in child.parents for child in histories)
    ]
    referred_day = next_daily_run(F.min("referred_at"), child_hour).alias(
        "referred_day"
    )
    resolved_day = next_daily_run(F.min(COMMITTED_AT), parent_hour).alias(
        "resolved_day"
    )
    is_late = "referred_day IS NOT NULL AND (resolved_day IS NULL OR resolved_day > referred_day)"

    first_seen_days = (
        union_all([references, *parent_commits])
        .groupBy(join_keys)
        .agg(referred_day, resolved_day)
    )
    late_parents = materialize(first_seen_days.filter(is_late).drop("referred_day"))
    return (
        lookup_join(references, late_parents, join_keys, "inner")
        .groupBy("child_table", "column_name", "parent_key", "resolved_day")
        .agg(referred_day, count_distinct("child_key").alias("child_keys"))
        .filter(is_late)
        .withColumn("verdict", expr("if(resolved_day IS NULL, 'orphan', 'pending')"))
        .select(
            "child_table",
            "column_name",
            "parent_key",
            "referred_day",
            "resolved_day",
            "verdict",
            "child_keys",
        )
    )


def _extract_foreign_keys(history: DataFrame, table: Table) -> DataFrame:
    """Return one row per row version and non-null foreign key."""
    foreign_keys = array_of_structs(
        {
            "column_name": f"'{field.name}'",
            "parent_table": f"'{field.parent}'",
            "parent_key": field.name,
        }
        for field in table.references
    )
    child_key = ", ".join(f"string({name})" for name in table.key)
    return history.selectExpr(
        f"'{table.name}' AS child_table",
        f"array({child_key}) AS child_key",
        f"{COMMITTED_AT} AS referred_at",
        f"inline({foreign_keys})",
    ).filter("parent_key IS NOT NULL")


def find_sequence_gaps(child_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return orders whose sequence numbers in a child table are not exactly 1 to n.

    The first missing number is 1 if absent, otherwise one more than the lowest positive number with no successor.
    """
    sequence_numbers = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "order_id",
            f"bigint({table.key[1]}) AS number",
        )
        for table, df in child_tables.items()
    )
    group_keys = ["table_name", "order_id"]
    first_gap = (
        "min(number + 1) FILTER (WHERE number > 0 AND NOT next.number <=> number + 1)"
    )
    return (
        scan_distinct(
            sequence_numbers, group_keys, ["number"], next=lead_columns("number")
        )
        .groupBy(group_keys)
        .agg(
            expr("count(1) AS number_count"),
            expr("int(min(number)) AS lowest"),
            expr("int(max(number)) AS highest"),
            expr(f"if(bool_or(number = 1), {first_gap}, 1) AS first_missing"),
        )
        .filter("lowest != 1 OR highest != number_count")
    )


def find_untranslated_categories(
    products: DataFrame, translations: DataFrame, items: DataFrame
) -> DataFrame:
    """Return categories missing from the translation table, with their product count, item count and revenue."""
    category_col = "product_category_name"
    sales = items.groupBy("product_id").agg(
        *alias_columns(item_count=count("*"), revenue=F.sum("price"))
    )
    category_totals = (
        products.filter(isnotnull(category_col))
        .join(sales, "product_id", "left")
        .groupBy(category_col)
        .agg(
            *alias_columns(
                product_count=count("*"),
                item_count=zeroifnull(F.sum("item_count")),
                revenue=amount_or_zero(F.sum("revenue")),
            )
        )
    )
    return category_totals.join(translations, category_col, "left_anti")


def pending_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys that reach bronze without their parent, classified as pending or orphaned."""
    archive = Archive(spark, folder)
    return find_early_arriving_references(
        {table: archive.history(table) for table in ALL_TABLES}
    )


def child_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose item or payment sequence numbers are not contiguous from 1."""
    archive = Archive(spark, folder)
    return find_sequence_gaps(
        {table: archive.history(table) for table in (ITEMS, PAYMENTS)}
    )


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return product categories without a translation, with totals for the affected products and sales."""
    return find_untranslated_categories(
        *map(Archive(spark, folder).current, (PRODUCTS, TRANSLATIONS, ITEMS))
    )
