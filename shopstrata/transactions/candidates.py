"""Inputs for building a new batch: valid foreign key values and a sample of shipped orders to update."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, concat, count_if, lit, md5

from shopstrata.operators.frames import explode_rows, alias_columns, union_all
from shopstrata.schema import ITEMS, ORDERS, UPDATED_AT, Table
from shopstrata.sources.archive import Archive
from shopstrata.transactions.batches import PARENT_TABLES


def count_key_references(
    parents: Mapping[Table, DataFrame], children: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count the child rows that reference each distinct parent key.

    Keys and references are unioned and aggregated rather than joined, so hot keys are reduced map-side.
    """
    parent_names = {table.name for table in parents}
    parent_keys = [
        df.select(
            *alias_columns(
                table_name=table.name, key_value=col(table.key[0]), is_use=False
            )
        )
        for table, df in parents.items()
    ]
    foreign_keys = [
        df.select(
            explode_rows(
                {
                    "table_name": field.parent,
                    "key_value": col(field.name),
                    "is_use": True,
                }
                for field in table.references
                if field.parent in parent_names
            )
        )
        for table, df in children.items()
    ]
    grouped = union_all([*parent_keys, *foreign_keys]).groupBy(
        "table_name", "key_value"
    )
    reference_counts = grouped.agg(
        *alias_columns(used_by=count_if("is_use"), is_unknown=bool_and("is_use"))
    )
    return reference_counts.filter("NOT is_unknown").drop("is_unknown")


def sample_by_hash(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample without replacement that depends only on the keys and the seed.

    Each task keeps its `size` smallest hashes, which avoids a full sort.
    """
    return df.orderBy(md5(concat(lit(f"{seed}:"), key)), key).limit(size)


def reference_key_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer, product and seller keys that new orders may reference, with their reference counts."""
    archive = Archive(spark, folder)
    parents = {table: archive.history(table) for table in PARENT_TABLES}
    return count_key_references(
        parents, {table: archive.current(table) for table in (ORDERS, ITEMS)}
    )


def shipped_order_sample(
    spark: SparkSession, folder: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a seeded random sample of orders whose current status is 'shipped'."""
    shipped = Archive(spark, folder).current(ORDERS).filter("order_status = 'shipped'")
    return sample_by_hash(
        shipped.select("order_id", "customer_id", "order_status", UPDATED_AT),
        "order_id",
        size,
        seed,
    )
