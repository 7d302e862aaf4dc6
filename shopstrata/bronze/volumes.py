"""Control totals for bronze tables, for reconciliation with the totals reported by the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shopstrata.bronze.loader import LOAD_ID
from shopstrata.functions.clock import day_of
from shopstrata.functions.money import total
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.schema import ITEMS, ORDER_TABLES, UPDATED_AT, Table
from shopstrata.sinks.store import Store


def daily_volumes(bronze: Store, tables: Sequence[Table] = ORDER_TABLES) -> DataFrame:
    """Return the row count, distinct order count and latest timestamp per order table and `updated_at` date."""
    combined_df = union_all(
        bronze.read(table.name).select(
            *alias_columns(table_name=table.name), "order_id", UPDATED_AT
        )
        for table in tables
    )
    return combined_df.groupBy("table_name", day_of(UPDATED_AT).alias("stamp_day")).agg(
        *alias_columns(
            row_count=count("*"),
            order_count=count_distinct("order_id"),
            max_updated_at=F.max(UPDATED_AT),
        )
    )


def item_load_totals(bronze: Store) -> DataFrame:
    """Return the row count, distinct order count, `updated_at` range and total price per load of order items."""
    items_by_load = bronze.read(ITEMS.name).groupBy(col(LOAD_ID).alias("load_id"))
    return items_by_load.agg(
        *alias_columns(
            row_count=count("*"),
            order_count=count_distinct("order_id"),
            min_updated_at=F.min(UPDATED_AT),
            max_updated_at=F.max(UPDATED_AT),
            price_total=total("price"),
        )
    )
