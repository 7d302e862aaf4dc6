"""Deduplicate a version history to one row per key.

Spark plans `row_number() = 1` as a group limit on both sides of the shuffle. Each map task therefore
emits one row per key, so even a key with billions of versions or duplicates cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopstrata.schema import UPDATED_AT


def get_latest_records(df: DataFrame, key: Sequence[str], *order_by: str) -> DataFrame:
    """Return exactly one full row per key: the latest by `order_by` (default `updated_at`)."""
    return _get_first_per_key(
        df, key, [f"{name} DESC" for name in order_by or [UPDATED_AT]]
    )


def get_earliest_records(
    df: DataFrame, key: Sequence[str], *order_by: str
) -> DataFrame:
    """Return exactly one full row per key: the earliest by `order_by` (default `updated_at`)."""
    return _get_first_per_key(df, key, order_by or [UPDATED_AT])


def is_after_bulk_load(history: DataFrame) -> Column:
    """Return a predicate for rows updated after the initial bulk load, the first transaction in `history`."""
    return col(UPDATED_AT) > history.agg(F.min(UPDATED_AT)).scalar()


def _get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
