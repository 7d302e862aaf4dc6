"""Helpers for building and reshaping DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit, stack

from shopstrata.functions.sql import quote_identifiers
from shopstrata.operators.skew import (
    estimate_hot_key_shares,
    has_hash_in,
    compute_task_count,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_per_table(
    tables: Mapping[str, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each table on all columns, then return `table_name` and the `keep` columns, which all must have.

    The tables share one shuffle. With separate shuffles below a union, Spark would allocate tasks by compressed
    size, so a long table of small numbers would get a single task. Same-typed columns share slots across tables.
    """
    column_slots: dict[tuple[str, int], str] = {}

    def align_schema(table_name: str) -> DataFrame:
        other_columns = {
            name: dtype for name, dtype in tables[table_name].dtypes if name not in keep
        }
        dtypes = list(other_columns.values())
        slot_names = [
            column_slots.setdefault(
                (dtype, dtypes[:i].count(dtype)), f"_{len(column_slots)}"
            )
            for i, dtype in enumerate(dtypes)
        ]
        aligned_df = (
            tables[table_name]
            .selectExpr(quote_identifiers(*keep, *other_columns))
            .toDF(*keep, *slot_names)
        )
        return aligned_df.withColumn("table_name", lit(table_name))

    union_df = union_all(map(align_schema, tables))
    return _bounded_distinct(union_df, [*keep, *column_slots.values()]).select(
        "table_name", *keep
    )


def _bounded_distinct(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows, scaling the task count with the row count. Assumes few distinct rows share a `key`.

    A plain `distinct` buffers a whole file split before the shuffle, and a fixed fraction of all rows after it.
    Here only heavily duplicated rows are deduplicated map-side, so no task has to fetch all of their copies.
    """
    num_tasks = compute_task_count(df)
    if num_tasks is None:
        return df.distinct()
    if hot_keys := estimate_hot_key_shares(df, key):
        is_hot_key = expr(has_hash_in(key, hot_keys))
        df = df.filter(~is_hot_key).union(df.filter(is_hot_key).distinct())
    return df.repartition(num_tasks, *quote_identifiers(*key)).distinct()


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of config rows whose size the optimizer knows, without starting Python workers."""
    rows_json = lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, f"array<struct<{schema}>>"))
    )


def alias_columns(**values: Any) -> list[Column]:
    """Alias each column or literal with its keyword name, for use in `select`, `groupBy` and `agg`."""
    return [lit(value).alias(name) for name, value in values.items()]


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that expands each input row into `rows`, which must share a schema."""
    rows = list(rows)
    names = list(rows[0])
    return stack(
        lit(len(rows)), *[lit(row[name]) for row in rows for name in names]
    ).alias(*names)
