"""Prefix sums over arrays and over DataFrame rows, without forcing a whole group into a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shopstrata.llm.text import let
from shopstrata.sinks.scratch import materialize

# Appending to an array copies it, so running totals are accumulated in blocks of this size.
_SCAN_BLOCK_SIZE = 64


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over the preceding rows in each group (0 for the first row).

    Rows are evenly range-partitioned, regardless of group skew. Each partition is summed independently, and
    groups that span partitions add their totals from earlier partitions. Null keys form their own group.
    """
    # Range boundaries are non-deterministic, so materialize the partitions before reading them twice.
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_key = struct(group_col, "_slice").alias("_piece")

    partition_totals = partitioned.groupBy(group_col, "_slice").agg(
        F.sum(value_col).alias("total")
    )
    preceding_partitions = (
        Window.partitionBy(group_col)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one row per partition.
    offsets = partition_totals.select(
        join_key, F.sum("total").over(preceding_partitions).alias("_carry")
    ).dropna(subset="_carry")

    preceding_rows = (
        Window.partitionBy("_slice", group_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = zeroifnull(F.sum(value_col).over(preceding_rows)) + zeroifnull(
        "_carry"
    )
    with_offsets = partitioned.select("*", join_key).join(
        broadcast(offsets), "_piece", "left"
    )
    return with_offsets.select(*df.columns, prefix_sum.alias(output_col))


def running_totals(
    values: Column, zero: Column, add: Callable[[Column, Column], Column]
) -> Column:
    """Return an array containing `zero` followed by the running total after each element of `values`."""

    def append_total(totals: Column, value: Column) -> Column:
        return array_append(totals, add(element_at(totals, -1), value))

    def scan_in_blocks(elements: Column) -> Column:
        def append_block(blocks: Column, offset: Column) -> Column:
            carry = F.slice(element_at(blocks, -1), -1, 1)
            block_totals = aggregate(
                F.slice(elements, offset + 1, _SCAN_BLOCK_SIZE), carry, append_total
            )
            return array_append(blocks, F.slice(block_totals, 2, _SCAN_BLOCK_SIZE))

        return aggregate(
            sequence(lit(0), size(elements), lit(_SCAN_BLOCK_SIZE)),
            array(array(zero)),
            append_block,
        )

    return flatten(let(values, scan_in_blocks))
