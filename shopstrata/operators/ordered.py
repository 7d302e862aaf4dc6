"""Skew-resistant window functions over groups of any size.

A standard window processes each group in a single task. Here the few skewed groups are range-partitioned
into consecutive slices instead. Each function is evaluated per slice, then combined with a one-row summary
of each of the group's other slices. All other groups use a standard window.

    orders = OrderedGroups(versions, ["order_id"])
    orders.scan(versions, ["updated_at"], version_no=row_number(), before=lag_columns("order_status"))
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rank,
    spark_partition_id,
    struct,
    when,
)

from shopstrata.operators.skew import estimate_hot_key_shares, has_hash_in
from shopstrata.sinks.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed slice by slice.

    `within` evaluates the function over one slice. `summary` aggregates a slice, given its rows'
    sort key. `across` computes each slice's carry-over value from the slice summaries, and
    `combine` merges that with the result of `within`.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def lag_columns(*columns: str) -> WindowScan:
    """Return the previous row's columns as a struct, or null for a group's first row."""
    row = struct(*columns)
    return WindowScan(
        lambda w: lag(row).over(w),
        lambda sort_key: max_by(row, sort_key),
        lambda s, w: lag(s).over(w),
    )


def lead_columns(*columns: str) -> WindowScan:
    """Return the next row's columns as a struct, or null for a group's last row."""
    row = struct(*columns)
    return WindowScan(
        lambda w: lead(row).over(w),
        lambda sort_key: min_by(row, sort_key),
        lambda s, w: lead(s).over(w),
    )


def last_non_null(column: str) -> WindowScan:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowScan(
        lambda w: last(column, ignorenulls=True).over(w.rowsBetween(_START, 0)),
        lambda sort_key: max_by(column, when(isnotnull(column), sort_key)),
        lambda s, w: last(s, ignorenulls=True).over(w.rowsBetween(_START, -1)),
    )


def running_sum(value: Column | str) -> WindowScan:
    """Return the cumulative sum of a non-null value, including the current row."""
    return WindowScan(
        lambda w: F.sum(value).over(w.rowsBetween(_START, 0)),
        lambda _: F.sum(value),
        lambda s, w: F.sum(s).over(w.rowsBetween(_START, -1)),
        lambda slice_sum, preceding_sum: slice_sum + coalesce(preceding_sum, lit(0)),
    )


def row_number() -> WindowScan:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> WindowScan:
    """Return the cumulative maximum, including the current row."""
    return _running_extreme(F.max, greatest, value)


def running_min(value: Column | str) -> WindowScan:
    """Return the cumulative minimum, including the current row."""
    return _running_extreme(F.min, least, value)


def _running_extreme(
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    value: Column | str,
) -> WindowScan:
    return WindowScan(
        lambda w: aggregate(value).over(w.rowsBetween(_START, 0)),
        lambda _: aggregate(value),
        lambda s, w: aggregate(s).over(w.rowsBetween(_START, -1)),
        combine,
    )


def group_sum(value: Column | str) -> WindowScan:
    return _group_aggregate(F.sum, value)


def group_max(value: Column | str) -> WindowScan:
    return _group_aggregate(F.max, value)


def _group_aggregate(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> WindowScan:
    return WindowScan(
        lambda w: aggregate(value).over(w.rowsBetween(_START, _END)),
        lambda _: aggregate(value),
        lambda s, w: aggregate(s).over(w.rowsBetween(_START, _END)),
        lambda _, group_result: group_result,
    )


class OrderedGroups:
    """A DataFrame grouping for skew-aware window scans. Construction reads the key columns once to detect hot keys.

    It can then scan that DataFrame, or any derived DataFrame with the same key. `slices` sets the total
    number of slices across all skewed groups, with one task per slice; otherwise the session config applies.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], slices: int | None = None):
        self.key = list(key)
        self._slices = slices
        hot_keys = estimate_hot_key_shares(rows, key)
        self._is_crowded = expr(has_hash_in(key, hot_keys)) if hot_keys else None

    def scan(
        self, rows: DataFrame, order_by: Sequence[str], **outputs: WindowScan
    ) -> DataFrame:
        """Add one column per output. `order_by` must uniquely identify each row within its group."""
        return self._scan_both(*self._split(rows), order_by, outputs)

    def scan_distinct(
        self, rows: DataFrame, order_by: Sequence[str], **outputs: WindowScan
    ) -> DataFrame:
        """Like `scan`, but first deduplicate each group on `order_by`.

        Regular groups are deduplicated using the window's own sort. Skewed groups are deduplicated map-side.
        """
        (regular_df, skewed_df), window = self._split(rows), self._window(order_by)
        is_duplicate = F.row_number().over(window) > rank().over(window)
        regular_df = (
            regular_df.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )
        skewed_df = (
            None
            if skewed_df is None
            else skewed_df.dropDuplicates([*self.key, *order_by])
        )
        return self._scan_both(regular_df, skewed_df, order_by, outputs)

    def _window(self, order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*order_by)

    def _split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        if self._is_crowded is None:
            return rows, None
        return rows.filter(~self._is_crowded), rows.filter(self._is_crowded)

    def _scan_both(
        self,
        regular_df: DataFrame,
        skewed_df: DataFrame | None,
        order_by: Sequence[str],
        outputs: Mapping[str, WindowScan],
    ) -> DataFrame:
        window = self._window(order_by)
        scanned_df = regular_df.withColumns(
            {name: scan.within(window) for name, scan in outputs.items()}
        )
        return (
            scanned_df
            if skewed_df is None
            else scanned_df.unionByName(
                self._scan_in_slices(skewed_df, order_by, outputs)
            )
        )

    def _scan_in_slices(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        outputs: Mapping[str, WindowScan],
    ) -> DataFrame:
        columns = [*self.key, *order_by]
        partitioned_df = (
            rows.repartitionByRange(self._slices, *columns)
            if self._slices
            else rows.repartitionByRange(*columns)
        )
        # Range partition bounds are nondeterministic, so materialize the slices before reading them twice.
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        sliced_df = sliced_df.withColumn("_group", struct(*self.key))

        # One row per (skewed group, range partition) pair, bounded by the group count plus the partition count.
        summaries = sliced_df.groupBy("_group", "_slice").agg(
            *[
                scan.summary(struct(*order_by)).alias(name)
                for name, scan in outputs.items()
            ]
        )
        summary_window = Window.partitionBy("_group").orderBy("_slice")
        carry_struct = struct(
            *[
                scan.across(col(name), summary_window).alias(name)
                for name, scan in outputs.items()
            ]
        )
        carry_df = summaries.select("_group", "_slice", carry_struct.alias("_carried"))

        slice_window = Window.partitionBy("_slice", *self.key).orderBy(*order_by)
        output_columns = {
            name: scan.combine(scan.within(slice_window), col("_carried")[name])
            for name, scan in outputs.items()
        }
        joined_df = sliced_df.join(broadcast(carry_df), ["_group", "_slice"])
        if self._slices:
            joined_df = joined_df.repartitionById(self._slices, "_slice")
        return joined_df.withColumns(output_columns).drop(
            "_group", "_slice", "_carried"
        )


def scan_distinct(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **outputs: WindowScan
) -> DataFrame:
    """Deduplicate on `key` and `order_by`, then apply the window scans to each group in order."""
    return OrderedGroups(rows, key).scan_distinct(rows, order_by, **outputs)
