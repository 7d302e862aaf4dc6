"""Resumable initial load of a large table, in slices.

A cursor alone cannot split a table whose rows nearly all share one timestamp, so the slices are
ranges of (`updated_at`, key). Their upper bounds are computed once and persisted; each slice is then
read with a simple range filter on the source and committed separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, lit, struct

from shopstrata.bronze.loader import LOAD_ID, Bronze, backfill_progress_key
from shopstrata.operators.frames import literal_table, alias_columns
from shopstrata.operators.ordered import OrderedGroups, group_sum, row_number
from shopstrata.schema import GEOLOCATION, UPDATED_AT, Table
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import Archive


def backfill(
    bronze: Bronze,
    table: Table,
    source_df: DataFrame,
    slices: int,
    stop_after: int | None = None,
) -> bool:
    """Load up to `stop_after` pending slices of `source_df`. Return True if the backfill is complete.

    A row updated during the backfill sorts after the last slice and is picked up by the next incremental load.
    """
    progress_key = backfill_progress_key(table)
    sort_columns = [UPDATED_AT, *table.key]
    if bronze.backfill_slices(table) is None:
        if bronze.watermark(table):
            raise ValueError(
                f"{table.name} has been loaded before; a backfill must be its first load"
            )
        bronze.store.commit(
            progress={
                progress_key: _compute_slice_bounds(source_df, sort_columns, slices)
            }
        )

    plan = [dict(slice_spec) for slice_spec in bronze.backfill_slices(table)]
    pending_indices = [
        index for index, slice_spec in enumerate(plan) if "load_id" not in slice_spec
    ]
    for index in pending_indices[:stop_after]:
        in_slice = ~_keyset_predicate(source_df, sort_columns, plan[index]["end"])
        if index:
            in_slice &= _keyset_predicate(
                source_df, sort_columns, plan[index - 1]["end"]
            )
        plan[index]["load_id"] = bronze.last_load_id + 1
        bronze.append(table, source_df.filter(in_slice), {progress_key: plan})
    if not bronze.store.has(table.name) and not plan:
        bronze.append(table, source_df)
    return all("load_id" in slice_spec for slice_spec in plan)


def read_backfilled_rows(bronze: Bronze, table: Table) -> DataFrame:
    """Read the backfilled bronze rows with their `slice_no`. The broadcast lookup has one row per slice."""
    plan = bronze.backfill_slices(table) or []
    slice_lookup = literal_table(
        bronze.store.spark, plan, "slice_no int, load_id bigint"
    ).toDF("slice_no", LOAD_ID)
    return bronze.read(table).join(broadcast(slice_lookup), LOAD_ID)


def _compute_slice_bounds(
    df: DataFrame, sort_columns: Sequence[str], slices: int
) -> list[dict]:
    """Split the sorted rows evenly and return the inclusive upper bound of each non-empty slice."""
    keys_df = df.select(*sort_columns, *alias_columns(table=0))
    with scratch_scope():
        ranked_df = OrderedGroups(keys_df, ["table"]).scan(
            keys_df, sort_columns, place=row_number(), total=group_sum(lit(1))
        )
        sliced_df = ranked_df.selectExpr(
            "*", f"1 + {slices:d} * (place - 1) DIV total AS slice_no"
        )
        upper_bounds = (
            sliced_df.filter(f"1 + {slices:d} * place DIV total > slice_no")
            .select("slice_no", *sort_columns)
            .collect()
        )
    return [
        {"slice_no": slice_no, "end": end} for slice_no, *end in sorted(upper_bounds)
    ]


def _keyset_predicate(
    df: DataFrame, sort_columns: Sequence[str], values: Sequence
) -> Column:
    """Build the tuple comparison `sort_columns > values`, expanded per column to allow predicate pushdown."""
    column = col(sort_columns[0])
    value = lit(values[0]).cast(df.schema[sort_columns[0]].dataType)
    if len(sort_columns) == 1:
        return column > value
    return (column > value) | (
        (column >= value) & _keyset_predicate(df, sort_columns[1:], values[1:])
    )


def geolocation_backfill(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    slices: int = 4,
    slices_per_run: int = 2,
) -> DataFrame:
    """Backfill geolocation in runs of a few slices, each resuming from the store, and summarise the slices."""
    root = Store(spark, root).root
    with scratch_scope():
        source_df = materialize(Archive(spark, folder).current(GEOLOCATION))
        finished = False
        while not finished:
            bronze = Bronze(Store(spark, root))
            finished = backfill(bronze, GEOLOCATION, source_df, slices, slices_per_run)
    grouped_by_prefix = read_backfilled_rows(bronze, GEOLOCATION).groupBy(
        "slice_no", "geolocation_zip_code_prefix", "updated_at"
    )
    return (
        grouped_by_prefix.agg(
            *alias_columns(rows=count("*"), id=F.max("geolocation_id"))
        )
        .groupBy("slice_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.max("updated_at").alias("last_updated_at"),
            F.max(struct("updated_at", "id"))["id"].alias("last_id"),
            count_distinct("geolocation_zip_code_prefix").alias("zip_prefixes"),
        )
    )
