"""Maintain the latest state per key by full refresh or incremental merge."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from shopstrata.concurrency import concurrently
from shopstrata.operators.ordered import (
    lead_columns,
    row_number,
    running_min,
    scan_distinct,
)
from shopstrata.operators.versions import get_latest_records
from shopstrata.schema import ALL_TABLES, ORDERS, UPDATED_AT, Table
from shopstrata.sinks.maintenance import compact_when_due
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import (
    MID_FEBRUARY,
    MID_JANUARY,
    START_OF_FEBRUARY,
    Archive,
    OptionalTimestamp,
)


def get_latest_state(history: DataFrame, table: Table) -> DataFrame:
    """Return the full latest row for each key, with its version count (`versions`) and `first_seen_at` timestamp."""
    scans = {
        "versions": row_number(),
        "first_seen_at": running_min(UPDATED_AT),
        "next": lead_columns(UPDATED_AT),
    }
    numbered = scan_distinct(
        history.select(table.columns), table.key, [UPDATED_AT], **scans
    )
    return numbered.filter("next IS NULL").drop("next")


def merge_load(store: Store, table: Table, versions: DataFrame, load_id: int) -> bool:
    """Upsert one load's versions into a silver table. Return False if the load was already merged.

    The latest incoming row per key replaces an existing row only if it is strictly newer. Each stored
    row tracks the load that inserted it, the load that last updated it, and its count of ignored updates.
    """
    progress_key = f"merged_load_ranges/{table.name}"
    key = list(table.key)
    merged_ranges = store.progress(progress_key, [])
    if any(start <= load_id <= end for start, end in merged_ranges):
        return False
    updates = get_latest_records(versions.select(table.columns), key).selectExpr(
        "*",
        f"{load_id:d}L AS first_load",
        f"{load_id:d}L AS last_load",
        "0L AS ignored_offers",
    )
    with scratch_scope():
        if store.has(table.name):
            updates = _resolve_upserts(store, table, materialize(updates))
        store.commit(
            [store.stage_upsert(table.name, updates, key)],
            progress={progress_key: _add_to_ranges(merged_ranges, load_id)},
        )
    compact_when_due(store, table.name)
    return True


def _add_to_ranges(ranges: Sequence[list[int]], load_id: int) -> list[list[int]]:
    """Return the ranges with `load_id` added, merging adjacent ones so that consecutive loads form a single range."""
    merged_ranges: list[list[int]] = []
    for start, end in sorted([*ranges, [load_id, load_id]]):
        if merged_ranges and merged_ranges[-1][1] == start - 1:
            start = merged_ranges.pop()[0]
        merged_ranges.append([start, end])
    return merged_ranges


def _resolve_upserts(store: Store, table: Table, updates: DataFrame) -> DataFrame:
    """Return each incoming row if it is new or newer, otherwise the existing row with `ignored_offers` incremented."""
    key = list(table.key)
    existing = store.read_matching(table.name, updates, key).select(
        *key, struct("*").alias("held")
    )
    keep_existing = f"held.{UPDATED_AT} >= {UPDATED_AT}"
    exprs = {
        name: f"if({keep_existing}, held.{name}, {name})"
        for name in (*table.content, UPDATED_AT, "last_load")
    }
    exprs["first_load"] = "coalesce(held.first_load, first_load)"
    exprs["ignored_offers"] = f"coalesce(held.ignored_offers + int({keep_existing}), 0)"
    resolved = updates.join(existing, key, "left").withColumns(
        {name: expr(sql) for name, sql in exprs.items()}
    )
    return resolved.select(updates.columns)


def silver_latest_state(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Rebuild all nine silver tables from the version history, and return the orders table."""
    archive = Archive(spark, folder)
    store = Store(spark, root)
    states = concurrently(
        spark,
        lambda table: (table.name, get_latest_state(archive.history(table), table)),
        ALL_TABLES,
    )
    store.replace_tables(dict(states))
    return store.read(ORDERS.name)


def silver_incremental_merge(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    moments: Sequence[OptionalTimestamp] = (
        MID_JANUARY,
        START_OF_FEBRUARY,
        MID_FEBRUARY,
        None,
    ),
) -> DataFrame:
    """Merge order versions into silver, one load per cutoff timestamp in `moments`, and return the table."""
    archive = Archive(spark, folder)
    store = Store(spark, root)
    for load_id, (after, until) in enumerate(pairwise([None, *moments]), start=1):
        merge_load(store, ORDERS, archive.at(until).history(ORDERS, after), load_id)
    return store.read(ORDERS.name)
