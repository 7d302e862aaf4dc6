"""Compaction of stored tables. Readers see the same rows before, during and after it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shopstrata.functions.sql import quote_identifiers
from shopstrata.operators.versions import get_latest_records
from shopstrata.sinks.files import Folder
from shopstrata.sinks.store import PATCH_NO, Part, Store

SMALL_PART_BYTES = 256 * 1024 * 1024
COMPACTION_THRESHOLD_RATIO = 0.25
COMPACT_EVERY = 32


def compact(store: Store, table: str, small_bytes: int = SMALL_PART_BYTES) -> int:
    """Compact a table's small parts into one and return the number of parts replaced.

    Large parts are left in place. The patches of a keyed table are compacted together, and merged
    into the base data only once they reach `COMPACTION_THRESHOLD_RATIO` of its row count. This
    amortizes the cost of a full rewrite over many changes.
    """
    parts = store.parts(table)
    patches = [part for part in parts if part.key]
    if not patches:
        root_folder = Folder(store.spark, store.root)
        old_parts = [
            part for part in parts if root_folder.size(part.folder) < small_bytes
        ]
        if len(old_parts) < 2:
            return 0
        new_part = _stage_sorted_rewrite(store, store.scan(old_parts), old_parts)
    elif _total_rows(patches) >= COMPACTION_THRESHOLD_RATIO * (
        _total_rows(parts) - _total_rows(patches)
    ):
        old_parts = parts
        new_part = _stage_sorted_rewrite(store, store.read(table), old_parts)
    elif len(patches) > 1:
        old_parts, key = patches, patches[0].key
        new_part = replace(
            _stage_sorted_rewrite(
                store,
                get_latest_records(store.scan(old_parts), key, PATCH_NO),
                old_parts,
            ),
            key=key,
        )
    else:
        return 0
    store.commit([new_part], retire=old_parts)
    return len(old_parts)


def _stage_sorted_rewrite(store: Store, rows: DataFrame, old: Sequence[Part]) -> Part:
    """Stage a rewrite of the `old` parts, sorted for page skipping by their sort key, or else by tracked columns."""
    table = old[0].table
    tracked_cols = _get_tracked_columns(old)
    if sort_by := next((part.sorted_by for part in old if part.sorted_by), None):
        # Salt with a row hash to spread a hot key across several files.
        repartitioned = rows.repartitionByRange(
            sort_by, xxhash64(*quote_identifiers(*rows.columns))
        )
        return store.stage(table, repartitioned, tracked_cols, sort_by)
    rows = rows.hint("rebalance")
    return store.stage(
        table,
        rows.sortWithinPartitions(tracked_cols) if tracked_cols else rows,
        tracked_cols,
    )


def compact_when_due(store: Store, *tables: str) -> None:
    """Compact each table whose part count is a multiple of `COMPACT_EVERY`. Intended for jobs that write frequently."""
    for table in tables:
        if store.has(table) and len(store.parts(table)) % COMPACT_EVERY == 0:
            compact(store, table)


def list_unused_folders(store: Store) -> list[str]:
    """List folders not referenced by the latest commit: replaced parts and the output of aborted or running jobs.

    Nothing is deleted. The storage owner decides when readers and writers no longer need them.
    """
    referenced = {part.folder for table in store.tables for part in store.parts(table)}
    unused = []
    for table in store.tables:
        names = Folder(store.spark, f"{store.root}/{table}").names_descending()
        unused += [
            f"{store.root}/{table}/{name}"
            for name in names
            if f"{table}/{name}" not in referenced
        ]
    return sorted(unused)


def _total_rows(parts: Sequence[Part]) -> int:
    return sum(part.rows for part in parts)


def _get_tracked_columns(parts: Sequence[Part]) -> list[str]:
    return sorted({column for part in parts for column in part.peaks})
