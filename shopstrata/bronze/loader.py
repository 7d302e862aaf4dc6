"""Incremental loading into append-only bronze tables.

A table's watermark is the maximum cursor value committed to bronze. A load reads the source rows
at or above the watermark. The bound is inclusive because rows with the same timestamp may commit at
different times. Only versions that are not already in bronze are appended.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from shopstrata.bronze.overlap import find_new_rows
from shopstrata.concurrency import concurrently, format_error
from shopstrata.functions.identity import row_hash
from shopstrata.functions.sql import Sql, timestamp_ntz_literal, quote_identifiers
from shopstrata.schema import ALL_TABLES, COMMITTED_AT, UPDATED_AT, Table
from shopstrata.sinks.maintenance import compact_when_due
from shopstrata.sinks.scratch import scratch_scope
from shopstrata.sinks.store import Part, Store
from shopstrata.sources.base import Source

log = logging.getLogger(__name__)

LOAD_ID = "_load_id"
ROW_HASH = "_row_hash"

_COUNT_EXPRS = {
    "rows_read": "count(1)",
    "rows_null_cursor": "count_if(_class = 'null_cursor')",
    "rows_behind": "count_if(_class = 'behind')",
    "rows_recovered": "count_if(_class = 'recovered')",
}
_REPORT_DDL = (
    "table_name string, load_id bigint, status string, error string, run_ok boolean, "
    "cursor_from timestamp_ntz, cursor_to timestamp_ntz, rows_new bigint, bronze_rows bigint, "
    "new_columns string, rows_known bigint, "
    + ", ".join(f"{name} bigint" for name in _COUNT_EXPRS)
)


@dataclass(frozen=True)
class Cursor:
    """Cursor settings for an incremental load.

    `column` overrides each table's default cursor. `lookback` extends the read below the watermark to
    capture out-of-order commits; None removes the lower bound. `count_behind` scans the full source to
    count the rows that are skipped for being older than the lookback window.
    """

    column: str | None = None
    lookback: timedelta | None = timedelta(0)
    count_behind: bool = False

    def of(self, table: Table) -> str:
        return self.column or table.cursor


DEFAULT_CURSOR = Cursor()


@dataclass(frozen=True)
class TableLoad:
    """The load result for one table: its staged rows and counts, or the error if it failed."""

    table: Table
    part: Part | None = None
    counts: Mapping[str, int] = field(default_factory=dict)
    error: str | None = None


@dataclass(frozen=True)
class Load:
    load_id: int
    cursor: Cursor
    tables: Sequence[TableLoad]

    @property
    def ok(self) -> bool:
        return not any(table_load.error for table_load in self.tables)

    def raise_on_failure(self) -> Load:
        if not self.ok:
            raise LoadFailedError(
                "; ".join(
                    f"{table_load.table.name}: {table_load.error}"
                    for table_load in self.tables
                    if table_load.error
                )
            )
        return self


class LoadFailedError(RuntimeError):
    """At least one table of a load could not be read or written."""


def backfill_progress_key(table: Table) -> str:
    return f"backfill/{table.name}"


def _added_columns_progress_key(table: Table) -> str:
    return f"added_columns/{table.name}"


def with_lineage(rows: DataFrame, load_id: int) -> DataFrame:
    """Add the load ID and a content hash that excludes the update and commit timestamps."""
    content_columns = [
        name for name in rows.columns if name not in (UPDATED_AT, COMMITTED_AT)
    ]
    return rows.selectExpr(
        "*", f"{row_hash(content_columns)} AS {ROW_HASH}", f"{load_id:d}L AS {LOAD_ID}"
    )


def _classify_row(
    cursor: str, lower_bound: datetime | None, watermark: datetime | None
) -> Sql:
    """Build a CASE expression that classifies rows not yet in bronze by their cursor value.

    Only 'fresh' rows and rows 'recovered' by the lookback are appended.
    """

    def is_below(bound: datetime | None) -> Sql:
        return (
            "false" if bound is None else f"`{cursor}` < {timestamp_ntz_literal(bound)}"
        )

    return f"""CASE
        WHEN `{cursor}` IS NULL THEN 'null_cursor'
        WHEN {is_below(lower_bound)} THEN 'behind'
        WHEN {is_below(watermark)} THEN 'recovered'
        ELSE 'fresh'
    END"""


class Bronze:
    """The bronze tables of a store. All state is persisted in the store, so each run can use a new instance."""

    def __init__(self, store: Store):
        self.store = store

    @property
    def last_load_id(self) -> int:
        """The highest load ID so far, including empty loads and IDs assigned by streaming jobs."""
        max_load_ids = (
            self.store.peak(table.name, LOAD_ID) or 0 for table in ALL_TABLES
        )
        return max(self.store.progress("load_id", 0), *max_load_ids)

    def watermark(self, table: Table, cursor: str | None = None) -> datetime | None:
        return self.store.newest(table.name, cursor or table.cursor)

    def added_columns(self, table: Table) -> dict[str, int]:
        """Map each source column added since the table's initial load to the ID of the load that detected it."""
        return self.store.progress(_added_columns_progress_key(table), {})

    def backfill_slices(self, table: Table) -> list[dict] | None:
        """Return the table's planned backfill slices, if any. Completed slices have a `load_id`."""
        return self.store.progress(backfill_progress_key(table))

    def read(self, table: Table) -> DataFrame:
        """Read all committed versions, including the lineage columns."""
        return self.store.read(table.name)

    def report(self, this_run: bool = False) -> DataFrame:
        """Return one row per load and table, including empty and failed loads."""
        return self.store.reports("bronze", _REPORT_DDL, this_run)

    def load(
        self,
        source: Source,
        tables: Sequence[Table] = ALL_TABLES,
        cursor: Cursor = DEFAULT_CURSOR,
    ) -> Load:
        """Run one load. A table that fails keeps its watermark, while the others commit.

        Small loads are compacted periodically to limit the number of files and commit records.
        """
        load = self.commit(self.stage(source, tables, cursor))
        compact_when_due(self.store, *(table.name for table in tables))
        return load

    def stage(
        self,
        source: Source,
        tables: Sequence[Table] = ALL_TABLES,
        cursor: Cursor = DEFAULT_CURSOR,
    ) -> Load:
        """Stage the next load for all tables concurrently. The rows are not visible to readers until `commit`."""
        load_id = self.last_load_id + 1

        def try_stage_table(table: Table) -> TableLoad:
            try:
                with scratch_scope():
                    return self._stage_table(source, table, cursor, load_id)
            except Exception as error:
                log.error("Load %d of %s failed: %s", load_id, table.name, error)
                return TableLoad(table, error=format_error(error))

        return Load(
            load_id, cursor, concurrently(self.store.spark, try_stage_table, tables)
        )

    def append(
        self, table: Table, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> Load:
        """Commit the given rows as a separate load, preserving their schema."""
        load_id = self.last_load_id + 1
        part = self.store.stage(
            table.name, with_lineage(rows, load_id), track=[UPDATED_AT, LOAD_ID]
        )
        return self.commit(
            Load(
                load_id,
                DEFAULT_CURSOR,
                [TableLoad(table, part, {"rows_read": part.rows})],
            ),
            (),
            progress,
        )

    def commit(
        self,
        load: Load,
        also: Iterable[Part] = (),
        progress: Mapping[str, Any] | None = None,
    ) -> Load:
        """Publish a staged load's rows, watermarks and report in a single commit."""
        if load.load_id != self.last_load_id + 1:
            raise ValueError(
                f"Load {load.load_id} was staged before load {self.last_load_id} was committed"
            )
        parts = [table_load.part for table_load in load.tables if table_load.part]
        added_columns_progress = {
            _added_columns_progress_key(table_load.table): self.added_columns(
                table_load.table
            )
            | dict.fromkeys(new_columns, load.load_id)
            for table_load in load.tables
            if (new_columns := self._new_columns(table_load))
        }
        self.store.commit(
            [*parts, *also],
            progress={
                **(progress or {}),
                **added_columns_progress,
                "load_id": load.load_id,
            },
            reports={
                "bronze": [
                    self._report_line(load, table_load) for table_load in load.tables
                ]
            },
        )
        log.info(
            "Load %d committed %d new rows",
            load.load_id,
            sum(part.rows for part in parts),
        )
        return load

    def _stage_table(
        self, source: Source, table: Table, cursor: Cursor, load_id: int
    ) -> TableLoad:
        if any(
            "load_id" not in slice_spec
            for slice_spec in self.backfill_slices(table) or ()
        ):
            raise ValueError(
                "finish the backfill first; its open slices would repeat this load's rows"
            )
        cursor_column = cursor.of(table)

        def extract(since: datetime | None) -> DataFrame:
            source_df = source.extract(table, cursor_column, since)
            if (
                not dict(source_df.dtypes)
                .get(cursor_column, "")
                .startswith(("timestamp", "date"))
            ):
                raise ValueError(
                    f"the cursor {cursor_column} is not a time column of the source"
                )
            # An undeclared table's key is not guaranteed to be unique, so drop exact duplicates here.
            return source_df if table.fields else source_df.distinct()

        watermark = self.watermark(table, cursor_column)
        lower_bound = (
            None
            if watermark is None or cursor.lookback is None
            else watermark - cursor.lookback
        )
        overlap_result = find_new_rows(
            self.store,
            table,
            extract,
            cursor_column,
            None if cursor.count_behind else lower_bound,
        )

        observation = Observation()
        classified_df = overlap_result.rows.selectExpr(
            "*", f"{_classify_row(cursor_column, lower_bound, watermark)} AS _class"
        )
        observed_df = classified_df.observe(
            observation,
            *[
                expr(f"{count_expr} AS {name}")
                for name, count_expr in _COUNT_EXPRS.items()
            ],
        )
        new_rows = observed_df.filter("_class IN ('fresh', 'recovered')").selectExpr(
            quote_identifiers(*overlap_result.rows.columns)
        )
        part = self.store.stage(
            table.name, with_lineage(new_rows, load_id), track=[cursor_column, LOAD_ID]
        )
        counts = Counter(observation.get) + Counter(
            rows_read=overlap_result.known, rows_known=overlap_result.known
        )
        return TableLoad(table, replace(part, one_per_key=bool(table.fields)), counts)

    def _new_columns(self, table_load: TableLoad) -> list[str]:
        existing_columns = self.store.columns(table_load.table.name)
        return (
            [name for name in table_load.part.columns if name not in existing_columns]
            if existing_columns and table_load.part
            else []
        )

    def _report_line(self, load: Load, table_load: TableLoad) -> dict[str, Any]:
        name = table_load.table.name
        cursor_column = load.cursor.of(table_load.table)
        part = table_load.part
        cursor_from = self.store.peak(name, cursor_column)
        rows_new = part.rows if part else 0
        return {
            "table_name": name,
            "load_id": load.load_id,
            "status": "failed" if table_load.error else "ok",
            "error": table_load.error,
            "run_ok": load.ok,
            "cursor_from": cursor_from,
            "cursor_to": max(
                filter(None, [cursor_from, part and part.peaks[cursor_column]]),
                default=None,
            ),
            "rows_new": rows_new,
            "bronze_rows": self.store.written_rows(name) + rows_new,
            "new_columns": ",".join(self._new_columns(table_load)),
            **{
                metric: table_load.counts.get(metric, 0)
                for metric in ("rows_known", *_COUNT_EXPRS)
            },
        }
