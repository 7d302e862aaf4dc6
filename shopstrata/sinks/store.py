"""A set of Parquet tables with atomic multi-table commits.

A job first *stages* its output: ordinary Parquet writes, each into its own folder. It then
*commits* one small JSON record that lists the folders of every table, the job's progress and its
report. Readers use only the latest record, so they see all of a commit or none of it, and a job
that fails before committing needs no rollback. No file is ever overwritten or removed.

    <root>/_commits/0000000007.json
    <root>/<table>/<random name>/*.parquet

One process should write to a store at a time. A writer that detects a concurrent commit fails
with `CommitConflict` instead of overwriting it.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    rank,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from shopstrata.concurrency import concurrently
from shopstrata.functions.clock import literal
from shopstrata.functions.sql import any_of, quote_identifiers
from shopstrata.operators.frames import literal_table, union_all
from shopstrata.operators.joins import (
    build_pushdown_filter,
    bloom_semi_join,
    semi_join,
    anti_join,
)
from shopstrata.operators.versions import get_latest_records
from shopstrata.sinks.catalog import (
    View,
    build_patched_view,
    publish_views,
    build_union_view,
)
from shopstrata.sinks.files import Folder, write_parquet
from shopstrata.sinks.scratch import new_scratch_path

PATCH_NO = "_patch_no"
REMOVED = "_removed"

# Recent report lines are inlined in the commit record. Above this limit, they are flushed to the `REPORTS` table.
REPORTS, RECENT_REPORT_LINES = "run_reports", 256
_REPORT_LINE_DDL = "version bigint, job string, line string"
_REPORT_PART_LINES = 100_000

# Sorted parts use small Parquet pages, so a point lookup skips all but a few thousand rows.
# Page skipping is worth the extra job that collects the keys once the parts have this many rows.
PAGE_SKIPPING_ROWS = 100_000
_SMALL_PAGES = {"parquet.page.row.count.limit": "2000"}

# Minimum base row count at which reads use a Bloom filter to avoid shuffling unpatched rows.
BLOOM_FILTER_ROWS = 100_000

_PUBLISHED_AS = "published_as"


class CommitConflict(RuntimeError):
    """Another writer committed first. Reopen the store and retry the job."""


@dataclass(frozen=True)
class Part:
    """Metadata for one folder of Parquet files in a table.

    `peaks` holds the maximum of each tracked column, so that incremental reads can skip the
    folder. A part with a `key` is a patch: its rows supersede earlier rows with the same key.
    `one_per_key` marks keys as unique within the part, so readers need not deduplicate it.
    If `sorted_by` is set, each file is sorted by that column.
    """

    table: str
    folder: str
    schema: str
    rows: int
    peaks: Mapping[str, Any] = field(default_factory=dict)
    key: Sequence[str] = ()
    one_per_key: bool = False
    sorted_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return _column_names(self.schema)

    def may_reach(self, column: str, value: Any) -> bool:
        if column not in self.peaks:
            return True
        return self.peaks[column] is not None and self.peaks[
            column
        ] >= _serialize_value(value)


@cache
def _column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def _serialize_value(value: Any) -> Any:
    """Serialize datetimes as ISO strings, which sort chronologically. Leave other values unchanged."""
    return str(value) if isinstance(value, datetime) else value


class Store:
    """A snapshot of the tables under `root` at the time it is opened, plus this instance's own commits.

    If `root` is omitted, a new store is created in the shared checkpoint folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "store")).rstrip("/")
        self._log = Folder(spark, f"{self.root}/_commits")
        self._lock = threading.Lock()
        self.version = 0
        self._parts: list[Part] = []
        self._progress: dict[str, Any] = {}
        self._recent_reports: list[dict[str, Any]] = []
        self._hidden_by: str | None = None
        if latest_version := self._newest_version():
            self._adopt(self._log.read_text(_commit_file_name(latest_version)))
        self._opened_version = self.version

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._log.has(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _adopt(self, commit_json: str) -> None:
        record = json.loads(commit_json)
        self.version = record["version"]
        self._parts = [Part(**part) for part in record["parts"]]
        self._progress = record["progress"]
        self._recent_reports = record.get("recent_reports", [])

    @property
    def tables(self) -> list[str]:
        return sorted({part.table for part in self._parts})

    def parts(self, table: str) -> list[Part]:
        return [part for part in self._parts if part.table == table]

    def parts_from(self, table: str, column: str, lower_bound: Any) -> list[Part]:
        """Return the parts that may contain rows with `column >= lower_bound`."""
        return [
            part for part in self.parts(table) if part.may_reach(column, lower_bound)
        ]

    def has(self, table: str) -> bool:
        return bool(self.parts(table))

    def columns(self, table: str) -> list[str]:
        """Return the union of column names across a table's parts."""
        return list({name: None for part in self.parts(table) for name in part.columns})

    def written_rows(self, table: str) -> int:
        """Return the total row count of a table's parts, including superseded rows."""
        return sum(part.rows for part in self.parts(table))

    def progress(self, name: str, default: Any = None) -> Any:
        """Return a progress value that a job committed with its tables, such as a watermark."""
        return self._progress.get(name, default)

    def peak(self, table: str, column: str) -> Any:
        """Return the maximum ever written to a column, with timestamps as ISO strings. Scans only untracked parts."""
        parts = self.parts(table)
        max_values = [part.peaks.get(column) for part in parts]
        untracked_parts = [part for part in parts if column not in part.peaks]
        if untracked_parts:
            max_values.append(
                _serialize_value(
                    self.scan(untracked_parts).agg(F.max(column)).first()[0]
                )
            )
        return max((value for value in max_values if value is not None), default=None)

    def newest(self, table: str, column: str) -> datetime | None:
        """Return the maximum of a timestamp column as a datetime. See `peak`."""
        max_value = self.peak(table, column)
        return None if max_value is None else datetime.fromisoformat(max_value)

    def without(self, parts: Sequence[Part]) -> Store:
        """Return a snapshot from before `parts` were appended. The snapshot is stale, so it cannot commit."""
        snapshot = copy.copy(self)
        excluded_folders = {part.folder for part in parts}
        snapshot.version = self.version - 1
        snapshot._parts = [
            part for part in self._parts if part.folder not in excluded_folders
        ]
        return snapshot

    def hiding(self, flag_column: str) -> Store:
        """Return a current snapshot whose reads exclude rows where `flag_column` is true."""
        snapshot = copy.copy(self)
        snapshot._hidden_by = flag_column
        return snapshot

    def read(self, table: str, *staged: Part) -> DataFrame:
        """Read a committed table, applying any `staged` parts as if they had been appended."""
        return self._visible(self._patched(table, staged))

    def read_matching(
        self, table: str, keys_df: DataFrame, on: str | Sequence[str], *staged: Part
    ) -> DataFrame:
        """Return the rows of `read` that match `keys_df` on a subset of the table's key columns.

        Parts are filtered before patches are applied, so looking up a few keys never shuffles a large table.
        """
        return self._visible(
            self._patched(table, staged, self.narrowing(table, keys_df, on))
        )

    def narrowing(
        self, table: str, keys_df: DataFrame, on: str | Sequence[str]
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that semi-joins a scan of the table with `keys_df`.

        If the table is sorted by a join key with few values in `keys_df`, predicate pushdown skips most pages.
        With many values, a Bloom filter drops most non-matching rows before the join shuffles them.
        """
        on = [on] if isinstance(on, str) else on
        sorted_parts = [part for part in self.parts(table) if part.sorted_by in on]
        if sum(part.rows for part in sorted_parts) < PAGE_SKIPPING_ROWS:
            return lambda rows: semi_join(rows, keys_df, on)
        pushdown_filter = build_pushdown_filter(keys_df, sorted_parts[0].sorted_by)
        if pushdown_filter == "true":
            return lambda rows: semi_join(
                bloom_semi_join(rows, keys_df, on), keys_df, on
            )
        return lambda rows: semi_join(rows.filter(pushdown_filter), keys_df, on)

    def _visible(self, rows: DataFrame) -> DataFrame:
        has_flag = self._hidden_by and self._hidden_by in rows.columns
        return rows.filter(f"{self._hidden_by} IS NOT TRUE") if has_flag else rows

    def _patched(
        self,
        table: str,
        staged: Sequence[Part],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        def scan_parts(selected_parts: Sequence[Part]) -> DataFrame:
            return (
                prefilter(self.scan(selected_parts))
                if prefilter
                else self.scan(selected_parts)
            )

        parts = [*self.parts(table), *staged]
        if not parts:
            raise KeyError(f"No table {table} in {self.root}")
        base_df = scan_parts([part for part in parts if not part.key])
        patches = [part for part in parts if part.key and part.rows]
        if not patches:
            return base_df
        key = list(patches[0].key)
        changes_df = scan_parts(patches)
        base_row_count = sum(part.rows for part in parts if not part.key)
        if len(patches) > 1 and sum(part.rows for part in patches) >= base_row_count:
            return _merge_patches(base_df, changes_df, key)
        latest_df = (
            get_latest_records(changes_df, key, PATCH_NO)
            if len(patches) > 1
            else changes_df
        )
        if prefilter or base_row_count < BLOOM_FILTER_ROWS:
            unchanged_df = base_df.join(
                changes_df.select(key), key, "left_anti"
            ).select(base_df.columns)
        else:
            unchanged_df = anti_join(base_df, changes_df, key)
        return union_all(
            [unchanged_df, latest_df.filter(f"NOT {REMOVED}").drop(PATCH_NO, REMOVED)]
        )

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read parts without merging patches. Differing schemas are unioned by name, with type widening."""
        urls_by_schema = defaultdict(list)
        for part in parts:
            urls_by_schema[part.schema].append(f"{self.root}/{part.folder}")
        return union_all(
            self.spark.read.schema(schema).parquet(*urls)
            for schema, urls in urls_by_schema.items()
        )

    def scan_from(self, table: str, column: str, lower_bound: Any) -> DataFrame | None:
        """Scan rows with `column >= lower_bound`, including superseded ones. Return None if no part can match."""
        parts = self.parts_from(table, column, lower_bound)
        return (
            self.scan(parts).filter(col(column) >= literal(lower_bound))
            if parts
            else None
        )

    def reports(self, job: str, schema: str, this_run: bool = False) -> DataFrame:
        """Return the report lines committed by `job`; with `this_run`, only those since the store was opened."""
        lines_df = literal_table(self.spark, self._recent_reports, _REPORT_LINE_DDL)
        min_version = self._opened_version + 1 if this_run else 1
        if flushed_parts := self.parts_from(REPORTS, "version", min_version):
            lines_df = self.scan(flushed_parts).union(lines_df)
        job_lines_df = lines_df.filter(f"job = '{job}' AND version >= {min_version}")
        return job_lines_df.select(inline(array(from_json("line", schema))))

    def stage(
        self,
        table: str,
        rows: DataFrame,
        track: Sequence[str] = (),
        sort_by: str | None = None,
    ) -> Part:
        """Write rows to an uncommitted part, recording the maximum of each `track` column.

        Set `sort_by` to the column that small batches will use as their lookup key.
        """
        folder = f"{table}/{uuid.uuid4().hex}"
        dtypes = dict(rows.dtypes)
        max_exprs = {name: F.max(name) for name in track}
        max_exprs |= {
            name: max_exprs[name].cast("timestamp_ntz")
            for name in track
            if dtypes[name] in ("date", "timestamp")
        }
        rows, options = (
            (rows.sortWithinPartitions(sort_by), _SMALL_PAGES)
            if sort_by
            else (rows, None)
        )
        metrics = write_parquet(
            rows, f"{self.root}/{folder}", max_exprs, options=options
        )
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
        max_values = {name: _serialize_value(metrics[name]) for name in track}
        return Part(
            table, folder, schema, metrics["rows"], max_values, sorted_by=sort_by
        )

    def stage_all(
        self, tables: Mapping[str, DataFrame], track: Sequence[str] = ()
    ) -> list[Part]:
        return concurrently(
            self.spark, lambda name: self.stage(name, tables[name], track), tables
        )

    def stage_upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        remove: Column | None = None,
        track: Sequence[str] = (),
    ) -> Part:
        """Stage an upsert of `rows`, which must be unique by key, deleting keys where `remove` is true.

        Only these rows are written, regardless of table size. Compaction merges them in later.
        They are sorted by the first key column.
        """
        is_deleted = lit(False) if remove is None else coalesce(remove, lit(False))
        if not self.has(table):
            return self.stage(table, rows.filter(~is_deleted), track, key[0])
        patch_df = rows.withColumns(
            {PATCH_NO: lit(self.version + 1).cast("long"), REMOVED: is_deleted}
        )
        return replace(self.stage(table, patch_df, track, key[0]), key=list(key))

    def commit(
        self,
        append: Iterable[Part] = (),
        retire: Iterable[Part] = (),
        progress: Mapping[str, Any] | None = None,
        reports: Mapping[str, Sequence[Mapping[str, Any]]] | None = None,
    ) -> None:
        """Atomically add the `append` parts, drop the `retire` parts, and save progress and reports."""
        retired_folders = {part.folder for part in retire}
        with self._lock:
            parts = [part for part in self._parts if part.folder not in retired_folders]
            existing_schemas = {(part.table, part.schema) for part in parts}
            parts += [
                part
                for part in append
                if part.rows or (part.table, part.schema) not in existing_schemas
            ]
            recent_reports = self._recent_reports + [
                {
                    "version": self.version + 1,
                    "job": job,
                    "line": json.dumps(line, default=str),
                }
                for job, lines in (reports or {}).items()
                for line in lines
            ]
            if len(recent_reports) > RECENT_REPORT_LINES:
                parts, recent_reports = (
                    self._with_reports_stored(parts, recent_reports),
                    [],
                )
            record = {
                "version": self.version + 1,
                "parts": [asdict(part) for part in parts],
                "progress": {**self._progress, **(progress or {})},
                "recent_reports": recent_reports,
            }
            commit_json = json.dumps(record, default=str)
            if not self._log.publish_text(
                _commit_file_name(self.version + 1), commit_json
            ):
                raise CommitConflict(f"{self.root} has changed since it was opened")
            self._adopt(commit_json)
            self._publish()

    def _with_reports_stored(
        self, parts: list[Part], lines: Sequence[Mapping[str, Any]]
    ) -> list[Part]:
        """Rewrite the last `REPORTS` part with `lines` appended, or start a new part if it is full."""
        partial_parts = [
            part
            for part in parts
            if part.table == REPORTS and part.rows < _REPORT_PART_LINES
        ]
        new_lines_df = literal_table(self.spark, lines, _REPORT_LINE_DDL)
        df = (
            self.scan(partial_parts).union(new_lines_df)
            if partial_parts
            else new_lines_df
        )
        return [
            *(part for part in parts if part not in partial_parts),
            self.stage(REPORTS, df.coalesce(1), ["version"]),
        ]

    def publish_as(self, schema: str) -> None:
        """Publish the tables as `<schema>.<table>` views in the session catalog, refreshed after every commit."""
        if self.progress(_PUBLISHED_AS) != schema:
            self.commit(progress={_PUBLISHED_AS: schema})
        with self._lock:
            self._publish()

    def _publish(self) -> None:
        if schema := self.progress(_PUBLISHED_AS):
            views = {table: self._view(table) for table in self.tables}
            publish_views(self.spark, schema, self.root, self.version, views)

    def _view(self, table: str) -> View:
        """Build a SQL view over the table's files that is equivalent to `read`."""

        def union_parts(parts: Iterable[Part]) -> View:
            folders = defaultdict(list)
            for part in parts:
                folders[part.schema].append(part.folder)
            return build_union_view(
                self.root,
                [(_column_names(schema), paths) for schema, paths in folders.items()],
            )

        base_view = union_parts(part for part in self.parts(table) if not part.key)
        patches = [part for part in self.parts(table) if part.key and part.rows]
        return (
            build_patched_view(
                base_view, union_parts(patches), patches[0].key, PATCH_NO, REMOVED
            )
            if patches
            else base_view
        )

    def replace_tables(
        self, tables: Mapping[str, DataFrame], track: Sequence[str] = ()
    ) -> None:
        """Replace the contents of the given tables in a single commit."""
        self.commit(
            self.stage_all(tables, track),
            retire=[part for name in tables for part in self.parts(name)],
        )


def _merge_patches(
    base_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply patches with a single shuffle of both sides, which is cheapest when patches hold most of the rows."""
    latest_first = Window.partitionBy(*key).orderBy(desc_nulls_last(PATCH_NO))
    has_null_key = expr(any_of(f"{name} IS NULL" for name in quote_identifiers(*key)))
    is_unchanged = (rank().over(latest_first) == 1) | has_null_key
    is_latest_upsert = (row_number().over(latest_first) == 1) & ~col(REMOVED)
    should_keep = when(isnull(PATCH_NO), is_unchanged).otherwise(is_latest_upsert)
    return (
        union_all([base_df, changes_df])
        .withColumn("_stays", should_keep)
        .filter("_stays")
        .drop("_stays", PATCH_NO, REMOVED)
    )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
