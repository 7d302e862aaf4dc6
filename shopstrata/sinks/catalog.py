"""Publish tables as catalog views over their Parquet files, for SQL-only consumers.

A catalog updates one view at a time, but readers must never see a partial commit. Each changed view is
therefore first redefined to return its old or new rows, depending on the single-row view `_published`.
Updating that version pointer switches all of them atomically. They are then redefined to read only the new rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from shopstrata.concurrency import concurrently
from shopstrata.functions.sql import Sql, quote_identifiers, string_literal

_VERSION_POINTER = "_published"


class View(NamedTuple):
    columns: list[str]
    query: Sql

    def select(self, columns: Sequence[str], condition: Sql = "true") -> Sql:
        """Build a query that selects `columns` from this view, filling missing columns with nulls."""
        projections = [
            quoted if name in self.columns else f"NULL AS {quoted}"
            for name, quoted in zip(columns, quote_identifiers(*columns))
        ]
        return f"SELECT {', '.join(projections)} FROM ({self.query}) WHERE {condition}"


def build_union_view(
    root: str, folder_groups: Sequence[tuple[list[str], Sequence[str]]]
) -> View:
    """Build a view that unions groups of Parquet folders under `root`. Each group has its own columns."""
    scans = []
    for columns, folders in folder_groups:
        (path,) = quote_identifiers(f"{root}/{{{','.join(folders)}}}")
        scans.append(View(columns, f"SELECT * FROM parquet.{path}"))
    columns = _all_columns(*scans)
    return View(columns, " UNION ALL ".join(scan.select(columns) for scan in scans))


def build_patched_view(
    base: View, patches: View, key: Sequence[str], order_col: str, deleted_col: str
) -> View:
    """Build a view that applies each key's latest patch by `order_col` to `base`. `deleted_col` marks deletes."""
    columns = [
        name
        for name in _all_columns(base, patches)
        if name not in (order_col, deleted_col)
    ]
    keys = ", ".join(quote_identifiers(*key))
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_col} DESC) AS _place"
    )
    unchanged = View(
        base.columns,
        f"SELECT * FROM ({base.query}) LEFT ANTI JOIN ({patches.query}) USING ({keys})",
    )
    ranked = View(
        patches.columns, f"SELECT *, {row_number_expr} FROM ({patches.query})"
    )
    latest_patches = ranked.select(columns, f"_place = 1 AND NOT {deleted_col}")
    return View(columns, f"{unchanged.select(columns)} UNION ALL {latest_patches}")


def _all_columns(*views: View) -> list[str]:
    return list({name: None for view in views for name in view.columns})


def publish_views(
    spark: SparkSession, schema: str, root: str, version: int, views: Mapping[str, View]
) -> None:
    """Publish the views for `version` of the store at `root` to `schema`, skipping unchanged views."""
    (schema,) = quote_identifiers(schema)
    pointer_view = f"{schema}.{_VERSION_POINTER}"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {string_literal(f'{root}/_catalog')}"
    )
    published = (
        json.loads(spark.table(pointer_view).first().views).get(root, {})
        if spark.catalog.tableExists(pointer_view)
        else {}
    )
    changed = [
        name for name, view in views.items() if published.get(name) != list(view)
    ]
    dropped = [name for name in published if name not in views]
    if not changed and not dropped:
        return

    def create_or_alter_view(name: str, query: Sql) -> None:
        view = f"{schema}.{quote_identifiers(name)[0]}"
        # Avoid CREATE OR REPLACE, which would briefly drop the view.
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )

    def prepare_cutover(name: str) -> None:
        old = View(*published[name])
        new = views[name]
        is_published = f"(SELECT version FROM {pointer_view}) >= {version}"
        branches = old.select(new.columns, f"NOT {is_published}"), new.select(
            new.columns, is_published
        )
        create_or_alter_view(name, " UNION ALL ".join(branches))

    concurrently(
        spark, prepare_cutover, [name for name in changed if name in published]
    )
    create_or_alter_view(
        _VERSION_POINTER,
        f"SELECT {version}L AS version, {string_literal(json.dumps({root: views}))} AS views",
    )
    concurrently(
        spark, lambda name: create_or_alter_view(name, views[name].query), changed
    )
    for name in quote_identifiers(*dropped):
        spark.sql(f"DROP VIEW IF EXISTS {schema}.{name}")
