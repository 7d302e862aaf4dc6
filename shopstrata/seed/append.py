"""Append exported records to a table with a database-generated surrogate key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.clock import shop_now
from shopstrata.operators.ingest import conform_to_schema, with_surrogate_key
from shopstrata.schema import GEOLOCATION, Table
from shopstrata.seed.records import (
    belongs_to,
    validate_records,
    excludes_errors,
    cast_records,
)
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import Archive
from shopstrata.sources.csv_export import read_record_table


def appended_exports_key(table: Table) -> str:
    """Return the progress key that tracks which exports have been appended to a table."""
    return f"appended_exports/{table.name}"


def append_export(
    store: Store,
    table: Table,
    records: DataFrame,
    export_no: int,
    stamp: datetime | None = None,
) -> int:
    """Append an export's complete records with surrogate keys above the current maximum; return the row count.

    Rows keep `export_no` and `record_id` for lineage. Idempotent: an already appended export is skipped.
    """
    progress_key = appended_exports_key(table)
    appended_exports = store.progress(progress_key, [])
    if export_no in appended_exports:
        return 0
    (key,) = table.key
    export_records = records.filter(
        f"export_no = {export_no:d} AND {belongs_to([table])}"
    )
    keyed = with_surrogate_key(
        export_records, key, "record_id", after=max(store.peak(table.name, key) or 0, 0)
    )
    complete = validate_records(keyed, [table]).filter(
        excludes_errors("malformed", "bad_value", "missing_value")
    )
    lineage_cols = ("export_no", "record_id")
    rows = conform_to_schema(
        cast_records(complete, table, key, *lineage_cols),
        table,
        stamp or shop_now(),
        *lineage_cols,
    )
    part = store.stage(table.name, rows, track=[key])
    store.commit([part], progress={progress_key: [*appended_exports, export_no]})
    return part.rows


def geolocation_surrogate_keys(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    exports: Sequence[int] = (1, 2),
) -> DataFrame:
    """Append geolocation records from the given exports and return their assigned surrogate keys."""
    store = Store(spark, root)
    if not store.has(GEOLOCATION.name):
        store.replace_tables(
            {GEOLOCATION.name: Archive(spark, folder).current(GEOLOCATION)},
            track=GEOLOCATION.key,
        )
    for export_no in exports:
        append_export(store, GEOLOCATION, read_record_table(spark, folder), export_no)
    appended = store.read(GEOLOCATION.name).filter("record_id IS NOT NULL")
    return appended.select(
        "record_id", "export_no", "geolocation_zip_code_prefix", "geolocation_id"
    )
