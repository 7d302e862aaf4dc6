"""Backfill new source columns for silver rows loaded before the columns were added.

Adding a column does not change `updated_at`, so incremental loads never re-extract unchanged rows. Their
values are fetched from the source instead, provided it still holds the same version. Bronze is not modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shopstrata.bronze.loader import LOAD_ID, Bronze
from shopstrata.functions.sql import quote_identifiers
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.plans.warehouse import revised
from shopstrata.schema import UPDATED_AT, Table
from shopstrata.sinks.scratch import materialize_measured, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.base import Source


def backfill_new_columns(
    bronze: Bronze, warehouse: Store, source: Source, table: Table
) -> dict[str, int]:
    """Backfill each new column detected by a load, skipping filled rows, and return the row count per column."""
    return {
        column: _backfill(bronze, warehouse, source, table, column)
        for column in bronze.added_columns(table)
    }


def get_backfill_status(
    bronze: Bronze, warehouse: Store, table: Table, column: str
) -> DataFrame:
    """Return the silver rows with `filled_by` showing what populated the column: 'load', 'backfill' or 'none'."""
    join_key = table.version_key
    loaded = (
        bronze.read(table)
        .filter(col(LOAD_ID) >= bronze.added_columns(table)[column])
        .select(join_key)
        .distinct()
    )
    backfilled = loaded.limit(0)
    if warehouse.has(_backfill_log_name(table)):
        backfilled = (
            warehouse.read(_backfill_log_name(table))
            .filter(col("column_name") == column)
            .select(join_key)
        )

    # The column is missing from the silver schema until the first row containing it is written.
    df = union_all(
        [
            warehouse.read(table.name),
            bronze.read(table).select(quote_identifiers(column)).limit(0),
        ]
    )
    for name, versions in {"load": loaded, "backfill": backfilled}.items():
        df = df.join(versions.withColumn(f"_{name}", lit(name)), join_key, "left")
    return df.withColumn("filled_by", coalesce("_load", "_backfill", lit("none"))).drop(
        "_load", "_backfill"
    )


def _backfill(
    bronze: Bronze, warehouse: Store, source: Source, table: Table, column: str
) -> int:
    join_key = table.version_key
    source_df = source.extract(table)
    if column not in source_df.columns:
        return 0
    pending = (
        get_backfill_status(bronze, warehouse, table, column)
        .filter("filled_by = 'none'")
        .select(join_key)
    )
    with scratch_scope():
        matched, metrics = materialize_measured(
            source_df.select(quote_identifiers(*join_key, column)).join(
                pending, join_key
            )
        )
        if not metrics["rows"]:
            return 0
        updates = (
            warehouse.read_matching(table.name, matched, table.key)
            .drop(column)
            .join(matched, join_key)
        )
        patch = warehouse.stage_upsert(
            table.name, updates, table.key, track=[UPDATED_AT]
        )
        log_part = warehouse.stage(
            _backfill_log_name(table),
            matched.select(*join_key, *alias_columns(column_name=column)),
        )
    warehouse.commit([patch, log_part], progress=revised(warehouse, table.name))
    return patch.rows


def _backfill_log_name(table: Table) -> str:
    return f"{table.name}_backfilled"
