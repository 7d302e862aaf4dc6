"""Key-level reconciliation of bronze with the source, to detect changes that cursor-based loads miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from shopstrata.bronze.loader import LOAD_ID, ROW_HASH, Bronze, Cursor, TableLoad
from shopstrata.bronze.replay import SCHEDULE, replay
from shopstrata.concurrency import concurrently
from shopstrata.functions.identity import content_hash
from shopstrata.operators.frames import literal_table
from shopstrata.schema import ALL_TABLES, COMMITTED_AT, UPDATED_AT, Table
from shopstrata.sinks.store import Part
from shopstrata.sources.archive import Archive, OptionalTimestamp
from shopstrata.sources.base import Source


def reconcile(
    bronze: Bronze, source: Source, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Append the source rows that are not in bronze, regardless of timestamp, and return counts per table.

    A repaired key is 'missing' if bronze had no version of it and 'stale' otherwise. These keys are written
    to `<table>_repairs`. The repair is a regular load without a lower bound, so watermarks never decrease.
    """
    store = bronze.store
    repair_load = bronze.stage(source, tables, Cursor(lookback=None)).raise_on_failure()

    def stage_repaired_keys(table_load: TableLoad) -> tuple[Part, dict]:
        table = table_load.table
        key_columns = list(table_load.table.key)
        repaired_df = store.scan([table_load.part]).select(*table.version_key, LOAD_ID)
        version_counts = (
            store.read_matching(table.name, repaired_df, key_columns, table_load.part)
            .groupBy(key_columns)
            .count()
        )
        state_expr = "if(count = 1, 'missing', 'stale') AS state"
        classified_df = repaired_df.join(version_counts, key_columns).selectExpr(
            *repaired_df.columns, state_expr
        )
        observation = Observation()
        part = store.stage(
            f"{table.name}_repairs",
            classified_df.observe(
                observation,
                *[
                    expr(f"count_if(state = '{s}') AS {s}_keys")
                    for s in ("missing", "stale")
                ],
            ),
        )
        return part, {"table_name": table.name, **observation.get}

    repair_parts, counts = zip(
        *concurrently(store.spark, stage_repaired_keys, repair_load.tables), strict=True
    )
    bronze.commit(repair_load, also=repair_parts)
    counts_df = literal_table(
        store.spark, counts, "table_name string, missing_keys bigint, stale_keys bigint"
    )
    report = (
        bronze.report(this_run=True)
        .filter(col("load_id") == repair_load.load_id)
        .join(counts_df, "table_name")
    )
    return report.selectExpr(
        "table_name",
        "rows_read AS source_keys",
        "missing_keys",
        "stale_keys",
        "rows_known AS matching_keys",
        "bronze_rows",
    )


def audit_reload(
    bronze: Bronze, load_id: int, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Compare a full reload of a source rebuilt with new timestamps against the previous bronze state.

    For each table, count the rows appended before (`first_rows`), during (`second_rows`) and after
    (`third_rows`) the reload, the unchanged and changed reloaded rows, and the keys no longer in the source.
    Those keys are written to `<table>_vanished` but are not deleted from bronze.
    """
    store = bronze.store

    def audit_table(table: Table) -> tuple[Part, dict]:
        versions = bronze.read(table).filter(f"{LOAD_ID} <= {load_id:d}")
        hash_expr = content_hash(
            versions.drop(UPDATED_AT, COMMITTED_AT, LOAD_ID, ROW_HASH).columns
        )
        grouped_by_key = versions.select(
            *table.version_key, LOAD_ID, hash_expr.alias("content")
        ).groupBy(*table.key)
        hashes_df = grouped_by_key.agg(
            expr(
                f"max_by(content, {UPDATED_AT}) FILTER (WHERE {LOAD_ID} < {load_id:d}) AS old"
            ),
            expr(f"max(content) FILTER (WHERE {LOAD_ID} = {load_id:d}) AS new"),
        )
        observation = Observation()
        observed_df = hashes_df.observe(
            observation,
            expr("count_if(old = new) AS unchanged_rows"),
            expr("count_if(new IS NOT NULL AND NOT old <=> new) AS changed_rows"),
        )
        part = store.stage(
            f"{table.name}_vanished",
            observed_df.filter("new IS NULL").select(*table.key),
        )
        return part, {
            "table_name": table.name,
            **observation.get,
            "vanished_keys": part.rows,
        }

    deleted_key_parts, counts = zip(
        *concurrently(store.spark, audit_table, tables), strict=True
    )
    store.commit(
        deleted_key_parts,
        retire=[
            old_part
            for part in deleted_key_parts
            for old_part in store.parts(part.table)
        ],
    )
    schema = "table_name string, unchanged_rows bigint, changed_rows bigint, vanished_keys bigint"
    loads_by_table = bronze.report().groupBy("table_name")
    appended_counts = loads_by_table.agg(
        expr(f"sum(if(load_id < {load_id:d}, rows_new, 0)) AS first_rows"),
        expr(f"sum(if(load_id = {load_id:d}, rows_new, 0)) AS second_rows"),
        expr(f"sum(if(load_id > {load_id:d}, rows_new, 0)) AS third_rows"),
    )
    return appended_counts.join(
        literal_table(store.spark, counts, schema), "table_name"
    )


def source_bronze_reconciliation(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    moments: Sequence[OptionalTimestamp] = SCHEDULE,
) -> DataFrame:
    """Load bronze incrementally, reconcile it with the final source state, and backfill missing and stale rows."""
    archive = Archive(spark, folder)
    return reconcile(replay(archive, root, moments), archive)
