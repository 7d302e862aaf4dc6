"""CLI command handlers. Each returns True on success, and its docstring is used as the command's help text."""

from __future__ import annotations

import os
from argparse import Namespace
from collections.abc import Sequence
from datetime import timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.bronze.backfill import backfill
from shopstrata.bronze.loader import Bronze, Cursor
from shopstrata.bronze.reconcile import audit_reload, reconcile
from shopstrata.jobs import JOBS
from shopstrata.plans.elt import REVENUE_MODELS, run_elt
from shopstrata.plans.models import WAREHOUSE_MODELS, Model, tracking_deletes
from shopstrata.plans.new_columns import backfill_new_columns
from shopstrata.plans.publishing import publish
from shopstrata.plans.warehouse import build_models, model_report
from shopstrata.schema import ALL_TABLES, TABLES, Table
from shopstrata.seed.inspection import check_headers, diff_exports
from shopstrata.seed.load import QUARANTINE, full_refresh, load_with_quarantine
from shopstrata.seed.records import validate_records
from shopstrata.seed.verify import EXPECTED_ROWS, compare_row_counts
from shopstrata.seed.violations import ALL_CHECKS
from shopstrata.sinks.maintenance import compact, list_unused_folders
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import Archive
from shopstrata.sources.base import Source
from shopstrata.sources.csv_export import read_export
from shopstrata.sources.drift import detect_schema_drift
from shopstrata.sources.jdbc import JdbcSource
from shopstrata.sources.snapshot import SnapshotSource, StoreSource
from shopstrata.streaming.jobs import DEFAULT_TABLES, PER_TABLE_STREAMS, SINGLE_STREAMS
from shopstrata.streaming.runner import LandingZone, batch_report, run
from shopstrata.transactions.batches import BATCH_LOG, PARENT_TABLES, apply_batches

# Database credentials come from the environment, which keeps them out of process lists and shell history.
CREDENTIAL_ENV_VARS = {
    "user": "SHOPSTRATA_DB_USER",
    "password": "SHOPSTRATA_DB_PASSWORD",
}

MAX_DISPLAY_ROWS = 100


def seed_tables(spark: SparkSession, arguments: Namespace) -> bool:
    """Atomically replace the nine tables with a CSV export and verify the stored row counts."""
    store = Store(spark, arguments.store)
    if arguments.quarantine:
        load_with_quarantine(
            store, read_export(spark, arguments.export), arguments.stamp
        )
        _show(store.read(QUARANTINE).groupBy("table_name", "reason").count())
        return True
    report = full_refresh(store, arguments.export, stamp=arguments.stamp)
    for row in report:
        print(
            f"{row.table_name}: {row.records} records, {row.faulty_records} faulty, {row.stored_rows} stored"
        )
    print(
        "Committed."
        if report[0].committed
        else "Aborted; the tables are unchanged. `inspect` lists the faults."
    )
    return all(row.verified for row in report)


def inspect_export(spark: SparkSession, arguments: Namespace) -> bool:
    """Validate a CSV export's headers, records and constraints without loading it, and store the violations."""
    store = Store(spark, arguments.store)
    records = read_export(spark, arguments.export)
    violations = {
        "header_mismatches": check_headers(records, "file")
        .filter("verdict != 'match'")
        .drop("has_bom"),
        "unsound_records": validate_records(records)
        .filter("fault IS NOT NULL")
        .select(*records.columns, "fault"),
    }
    store.replace_tables(violations)
    for check in (build_check(records) for build_check in ALL_CHECKS):
        violations[check.name] = check.publish(store)
    counts = {name: store.read(name).count() for name in violations}
    for name, count in counts.items():
        print(f"{name}: {count}")
    return not any(counts.values())


def compare_exports(spark: SparkSession, arguments: Namespace) -> bool:
    """List the keys that were inserted, changed or deleted between two CSV exports."""
    records = read_export(spark, arguments.old, 1).unionByName(
        read_export(spark, arguments.new, 2)
    )
    _write_or_show(diff_exports(records, 1, 2), arguments)
    return True


def verify_counts(spark: SparkSession, arguments: Namespace) -> bool:
    """Compare each table's row count with its expected count."""
    source = _build_source(spark, arguments)
    expected = EXPECTED_ROWS | {
        name: int(row_count) for name, row_count in arguments.expect
    }
    report = compare_row_counts(
        {table.name: source.extract(table) for table in _select_tables(arguments)},
        expected,
    ).collect()
    for row in report:
        status = "ok" if row.ok else "MISMATCH"
        print(
            f"{row.table_name}: {row.row_count} rows, expected {row.expected_rows}: {status}"
        )
    return report[0].all_ok


def apply_requests(spark: SparkSession, arguments: Namespace) -> bool:
    """Apply batches of new orders and status updates to seeded tables. Each batch is atomic."""
    store = Store(spark, arguments.store)
    requests = Archive(spark, arguments.requests)
    parent_dfs = {table: store.read(table.name) for table in PARENT_TABLES}
    apply_batches(
        store, requests.incoming_orders(), requests.status_updates(), parent_dfs
    )
    batch_log = store.read(BATCH_LOG)
    sums = [
        F.sum(name).alias(name)
        for name in batch_log.columns
        if name not in ("batch_id", "committed")
    ]
    _show(batch_log.groupBy("committed").agg(F.count("*").alias("batches"), *sums))
    return True


def show_drift(spark: SparkSession, arguments: Namespace) -> bool:
    """Show schema drift between the source and the declared schema. Extra columns do not fail the check."""
    source = _build_source(spark, arguments)
    drift = detect_schema_drift(
        {table: source.extract(table) for table in _select_tables(arguments)}
    )
    differences = drift.filter("verdict != 'same'").collect()
    for row in differences:
        print(
            f"{row.table_name}.{row.column_name}: {row.verdict}, {row.declared_type} -> {row.actual_type}"
        )
    return all(row.verdict == "extra" for row in differences)


def load_bronze(spark: SparkSession, arguments: Namespace) -> bool:
    """Append the source's new and changed rows to bronze."""
    bronze = Bronze(Store(spark, arguments.store))
    cursor = Cursor(
        arguments.cursor, timedelta(minutes=arguments.lookback), arguments.count_behind
    )
    result = bronze.load(
        _build_source(spark, arguments),
        [*_select_tables(arguments), *arguments.also],
        cursor,
    )
    _show(bronze.report(this_run=True))
    if result.ok and arguments.after_reseed:
        _show(audit_reload(bronze, result.load_id, _select_tables(arguments)))
    return result.ok


def backfill_bronze(spark: SparkSession, arguments: Namespace) -> bool:
    """Run the initial load of large tables in slices. Rerun to resume."""
    bronze = Bronze(Store(spark, arguments.store))
    source = _build_source(spark, arguments)
    for table in _select_tables(arguments):
        is_complete = backfill(
            bronze, table, source.extract(table), arguments.slices, arguments.stop_after
        )
        print(f"{table.name}: {'complete' if is_complete else 'slices remain'}")
    return True


def reconcile_bronze(spark: SparkSession, arguments: Namespace) -> bool:
    """Reconcile bronze with the source by key, and append the rows that are missing or stale in bronze."""
    _show(
        reconcile(
            Bronze(Store(spark, arguments.store)),
            _build_source(spark, arguments),
            _select_tables(arguments),
        )
    )
    return True


def build_warehouse(spark: SparkSession, arguments: Namespace) -> bool:
    """Build and test the silver and gold models from bronze. Rerun to resume."""
    warehouse = Store(spark, arguments.warehouse)
    model_runs = build_models(
        Store(spark, arguments.bronze), warehouse, _select_models(arguments)
    )
    _show(model_report(warehouse, this_run=True))
    return all(model_run.ok for model_run in model_runs)


def run_flow(spark: SparkSession, arguments: Namespace) -> bool:
    """Load ROOT/bronze, then build ROOT/warehouse from it. Rerun to resume."""
    cursor = Cursor(lookback=timedelta(minutes=arguments.lookback))
    source = _build_source(spark, arguments)
    models = (
        tracking_deletes(_select_models(arguments), source)
        if arguments.track_deletes
        else _select_models(arguments)
    )
    warehouse = run_elt(spark, source, arguments.root, models, cursor, arguments.also)
    _show(model_report(warehouse, this_run=True))
    return True


def fill_new_columns(spark: SparkSession, arguments: Namespace) -> bool:
    """Backfill new source columns for silver rows loaded before those columns were added."""
    bronze = Bronze(Store(spark, f"{arguments.root}/bronze"))
    warehouse = Store(spark, f"{arguments.root}/warehouse")
    source = _build_source(spark, arguments)
    for table in (
        table for table in _select_tables(arguments) if warehouse.has(table.name)
    ):
        for column, row_count in backfill_new_columns(
            bronze, warehouse, source, table
        ).items():
            print(f"{table.name}.{column}: {row_count} rows filled")
    return True


def publish_tables(spark: SparkSession, arguments: Namespace) -> bool:
    """Register ROOT/bronze and ROOT/warehouse as views in the Spark catalog. Later commits keep them current."""
    publish(spark, arguments.root, arguments.bronze_schema, arguments.silver_schema)
    for schema in (arguments.bronze_schema, arguments.silver_schema):
        _show(spark.sql(f"SHOW VIEWS IN `{schema}`"))
    return True


def run_stream(spark: SparkSession, arguments: Namespace) -> bool:
    """Run a streaming job over landing folders, once or continuously."""
    if arguments.job in PER_TABLE_STREAMS:
        jobs = [
            PER_TABLE_STREAMS[arguments.job](table)
            for table in _select_tables(arguments, DEFAULT_TABLES)
        ]
    else:
        jobs = [SINGLE_STREAMS[arguments.job]]
    store = Store(spark, arguments.store)
    run(
        jobs,
        store,
        LandingZone(spark, arguments.landing),
        arguments.interval if arguments.continuous else None,
    )
    _show(batch_report(store, this_run=True))
    return True


def compact_store(spark: SparkSession, arguments: Namespace) -> bool:
    """Compact the small parts of a store's tables and list unused folders."""
    store = Store(spark, arguments.store)
    for table in store.tables:
        print(f"{table}: {compact(store, table)} parts merged")
    for folder in list_unused_folders(store):
        print(f"unused: {folder}")
    return True


def query_store(spark: SparkSession, arguments: Namespace) -> bool:
    """Query a store's tables with Spark SQL."""
    store = Store(spark, arguments.store)
    for table in store.tables:
        store.read(table).createOrReplaceTempView(table)
    _write_or_show(spark.sql(arguments.query), arguments)
    return True


def run_job(spark: SparkSession, arguments: Namespace) -> bool:
    """Run a registered job on a version archive, and show or save its result."""
    job = JOBS[arguments.job]
    options = {"root": arguments.store} if "root" in signature(job).parameters else {}
    _write_or_show(job(spark, arguments.archive, **options), arguments)
    return True


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        _show(df)


def _select_tables(
    arguments: Namespace, default: Sequence[Table] = ALL_TABLES
) -> Sequence[Table]:
    return [TABLES[name] for name in arguments.tables] if arguments.tables else default


def _select_models(arguments: Namespace) -> Sequence[Model]:
    return REVENUE_MODELS if arguments.revenue_only else WAREHOUSE_MODELS


def _build_source(spark: SparkSession, arguments: Namespace) -> Source:
    if arguments.jdbc:
        credentials = {
            name: os.environ[key]
            for name, key in CREDENTIAL_ENV_VARS.items()
            if key in os.environ
        }
        relations = dict(arguments.relation)
        return JdbcSource(
            spark,
            arguments.jdbc,
            credentials,
            relations,
            max_connections=arguments.connections,
        )
    if arguments.archive:
        return Archive(spark, arguments.archive, arguments.as_of)
    if arguments.snapshot:
        return SnapshotSource(spark, arguments.snapshot)
    return StoreSource(Store(spark, arguments.seeded))
