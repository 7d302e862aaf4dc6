"""Build bronze from a version archive by replaying incremental loads at given points in time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shopstrata.bronze.loader import DEFAULT_CURSOR, LOAD_ID, Bronze, Cursor
from shopstrata.schema import ALL_TABLES, ORDER_TABLES, ORDERS, Table
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import (
    MID_FEBRUARY,
    MID_JANUARY,
    START_OF_FEBRUARY,
    Archive,
    OptionalTimestamp,
)

SCHEDULE = (MID_JANUARY, START_OF_FEBRUARY, None)


def replay(
    archive: Archive,
    root: str | None,
    moments: Sequence[OptionalTimestamp],
    tables: Sequence[Table] = ALL_TABLES,
    cursor: Cursor = DEFAULT_CURSOR,
) -> Bronze:
    """Run one load per timestamp in `moments`. Like a scheduled run, each reopens the store and resumes from it."""
    root = Store(archive.spark, root).root
    for as_of in moments:
        Bronze(Store(archive.spark, root)).load(
            archive.at(as_of), tables, cursor
        ).raise_on_failure()
    return Bronze(Store(archive.spark, root))


def bronze_incremental_load(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    moments: Sequence[OptionalTimestamp] = (*SCHEDULE, None),
) -> DataFrame:
    """Copy new and changed rows of all nine tables into bronze by `updated_at`, and report each load."""
    report = replay(Archive(spark, folder), root, moments).report()
    return report.select(
        "table_name",
        "load_id",
        "cursor_from",
        "cursor_to",
        "rows_read",
        "rows_new",
        "bronze_rows",
        "status",
    )


def bronze_restart_after_stop(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    before: Sequence[OptionalTimestamp] = (MID_JANUARY,),
    stopped_at: OptionalTimestamp = START_OF_FEBRUARY,
    after: Sequence[OptionalTimestamp] = (MID_FEBRUARY, None),
) -> DataFrame:
    """Simulate an orders load interrupted between write and commit, resume loading, and return the committed rows."""
    archive = Archive(spark, folder)
    interrupted_bronze = replay(archive, root, before, [ORDERS])
    interrupted_bronze.stage(archive.at(stopped_at), [ORDERS]).raise_on_failure()
    restarted_bronze = replay(archive, interrupted_bronze.store.root, after, [ORDERS])
    return restarted_bronze.read(ORDERS).selectExpr(
        *ORDERS.columns, f"{LOAD_ID} AS load_id"
    )


def incremental_lookback_load(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    moments: Sequence[OptionalTimestamp] = (
        MID_JANUARY,
        START_OF_FEBRUARY,
        MID_FEBRUARY,
        None,
    ),
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Load the order tables with a lookback, and report how many late commits it recovered."""
    report = replay(
        Archive(spark, folder), root, moments, ORDER_TABLES, Cursor(lookback=lookback)
    ).report()
    return report.select(
        "table_name", "load_id", "rows_read", "rows_new", "rows_recovered", "cursor_to"
    )


def nullable_cursor_load(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    moments: Sequence[OptionalTimestamp] = SCHEDULE,
    cursor: str = "order_approved_at",
) -> DataFrame:
    """Load orders by a nullable cursor column, and count the skipped source rows by reason."""
    report = replay(
        Archive(spark, folder),
        root,
        moments,
        [ORDERS],
        Cursor(cursor, count_behind=True),
    ).report()
    return report.selectExpr(
        "load_id",
        "rows_read AS source_rows",
        "rows_null_cursor",
        "rows_known",
        "rows_behind",
        "rows_new",
        "cursor_to",
    )
