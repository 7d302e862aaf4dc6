"""Load full CSV exports into the nine typed tables, either all-or-nothing or with invalid records quarantined."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopstrata.concurrency import run_concurrently
from shopstrata.functions.clock import shop_now
from shopstrata.operators.ingest import conform_to_schema
from shopstrata.operators.joins import broadcast_if_small
from shopstrata.schema import ALL_TABLES, UPDATED_AT, Table
from shopstrata.seed.append import appended_exports_key
from shopstrata.seed.conflicts import RECORD_KEY, count_conflicts, resolve_conflicts
from shopstrata.seed.records import IS_READABLE, validate_records, cast_records
from shopstrata.seed.verify import count_rows
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.csv_export import read_export, read_record_table
from shopstrata.transactions.batches import BATCH_LOG

QUARANTINE = "quarantine"

_REPORT_DDL = (
    "export_no int, table_name string, records bigint, faulty_records bigint, "
    "committed boolean, stored_rows bigint, verified boolean"
)


@dataclass(frozen=True)
class TableRefreshResult:
    """The result of a full refresh for one table. `stored_rows` is read back from the store afterwards."""

    export_no: int
    table_name: str
    records: int
    faulty_records: int
    committed: bool
    stored_rows: int
    verified: bool


def full_refresh(
    store: Store, folder: str, export_no: int = 1, stamp: datetime | None = None
) -> list[TableRefreshResult]:
    """Replace all nine tables with the export in `folder`, or none if any record is invalid.

    A record is invalid if it fails row-level validation, shares its key with an otherwise valid record,
    or references no valid parent. The results are returned and saved in the store; see `refresh_report`.
    """
    with scratch_scope():
        validated = validate_records(read_export(store.spark, folder, export_no)).drop(
            "raw_text", "file", "record_no"
        )
        validated = materialize(validated, partition_by=["table_name"])
        totals, invalid = _count_records(validated)
        committed = invalid.total() == 0
        if committed:
            _reset_tables(
                store, _build_typed_tables(validated, stamp), track=[UPDATED_AT]
            )

    tables = {
        table.name: store.read(table.name)
        for table in ALL_TABLES
        if store.has(table.name)
    }
    stored = Counter(dict(count_rows(tables).collect()) if tables else {})
    report = []
    for name in (table.name for table in ALL_TABLES):
        verified = committed and stored[name] == totals[name]
        report.append(
            TableRefreshResult(
                export_no,
                name,
                totals[name],
                invalid[name],
                committed,
                stored[name],
                verified,
            )
        )
    store.commit(reports={"seed": [asdict(result) for result in report]})
    return report


def refresh_report(store: Store) -> DataFrame:
    """Return one row per full refresh attempt and table."""
    return store.reports("seed", _REPORT_DDL)


def _reset_tables(
    store: Store, tables: Mapping[str, DataFrame], track: Sequence[str] = ()
) -> None:
    """Replace the tables and clear the batch log, appended-export progress and quarantine in a single commit."""
    old_parts = [
        part for name in {*tables, BATCH_LOG, QUARANTINE} for part in store.parts(name)
    ]
    store.commit(
        store.stage_all(tables, track),
        old_parts,
        {appended_exports_key(table): [] for table in ALL_TABLES},
    )


def _count_records(validated: DataFrame) -> tuple[Counter[str], Counter[str]]:
    """Return the total and invalid record counts per table."""
    fault_counts, conflict_counts = run_concurrently(
        validated.sparkSession,
        validated.groupBy("table_name", "fault").count().collect,
        lambda: count_conflicts(validated),
    )
    totals = Counter()
    invalid = Counter(conflict_counts)
    for table_name, fault, count in fault_counts:
        totals[table_name] += count
        invalid[table_name] += count if fault else 0
    return totals, invalid


def _build_typed_tables(
    valid_records: DataFrame, stamp: datetime | None, *extra_cols: str
) -> dict[str, DataFrame]:
    """Build the nine typed tables with one shared `updated_at`. Generated keys reuse the already unique `record_id`."""
    stamp = stamp or shop_now()

    def build_table(table: Table) -> DataFrame:
        generated = [
            f"record_id AS {field.name}" for field in table.fields if field.generated
        ]
        return conform_to_schema(
            cast_records(valid_records, table, *generated, *extra_cols),
            table,
            stamp,
            *extra_cols,
        )

    return {table.name: build_table(table) for table in ALL_TABLES}


def load_with_quarantine(
    store: Store, records: DataFrame, stamp: datetime | None = None
) -> None:
    """Replace the nine tables with the valid records, and `quarantine` with the rejected records and reasons.

    Each export is validated independently, and `export_no` is kept as a column. Deduplication keeps
    the first record per key, and rejecting a parent cascades to all its descendants.
    """
    with scratch_scope():
        validated = materialize(validate_records(records), partition_by=["table_name"])
        conflicts = broadcast_if_small(resolve_conflicts(validated))
        classified = validated.join(conflicts, RECORD_KEY, "left").selectExpr(
            "*", "coalesce(fault, conflict) AS reason"
        )
        typed_tables = _build_typed_tables(
            classified.filter("reason IS NULL"), stamp, "export_no"
        )
        rejected = classified.filter("reason IS NOT NULL").select(
            *records.columns, "reason"
        )
        _reset_tables(store, {**typed_tables, QUARANTINE: rejected})


def load_readable(
    store: Store, records: DataFrame, table: Table, *extra_cols: str
) -> DataFrame:
    """Cast and load one table's records without enforcing constraints, and return the stored rows.

    Records that are malformed or fail to cast are written to `<table>_unreadable` with their raw text.
    """
    with scratch_scope():
        validated = materialize(validate_records(records, [table]))
        store.replace_tables(
            {
                table.name: cast_records(
                    validated.filter(IS_READABLE), table, *extra_cols
                ),
                f"{table.name}_unreadable": validated.filter(
                    f"NOT {IS_READABLE}"
                ).select(*records.columns, "fault"),
            }
        )
    return store.read(table.name)


def seed_with_quarantine(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the valid records of every export in the record table, and return the quarantined records."""
    store = Store(spark, root)
    load_with_quarantine(store, read_record_table(spark, folder))
    return store.read(QUARANTINE).select(
        "record_id", "export_no", "table_name", "reason", "raw_text"
    )
