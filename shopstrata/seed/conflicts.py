"""Detect duplicate keys and foreign key violations among an export's otherwise valid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from shopstrata.dependencies import generations
from shopstrata.functions.sql import Sql
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.joins import broadcast_if_small, lookup_join
from shopstrata.schema import ALL_TABLES, TABLES, Table
from shopstrata.seed.records import (
    KEYED_TABLES,
    belongs_to,
    csv_columns,
    build_key_exprs,
    explode_records,
)
from shopstrata.sinks.scratch import materialize, materialize_measured

RECORD_KEY = ["export_no", "table_name", "record_id"]
_KEY = ["export_no", "key_table", "key_1", "key_2"]


def _extract_keys_and_references(validated: DataFrame) -> DataFrame:
    """Return one row for each primary key (`is_own`) and non-null foreign key of every valid record."""

    def build_key_rows(table: Table) -> list[dict[str, Sql]]:
        references = [
            {
                "key_table": f"'{column.field.parent}'",
                "key_1": column.text,
                "key_2": "''",
                "is_own": "false",
            }
            for column in csv_columns(table)
            if column.field.parent
        ]
        return [
            {
                "key_table": f"'{table.name}'",
                **build_key_exprs(table),
                "is_own": "true",
            },
            *references,
        ]

    valid = validated.filter(f"fault IS NULL AND {belongs_to(KEYED_TABLES)}")
    return explode_records(
        valid, {table: build_key_rows(table) for table in KEYED_TABLES}
    ).filter("key_1 IS NOT NULL")


def count_conflicts(validated: DataFrame) -> dict[str, int]:
    """Count otherwise valid records with a duplicate key or no valid parent, per table.

    Every primary or foreign key must identify exactly one record. A single aggregation confirms this
    for a clean export, and only the violating keys are joined back to their records.
    """
    keys = _extract_keys_and_references(validated)
    key_counts = keys.groupBy(_KEY).agg(count_if("is_own").alias("holders"))
    conflicting_keys, metrics = materialize_measured(key_counts.filter("holders != 1"))
    if not metrics["rows"]:
        return {}
    violations = lookup_join(keys, conflicting_keys, _KEY, "inner").filter(
        "is_own OR holders = 0"
    )
    return dict(
        violations.groupBy("table_name").agg(count_distinct("record_id")).collect()
    )


def resolve_conflicts(validated: DataFrame) -> DataFrame:
    """Return the records to reject for primary or foreign key violations, with the reason in `conflict`.

    Deduplication keeps the first record per key. Rejections cascade from parents to children, so
    the tables are processed in dependency order.
    """
    keys = _extract_keys_and_references(validated)
    primary_keys = keys.filter("is_own")
    retained = materialize(
        primary_keys.groupBy(_KEY).agg(
            *alias_columns(first_id=F.min("record_id"), holders=count("*"))
        )
    )
    duplicates = lookup_join(
        primary_keys, retained.filter("holders > 1"), _KEY, "inner"
    ).filter("record_id > first_id")
    rejected = [duplicates.selectExpr(*RECORD_KEY, "true AS is_repeat")]

    retained = retained.selectExpr(
        *_KEY, "key_table AS table_name", "first_id AS record_id"
    )
    for table_names in generations({table.name: table.parents for table in ALL_TABLES})[
        1:
    ]:
        child_tables = [TABLES[name] for name in table_names]
        parents = retained.filter(
            belongs_to(TABLES[name] for table in child_tables for name in table.parents)
        )
        foreign_keys = keys.filter(f"NOT is_own AND {belongs_to(child_tables)}")
        orphans = broadcast_if_small(
            lookup_join(foreign_keys, parents.select(_KEY), _KEY, "left_anti").select(
                RECORD_KEY
            )
        )
        rejected.append(orphans.selectExpr("*", "false AS is_repeat"))
        retained = retained.join(orphans, RECORD_KEY, "left_anti")
    conflict = expr(
        "if(bool_or(is_repeat), 'duplicate_key', 'missing_parent') AS conflict"
    )
    return union_all(rejected).groupBy(RECORD_KEY).agg(conflict)
