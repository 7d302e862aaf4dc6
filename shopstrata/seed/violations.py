"""Report constraint violations in CSV exports without dropping or modifying records.

Each check writes two tables: its violations, and `<name>_counts` with the checked and failed counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from shopstrata.functions.rules import value_rules
from shopstrata.functions.sql import Sql
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import lookup_join
from shopstrata.schema import ALL_TABLES, Table
from shopstrata.seed.records import (
    KEYED_TABLES,
    CsvColumn,
    case_by_table,
    unpivot_fields,
    csv_columns,
    parse_well_formed,
    filter_complete_keys,
)
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.csv_export import read_record_table

_CELL = ("record_id", "column_name", "export_no", "table_name")
_RULE_LABELS = {"range": "score_range"}


@dataclass(frozen=True)
class CheckResult:
    """Checked rows with a `failed` flag. Counts are grouped by `per`; `detail` lists the columns of a violation."""

    name: str
    tested: DataFrame
    per: Sequence[str]
    detail: Sequence[str]

    def publish(self, store: Store) -> DataFrame:
        """Write the violations and counts, and return the violations. Passing rows are only counted, map-side."""
        violation = when(col("failed"), struct(*self.detail)).alias("violation")
        with scratch_scope():
            aggregated = materialize(self.tested.groupBy(*self.per, violation).count())
            counts = aggregated.groupBy(*self.per).agg(
                *alias_columns(
                    checked=F.sum("count"),
                    failed=expr("sum(if(violation IS NULL, 0, count))"),
                )
            )
            violations = aggregated.filter("violation IS NOT NULL").select(
                "violation.*"
            )
            store.replace_tables({self.name: violations, f"{self.name}_counts": counts})
        return store.read(self.name)


def check_not_null(records: DataFrame) -> CheckResult:
    """Check the required columns of well-formed records for nulls. Only an unquoted empty field is null."""
    required_fields = unpivot_fields(
        records, lambda column: [{}] if column.field.required else []
    )
    checked = required_fields.selectExpr("*", "text IS NULL AS failed")
    return CheckResult(
        "not_null_violations",
        checked,
        ("export_no", "table_name", "column_name"),
        _CELL,
    )


def check_ranges_and_lengths(records: DataFrame) -> CheckResult:
    """Check range and length constraints. Nulls and numbers that fail to cast are not violations."""

    def build_rule_exprs(column: CsvColumn) -> list[dict[str, Sql]]:
        rules = value_rules(column.field, column.value)
        return [
            {"rule": f"'{_RULE_LABELS.get(rule, rule)}'", "failed": violation_expr}
            for rule, violation_expr in rules.items()
        ]

    checked = unpivot_fields(records, build_rule_exprs).withColumnRenamed(
        "text", "field_text"
    )
    group_cols = ("export_no", "table_name", "column_name", "rule")
    return CheckResult(
        "range_and_length_violations",
        checked,
        group_cols,
        (*_CELL, "rule", "field_text"),
    )


def check_primary_keys(records: DataFrame) -> CheckResult:
    """Check each export for duplicate keys, compared after casting. `variants` counts distinct payloads per key.

    Non-key columns are shuffled as a SHA-256 hash, so shuffle size does not depend on their length.
    """

    def content_expr(table: Table) -> Sql:
        return f"array({', '.join(column.text for column in csv_columns(table) if column.field.name not in table.key)})"

    key = ("export_no", "table_name", "key_1", "key_2")
    checked = (
        filter_complete_keys(parse_well_formed(records, KEYED_TABLES))
        .groupBy(
            *key,
            expr(
                f"unhex(sha2(to_json({case_by_table(KEYED_TABLES, content_expr)}), 256)) AS content"
            ),
        )
        .agg(*alias_columns(records=count("*"), record_id=F.min("record_id")))
        .groupBy(*key)
        .agg(
            *alias_columns(
                records=F.sum("records"),
                variants=count("*"),
                first_record_id=F.min("record_id"),
            )
        )
        .selectExpr("*", "records > 1 AS failed")
    )
    return CheckResult(
        "primary_key_violations",
        checked,
        key[:2],
        (*key, "records", "variants", "first_record_id"),
    )


def check_foreign_keys(records: DataFrame) -> CheckResult:
    """Check foreign keys against the well-formed parent records in the same export. Null foreign keys pass."""

    def build_parent_exprs(column: CsvColumn) -> list[dict[str, Sql]]:
        return (
            [{"parent_table": f"'{column.field.parent}'"}]
            if column.field.parent
            else []
        )

    parent_tables = [
        table
        for table in ALL_TABLES
        if any(table.name in child.parents for child in ALL_TABLES)
    ]
    parent_keys = (
        filter_complete_keys(parse_well_formed(records, parent_tables))
        .selectExpr(
            "export_no",
            "table_name AS parent_table",
            "key_1 AS missing_key",
            "true AS found",
        )
        .distinct()
    )
    foreign_keys = unpivot_fields(records, build_parent_exprs).withColumnRenamed(
        "text", "missing_key"
    )
    checked = lookup_join(
        foreign_keys, parent_keys, ["export_no", "parent_table", "missing_key"]
    ).selectExpr("*", "missing_key IS NOT NULL AND found IS NULL AS failed")
    group_cols = ("export_no", "table_name", "column_name", "parent_table")
    return CheckResult(
        "foreign_key_violations",
        checked,
        group_cols,
        (*_CELL, "parent_table", "missing_key"),
    )


ALL_CHECKS = (
    check_not_null,
    check_ranges_and_lengths,
    check_primary_keys,
    check_foreign_keys,
)


def not_null_violations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Report every null that an export contains in a NOT NULL column."""
    return check_not_null(read_record_table(spark, folder)).publish(Store(spark, root))


def range_and_length_violations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Report scores outside 1 to 5, state codes not two characters long, and overlong statuses and payment types."""
    return check_ranges_and_lengths(read_record_table(spark, folder)).publish(
        Store(spark, root)
    )


def primary_key_violations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Report duplicate primary keys within each export."""
    return check_primary_keys(read_record_table(spark, folder)).publish(
        Store(spark, root)
    )


def foreign_key_violations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Report foreign keys that reference a customer, order, product or seller missing from the export."""
    return check_foreign_keys(read_record_table(spark, folder)).publish(
        Store(spark, root)
    )
