"""Inspect CSV exports before loading: validate headers, profile type conversions and diff two exports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    min_by,
    sort_array,
    transform,
    translate,
    when,
    zip_with,
)

from shopstrata.functions.csv_fields import is_castable, split_fields, unquote
from shopstrata.functions.sql import Sql, is_in, concat_matching_labels
from shopstrata.operators.frames import alias_columns
from shopstrata.schema import ALL_TABLES, MONEY, TEXT, Table
from shopstrata.seed.records import (
    FIELD_COLUMNS,
    IS_READABLE,
    KEYED_TABLES,
    CsvColumn,
    belongs_to,
    case_by_table,
    unpivot_fields,
    csv_columns,
    validate_records,
    filter_complete_keys,
)
from shopstrata.sources.csv_export import read_record_table

BYTE_ORDER_MARK = "\ufeff"

_SUMMED_TYPES = ("smallint", "int", "bigint", MONEY)


def check_headers(records: DataFrame, file_column: str = "file_no") -> DataFrame:
    """Compare each file's header with the schema and report the position of the first mismatch."""

    def build_expected_header(table: Table) -> Sql:
        return "array({})".format(
            ", ".join(f"'{field.name}'" for field in table.csv_fields)
        )

    file_key = ["export_no", "table_name", file_column]
    known_records = records.filter(belongs_to(ALL_TABLES))
    record_counts = known_records.groupBy(file_key).agg(
        expr("count_if(record_no != 0) AS data_records")
    )
    headers = (
        known_records.filter("record_no = 0")
        .groupBy(file_key)
        .agg(min_by("raw_text", "record_id").alias("header"))
    )

    fields = split_fields(rf"regexp_replace(header, r'\A{BYTE_ORDER_MARK}', '')")
    files = record_counts.join(headers, file_key, "left").selectExpr(
        "*",
        f"transform({fields}, name -> coalesce({unquote('name')}, '')) AS names",
        f"{case_by_table(ALL_TABLES, build_expected_header)} AS declared",
    )
    actual = col("names")
    expected = col("declared")
    actual_lower = transform(
        actual, lambda name: translate(name, ascii_uppercase, ascii_lowercase)
    )
    mismatches = zip_with(
        actual, expected, lambda name, expected_name: ~name.eqNullSafe(expected_name)
    )
    return files.select(
        *file_key,
        *alias_columns(
            has_bom=coalesce(col("header").startswith(BYTE_ORDER_MARK), lit(False)),
            verdict=when(isnull("header"), "missing")
            .when(isnull(actual), "malformed")
            .when(actual == expected, "match")
            .when(actual_lower == expected, "case_differs")
            .when(sort_array(actual) == sort_array(expected), "reordered")
            .otherwise("mismatch"),
            first_difference=when(
                actual != expected, array_position(mismatches, True).cast("int")
            ),
        ),
        "data_records",
    )


def profile_conversions(records: DataFrame) -> DataFrame:
    """Count null, converted and failed fields per export and non-string column, and sum integers and decimals."""

    def build_type_rows(column: CsvColumn) -> list[dict[str, Sql]]:
        return (
            []
            if column.field.type == TEXT
            else [{"type_name": f"'{column.field.type}'"}]
        )

    fields = unpivot_fields(records, build_type_rows).selectExpr(
        "*", f"{is_castable('text', 'type_name')} AS converts"
    )
    is_summed = is_in("type_name", _SUMMED_TYPES)
    amount = f"CASE WHEN {is_summed} THEN if(converts, try_cast(text AS decimal(28,2)), 0) END"
    return fields.groupBy("export_no", "table_name", "column_name").agg(
        expr("count_if(text IS NULL) AS null_fields"),
        expr("count_if(converts) AS converted"),
        expr("count_if(text IS NOT NULL AND NOT converts) AS failed"),
        expr(f"CAST(sum({amount}) AS decimal(38,2)) AS total"),
    )


def diff_exports(records: DataFrame, old: int, new: int) -> DataFrame:
    """Return the keys inserted, deleted or changed between two exports, comparing values after casting.

    Only readable records with a complete key are compared. For duplicate keys, the first record is used.
    """
    readable = validate_records(
        records.filter(f"export_no IN ({old:d}, {new:d})"), KEYED_TABLES
    ).filter(IS_READABLE)
    first_record = f"min_by(struct({', '.join(FIELD_COLUMNS)}), record_id)"
    pairs = (
        filter_complete_keys(readable)
        .groupBy("table_name", "key_1", "key_2")
        .agg(
            expr(f"{first_record} FILTER (WHERE export_no = {old:d}) AS old"),
            expr(f"{first_record} FILTER (WHERE export_no = {new:d}) AS new"),
        )
    )
    changes = pairs.filter("NOT old <=> new").selectExpr(
        "table_name",
        "key_1",
        "key_2",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'changed' END AS change",
        f"if(old != new, {case_by_table(KEYED_TABLES, _differing_values)}, NULL) AS changed_columns",
    )
    return changes.filter("NOT changed_columns <=> ''")


def _differing_values(table: Table) -> Sql:
    """Build SQL listing the changed non-key columns. Values are cast first, so the integers `01037` and `1037` match."""

    def has_changed(column: CsvColumn) -> Sql:
        old, new = (
            f"try_cast({side}.{column.text} AS {column.field.type})"
            for side in ("old", "new")
        )
        return f"NOT {old} <=> {new}"

    non_key_cols = [
        column for column in csv_columns(table) if column.field.name not in table.key
    ]
    return concat_matching_labels(
        {column.field.name: has_changed(column) for column in non_key_cols}
    )


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate file headers against the schema, since loading by position can put data in the wrong columns."""
    return check_headers(read_record_table(spark, folder))


def csv_conversion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count cast failures, including overflows, per column, with control totals."""
    return profile_conversions(read_record_table(spark, folder))


def export_diff(
    spark: SparkSession, folder: str, old: int = 1, new: int = 2
) -> DataFrame:
    """Compare two full exports by key. Unlike cursor-based extraction, this also detects deleted rows."""
    return diff_exports(read_record_table(spark, folder), old, new)
