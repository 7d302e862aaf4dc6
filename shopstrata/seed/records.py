"""Parse and validate the CSV records of all tables in a single pass.

Fields map to columns by position, so a parsed record has the columns `field_0`, `field_1` and so on.
Table-specific logic is expressed as a CASE on `table_name`, generated from the table schemas.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopstrata.functions.csv_fields import cast_field, split_fields, unquote
from shopstrata.functions.rules import value_rules
from shopstrata.functions.sql import Sql, array_of_structs, is_in
from shopstrata.schema import ALL_TABLES, TEXT, Field, Table

# Validation error types, in order of precedence. The first two make a record unreadable.
ERROR_TYPES = ("malformed", "bad_value", "missing_value", "bad_length", "out_of_range")

# Tables whose primary key is included in the export. Geolocation is assigned its key at load time.
KEYED_TABLES = tuple(
    table for table in ALL_TABLES if len(table.csv_fields) == len(table.fields)
)

FIELD_COLUMNS = tuple(
    f"field_{index}"
    for index in range(max(len(table.csv_fields) for table in ALL_TABLES))
)


@dataclass(frozen=True)
class CsvColumn:
    """A schema field and the name of the parsed column (`text`) that holds its string value."""

    field: Field
    text: str

    @property
    def value(self) -> Sql:
        """SQL expression that casts the text to the declared type, yielding null if the cast fails."""
        return cast_field(self.text, self.field.type)


def csv_columns(table: Table) -> list[CsvColumn]:
    return [
        CsvColumn(field, text_col)
        for field, text_col in zip(table.csv_fields, FIELD_COLUMNS, strict=False)
    ]


def belongs_to(tables: Iterable[Table]) -> Sql:
    return is_in("table_name", (table.name for table in tables))


def case_by_table(
    tables: Iterable[Table], build_expr: Callable[[Table], Sql | int]
) -> Sql:
    """Build a CASE that selects the expression for each record's table, or null for unlisted tables."""
    tables_by_expr = defaultdict(list)
    for table in tables:
        tables_by_expr[build_expr(table)].append(table)
    return "CASE {} END".format(
        " ".join(
            f"WHEN {belongs_to(group)} THEN {sql}"
            for sql, group in tables_by_expr.items()
        )
    )


def _prevent_inlining(expression: Sql) -> Sql:
    """Wrap an expression in a generator so that Catalyst does not inline it into every filter that uses it."""
    return f"explode(array({expression}))"


def parse(records: DataFrame, tables: Sequence[Table] = ALL_TABLES) -> DataFrame:
    """Parse the data records of `tables`, adding `is_well_formed` and the unquoted `FIELD_COLUMNS`."""
    data_records = records.filter(f"record_no != 0 AND {belongs_to(tables)}")
    expected_field_count = case_by_table(tables, lambda table: len(table.csv_fields))
    field_exprs = [
        f"{unquote(f'get(fields, {index})')} AS {name}"
        for index, name in enumerate(FIELD_COLUMNS)
    ]
    return (
        data_records.selectExpr(
            "*", f"{_prevent_inlining(split_fields('raw_text'))} AS fields"
        )
        .selectExpr(
            "*",
            f"array_size(fields) <=> {expected_field_count} AS is_well_formed",
            *field_exprs,
        )
        .drop("fields")
    )


def parse_well_formed(
    records: DataFrame, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    return parse(records, tables).filter("is_well_formed")


def validate_records(
    records: DataFrame, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Parse records and add `fault`: the first row-level error in `ERROR_TYPES` order, or null if valid."""
    error_expr = (
        f"if(is_well_formed, {case_by_table(tables, _first_error_expr)}, 'malformed')"
    )
    return parse(records, tables).selectExpr(
        "*", f"{_prevent_inlining(error_expr)} AS fault"
    )


def _first_error_expr(table: Table) -> Sql:
    checks = {error_type: [] for error_type in ERROR_TYPES}
    for column in csv_columns(table):
        if column.field.type != TEXT:
            checks["bad_value"].append(
                f"{column.text} IS NOT NULL AND {column.value} IS NULL"
            )
        if column.field.required:
            checks["missing_value"].append(f"{column.text} IS NULL")
        for rule, violation_expr in value_rules(column.field, column.value).items():
            checks["out_of_range" if rule == "range" else "bad_length"].append(
                violation_expr
            )
    cases = (
        f"WHEN {' OR '.join(conditions)} THEN '{error_type}'"
        for error_type, conditions in checks.items()
        if conditions
    )
    return f"CASE {' '.join(cases)} END"


def excludes_errors(*error_types: str) -> Sql:
    return f"(fault IS NULL OR NOT {is_in('fault', error_types)})"


IS_READABLE = excludes_errors("malformed", "bad_value")


def build_key_exprs(table: Table) -> dict[str, Sql]:
    """Build `key_1` and `key_2` expressions that cast the key columns to their declared types, then to strings.

    `key_2` is empty for a single-column key. A key column that is null or fails to cast yields null.
    """
    key_exprs = [
        f"string({column.value})"
        for column in csv_columns(table)
        if column.field.name in table.key
    ]
    return {
        "key_1": key_exprs[0],
        "key_2": key_exprs[1] if len(key_exprs) > 1 else "''",
    }


def filter_complete_keys(parsed: DataFrame) -> DataFrame:
    """Add `key_1` and `key_2`, keeping only records from `KEYED_TABLES` with no null key column."""

    def key_expr(name: str) -> Sql:
        return f"{case_by_table(KEYED_TABLES, lambda table: build_key_exprs(table)[name])} AS {name}"

    return parsed.selectExpr("*", key_expr("key_1"), key_expr("key_2")).filter(
        "key_1 IS NOT NULL AND key_2 IS NOT NULL"
    )


def explode_records(
    parsed: DataFrame, row_exprs: Mapping[Table, Sequence[Mapping[str, Sql]]]
) -> DataFrame:
    """Explode each record into one row per entry in its table's `row_exprs`, adding the expressions as columns."""
    return parsed.selectExpr(
        "*",
        f"inline({case_by_table(row_exprs, lambda table: array_of_structs(row_exprs[table]))})",
    )


def unpivot_fields(
    records: DataFrame,
    build_row_exprs: Callable[[CsvColumn], Iterable[Mapping[str, Sql]]],
) -> DataFrame:
    """Unpivot well-formed records into the rows that `build_row_exprs` defines for each column.

    Each row also includes `column_name` and the field's `text`. Tables that produce no rows are not read.
    """
    row_exprs = defaultdict(list)
    for table in ALL_TABLES:
        for column in csv_columns(table):
            for extra_exprs in build_row_exprs(column):
                row_exprs[table].append(
                    {
                        "column_name": f"'{column.field.name}'",
                        "text": column.text,
                        **extra_exprs,
                    }
                )
    return explode_records(parse_well_formed(records, list(row_exprs)), row_exprs)


def cast_records(
    readable_records: DataFrame, table: Table, *extra_cols: str
) -> DataFrame:
    """Select `extra_cols` from a table's readable records, followed by its CSV columns cast to their declared types."""
    casts = [
        f"try_cast({column.text} AS {column.field.type}) AS {column.field.name}"
        for column in csv_columns(table)
    ]
    return readable_records.filter(belongs_to([table])).selectExpr(*extra_cols, *casts)
