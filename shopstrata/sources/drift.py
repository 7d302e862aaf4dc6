"""Detect drift between a source's actual schemas and the declared ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopstrata.operators.frames import explode_rows, union_all
from shopstrata.schema import TIME, UPDATED_AT, Table


def detect_schema_drift(source_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per column in either schema, with both types, a verdict and the source's non-null count.

    The verdict is 'missing' (only declared), 'extra' (only in the source), 'changed' or 'same'.
    """
    return union_all(_detect_table_drift(table, df) for table, df in source_dfs.items())


def _detect_table_drift(table: Table, df: DataFrame) -> DataFrame:
    declared_types = {field.name: field.type for field in table.fields} | {
        UPDATED_AT: TIME
    }
    actual_types = dict(df.dtypes)
    counts_df = df.selectExpr(
        *[f"count(`{name}`) AS _{index}" for index, name in enumerate(actual_types)]
    )
    non_null_counts = {
        name: col(f"_{index}") for index, name in enumerate(actual_types)
    }
    return counts_df.select(
        explode_rows(
            {
                "table_name": table.name,
                "column_name": name,
                "declared_type": declared_types.get(name),
                "actual_type": actual_types.get(name),
                "verdict": _classify_drift(
                    declared_types.get(name), actual_types.get(name)
                ),
                "filled_rows": non_null_counts.get(name),
            }
            for name in declared_types | actual_types
        )
    )


def _classify_drift(declared_type: str | None, actual_type: str | None) -> str:
    if actual_type is None:
        return "missing"
    if declared_type is None:
        return "extra"
    return "same" if declared_type == actual_type else "changed"
