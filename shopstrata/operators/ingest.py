"""Apply database-style insert semantics: type casts, defaults, write timestamps and surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shopstrata.functions.clock import literal
from shopstrata.schema import UPDATED_AT, Table


def conform_to_schema(
    df: DataFrame, table: Table, updated_at: Column | datetime, *extra_columns: str
) -> DataFrame:
    """Select and cast the table's declared columns, followed by `extra_columns`.

    Missing columns are filled with null. Every row gets the given `updated_at`: the transaction start
    time, never a task's wall-clock time, so that retries write identical rows.
    """
    input_columns = set(df.columns)
    cast_columns = [
        expr(
            f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.type}) AS {field.name}"
        )
        for field in table.fields
    ]
    return df.select(
        *cast_columns, literal(updated_at).alias(UPDATED_AT), *extra_columns
    )


def with_surrogate_key(
    df: DataFrame, key_column: str, sequence_column: str, after: int
) -> DataFrame:
    """Add surrogate keys greater than `after` by offsetting the existing unique integer `sequence_column`.

    As with a database sequence, the keys may have gaps. They require no shuffle and do not depend
    on partitioning.
    """
    min_sequence = df.agg(F.min(sequence_column)).scalar()
    return df.withColumn(
        key_column, col(sequence_column) - min_sequence + lit(after + 1).cast("long")
    )
