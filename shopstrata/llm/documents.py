"""Document keys, and helpers for joining operator results back to the input rows.

A corpus is a DataFrame with `doc_id` and `text`. Operators work on narrow tables keyed by `doc`, a composite
key of the id and a hash of the text. Rows that match on both are duplicates of one document. Rows with the
same id, or a null id, but different text are separate documents. Other columns are never referenced by
name, so they cannot collide with an operator's internal columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when, xxhash64

from shopstrata.operators.joins import lookup_join


def document_key(*extra_cols: str) -> Column:
    """Build the `doc` join key. Null struct fields compare as equal, so rows with a null id still match."""
    return struct(
        "doc_id", xxhash64(col("text").cast("string"), *extra_cols).alias("text_hash")
    ).alias("doc")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def with_keyed_text(documents: DataFrame) -> DataFrame:
    """Select the `doc` key and `text`, replacing null text with an empty string."""
    return documents.select(document_key(), text_or_empty())


def with_keyed_row(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the `doc` key and the full input row as the struct `row`."""
    return documents.select(document_key(*extra_cols), struct("*").alias("row"))


def pack_rows(documents: DataFrame) -> DataFrame:
    """Like `with_keyed_text`, but also packs the input row into the struct `row`.

    `row.text` is cleared so that a join shuffles the text only once.
    """
    packed = documents.select(document_key(), text_or_empty(), struct("*").alias("row"))
    return packed.withColumn("row", _row_with_text(lit("")))


def unpack_rows(packed: DataFrame) -> DataFrame:
    """Restore the input rows from `pack_rows` output, using the current `text`. Originally null text stays null."""
    return packed.select(_row_with_text(col("text")).alias("row")).select("row.*")


def _row_with_text(text: Column) -> Column:
    return col("row").withField("text", when(isnotnull("row.text"), text))


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` against `rejected` on the `doc` key, returning the remaining rows unchanged."""
    return lookup_join(
        with_keyed_row(documents), rejected.select("doc").distinct(), "doc", "left_anti"
    ).select("row.*")
