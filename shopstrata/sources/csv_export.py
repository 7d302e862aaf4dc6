"""Read CSV exports as unparsed records, from a folder of files or from an existing record table.

In multi-line mode, Spark's CSV reader processes each file in a single task, and it does not
return the raw text of each record. Files are therefore read as text lines, which keeps them
splittable, and multi-line records are reassembled only for the tables that contain any.
Only those records' lines and one summary per split are materialized.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shopstrata.concurrency import concurrently
from shopstrata.functions.csv_fields import (
    ends_multiline_record,
    starts_multiline_record,
)
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.joins import broadcast_if_small
from shopstrata.schema import ALL_TABLES, ORDERS, TABLES, Table
from shopstrata.sinks.files import Folder
from shopstrata.sinks.scratch import materialize_measured
from shopstrata.sources.multiline import WITHOUT_LINE_END, join_quoted_lines

RECORD_DDL = "record_id bigint, export_no int, table_name string, file_no bigint, record_no bigint, raw_text string"

FILE_NAME_ALIASES = {ORDERS.name: "orders"}

# Identifies a block: one file split, read sequentially by a single task.
_BLOCK_KEY = ["table_name", "file", "block"]


def read_record_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<folder>/csv_records.parquet`: one row per record across exports. Record 0 of a file is its header."""
    return spark.read.schema(RECORD_DDL).parquet(f"{folder}/csv_records.parquet")


def read_export(spark: SparkSession, folder: str, export_no: int = 1) -> DataFrame:
    """Read the records of an export that has a `<name>.csv` file or a `<name>` folder of files per table.

    The export tool may have added a prefix or suffix to the name, as in `shop_customers_2019.csv`.
    """
    entries = list(Folder(spark, folder).names_descending())
    urls = {
        table.name: [
            f"{folder}/{name}" for name in _find_table_entries(table, entries, folder)
        ]
        for table in ALL_TABLES
    }
    return read_records(spark, urls).selectExpr(f"{export_no:d} AS export_no", "*")


def _find_table_entries(table: Table, entries: Sequence[str], folder: str) -> list[str]:
    """Return exact matches for the table name, falling back to a unique match with a prefix or suffix."""
    stem = f"({table.name}|{FILE_NAME_ALIASES.get(table.name, table.name)})"
    exact_matches, partial_matches = (
        sorted(name for name in entries if re.fullmatch(rf"{pattern}(\.csv)?", name))
        for pattern in (stem, rf"([^_.][^.]*[_-])?{stem}([_-][^.]*)?")
    )
    if not exact_matches and len(partial_matches) != 1:
        raise FileNotFoundError(
            f"{folder} must hold one CSV file for {table.name}, but has {partial_matches or 'none'}"
        )
    return exact_matches or partial_matches


def read_records(spark: SparkSession, urls: Mapping[str, Sequence[str]]) -> DataFrame:
    """Read each table's files as records with `table_name`, `file`, `record_no`, `record_id` and `raw_text`.

    `record_no` is the zero-based line on which a record starts. `record_id` increases in file order and is
    unique within a table. Any byte order mark and the line endings between records are stripped.
    """
    line_dfs = dict(
        zip(
            urls,
            concurrently(
                spark, lambda name: _read_lines(spark, name, list(urls[name])), urls
            ),
        )
    )
    opener_count_exprs = {
        name: expr(f"count_if(edge.opens AND table_name = '{name}')") for name in urls
    }
    summary_df, opener_counts = materialize_measured(
        _summarise_blocks(union_all(line_dfs.values())), opener_count_exprs
    )
    offsets_df = broadcast_if_small(_compute_block_offsets(summary_df))

    def add_line_numbers(df: DataFrame, *columns: str) -> DataFrame:
        line_number_exprs = (
            "file_lines + serial - first AS record_no",
            "table_lines + serial - first AS record_id",
        )
        return df.join(offsets_df, _BLOCK_KEY).selectExpr(
            "table_name", "file", *line_number_exprs, *columns
        )

    record_dfs = []
    if single_line_dfs := [line_dfs[name] for name in urls if not opener_counts[name]]:
        record_dfs.append(add_line_numbers(union_all(single_line_dfs), "raw_text"))
    if multiline_dfs := {
        TABLES[name]: line_dfs[name] for name in urls if opener_counts[name]
    }:
        boundaries_df = add_line_numbers(
            summary_df.filter("edge IS NOT NULL").select(*_BLOCK_KEY, "edge.*"),
            "opens",
            "closes",
        )
        record_dfs.append(
            join_quoted_lines(
                add_line_numbers(union_all(multiline_dfs.values()), "raw_text"),
                boundaries_df,
                list(multiline_dfs),
            )
        )
    raw_text_expr = f"{WITHOUT_LINE_END} AS raw_text"
    return union_all(record_dfs).selectExpr(
        "table_name", "file", "record_no", "record_id", raw_text_expr
    )


def _read_lines(spark: SparkSession, table_name: str, urls: list[str]) -> DataFrame:
    lines_df = spark.read.text(urls, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "binary(value) AS bytes",
    )
    # Spark recomputes file splits for each query based on the available cores. A round trip through the JVM RDD
    # pins the splits, so each line keeps the same `serial` in every pass, even if executors are added or lost.
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(
            lines_df._jdf.rdd(), lines_df._jdf.schema()
        ),
        spark,
    )
    return pinned_df.selectExpr(
        f"'{table_name}' AS table_name",
        "file",
        "block",
        "serial",
        "string(bytes) AS raw_text",
    )


def _summarise_blocks(lines_df: DataFrame) -> DataFrame:
    """Count the lines per block. Each line that could open or close quotes gets its own row, with `edge` set."""
    opens = starts_multiline_record("raw_text")
    closes = ends_multiline_record("raw_text")
    boundary = expr(
        f"if({opens} OR {closes}, struct(serial, {opens} AS opens, {closes} AS closes), NULL) AS edge"
    )
    return lines_df.groupBy(*_BLOCK_KEY, boundary).agg(
        *alias_columns(lines=count("*"), first=F.min("serial"))
    )


def _compute_block_offsets(summary_df: DataFrame) -> DataFrame:
    """Compute each block's line offsets. `serial` is consecutive within a block, so numbering lines needs no sort."""

    def count_preceding_lines(*partition_cols: str) -> Column:
        return F.sum("lines").over(
            Window.partitionBy(*partition_cols).orderBy("file", "block")
        ) - col("lines")

    blocks_df = summary_df.groupBy(_BLOCK_KEY).agg(
        *alias_columns(lines=F.sum("lines"), first=F.min("first"))
    )
    offsets = alias_columns(
        table_lines=count_preceding_lines("table_name"),
        file_lines=count_preceding_lines("table_name", "file"),
    )
    return blocks_df.select(*_BLOCK_KEY, "first", *offsets)
