"""Reassemble CSV records that have line breaks inside quoted fields, even in malformed files.

A *boundary* is a line that could open or close quotes. A *span* runs from an opening boundary to the file's
next boundary, if that one can close it. A span is one record, unless its opening quote is spurious because:

- an interior line is not a valid continuation of a record; or
- the joined span has the wrong field count, and an interior line parses as a record on its own.

A line with a spurious opening quote is a malformed single-line record and does not affect the lines after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
)

from shopstrata.functions.csv_fields import (
    cast_field,
    count_separators,
    split_fields,
    continues_multiline_record,
    unquote,
)
from shopstrata.functions.sql import Sql
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import broadcast_if_small
from shopstrata.operators.ordered import (
    OrderedGroups,
    lead_columns,
    row_number,
    lag_columns,
    running_max,
)
from shopstrata.schema import TEXT, Table
from shopstrata.sinks.scratch import materialize

# A record must fit in a single row. A larger one fails the read before any task tries to hold it in memory.
MAX_RECORD_BYTES = 256 * 1024 * 1024

WITHOUT_LINE_END = (
    r"if(endswith(raw_text, '\r'), left(raw_text, length(raw_text) - 1), raw_text)"
)

# Lines and spans are binned into pages of this many lines, which turns a range join into an equi-join.
_PAGE_LINES = 64


def join_quoted_lines(
    lines: DataFrame, boundaries_df: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Return the numbered `lines` of `tables`, with the lines of each multi-line record merged into one row."""
    file_groups = OrderedGroups(boundaries_df, ["table_name", "file"])
    paired_df = file_groups.scan(
        boundaries_df, ["record_id"], next=lead_columns("record_id", "closes")
    ).filter("opens AND next.closes")
    candidate_spans_df = _bin_spans_by_page(
        paired_df.selectExpr(
            "table_name", "record_id AS opener", "next.record_id AS closer"
        )
    )
    span_lines_df = materialize(
        lines.join(candidate_spans_df, _is_within_span()).select(
            *lines.columns, "opener", "closer"
        )
    )

    valid_spans_df = _bin_spans_by_page(
        _remove_overlapping_spans(
            file_groups, _filter_plausible_spans(span_lines_df, tables)
        )
    )
    record_lines_df = span_lines_df.selectExpr(*lines.columns, "opener AS own").join(
        valid_spans_df, _is_within_span() & expr("own = opener")
    )
    sorted_lines = sort_array(collect_list(struct("record_id", "raw_text")))["raw_text"]
    merged_df = record_lines_df.groupBy(
        "table_name", "file", col("opener").alias("record_id")
    ).agg(
        *alias_columns(
            record_no=F.min("record_no"), raw_text=array_join(sorted_lines, "\n")
        )
    )
    return lines.join(valid_spans_df, _is_within_span(), "left_anti").unionByName(
        merged_df
    )


def _bin_spans_by_page(spans_df: DataFrame) -> DataFrame:
    page_expr = (
        f"explode(sequence(opener DIV {_PAGE_LINES}, closer DIV {_PAGE_LINES})) AS page"
    )
    return broadcast_if_small(
        spans_df.selectExpr("table_name AS of_table", "opener", "closer", page_expr)
    )


def _is_within_span() -> Column:
    same_page = f"table_name = of_table AND record_id DIV {_PAGE_LINES} = page"
    return expr(f"{same_page} AND record_id BETWEEN opener AND closer")


def _filter_plausible_spans(
    span_lines_df: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Drop spans with a spurious opening quote. Validation aggregates over their lines without concatenating them."""
    is_interior = "record_id NOT IN (opener, closer)"
    field_count_cases = " ".join(
        f"WHEN '{table.name}' THEN {len(table.csv_fields)}" for table in tables
    )
    parseable_cases = " ".join(
        f"WHEN '{table.name}' THEN {_is_readable(table)}" for table in tables
    )
    fields_df = span_lines_df.selectExpr(
        "*", f"explode(array({split_fields(WITHOUT_LINE_END)})) AS fields"
    )
    span_stats_df = fields_df.groupBy("table_name", "file", "opener", "closer").agg(
        expr(
            f"bool_or({is_interior} AND NOT {continues_multiline_record('raw_text')}) AS is_interrupted"
        ),
        expr(
            f"bool_or({is_interior} AND CASE table_name {parseable_cases} END) AS holds_a_record"
        ),
        expr(
            f"sum({count_separators('raw_text', 'record_id > opener')}) + 1 = CASE table_name {field_count_cases} END AS fits"
        ),
        expr("sum(octet_length(raw_text) + 1) AS bytes"),
        expr("min(record_no) AS line"),
    )
    size_error_expr = "raise_error(concat('The record on line ', line, ' of ', file, ' is too large: ', bytes, ' bytes'))"
    return span_stats_df.filter(
        f"""CASE WHEN is_interrupted OR holds_a_record AND NOT fits THEN false
            WHEN bytes > {MAX_RECORD_BYTES} THEN {size_error_expr} ELSE true END"""
    )


def _is_readable(table: Table) -> Sql:
    conditions = [f"array_size(fields) <=> {len(table.csv_fields)}"]
    for index, field in enumerate(table.csv_fields):
        if field.type != TEXT:
            raw_value = f"get(fields, {index})"
            conditions.append(
                f"({raw_value} = '' OR {cast_field(unquote(raw_value), field.type)} IS NOT NULL)"
            )
    return " AND ".join(conditions)


def _remove_overlapping_spans(
    file_groups: OrderedGroups, spans_df: DataFrame
) -> DataFrame:
    """Resolve overlaps, preferring the span with the expected field count, then the earlier one.

    Spans overlap when a line such as `",` both closes one and opens the next.
    """
    with_neighbours_df = file_groups.scan(
        spans_df,
        ["opener"],
        before=lag_columns("closer", "fits"),
        after=lead_columns("opener", "fits"),
    )
    overlaps_better_span = "NOT fits AND (before.closer = opener AND before.fits OR after.opener = closer AND after.fits)"
    candidates_df = with_neighbours_df.filter(f"({overlaps_better_span}) IS NOT TRUE")
    numbered_df = file_groups.scan(
        candidates_df, ["opener"], place=row_number(), rival=lag_columns("closer")
    )
    overlap_chains_df = file_groups.scan(
        numbered_df,
        ["opener"],
        first=running_max(expr("if(rival.closer <=> opener, NULL, place)")),
    )
    return overlap_chains_df.filter("(place - first) % 2 = 0")
