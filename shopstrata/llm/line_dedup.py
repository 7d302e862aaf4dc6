"""Line-level deduplication: remove boilerplate lines that appear in many documents.

Lines are shuffled as 128-bit hashes and positions. The full text is shuffled at most once, when it is
joined with the positions of the lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from shopstrata.llm.documents import pack_rows, unpack_rows
from shopstrata.llm.text import ASCII_WHITESPACE, ascii_lower, let, split_lines
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import lookup_join
from shopstrata.sinks.scratch import materialize

_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Drop boilerplate lines and return `doc_id`, the cleaned `text`, the original `n_lines` and `n_dropped` per row.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A line is dropped
    if its key has at least `min_chars` code points and occurs in at least `min_documents` documents.
    All other lines keep their content and order.

    Null or empty text counts as one empty line, and dropping every line leaves an empty string. Long texts
    are not truncated. Duplicate rows count as one document, but all are returned. Rows with a null id are
    processed normally. Other columns are ignored, and empty input produces an empty result.
    """
    return _deduplicate_lines(documents, min_documents, min_chars).select(
        "doc.doc_id", "text", "n_lines", "n_dropped"
    )


def without_common_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Clean `text` as in `drop_common_lines`, preserving all input rows and columns. Null text stays null."""
    return unpack_rows(_deduplicate_lines(documents, min_documents, min_chars))


def _deduplicate_lines(
    documents: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    texts = pack_rows(documents)
    line_hashes = materialize(_hash_lines(texts, min_chars))
    doc_frequencies = line_hashes.groupBy(_LINE_HASH_COLUMNS).agg(
        count_distinct("doc").alias("n_documents")
    )
    common_hashes = materialize(
        doc_frequencies.filter(col("n_documents") >= min_documents).select(
            _LINE_HASH_COLUMNS
        )
    )
    drops_by_doc = (
        lookup_join(line_hashes, common_hashes, _LINE_HASH_COLUMNS, "left_semi")
        .groupBy("doc")
        .agg(collect_set("place").alias("lost"))
    )

    dropped_positions = coalesce("lost", array().cast("array<int>"))
    result = let(
        split_lines(col("text")),
        lambda lines: _reassemble_text(lines, dropped_positions),
    )
    return lookup_join(texts, drops_by_doc, "doc").select(
        "doc", "row", inline(array(result))
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    exploded = texts.select(
        "doc", posexplode(split_lines(ascii_lower(col("text")))).alias("place", "line")
    )
    keys = exploded.select(
        "doc", "place", btrim("line", lit(ASCII_WHITESPACE)).alias("key")
    )
    hashes = alias_columns(hash_high=xxhash64("key"), hash_low=xxhash64(lit(1), "key"))
    return keys.filter(length("key") >= min_chars).select("doc", "place", *hashes)


def _reassemble_text(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    text = array_join(transform(retained_positions, lambda pos: lines[pos]), "\n")
    return struct(
        *alias_columns(
            text=text,
            n_lines=size(lines).cast("long"),
            n_dropped=size(dropped_positions).cast("long"),
        )
    )
