"""Derive metadata (WAT) and plain-text (WET) files from WARC response records.

Each response produces a JSON `metadata` record and, if it contains text, a `conversion` record. Both
reference the response in `WARC-Refers-To` and each other in `WARC-Concurrent-To`. The metadata keeps all
of the response's WARC and HTTP header fields, including digests. Records are derived in the task that
reads them, without a shuffle, and their order is preserved.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    format_string,
    inline,
    isnotnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)

from shopstrata.llm.tasks import add_library_to_worker_path
from shopstrata.llm.warc import (
    PIECE_BYTES,
    verify_block_digest,
    header_field,
    header_fields,
    build_record_header,
    read_warc,
    record_id,
    sha1_digest,
    write_warc,
)
from shopstrata.llm.web_pages import parse_response
from shopstrata.operators.frames import alias_columns

_PAGE_SCHEMA = "http_head string, payload_start int, title string, text string, links array<string>, problem string"
_PAGE_TYPE = pa.struct(
    {
        "http_head": pa.string(),
        "payload_start": pa.int32(),
        "title": pa.string(),
        "text": pa.string(),
        "links": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)


def build_derivatives(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Write and list `X.warc.wat.gz` and `X.warc.wet.gz` in a new `output_dir` for each `X.warc.gz` at `input_path`.

    For files larger than `piece_bytes`, later splits are written to `X.piece-00001.warc.wat.gz` and so on.
    """
    return write_warc(
        derive_records(read_warc(spark, input_path, piece_bytes)), output_dir
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Build WAT and WET records (`file`, `head`, `block`) from the output of `read_warc`.

    Non-response records are skipped. Corrupt records and responses that fail text extraction produce only
    a metadata record describing the error. Null blocks are treated as empty, missing fields are omitted,
    and missing payload digests are computed. Long pages are not truncated. IDs are derived from the source
    record's ID and position, so duplicate responses in a file get distinct records. Extra columns are
    ignored, and empty input produces empty output.
    """
    add_library_to_worker_path(records.sparkSession)
    header = col("head")
    block = col("block")
    page = col("page")
    source_records = records.filter(
        (header_field(header, "WARC-Type") == "response") | isnotnull("error")
    ).select(
        "piece",
        "record_no",
        "head",
        "error",
        *alias_columns(
            file=coalesce("file", lit("unnamed")), block=coalesce(block, lit(b""))
        ),
    )
    payload = substr(block, page["payload_start"] + 1)
    parsed_records = source_records.withColumn(
        "page", arrow_udf(_read_responses, _PAGE_SCHEMA)(block)
    ).withColumns(
        {
            "source_id": header_field(header, "WARC-Record-ID"),
            "target": header_field(header, "WARC-Target-URI"),
            "date": header_field(header, "WARC-Date"),
            "payload_digest": coalesce(
                header_field(header, "WARC-Payload-Digest"), sha1_digest(payload)
            ),
        }
    )
    id_parts = [col(name) for name in ("source_id", "file", "record_no")]
    parsed_records = parsed_records.withColumns(
        {f"{kind}_id": record_id(lit(kind), *id_parts) for kind in ("wat", "wet")}
    )

    text = page["text"]
    wat_id = col("wat_id")
    wet_id = col("wet_id")
    record_structs = array(
        _build_derived_record(
            "wat",
            "metadata",
            "application/json",
            _build_wat_metadata(),
            wat_id,
            when(text.isNotNull(), wet_id),
        ),
        _build_derived_record(
            "wet", "conversion", "text/plain; charset=utf-8", text, wet_id, wat_id
        ),
    )
    derived_records = parsed_records.select(
        "file",
        "piece",
        "source_id",
        "target",
        "date",
        "payload_digest",
        inline(record_structs),
    )
    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("own_id"),
        "WARC-Date": coalesce("date", lit("1970-01-01T00:00:00Z")),
        "WARC-Target-URI": col("target"),
        "WARC-Refers-To": col("source_id"),
        "WARC-Refers-To-Payload-Digest": col("payload_digest"),
        "WARC-Concurrent-To": col("sibling_id"),
        "Content-Type": col("content_type"),
    }
    stem = regexp_replace("file", r"(\.warc)?(\.gz)?\z", "")
    split_label = when(col("piece") > 0, format_string("piece-%05d", "piece"))
    filename = concat_ws(".", stem, split_label, lit("warc"), "suffix", lit("gz"))
    return derived_records.filter(block.isNotNull()).select(
        *alias_columns(file=filename, head=build_record_header(block, fields)), block
    )


def _read_responses(blocks: pa.Array) -> pa.Array:
    return pa.array(
        [
            tuple(parse_response(block))
            for block in blocks.to_numpy(zero_copy_only=False)
        ],
        _PAGE_TYPE,
    )


def _build_derived_record(
    suffix: str,
    record_type: str,
    content_type: str,
    content: Column,
    own_id: Column,
    sibling_id: Column,
) -> Column:
    type_columns = alias_columns(
        suffix=suffix, record_type=record_type, content_type=content_type
    )
    return struct(
        *type_columns,
        *alias_columns(
            block=content.cast("binary"), own_id=own_id, sibling_id=sibling_id
        ),
    )


def _build_wat_metadata() -> Column:
    def to_struct(fields: dict[str, Column]) -> Column:
        return struct(*alias_columns(**fields))

    header, page = col("head"), col("page")
    response = {
        "Status": regexp_extract(page["http_head"], r"\AHTTP/\S+ (\d{3})", 1).try_cast(
            "int"
        ),
        "Headers": header_fields(page["http_head"]),
        "Entity-Length": octet_length("block") - page["payload_start"],
        "Entity-Digest": col("payload_digest"),
        "HTML-Metadata": to_struct({"Title": page["title"], "Links": page["links"]}),
    }
    envelope = {
        "WARC-Header-Metadata": header_fields(header),
        "Block-Digest-Verified": verify_block_digest(header, col("block")),
        "HTTP-Response-Metadata": to_struct(response),
        "Problem": coalesce("error", page["problem"]),
    }
    container = to_struct({"Filename": col("file"), "Record-Number": col("record_no")})
    return to_json(to_struct({"Container": container, "Envelope": to_struct(envelope)}))
