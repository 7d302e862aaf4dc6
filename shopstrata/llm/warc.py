"""Read and write WARC files (ISO 28500), and build column expressions for their records.

A record is a row of `file`, `head` (the version line and header fields, as text) and `block`.
Tasks stream files through `pyarrow.fs` one record at a time, so memory use is independent of file size.
Files too large for one task are split at record boundaries.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    ceil,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    get,
    instr,
    lead,
    least,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sha1,
    sha2,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    udf,
    when,
    zeroifnull,
)

from shopstrata.llm.tasks import CHUNK_BYTES, add_library_to_worker_path
from shopstrata.llm.text import let
from shopstrata.llm.warc_streams import (
    GZIP_WBITS,
    count_whole_records,
    likely_record_start,
    resolve_filesystem,
    read_record_range,
)
from shopstrata.operators.frames import alias_columns
from shopstrata.sinks.scratch import materialize

RECORD_SCHEMA = (
    "file string, piece int, record_no long, head string, block binary, error string"
)
_RECORD_TYPE = pa.struct(
    {
        "file": pa.string(),
        "piece": pa.int32(),
        "record_no": pa.int64(),
        "head": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)

# Crawlers rotate files at about 1 GB. Avoid splitting those, since a split file is read twice.
PIECE_BYTES = 1536 << 20

_BLANK_LINE = b"\r\n\r\n"


def header_field(header: Column, name: str) -> Column:
    """Return the first value of a WARC or HTTP header field (case-insensitive name), or null if absent."""
    return get(
        regexp_extract_all(header, lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*[^\s])"), 1), 0
    )


def header_fields(header: Column) -> Column:
    """Parse the fields after the first line into an array of `name`/`value` structs, keeping order and duplicates."""

    def parse_field(line: Column) -> Column:
        value = regexp_replace(substr(line, instr(line, ":") + 1), r"\r?\n[ \t]+", " ")
        return struct(
            *alias_columns(
                name=substring_index(line, ":", 1), value=btrim(value, lit(" \t"))
            )
        )

    return transform(
        regexp_extract_all(
            header, lit(r"\n([^:\s]++:[^\r\n]*+(?:\r?\n[ \t][^\r\n]*+)*+)"), 1
        ),
        parse_field,
    )


def sha1_digest(content: Column) -> Column:
    """Return the SHA-1 digest in the usual WARC format: `sha1:` followed by 32 Base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        ]
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), let(sha1(content), hex_to_base32))


def verify_block_digest(header: Column, block: Column) -> Column:
    """Return whether a block matches its declared SHA-1 or SHA-256 digest, or null if neither is declared."""

    def matches_digest(declared_digest: Column) -> Column:
        return (
            when(declared_digest.rlike(r"^sha1:\w{32}$"), lower(sha1_digest(block)))
            .when(
                declared_digest.rlike(r"^sha1:\w{40}$"),
                concat(lit("sha1:"), sha1(block)),
            )
            .when(
                declared_digest.rlike(r"^sha256:\w{64}$"),
                concat(lit("sha256:"), sha2(block, 256)),
            )
        ) == declared_digest

    return let(lower(header_field(header, "WARC-Block-Digest")), matches_digest)


def record_id(*parts: Column) -> Column:
    """Build a name-based UUID, so record IDs are deterministic across task retries and reruns."""
    digest = md5(to_json(array(*[part.cast("string") for part in parts])))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_record_header(block: Column, fields: Mapping[str, Column | str]) -> Column:
    """Build a record header from the non-null `fields`, plus the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": octet_length(block),
    }
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    escaped_lines = [
        replace(replace(line, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
        for line in lines
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *escaped_lines)


def read_warc(
    spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC files from a path or glob. `record_no` is a record's index within its `file`.

    Corrupt data yields a row with an `error` and no record. Reading resumes at the next record, or
    at the next file if the gzip stream itself is corrupt.

    Files larger than `piece_bytes` are split across tasks, with the zero-based split index in `piece`.
    Splitting does not otherwise affect the result. A file with a single gzip member is not splittable.
    """
    add_library_to_worker_path(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    is_large = col("length") > piece_bytes
    zero = lit(0).cast("long")
    splits = files.filter(~is_large).select(
        "path", *alias_columns(piece=0, begin=zero, end=col("length"), first_no=zero)
    )
    if (
        num_splits := files.filter(is_large)
        .agg(F.sum(ceil(col("length") / piece_bytes)))
        .first()[0]
    ):
        splits = splits.unionByName(
            _split_at_record_boundaries(files.filter(is_large), piece_bytes, num_splits)
        )
    return splits.mapInArrow(_read_pieces, RECORD_SCHEMA)


def _split_at_record_boundaries(
    files: DataFrame, piece_bytes: int, num_tasks: int
) -> DataFrame:
    """Find a candidate record boundary after each split offset, then validate by reading all splits in parallel.

    The first split starts at a record, and a split that ends with a complete record confirms the next boundary.
    A split that does not (e.g. its end falls inside a nested archive) is extended to the end of the file.
    """
    split_offset = col("cut")
    length = col("length")
    num_records = col("n_records")
    find_start_udf, count_records_udf = (
        udf(func, "long", useArrow=False)
        for func in (likely_record_start, count_whole_records)
    )
    split_offsets = files.select(
        "*", explode(sequence(lit(0), length - 1, lit(piece_bytes))).alias("cut")
    )
    candidate_start = find_start_udf(
        "path", split_offset, least(split_offset + piece_bytes, length)
    )
    starts = materialize(
        split_offsets.repartition(num_tasks).select(
            "path", length, candidate_start.alias("begin")
        )
    ).dropna()

    file_window = Window.partitionBy("path").orderBy("begin")
    candidate_splits = starts.withColumn(
        "end", lead("begin").over(file_window)
    ).repartition(num_tasks)
    split_counts = materialize(
        candidate_splits.withColumn(
            "n_records", count_records_udf("path", "begin", "end")
        )
    )

    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered_splits = split_counts.select(
        "path",
        "begin",
        *alias_columns(
            piece=row_number().over(file_window) - 1,
            end=when(num_records.isNull(), length).otherwise(col("end")),
        ),
        *alias_columns(
            first_no=zeroifnull(F.sum(num_records).over(preceding_window)),
            n_proven=F.count(num_records).over(preceding_window),
        ),
    )
    return (
        numbered_splits.filter("n_proven = piece")
        .drop("n_proven")
        .repartition(num_tasks)
    )


def _read_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        records = read_record_range(split["path"], split["begin"], split["end"])
        for record_no, record in enumerate(records, split["first_no"]):
            rows.append(
                (split["path"].rpartition("/")[2], split["piece"], record_no, *record)
            )
            buffered_bytes += (
                len(record.error)
                if record.error
                else len(record.head) + len(record.block)
            )
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))


def write_warc(
    records: DataFrame, output_dir: str, compression_level: int = 1
) -> DataFrame:
    """Write each record as a gzip member of its `file` in a new `output_dir`, and return `n_records` per file.

    All rows for a file must be in one partition, in output order. Files are written under a temporary
    name and renamed once complete, so a failed task never exposes partial output to readers.
    """
    add_library_to_worker_path(records.sparkSession)
    filesystem, root = resolve_filesystem(output_dir)
    if filesystem.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(output_dir)
    filesystem.create_dir(root)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_prefix = f"{root}/_draft-{uuid.uuid4().hex}-"
        streams = {}
        counts = Counter()
        with ExitStack() as stack:
            for batch in batches:
                for file, header, block in zip(
                    *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
                ):
                    if file not in streams:
                        stream = filesystem.open_output_stream(
                            temp_prefix + file, compression=None, buffer_size=1 << 18
                        )
                        streams[file] = stack.enter_context(stream)
                    record = _BLANK_LINE.join([header.encode(), block, b""])
                    streams[file].write(
                        zlib.compress(record, compression_level, GZIP_WBITS)
                    )
                    counts[file] += 1
        for file, count in counts.items():
            filesystem.move(temp_prefix + file, f"{root}/{file}")
            yield pa.record_batch({"file": [file], "n_records": [count]})

    written_files = materialize(
        records.select("file", "head", "block").mapInArrow(
            write_partition, "file string, n_records long"
        )
    )
    if duplicate := written_files.groupBy("file").count().filter("count > 1").first():
        raise ValueError(
            f"The records of {duplicate.file} lay in {duplicate['count']} partitions, so it is incomplete"
        )
    return written_files
