"""Parallel reader and writer for a corpus stored as one entropy-coded stream of token ids.

    <path>/frequencies   token_id, frequency: corpus-wide frequency table shared by all blocks
    <path>/blocks        shard, offset, n_tokens, doc_ids, lengths, frame: documents never span blocks
    <path>/shards        shard, shard_start: written last, so only a complete corpus can be read

See `rans` for the frame format. Parquet is only the container: Spark commits it safely under task
retries on any file system, and can list a block's documents without reading its frame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    zeroifnull,
)

from shopstrata.llm import rans
from shopstrata.llm.documents import with_keyed_text
from shopstrata.llm.tasks import add_library_to_worker_path, iter_text_chunks
from shopstrata.llm.tokenizer import BatchEncoder, worker_encoder
from shopstrata.operators.frames import literal_table, alias_columns
from shopstrata.sinks.scratch import materialize, scratch_scope

BLOCK_TOKENS = 1 << 20
_FREQUENCY_SCHEMA = "token_id int, frequency int"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each row, append `eos_id`, and write the token ids to a new `path` in ascending `doc_id` order.

    `tokenizer_path` is a `tokenizers` JSON file readable by the driver. Null and empty texts produce only
    `eos_id`. Long texts extend their block instead of being split. Duplicate rows are all written, ties
    on id are broken by text hash, and null ids sort last. Other columns are ignored, and empty input
    produces files with no blocks.
    """
    spark = documents.sparkSession
    add_library_to_worker_path(spark)
    with scratch_scope():
        raw_blocks = materialize(
            _build_raw_blocks(documents, tokenizer_path, eos_id, block_tokens)
        )
        # Safe to collect: one row per distinct token id, bounded by the vocabulary size.
        counts = (
            raw_blocks.select(inline(arrays_zip("tokens", "counts")))
            .groupBy("tokens")
            .sum("counts")
            .collect()
        )
        frequencies = rans.scale_frequencies(dict(counts))
        frequency_rows = [
            {"token_id": token, "frequency": frequency}
            for token, frequency in frequencies.items()
        ]
        literal_table(spark, frequency_rows, _FREQUENCY_SCHEMA).write.parquet(
            f"{path}/frequencies"
        )

        encoded_blocks = _encode_blocks(
            raw_blocks.drop("tokens", "counts"), rans.FrequencyTable(frequencies)
        )
        encoded_blocks.write.parquet(f"{path}/blocks", compression="uncompressed")

        preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        shards = raw_blocks.groupBy("shard").agg(
            zeroifnull(F.sum(F.sum("n_tokens")).over(preceding)).alias("shard_start")
        )
        shards.write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, stream offset `start`, `n_tokens`, and `ids` as little-endian uint32 bytes.

    A corrupt block fails the read with `CorruptBlockError`.
    """
    blocks, table = _load_blocks_and_frequencies(spark, path)
    doc_id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            ids = rans.Frame(block["frame"][0].as_py(), table).decode()
            lengths = block["lengths"][0].values.to_numpy()
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            buffers = [
                None,
                pa.py_buffer(offsets * rans.ID_DTYPE.itemsize),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"][0].values,
                    "start": offsets[:-1] + block["start"][0].as_py(),
                    "n_tokens": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                }
            )

    return blocks.mapInArrow(
        decode, f"doc_id {doc_id_type}, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in `[start, stop)` as rows of `start` and `ids`, decoding from the nearest checkpoints."""
    blocks, table = _load_blocks_and_frequencies(spark, path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            block_start = block["start"][0].as_py()
            ids = rans.Frame(block["frame"][0].as_py(), table).decode(
                max(start - block_start, 0), stop - block_start
            )
            yield pa.record_batch(
                {"start": [max(start, block_start)], "ids": [ids.tobytes()]}
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return blocks.filter(overlaps_range).mapInArrow(decode, "start long, ids binary")


def _load_blocks_and_frequencies(
    spark: SparkSession, path: str
) -> tuple[DataFrame, rans.FrequencyTable]:
    add_library_to_worker_path(spark)
    # Both tables are small: one shard per shuffle partition of the write, and one frequency per distinct token id.
    shards = broadcast(spark.read.parquet(f"{path}/shards"))
    table = rans.FrequencyTable(
        dict(
            spark.read.schema(_FREQUENCY_SCHEMA)
            .parquet(f"{path}/frequencies")
            .collect()
        )
    )
    blocks = spark.read.parquet(f"{path}/blocks").join(shards, "shard")
    return (
        blocks.selectExpr(
            "shard_start + offset AS start", "n_tokens", "doc_ids", "lengths", "frame"
        ),
        table,
    )


def _build_raw_blocks(
    documents: DataFrame, tokenizer_path: str, eos_id: int, block_tokens: int
) -> DataFrame:
    """Tokenize documents into blocks of `ids`, not yet entropy-coded, with their distinct `tokens` and `counts`."""
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for rows, ids in _iter_tokenized_blocks(
            batches, worker_encoder(tokenizer_json.value), eos_id, block_tokens
        ):
            counts = np.bincount(ids)
            (tokens,) = counts.nonzero()
            list_cols = {
                "doc_ids": rows["doc_id"],
                "lengths": rows["length"],
                "tokens": tokens,
                "counts": counts[tokens],
            }
            yield pa.record_batch(
                {
                    "shard": rows["shard"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    **{
                        name: pa.ListArray.from_arrays([0, len(values)], values)
                        for name, values in list_cols.items()
                    },
                    "ids": [pa.compress(_to_byte_planes(ids), "zstd", asbytes=True)],
                }
            )
            offset += len(ids)

    # Include the source partition id in the sort key so that even duplicates of one row can spread across shards.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash", "came_from"]
    texts = with_keyed_text(documents).select(
        "doc.*", "text", *alias_columns(came_from=spark_partition_id())
    )
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return shards.select(
        "doc_id", "text", *alias_columns(shard=spark_partition_id())
    ).mapInArrow(
        tokenize,
        f"shard int, offset long, n_tokens long, doc_ids array<{texts.schema['doc_id'].dataType.simpleString()}>,"
        " lengths array<long>, tokens array<long>, counts array<long>, ids binary",
    )


def _iter_tokenized_blocks(
    batches: Iterable[pa.RecordBatch],
    encoder: BatchEncoder,
    eos_id: int,
    block_tokens: int,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each block's rows (with `length`) and token ids. A block ends with the row that reaches `block_tokens`."""
    buffered, ids = [], np.empty(0, rans.ID_DTYPE)
    for chunk in iter_text_chunks(batches):
        chunk_ids, end_offsets = encoder.encode(chunk["text"])
        ids = np.concatenate([ids, np.insert(chunk_ids, end_offsets, eos_id)])
        lengths = pa.array(np.diff(end_offsets, prepend=0) + 1)
        rows = pa.concat_batches(
            [*buffered, chunk.drop_columns("text").append_column("length", lengths)]
        )
        while len(ids) >= block_tokens:
            end_offsets = np.cumsum(rows["length"].to_numpy())
            last_row = np.searchsorted(end_offsets, block_tokens)
            yield rows[: last_row + 1], ids[: end_offsets[last_row]]
            rows = rows[last_row + 1 :]
            ids = ids[end_offsets[last_row] :]
        buffered = [rows]
    if len(ids):
        yield buffered[0], ids


def _encode_blocks(raw_blocks: DataFrame, table: rans.FrequencyTable) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            planes = pa.decompress(
                block["ids"][0].as_buffer(),
                block["n_tokens"][0].as_py() * rans.ID_DTYPE.itemsize,
                "zstd",
            )
            frame = rans.encode(_from_byte_planes(planes), table)
            yield block.drop_columns("ids").append_column("frame", pa.array([frame]))

    return raw_blocks.mapInArrow(
        encode, raw_blocks.withColumnRenamed("ids", "frame").schema
    )


def _to_byte_planes(ids: np.ndarray) -> bytes:
    """Byte-shuffle ids into one plane per byte position, so that the mostly zero high bytes compress well."""
    return b"".join(
        ids.view(np.uint8)[i :: rans.ID_DTYPE.itemsize].copy()
        for i in range(rans.ID_DTYPE.itemsize)
    )


def _from_byte_planes(planes: pa.Buffer) -> np.ndarray:
    return (
        np.column_stack(
            np.frombuffer(planes, np.uint8).reshape(rans.ID_DTYPE.itemsize, -1)
        )
        .view(rans.ID_DTYPE)
        .ravel()
    )


def _iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
