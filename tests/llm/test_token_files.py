"""Test lossless round trips through rANS frames and token files. Some inputs are deliberately corrupted."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopstrata.llm import rans
from shopstrata.llm.queries import (
    END_ID,
    VOCABULARY,
    read_table,
    token_file_index,
    write_and_verify_tokens,
)
from shopstrata.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from shopstrata.llm.tokenizer import BatchEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_prose
from tests.rows import values
from tests.sessions import with_settings


def generate_zipf_ids(count: int) -> np.ndarray:
    return (np.random.default_rng(count).zipf(1.3, count) % 70_000).astype(
        rans.ID_DTYPE
    )


def build_frequency_table(ids: np.ndarray) -> rans.FrequencyTable:
    return rans.FrequencyTable(rans.scale_frequencies(Counter(ids.tolist())))


def encode_with_reference_tokenizer(
    texts, vocabulary: str = VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "count", [0, 1, 255, 256, 257, 5000, 262_144, 262_145, 600_001]
)
def test_frame_round_trip_preserves_ids(count):
    ids = generate_zipf_ids(count)
    table = build_frequency_table(ids)
    assert np.array_equal(rans.Frame(rans.encode(ids, table), table).decode(), ids)


def test_frame_round_trip_with_single_token_and_skewed_frequencies():
    for counts, ids in [({7: 1}, [7] * 1000), ({0: 10**15, 9: 1}, [9, 0, 9, 9] * 500)]:
        table = rans.FrequencyTable(rans.scale_frequencies(counts))
        assert (
            rans.Frame(rans.encode(np.array(ids), table), table).decode().tolist()
            == ids
        )


def test_frame_compresses_near_entropy_and_decodes_from_any_checkpoint():
    ids = generate_zipf_ids(1 << 20)
    table = build_frequency_table(ids)
    counts = np.unique(ids, return_counts=True)[1]
    encoded = rans.encode(ids, table)
    assert len(encoded) < 1.06 * -(counts * np.log2(counts / len(ids))).sum() / 8
    for start, stop in [
        (0, 1),
        (262_140, 262_150),
        (524_288, 524_289),
        (1_000_000, 2_000_000),
        (9, 9),
    ]:
        assert np.array_equal(
            rans.Frame(encoded, table).decode(start, stop), ids[start:stop]
        )


def test_rejects_corrupt_frames_and_mismatched_frequency_table():
    ids = generate_zipf_ids(5000)
    table = build_frequency_table(ids)
    encoded = rans.encode(ids, table)
    bit_flipped = [
        encoded[:i] + bytes([encoded[i] ^ 1]) + encoded[i + 1 :]
        for i in (0, 5, 24, 900, len(encoded) - 1)
    ]
    corrupt_with_valid_crc = bit_flipped[2][:-4] + zlib.crc32(
        bit_flipped[2][:-4]
    ).to_bytes(4, "little")
    for corrupt_frame in [*bit_flipped, corrupt_with_valid_crc, encoded[:-9], b""]:
        with pytest.raises(rans.CorruptBlockError):
            rans.Frame(corrupt_frame, table).decode()
    with pytest.raises(rans.CorruptBlockError, match="table"):
        rans.Frame(encoded, build_frequency_table(generate_zipf_ids(99)))
    with pytest.raises(ValueError, match="missing"):
        rans.encode(ids, build_frequency_table(generate_zipf_ids(99)))


@pytest.mark.parametrize(
    ("vocabulary", "by_word"), [(VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_batch_encoder_matches_reference_tokenizer(vocabulary, by_word):
    rng = Random(6)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85  ́\x00",
        "ΟΣ",
        "İ",
        "It",
        "'s",
        "12",
        "!?",
        "<|endoftext|>",
        "漢",
    ]
    texts = [
        "",
        " ",
        "x" * 3000,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)),
    ]
    encoder = BatchEncoder(
        Path(resolve_tokenizer_path(vocabulary)).read_text(encoding="utf-8")
    )
    assert encoder.by_word == by_word
    for batch_slice in (slice(0, 1), slice(0, 1500), slice(1000, None)):
        ids, end_offsets = encoder.encode(pa.array(texts)[batch_slice])
        assert [
            tokens.tolist() for tokens in np.split(ids, end_offsets[:-1])
        ] == encode_with_reference_tokenizer(texts[batch_slice], vocabulary)


def test_edge_case_rows_form_contiguous_stream_across_blocks_and_shards(
    spark, tmp_path
):
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [*((i, generate_prose(i)) for i in range(-5, 60)), *EDGE_CASE_ROWS]
    path = str(tmp_path / "tokens")
    write_token_files(
        corpus(session, rows),
        path,
        resolve_tokenizer_path(VOCABULARY),
        END_ID,
        block_tokens=500,
    )
    blocks_df = session.read.parquet(f"{path}/blocks")
    assert blocks_df.count() > blocks_df.select("shard").distinct().count() > 3

    actual = read_token_files(session, path).orderBy("start").collect()
    expected = [
        np.array([*ids, END_ID], "<u4").tobytes()
        for ids in encode_with_reference_tokenizer(row[1] for row in rows)
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(
        zip((row[0] for row in rows), expected)
    )
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    stream = b"".join(row.ids for row in actual)
    chunks = read_token_range(session, path, 777, 20_000).orderBy("start").collect()
    assert (chunks[0].start, b"".join(row.ids for row in chunks)) == (
        777,
        stream[4 * 777 : 4 * 20_000],
    )


def test_empty_input_writes_readable_files_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        write_and_verify_tokens(corpus(spark, []), str(tmp_path / "tokens")).count()
        == 0
    )
    with pytest.raises(Exception, match="already exists"):
        write_and_verify_tokens(corpus(spark, []), str(tmp_path / "tokens"))


def test_sample_token_index_matches_reference_tokenizer(compiled_spark, sample):
    doc_ids, texts = zip(
        *values(read_table(compiled_spark, sample, "documents"), "doc_id", "text")
    )
    ids = [
        np.array([*tokens, END_ID], "<u4")
        for tokens in encode_with_reference_tokenizer(texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert values(token_file_index(compiled_spark, sample)) == list(expected)
