"""Static, interleaved rANS codec for blocks of token ids (Duda, 2013; Giesen, 2014).

Token `i` is assigned to lane `i % lanes`. Each lane has a 63-bit state, and all lanes share one stream of
32-bit words, so each step is vectorized across lanes. Every `SEGMENT_STEPS` steps a checkpoint stores
the states and the stream offset, so that each segment can be decoded independently.

Each block is stored as one frame:

    header       "RANS", then as uint32: tokens, lanes, steps per segment, CRC-32 of the frequency table
    checkpoints  per segment: uint32 stream offset, uint32 CRC-32 of its ids, int64 state per lane
    stream       uint32 words
    trailer      uint32 CRC-32 of all preceding bytes

All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Mapping
from functools import cached_property

import numpy as np

ID_DTYPE = np.dtype("<u4")
MAX_LANES, SEGMENT_STEPS = 1024, 256

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4s4I")
_TRAILER = struct.Struct("<I")
_WORD_DTYPE = np.dtype("<u4")
_STATE_LOWER_BOUND = 1 << 31
_MIN_SCALE_BITS = 18


class CorruptBlockError(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


def scale_frequencies(counts: Mapping[int, int]) -> dict[int, int]:
    """Scale token counts so that they sum to a power of two, with a minimum frequency of 1."""
    if not counts:
        return {}
    n_slots = 1 << max(_MIN_SCALE_BITS, len(counts).bit_length() + 4)
    total = sum(counts.values())
    scaled = {
        token: 1 + count * (n_slots - len(counts)) // total
        for token, count in sorted(counts.items())
    }
    scaled[max(scaled, key=scaled.get)] += n_slots - sum(scaled.values())
    return scaled


class FrequencyTable:
    """Encoder and decoder lookup tables built from scaled token frequencies."""

    def __init__(self, frequencies: Mapping[int, int]):
        self.frequency = np.zeros(max(frequencies, default=0) + 1, np.int64)
        self.frequency[list(frequencies)] = list(frequencies.values())
        self.first_slot = np.cumsum(self.frequency) - self.frequency
        self.scale_bits = int(self.frequency.sum()).bit_length() - 1
        self.checksum = zlib.crc32(self.frequency.astype(_WORD_DTYPE))

    @cached_property
    def token_of_slot(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.frequency), dtype=ID_DTYPE), self.frequency)


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<i8", (n_lanes,))]
    )


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode a block of token ids as a frame. Tokens are encoded in reverse so that they decode in order."""
    ids = np.ascontiguousarray(ids, ID_DTYPE)
    if (
        ids.max(initial=0) >= len(table.frequency)
        or not (frequencies := table.frequency[ids]).all()
    ):
        raise ValueError("A token is missing from the frequency table")
    first_slot = table.first_slot[ids]
    n_lanes = min(MAX_LANES, len(ids) // SEGMENT_STEPS + 1)
    segment_tokens = n_lanes * SEGMENT_STEPS
    checkpoints = np.zeros(-(-len(ids) // segment_tokens), _checkpoint_dtype(n_lanes))

    states = np.full(n_lanes, _STATE_LOWER_BOUND, np.int64)
    emitted = []
    n_words = 0
    for start in reversed(range(0, len(ids), n_lanes)):
        lane_frequencies = frequencies[start : start + n_lanes]
        active_states = states[: len(lane_frequencies)]
        (overflow_lanes,) = (
            (active_states >> (63 - table.scale_bits)) >= lane_frequencies
        ).nonzero()
        overflow_states = active_states[overflow_lanes]
        emitted.append(overflow_states.astype(_WORD_DTYPE))
        n_words += len(overflow_lanes)
        active_states[overflow_lanes] = overflow_states >> 32
        quotient, remainder = np.divmod(active_states, lane_frequencies)
        active_states[:] = (
            (quotient << table.scale_bits)
            + remainder
            + first_slot[start : start + n_lanes]
        )
        if start % segment_tokens == 0:
            checkpoints[start // segment_tokens] = (
                n_words,
                zlib.crc32(ids[start : start + segment_tokens]),
                states,
            )
    checkpoints["place"] = n_words - checkpoints["place"]

    header = _HEADER.pack(_MAGIC, len(ids), n_lanes, SEGMENT_STEPS, table.checksum)
    body = b"".join([header, checkpoints.tobytes(), *reversed(emitted)])
    return body + _TRAILER.pack(zlib.crc32(body))


class Frame:
    """An encoded block whose checksum is validated on construction."""

    def __init__(self, data: bytes, table: FrequencyTable):
        body = memoryview(data)[: -_TRAILER.size]
        if len(body) < _HEADER.size or _TRAILER.unpack_from(data, len(body))[
            0
        ] != zlib.crc32(body):
            raise CorruptBlockError("The frame does not match its checksum")
        magic, self.n_tokens, self._lanes, segment_steps, table_checksum = (
            _HEADER.unpack_from(body)
        )
        if magic != _MAGIC or table_checksum != table.checksum:
            raise CorruptBlockError(
                "The frame was not encoded with this frequency table"
            )
        self._table, self._segment_tokens = table, self._lanes * segment_steps
        n_segments = -(-self.n_tokens // self._segment_tokens)
        self._checkpoints = np.frombuffer(
            body, _checkpoint_dtype(self._lanes), n_segments, _HEADER.size
        )
        self._stream = np.frombuffer(
            body, _WORD_DTYPE, offset=_HEADER.size + self._checkpoints.nbytes
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in `[start, stop)`, decoding only the segments that overlap the range."""
        stop = self.n_tokens if stop is None else min(stop, self.n_tokens)
        first_segment, offset = divmod(start, self._segment_tokens)
        segments = [
            self._segment(i)
            for i in range(first_segment, -(-stop // self._segment_tokens))
        ]
        return np.concatenate([np.empty(0, ID_DTYPE), *segments])[
            offset : offset + max(0, stop - start)
        ]

    def _segment(self, index: int) -> np.ndarray:
        table = self._table
        checkpoint = self._checkpoints[index]
        offset = int(checkpoint["place"])
        states = checkpoint["states"].astype(np.int64)
        ids = np.empty(
            min(self._segment_tokens, self.n_tokens - index * self._segment_tokens),
            ID_DTYPE,
        )
        for start in range(0, len(ids), self._lanes):
            states = states[: len(ids) - start]
            slots = states & ((1 << table.scale_bits) - 1)
            tokens = table.token_of_slot[slots].astype(np.intp)
            ids[start : start + self._lanes] = tokens
            states = (
                table.frequency[tokens] * (states >> table.scale_bits)
                + slots
                - table.first_slot[tokens]
            )
            (underflow_lanes,) = (states < _STATE_LOWER_BOUND).nonzero()
            states[underflow_lanes] = (states[underflow_lanes] << 32) | self._stream[
                offset : offset + len(underflow_lanes)
            ]
            offset += len(underflow_lanes)
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise CorruptBlockError(f"Segment {index} does not match its checksum")
        return ids
