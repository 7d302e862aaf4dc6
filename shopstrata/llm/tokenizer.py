"""Tokenizing batches of texts inside a task."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopstrata.llm.rans import ID_DTYPE
from shopstrata.llm.text import ASCII_WHITESPACE

# A worker remembers the ids of this many words, about 100 MB. Others are encoded again when they recur.
WORD_CACHE_SIZE = 650_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in `folder`, by default the one that `TOKENIZER_DIR` names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class BatchEncoder:
    """Gives the ids of `Tokenizer.encode` without special tokens added, truncation or padding.

    A tokenizer that cuts at white space and drops it gives a word the same ids wherever it stands.
    For such a one each different word is encoded once, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = self._ignores_white_space(json.loads(definition))
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        if not self.by_word:
            each = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(each), np.cumsum([len(ids) for ids in each])
        words = pc.ascii_split_whitespace(texts)
        coded = pc.dictionary_encode(words.flatten())
        vocabulary = self._packed_ids(
            coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed = pa.array(vocabulary, pa.large_binary()).take(coded.indices)
        _, offsets, data = packed.buffers()
        ends = (
            np.frombuffer(offsets, np.int64, len(packed) + 1)[
                words.offsets.to_numpy()[1:]
            ]
            // ID_DTYPE.itemsize
        )
        return np.frombuffer(data, ID_DTYPE, ends[-1]), ends

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_DTYPE,
        )

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        packed = list(map(self._remembered.get, words))
        unknown = [place for place, ids in enumerate(packed) if ids is None]
        for first in range(0, len(unknown), _WORDS_PER_CALL):
            places = unknown[first : first + _WORDS_PER_CALL]
            some = [words[place] for place in places]
            encoding = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            data = np.array(encoding.ids, ID_DTYPE).tobytes()
            bounds = (
                np.searchsorted(encoding.word_ids, np.arange(len(some) + 1))
                * ID_DTYPE.itemsize
            ).tolist()
            for place, start, stop in zip(places, bounds, bounds[1:]):
                packed[place] = data[start:stop]
            if len(self._remembered) < WORD_CACHE_SIZE:
                short = (
                    place
                    for place in places
                    if len(words[place]) <= _MAX_CACHED_WORD_LENGTH
                )
                self._remembered.update(
                    (words[place], packed[place]) for place in short
                )
        return packed

    def _ignores_white_space(self, definition: dict) -> bool:
        normalizer = self._tokenizer.normalizer
        cutter = self._tokenizer.pre_tokenizer
        spans_words = any(
            set(token["content"]) & set(ASCII_WHITESPACE)
            for token in definition["added_tokens"]
        )
        if (
            cutter is None
            or spans_words
            or not _is_context_independent(definition["normalizer"])
        ):
            return False

        def pieces(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in cutter.pre_tokenize_str(normalized)]

        kinds = ["", "ab", "Cd", "12", "?!", "'s", "é"]
        return all(
            pieces(left + blank + right) == pieces(left) + pieces(right)
            for blank in [*ASCII_WHITESPACE, ASCII_WHITESPACE]
            for left in kinds
            for right in kinds
        )


def _is_context_independent(normalizer: dict | None) -> bool:
    """Whether a normalizer is known to treat each word without regard to its neighbours."""
    if normalizer is None:
        return True
    if normalizer["type"] == "Sequence":
        return all(map(_is_context_independent, normalizer["normalizers"]))
    collapses_blanks = normalizer == {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return collapses_blanks or normalizer["type"] in (
        "NFC",
        "NFD",
        "NFKC",
        "NFKD",
        "Lowercase",
        "StripAccents",
    )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> BatchEncoder:
    """One encoder per Python worker, kept from task to task. It uses the one core that its task has."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(definition)
