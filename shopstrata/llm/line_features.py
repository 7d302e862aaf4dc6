"""Batched feature extraction for the quality classifier, covering each line and its two neighbours."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopstrata.llm.text import STOP_WORDS

_PROSE_PUNCTUATION = ".,;:?¿\"'()«»“”„’"
_WORD_COUNT_THRESHOLDS = (5, 10, 20)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LineFeatures:
    """Per-line `features` and lengths (`chars`), flattened across a batch, with each text's line count in `per_text`."""

    features: np.ndarray
    chars: np.ndarray
    per_text: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and extract features per line. Features never depend on other texts in the batch."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_counts = _to_numpy(pc.list_value_length(line_lists))
    line_to_text = np.repeat(np.arange(len(texts)), line_counts)
    features, n_words = _per_line_features(lines, line_to_text)

    is_first = np.diff(line_to_text, prepend=-1) > 0
    is_last = np.diff(line_to_text, append=len(texts)) > 0
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features, -1, axis=0) * ~is_last[:, None]
    n_window_words = (
        n_words + np.roll(n_words, 1) * ~is_first + np.roll(n_words, -1) * ~is_last
    )
    window_covers_text = (is_first | np.roll(is_first, 1)) & (
        is_last | np.roll(is_last, -1)
    )
    context_flags = [
        is_first,
        is_last,
        window_covers_text,
        *[
            window_covers_text & (n_window_words < threshold)
            for threshold in _WORD_COUNT_THRESHOLDS
        ],
    ]
    return LineFeatures(
        np.column_stack([features, prev_features, next_features, *context_flags]),
        _to_numpy(pc.utf8_length(lines)),
        line_counts,
    )


def _per_line_features(
    lines: pa.Array, line_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(lines)
    is_word = pc.not_equal(word_lists.flatten(), "")
    word_to_line = _to_numpy(pc.list_parent_indices(word_lists).filter(is_word))
    encoded = pc.dictionary_encode(word_lists.flatten().filter(is_word))
    word_ids = _to_numpy(encoded.indices).astype(np.intp)
    word_to_text = line_to_text[word_to_line]

    def lag_word_ids(offset: int) -> np.ndarray:
        same_text = (np.roll(word_to_text, offset) == word_to_text) & (
            np.arange(len(word_ids)) >= offset
        )
        return np.where(same_text, np.roll(word_ids, offset), -1)

    prev_word_ids = lag_word_ids(1)
    word_features = [
        feature[word_ids] for feature in _word_features(encoded.dictionary)
    ]
    word_features += [
        word_ids == prev_word_ids,
        _is_duplicated(word_to_text, lag_word_ids(2), prev_word_ids, word_ids),
    ]

    n_words = np.bincount(word_to_line, minlength=len(lines))
    means = [
        np.bincount(word_to_line, feature, len(lines)) / np.maximum(n_words, 1)
        for feature in word_features
    ]
    log_n_words = np.log1p(n_words)
    is_repeated = _is_duplicated(
        line_to_text, _to_numpy(pc.dictionary_encode(lines).indices)
    )
    # A mean is more informative on a longer line, so also include its interaction with the log word count.
    columns = [
        log_n_words,
        n_words == 0,
        is_repeated,
        *means,
        *[mean * log_n_words for mean in means],
    ]
    return np.column_stack(columns).astype(np.float32), n_words


def _word_features(words: pa.Array) -> list[np.ndarray]:
    stripped = pc.utf8_trim(words, _PROSE_PUNCTUATION)
    length = _to_numpy(pc.utf8_length(words))
    flags = [
        pc.utf8_is_alpha(stripped),
        pc.utf8_is_digit(stripped),
        pc.utf8_is_lower(words),
        pc.utf8_is_title(words),
        pc.utf8_is_upper(words),
        pc.is_in(stripped, pa.array(STOP_WORDS)),
        pc.ends_with(words, "."),
        pc.ends_with(words, "!"),
    ]
    return [np.log(length), length <= 3, *map(_to_numpy, flags)]


def _is_duplicated(*key_columns: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose composite key occurs more than once, compared by 64-bit hash."""
    hashes = np.zeros(len(key_columns[0]), np.uint64)
    for column in key_columns:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    order = np.argsort(hashes)
    (duplicate_idx,) = (np.diff(hashes[order]) == 0).nonzero()
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[duplicate_idx]] = is_duplicate[order[duplicate_idx + 1]] = True
    return is_duplicate


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
