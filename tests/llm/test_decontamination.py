"""Tests for leak detection on a synthetic benchmark, checked against a brute-force sliding-window search."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from shopstrata.llm.decontamination import (
    LeakSearchConfig,
    decontaminate,
    find_leaks,
    flag_contaminated,
)
from shopstrata.llm.queries import benchmark_contamination, read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_prose
from tests.rows import values


def make_benchmark(spark, items):
    return corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_best_windows(documents, items, search: LeakSearchConfig) -> list[tuple]:
    """Return the best matching window per document and benchmark item, without prefiltering or indexing."""

    def count_shingles(words) -> Counter:
        return Counter(zip(*(words[offset:] for offset in range(search.shingle_words))))

    def compute_simhash(words) -> np.ndarray:
        hashes = np.array(
            [xxhash.xxh64_intdigest(word.encode(), 42) for word in words], np.uint64
        )
        return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
            axis=0
        ) > len(words)

    def sum_tfidf(counts: Counter) -> int:
        return sum(
            n * math.ceil(1000 * math.log1p(len(items) / (item_freq[shingle] or 1)))
            for shingle, n in counts.items()
        )

    item_freq = Counter(
        shingle
        for _, text in items
        for shingle in count_shingles(reference_tokenize(text))
    )
    leaks = []
    for doc_id, words in (
        (doc_id, reference_tokenize(text)) for doc_id, text in documents
    ):
        for item_id, item in (
            (item_id, reference_tokenize(text)) for item_id, text in items
        ):
            matches, item_shingles = [], count_shingles(item)
            for start in range(max(len(words) - len(item), 0) + 1):
                window = words[start : start + len(item)]
                shingles = count_shingles(window + [None] * (len(item) - len(window)))
                if (
                    similarity := sum_tfidf(shingles & item_shingles)
                    / sum_tfidf(shingles | item_shingles)
                ) >= search.min_similarity:
                    if (
                        distance := int(
                            (compute_simhash(window) != compute_simhash(item)).sum()
                        )
                    ) <= search.radius:
                        matches.append(
                            (doc_id, item_id, start, len(window), distance, similarity)
                        )
            leaks += sorted(matches, key=lambda leak: -leak[-1])[:1]
    return leaks


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(shingle_words=3, min_similarity=0.5, radius=5, blocks=3),
    ],
)
def test_prefilter_and_index_match_brute_force_search(spark, search):
    rng = Random(5)
    items = [
        (i, generate_prose(1000 + i, size))
        for i, size in enumerate([5, 14, 14, 40, 60, 150])
    ]
    items += [
        (6, f"{generate_prose(1003, 20)} {generate_prose(1006, 20)}"),
        (7, f"{generate_prose(1007, 9)} " * 4),
    ]

    def make_contaminated_text(i: int) -> str:
        words = items[i % len(items)][1].split()
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = rng.choice(["edited", "two more", ""])
        return f"{generate_prose(i, rng.choice([0, 3, 100, 127, 128]))} {' '.join(words)} {generate_prose(500 + i, i % 5)}"

    documents = [(i, make_contaminated_text(i)) for i in range(48)]
    spans = [
        slice(1, None),
        slice(None, -1),
        slice(2, -2),
        slice(None, -12),
        slice(9, None),
    ]
    documents += enumerate(
        (" ".join(text.split()[span]) for _, text in items for span in spans), start=100
    )
    expected = brute_force_best_windows(documents, items, search)
    actual = find_leaks(corpus(spark, documents), make_benchmark(spark, items), search)
    assert_same_rows(
        actual.select("doc.doc_id", *actual.columns[1:]).collect(), expected
    )
    assert {leak[-1] == 1 for leak in expected} == {True, False}


def test_repeated_shingles_use_multiset_intersection(spark):
    rng = Random(7)
    search = LeakSearchConfig(shingle_words=2, min_similarity=0.6)

    def make_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices(["ba", "do", "ki"], k=n_words))

    items = [(i, make_repetitive_text(size)) for i, size in enumerate([9, 30, 140])]
    documents = [
        (i, make_repetitive_text(size))
        for i, size in enumerate([8, 29, 64, 128, 139, 300])
    ]
    actual = find_leaks(corpus(spark, documents), make_benchmark(spark, items), search)
    expected = brute_force_best_windows(documents, items, search)
    assert_same_rows(
        actual.select("doc.doc_id", *actual.columns[1:]).collect(), expected
    )
    assert len(expected) > len(documents)


def test_compares_long_item_without_truncation(compiled_spark):
    words = generate_prose(1000, 6000).split()
    edited = " ".join([*words[:5000], "edited", *words[5001:]])
    rows = [
        (1, f"{generate_prose(1, 700)} {edited} {generate_prose(2, 700)}"),
        (2, " ".join(words[:3000])),
    ]
    actual = find_leaks(
        corpus(compiled_spark, rows),
        make_benchmark(compiled_spark, [(1, " ".join(words))]),
    )
    leaks = actual.select("doc.doc_id", "start_word", "n_words", "similarity").collect()
    assert_same_rows(leaks, [(1, 700, 6000, (5996 - 5) / (5996 + 5))])


def test_flags_reformatted_item_but_not_fragment_or_reversed_text(spark):
    item = generate_prose(1000, 40)
    words = item.split()
    texts = [
        f"«{' -- '.join(words).upper()}»",
        f"{' '.join(words[:20])} {generate_prose(2)}",
        " ".join(words[::-1]),
    ]
    rows = enumerate(texts, start=1)
    flagged = flag_contaminated(
        corpus(spark, rows), make_benchmark(spark, [(1, item), (1, item), (None, item)])
    )
    assert values(flagged) == [
        (1, True, 2, 1.0),
        (2, False, 0, 0.0),
        (3, False, 0, 0.0),
    ]


def test_flags_slightly_truncated_item(spark):
    words = generate_prose(1000, 40).split()
    rows = [
        (1, " ".join(words[:-1])),
        (2, " ".join(words[1:])),
        (3, " ".join(words[:20])),
    ]
    flagged = flag_contaminated(
        corpus(spark, rows), make_benchmark(spark, [(1, " ".join(words))])
    )
    assert_same_rows(
        flagged.collect(),
        [(1, True, 1, 35 / 37), (2, True, 1, 35 / 37), (3, False, 0, 0.0)],
    )


def test_handles_edge_case_documents_and_items(strained_spark):
    end_of_long_text = " ".join(generate_prose(905, 30_000).split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "the"),
        (4, end_of_long_text),
        (5, generate_prose(906, 20)),
        (6, generate_prose(908, 20)),
    ]
    documents = corpus(strained_spark, EDGE_CASE_ROWS)
    cleaned = decontaminate(
        documents,
        make_benchmark(strained_spark, [*items, (7, generate_prose(909, 20))]),
    )
    assert cleaned.dtypes == documents.dtypes
    assert_same_rows(
        cleaned.select("doc_id", "text", "source").collect(),
        [*EDGE_CASE_ROWS[:4], EDGE_CASE_ROWS[7], EDGE_CASE_ROWS[10]],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            corpus(spark, []), make_benchmark(spark, [(1, generate_prose(1))])
        ).count()
        == 0
    )
    assert (
        decontaminate(
            corpus(spark, [(1, generate_prose(1))]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_sample_flags_match_exact_substring_search(compiled_spark, sample):
    items = values(read_table(compiled_spark, sample, "benchmark"), "text")
    documents = values(
        read_table(compiled_spark, sample, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in documents
    ]
    assert (
        values(
            benchmark_contamination(compiled_spark, sample), "doc_id", "contaminated"
        )
        == expected
    )
