"""Test SimHash fingerprints, near-duplicate edges and connected components against brute-force references."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shopstrata.llm.bits import to_signed_int64
from shopstrata.llm.queries import read_table, simhash_components
from shopstrata.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    compute_fingerprints,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_prose, split_words
from tests.rows import values


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_similar_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_fingerprints_match_reference_simhash(spark):
    rows = [
        (1, "one"),
        (2, "One TWO"),
        (3, "a b c"),
        (4, "a b c d"),
        (5, "a a a a a b"),
        (6, "É é"),
        *EDGE_CASE_ROWS,
    ]
    expected = {
        (row[0], row[1]): (
            row[0],
            to_signed_int64(reference_simhash(row[1])),
            rows.count(row),
        )
        for row in rows
    }
    actual_df = compute_fingerprints(corpus(spark, rows)).select(
        "doc.doc_id", "fingerprint", "n_rows"
    )
    assert_same_rows(actual_df.collect(), expected.values())


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_components_match_brute_force_including_dense_clusters(spark, most):
    rng = Random(most)

    def flip_random_bits(centre: int, bits: range, num_flips: int) -> int:
        return to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, num_flips))
        )

    centres = [rng.getrandbits(64) for _ in range(60)]
    fingerprints = [
        flip_random_bits(centre, range(64), rng.randrange(4))
        for centre in centres
        for _ in range(4)
    ]
    fingerprints += [
        flip_random_bits(centres[0], range(46, 64), rng.randrange(9))
        for _ in range(300)
    ]
    edges = values(
        find_near_duplicate_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})), most
        )
    )
    assert all(hamming_distance(*edge) <= most for edge in edges)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, most)
    )


def test_dense_cluster_produces_fewer_edges_than_similar_pairs(spark):
    edges = values(find_near_duplicate_edges(spark.range(1024).toDF("fingerprint")))
    assert len(set(connected_components(range(1024), edges).values())) == 1
    assert len(edges) < len(brute_force_similar_pairs(range(1024), 2)) / 2


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_prose(905, 30_000)
    duplicates = [
        (i, generate_prose(1).upper() if i % 2 else generate_prose(1), "web")
        for i in range(10, 400)
    ]
    documents_df = corpus(
        spark,
        [
            *duplicates,
            (None, generate_prose(1)),
            (950, f"{long_text} postscript"),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert values(deduplicated_df, "doc_id") == [None, 10, 901, 904, 905, 906, 907, 907]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0


def test_sample_components_match_brute_force(compiled_spark, sample):
    documents = values(
        read_table(compiled_spark, sample, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in documents}
    components = connected_components(
        fingerprints.values(), brute_force_similar_pairs(fingerprints.values(), 2)
    )
    min_doc_ids = {
        components[fp]: doc_id for doc_id, fp in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids[components[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert values(simhash_components(compiled_spark, sample)) == expected


def test_duplicates_across_partitions_are_aggregated_into_one_row(compiled_spark):
    rows = [(1, generate_prose(1)), *[(2, generate_prose(1))] * 40, *[(None, None)] * 9]
    actual = {
        row.doc.doc_id: row[1:]
        for row in compute_fingerprints(
            corpus(compiled_spark, rows, partitions=7)
        ).collect()
    }
    fingerprint, _ = actual[1]
    assert fingerprint != 0
    assert actual == {1: (fingerprint, 1), 2: (fingerprint, 40), None: (0, 9)}
