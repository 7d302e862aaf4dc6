"""Tests for source mixing targets, systematic sampling and the underlying prefix sums."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from shopstrata.llm.mixing import cyclic_weights, mix, plan_mix
from shopstrata.llm.prefix import with_exclusive_prefix_sum
from shopstrata.llm.queries import source_mix
from tests.compare import executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, split_words
from tests.rows import values
from tests.sessions import with_settings


@pytest.fixture
def sliced_spark(spark):
    """Return a session with AQE partition coalescing disabled, so that groups span multiple partitions."""
    return with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_matches_targets(plan) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {source: sum(row.size for row in by_source[source]) for source in sources}
    for source, target in compute_redistributed_targets(
        sizes, dict(zip(sources, cycle([5, 2, 1])))
    ).items():
        rows, rate = by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(math.floor(rate) <= row.copies <= math.ceil(rate) for row in rows)
        assert all(row.taken == row.copies * row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_prefix_sums_span_partitions(sliced_spark):
    df = sliced_spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 'hot' WHEN id < 203 THEN 'rare' END AS g"
    )
    group_starts = {
        row_id: 0 if row_id < 200 else 200 if row_id < 203 else 203
        for row_id in range(300)
    }
    expected = [
        (row_id, sum(range(start, row_id))) for row_id, start in group_starts.items()
    ]
    assert (
        values(
            with_exclusive_prefix_sum(df, "g", ["id"], "id", "before"), "id", "before"
        )
        == expected
    )


def test_redistributes_excess_budget_from_capped_sources(sliced_spark):
    counts = {"B": 2, "a": 25, "hot": 300, "é": 60, "wordless": 3, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, "" if source == "wordless" else "w " * (1 + i * 7 % 40), source)
        for i, source in enumerate(sources)
    ]
    documents = corpus(sliced_spark, rows)
    assert_matches_targets(
        plan_mix(documents, cyclic_weights(documents, (5, 2, 1))).collect()
    )


def test_handles_cascading_caps_across_thousands_of_sources(sliced_spark):
    rows = [
        (i, "w " * (1 + 20_000 // (i + 1)), f"host {i * 7 % 2003}") for i in range(2003)
    ]
    documents = corpus(sliced_spark, rows)
    weights = cyclic_weights(documents, (5, 2, 1))
    assert "SinglePartition" not in executed_plan(weights)
    assert_matches_targets(plan_mix(documents, weights).collect())


def test_sampling_depends_on_seed_but_not_partitioning(spark, sliced_spark):
    rows = [(i, "the same size", "ab"[i % 2]) for i in range(200)]
    weights = {"a": 1, "b": 3}

    def sample_copy_counts(session, partitions: int, seed: int) -> list:
        return values(
            plan_mix(corpus(session, rows, partitions), weights, seed=seed),
            "doc.doc_id",
            "copies",
        )

    copy_counts = sample_copy_counts(spark, 1, seed=0)
    assert (
        copy_counts
        == sample_copy_counts(sliced_spark, 7, seed=0)
        != sample_copy_counts(spark, 1, seed=1)
    )
    assert [
        sum(copies for doc_id, copies in copy_counts if doc_id % 2 == parity)
        for parity in (0, 1)
    ] == [50, 150]


def test_mix_matches_plan_for_edge_case_rows(spark):
    documents = corpus(spark, EDGE_CASE_ROWS)
    weights = {"web": 1, None: 1}
    mixed = mix(documents, weights)
    assert mixed.dtypes == documents.dtypes
    expected = Counter(3 * [row for row in EDGE_CASE_ROWS if row[2] in weights])
    assert (
        Counter(map(tuple, mixed.select("doc_id", "text", "source").collect()))
        == expected
    )
    assert sum(values(plan_mix(documents, weights), "taken")) == sum(
        len(split_words(row[1])) for row in expected.elements()
    )


def test_empty_input_returns_no_rows(spark):
    documents = corpus(spark, [])
    assert mix(documents, cyclic_weights(documents, (5, 2, 1))).count() == 0


def test_sample_mix_matches_targets(compiled_spark, sample):
    assert_matches_targets(source_mix(compiled_spark, sample).collect())
