"""Tests for text quality signals, rule voting and the label model."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from shopstrata.llm.label_model import ABSTAIN, BAD, GOOD, MAX_RULES, fit_label_model
from shopstrata.llm.quality_rules import (
    RULES,
    Rule,
    evaluate_quality,
    filter_by_quality,
    compute_text_signals,
)
from shopstrata.llm.queries import quality_verdicts, read_table
from shopstrata.llm.statements import BASE_COUNTS_SQL
from tests.compare import assert_matches_sql, assert_same_rows, executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    generate_junk_text,
    generate_prose,
    split_words,
)
from tests.rows import values

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng, fragments = Random(1), ["a ", "a ", "b ", "A\n", "<é>\t", "\n", "\r\n", "#1 "]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(60)))) for i in range(200)
    ]
    rows += [
        (200, "a a a a a"),
        (201, "a a a a a a"),
        (202, "a b c d e x a b c d e"),
        *EDGE_CASE_ROWS,
    ]
    actual = compute_text_signals(corpus(spark, rows)).select(
        "doc.doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        actual.collect(), [(row[0], *reference_counts(row[1])) for row in rows]
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = Random(2)
    good_accuracies = (0.99, 0.95, 0.9, 0.8, 0.7)
    bad_accuracies = (0.9, 0.8, 0.85, 0.6, 0.5)

    def simulate_votes(label: int) -> dict[str, int]:
        votes = [
            label if rng.random() < accuracy else -label
            for accuracy in (good_accuracies if label == GOOD else bad_accuracies)
        ]
        return {
            f"rule_{i}": ABSTAIN if rng.random() < 0.2 else vote
            for i, vote in enumerate(votes)
        }

    rows = [simulate_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(20_000)]
    model = fit_label_model(spark.createDataFrame(pa.Table.from_pylist(rows)))
    assert (model.good_share, *model.on_good, *model.on_bad) == pytest.approx(
        (0.7, *good_accuracies, *bad_accuracies), abs=0.03
    )


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        fit_label_model(
            spark.range(1).selectExpr(*[f"1 AS rule_{i}" for i in range(MAX_RULES + 1)])
        )


def test_filters_low_quality_documents_despite_noisy_rule(spark):
    documents = corpus(
        spark,
        [
            (i, generate_prose(i, 60 + i) if i < 120 else generate_junk_text(i))
            for i in range(160)
        ],
    )
    result = evaluate_quality(
        documents,
        [*RULES[1:], Rule("parity", good="n_words % 2 = 0", bad="n_words % 2 = 1")],
    )
    assert values(result.verdicts.filter("kept"), "doc.doc_id") == list(range(120))
    assert result.model.on_good[-1] < 0.6 < min(result.model.on_good[:-1])


def test_preserves_schema_and_duplicates_for_edge_case_rows(spark):
    documents = corpus(spark, [*EDGE_CASE_ROWS, (907, generate_junk_text(0))])
    filtered = filter_by_quality(documents)
    assert filtered.dtypes == documents.dtypes
    assert_same_rows(
        filtered.select("doc_id", "text", "source").collect(), EDGE_CASE_ROWS[4:10]
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(corpus(spark, [])).count() == 0


def test_computes_text_signals_in_jvm_without_shuffle(spark, data_folder):
    plan = executed_plan(
        compute_text_signals(
            read_table(spark, str(data_folder / "sf0.001"), "documents")
        )
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_sample_matches_reference_sql_and_labels(compiled_spark, sample):
    verdicts = quality_verdicts(compiled_spark, sample)
    assert_matches_sql(
        verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        sample,
        BASE_COUNTS_SQL,
    )
    assert verdicts.filter("base_failed AND kept").isEmpty()
    labelled = verdicts.filter("NOT base_failed").join(
        read_table(compiled_spark, sample, "labels"), "doc_id"
    )
    assert labelled.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
