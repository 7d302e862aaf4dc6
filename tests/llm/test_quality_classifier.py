"""Tests for the conditional random field (against brute force) and the classifier (against held-out labels)."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.llm import quality_classifier
from shopstrata.llm.crf import LinearChainCRF, loss_and_gradient
from shopstrata.llm.line_features import extract_line_features
from shopstrata.llm.quality_classifier import fit_quality_model, score_quality
from shopstrata.llm.queries import quality_scores, read_table
from shopstrata.operators.frames import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_junk_text, generate_prose
from tests.rows import values

_RANDOM = np.random.default_rng(0)
MODEL = LinearChainCRF(_RANDOM.normal(size=3), 0.3, _RANDOM.normal(size=(2, 2)))
LENGTHS = np.array([4, 1, 6])
FEATURES = _RANDOM.normal(size=(11, 3))
LABELS = _RANDOM.integers(0, 2, 11)


def make_labels(spark, rows):
    records = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in rows]
    return literal_table(spark, records, "doc_id long, quality int")


@pytest.fixture(scope="module")
def fitted(spark) -> LinearChainCRF:
    documents = corpus(
        spark,
        [
            (i, generate_junk_text(i // 3) if i % 3 == 0 else generate_prose(i))
            for i in range(240)
        ]
        + EDGE_CASE_ROWS,
    )
    labels = [(i, int(i % 3 > 0)) for i in range(240)] + [
        (0, 1),
        (901, None),
        (906, 1),
        (None, 0),
        (5000, 0),
    ]
    return fit_quality_model(documents, make_labels(spark, labels))


def test_marginals_and_likelihood_match_brute_force_enumeration():
    marginals = []
    loss = 0.0
    split_indices = np.cumsum(LENGTHS)[:-1]
    for features, labels in zip(
        np.split(FEATURES, split_indices), np.split(LABELS, split_indices)
    ):
        emissions, paths = features @ MODEL.weights + MODEL.bias, list(
            product((0, 1), repeat=len(labels))
        )
        weights = np.exp(
            [
                emissions @ path
                + sum(MODEL.transitions[pair] for pair in pairwise(path))
                for path in paths
            ]
        )
        marginals.extend(weights @ np.array(paths) / weights.sum())
        loss -= np.log(weights[paths.index(tuple(labels))] / weights.sum())
    assert MODEL.marginals(FEATURES, LENGTHS) == pytest.approx(marginals)
    assert loss_and_gradient(MODEL, FEATURES, LABELS, LENGTHS)[0] == pytest.approx(loss)


@pytest.mark.parametrize("parameter", ["weights", "bias", "transitions"])
def test_gradient_matches_finite_difference(parameter):
    loss, gradient = loss_and_gradient(MODEL, FEATURES, LABELS, LENGTHS)
    perturbation = 1e-7 * np.random.default_rng(1).normal(
        size=np.shape(getattr(MODEL, parameter))
    )
    perturbed_model = replace(
        MODEL, **{parameter: getattr(MODEL, parameter) + perturbation}
    )
    loss_delta = loss_and_gradient(perturbed_model, FEATURES, LABELS, LENGTHS)[0] - loss
    assert loss_delta == pytest.approx(
        np.sum(getattr(gradient, parameter) * perturbation), rel=1e-4
    )


def test_features_are_independent_of_batching():
    texts = [
        "a a a",
        "a a a\n",
        "",
        "a",
        generate_prose(1),
        generate_prose(1),
        generate_junk_text(3),
        "\n\n",
    ]
    unbatched = np.vstack(
        [extract_line_features(pa.array([text])).features for text in texts]
    )
    assert (extract_line_features(pa.array(texts)).features == unbatched).all()


def test_lines_are_scored_individually_and_weighted_by_length(spark, fitted):
    parts = [
        generate_prose(700, 60).split("\n"),
        generate_junk_text(800).split("\n"),
        generate_prose(701, 60).split("\n"),
    ]
    lines = [line for part in parts for line in part]
    _, score, line_scores = score_quality(
        corpus(spark, [(1, "\n".join(lines))]), fitted
    ).first()
    assert [line_score > 0.5 for line_score in line_scores] == [
        i != 1 for i, part in enumerate(parts) for _ in part
    ]
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(line) + 1 for line in lines])
    )


def test_scores_all_edge_case_rows(spark, fitted):
    documents = corpus(spark, EDGE_CASE_ROWS)
    scored = values(score_quality(documents, fitted), "doc_id", "score")
    assert [doc_id for doc_id, _ in scored] == values(documents, "doc_id")
    assert all(0 <= score <= 1 for _, score in scored) and dict(scored)[905] > 0.9


def test_training_sample_is_deduplicated_and_respects_limits(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "fit_chain_model",
        lambda features, labels, lengths: len(labels),
    )
    documents = corpus(spark, [(i, "one\ntwo\nthree") for i in range(10)] * 5)
    labels = make_labels(spark, [(i, 1) for i in range(10)])
    limits = [{}, {"max_documents": 4}, {"max_lines": 20}]
    assert [fit_quality_model(documents, labels, **limit) for limit in limits] == [
        30,
        12,
        18,
    ]


def test_handles_empty_scoring_or_training_data(spark, fitted):
    assert score_quality(corpus(spark, []), fitted).count() == 0
    untrained = fit_quality_model(corpus(spark, []), make_labels(spark, []))
    assert values(
        score_quality(corpus(spark, [(1, generate_prose(1))]), untrained), "score"
    ) == [0.5]


def test_predicts_held_out_labels_without_leakage(compiled_spark, sample, tmp_path):
    labels = read_table(compiled_spark, sample, "labels")
    scores = quality_scores(compiled_spark, sample)
    hits = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .selectExpr("quality", "int(predicted = quality) AS hit")
    )
    recalls = values(hits.groupBy("quality").avg("hit"))
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert values(quality_scores(compiled_spark, str(tmp_path))) == values(scores)
