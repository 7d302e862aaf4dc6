"""A line-level quality classifier that scores each document by its fraction of good text.

A conditional random field (CRF) classifies each line in the context of its neighbours. The document score
is the length-weighted mean of the lines' forward-backward marginals. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from shopstrata.llm.crf import LinearChainCRF, fit_chain_model
from shopstrata.llm.documents import with_keyed_text, text_or_empty
from shopstrata.llm.line_features import extract_line_features
from shopstrata.llm.tasks import add_library_to_worker_path, iter_text_chunks
from shopstrata.llm.text import split_lines
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import lookup_join

_TRAINING_CHAIN_LINES = 64


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 80_000,
    seed: int = 0,
) -> LinearChainCRF:
    """Fit the CRF on a seeded sample of whole labelled documents. `labels` has `doc_id` and `quality` (1 = good).

    The sample is capped at `max_documents` documents and `max_lines` lines. Features are collected to the
    driver, while the text stays on the executors. Lines inherit their document's label, so no single document
    contains a label transition. Documents are therefore concatenated into mixed chains, from which the model
    learns where low-quality text begins and ends.

    Null and unmatched labels are ignored, and conflicting labels resolve to the minimum. Duplicate
    documents count once. With no labels, the model assigns every line a probability of 0.5.
    """
    add_library_to_worker_path(documents.sparkSession)
    texts = with_keyed_text(documents)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.min("quality").cast("int") > 0).alias("is_good"))
        .dropna()
    )
    line_counts = texts.select(
        "doc", "doc.doc_id", *alias_columns(n_lines=size(split_lines(col("text"))))
    ).distinct()
    labelled = lookup_join(line_counts, doc_labels, "doc_id", "inner").filter(
        col("n_lines") <= max_lines
    )
    candidates = (
        labelled.withColumn("lot", xxhash64(lit(seed), "doc"))
        .orderBy("lot")
        .limit(max_documents)
    )
    sample = candidates.withColumn(
        "lines_so_far", F.sum("n_lines").over(Window.orderBy("lot"))
    )
    sample = sample.filter(col("lines_so_far") <= max_lines)

    training_texts = (
        texts.join(broadcast(sample), "doc")
        .select("lot", "is_good", "n_lines", "text")
        .distinct()
    )
    examples = sorted(
        training_texts.mapInArrow(
            _extract_features, "lot long, is_good boolean, n_lines int, features binary"
        ).collect()
    )
    n_features = extract_line_features(pa.array([""])).features.shape[1]
    features = np.frombuffer(
        b"".join(row.features for row in examples), np.float32
    ).reshape(-1, n_features)
    line_labels = np.array(
        [row.is_good for row in examples for _ in range(row.n_lines)], np.int64
    )
    chain_lengths = np.bincount(np.arange(len(line_labels)) // _TRAINING_CHAIN_LINES)
    return fit_chain_model(features, line_labels, chain_lengths)


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        line_features = extract_line_features(chunk["text"])
        doc_matrices = np.split(
            line_features.features, np.cumsum(line_features.per_text)[:-1]
        )
        yield chunk.drop_columns("text").append_column(
            "features", pa.array([matrix.tobytes() for matrix in doc_matrices])
        )


def score_quality(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Score each row, returning `doc_id`, `score` (0 to 1) and `line_scores` (each line's probability of being good).

    Scores depend only on the text. Each line is weighted by its length in code points plus one for the line
    ending, so null or empty text (one empty line) also gets a score. Long texts are not truncated. Duplicate rows
    and rows with a null id are all scored. Other columns are ignored, and empty input produces an empty result.
    """
    add_library_to_worker_path(documents.sparkSession)
    texts = documents.select("doc_id", text_or_empty())

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            line_features = extract_line_features(chunk["text"])
            line_scores = model.marginals(
                line_features.features, line_features.per_text
            )
            weights = line_features.chars + 1.0
            offsets = np.concatenate([[0], np.cumsum(line_features.per_text)])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": np.add.reduceat(line_scores * weights, offsets[:-1])
                    / np.add.reduceat(weights, offsets[:-1]),
                    "line_scores": pa.ListArray.from_arrays(
                        offsets, line_scores.astype(np.float32)
                    ),
                }
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        score_batches, f"doc_id {id_type}, score double, line_scores array<float>"
    )
