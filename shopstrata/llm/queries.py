"""Queries that run each operator on a corpus directory with production parameters and return per-document results.

The directory contains `documents.parquet` and, for queries that need them, `benchmark.parquet` and `labels.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from shopstrata.llm.decontamination import flag_contaminated
from shopstrata.llm.line_dedup import drop_common_lines
from shopstrata.llm.mixing import cyclic_weights, plan_mix
from shopstrata.llm.quality_classifier import fit_quality_model, score_quality
from shopstrata.llm.quality_rules import evaluate_quality
from shopstrata.llm.simhash import cluster_near_duplicates
from shopstrata.llm.surrogates import replace_personal_data
from shopstrata.llm.token_files import read_token_files, write_token_files
from shopstrata.llm.tokenizer import resolve_tokenizer_path
from shopstrata.operators.frames import alias_columns
from shopstrata.sinks.scratch import new_scratch_path

SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE = 3, 2
WEIGHT_CYCLE, MAX_EPOCHS = (5, 2, 1), 3
QUALITY_SCORE_THRESHOLD = 0.3
VOCABULARY, END_ID = "word_bpe_49k.json", 2

SURROGATE_KEY_SETTING = "spark.shopstrata.surrogateSecret"
DEMO_SURROGATE_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weakly supervised quality filter."""
    results = evaluate_quality(read_table(spark, sf_dir, "documents")).verdicts
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc.doc_id", *signal_cols, "base_failed", "kept", "quality_probability"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    documents = read_table(spark, sf_dir, "documents")
    clusters = cluster_near_duplicates(
        documents, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters.select(
        "doc.doc_id",
        *alias_columns(fingerprint=fingerprint_hex, component_id=col("first.doc_id")),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, with round-robin source weights 5, 2, 1."""
    documents = read_table(spark, sf_dir, "documents")
    plan = plan_mix(
        documents, cyclic_weights(documents, WEIGHT_CYCLE), max_epochs=MAX_EPOCHS
    )
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a SHA-256 of each cleaned text."""
    cleaned = drop_common_lines(
        read_table(spark, sf_dir, "documents"), min_documents=10, min_chars=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-exact match of a benchmark item."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with the line classifier. A fifth of the ids are excluded from training and marked `held_out`."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    scored = score_quality(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates. Set `SURROGATE_KEY_SETTING` if the output will be shared."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    return replace_personal_data(read_table(spark, sf_dir, "documents"), key.encode())


def write_and_verify_tokens(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files to `path` (default: the shared scratch directory) and read them back as a per-document index."""
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "tokens")
    write_token_files(documents, path, resolve_tokenizer_path(VOCABULARY), END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus's token files and return each document's offset, token count and checksum."""
    return write_and_verify_tokens(read_table(spark, sf_dir, "documents"))
