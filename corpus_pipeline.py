"""From raw documents to token files for training: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
return input rows unmodified, including any extra columns. Empty input produces empty output, long texts are
not truncated, and rows with a null id get no special treatment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shopstrata.llm.decontamination import decontaminate
from shopstrata.llm.mixing import cyclic_weights, mix
from shopstrata.llm.quality_rules import filter_by_quality
from shopstrata.llm.queries import (
    MAX_EPOCHS,
    SIMHASH_MAX_DISTANCE,
    SIMHASH_SHINGLE_WORDS,
    WEIGHT_CYCLE,
    read_table,
    write_and_verify_tokens,
)
from shopstrata.llm.simhash import drop_near_duplicates
from shopstrata.session import build_session
from shopstrata.sinks.scratch import new_scratch_path, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicates are all kept or all dropped."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark table in `sf_dir`. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with weights that cycle through 5, 2, 1.

    Each row appears up to three times and keeps its id. Null counts as a separate source.
    """
    return mix(docs, cyclic_weights(docs, WEIGHT_CYCLE), max_epochs=MAX_EPOCHS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files at `path` and return their index.

    Null text is treated as empty.
    """
    return write_and_verify_tokens(docs, path)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's result.

    Each result is written to `output/<stage>` and read back, and the token files go to `output/tokens`.
    `output` must be a new directory. It defaults to one under `spark.checkpoint.dir`.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"path": f"{output}/tokens"} if stage is encode_tokens else {}
        with scratch_scope():
            stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
                f"{output}/{name}", compression="zstd"
            )
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for each stage's result and the token files"
    )
    arguments = parser.parse_args()
    index = run(build_session(), arguments.corpus, arguments.output)
    index.selectExpr("count(1) AS documents", "sum(n_tokens) AS tokens").show()
