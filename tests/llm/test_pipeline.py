"""End-to-end tests for the five-stage corpus pipeline."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from shopstrata.llm.token_files import read_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_junk_text, generate_prose
from tests.rows import values


def write_corpus(spark, folder, documents, items) -> str:
    corpus(spark, documents).write.parquet(str(folder / "documents.parquet"))
    corpus(spark, items).withColumnRenamed("doc_id", "item_id").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [(i, generate_prose(i), ("web", "books", None)[i % 3]) for i in range(60)]
    junk = [(100 + i, generate_junk_text(100 + i), "web") for i in range(12)]
    duplicates = [(200 + i, generate_prose(i).lower(), "web") for i in range(5)]
    leaks = [
        (
            300,
            f"{generate_prose(300)} {generate_prose(1000, 30)} {generate_prose(301)}",
            "web",
        )
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        [*clean, *junk, *duplicates, *leaks, *EDGE_CASE_ROWS],
        [(1, generate_prose(1000, 30))],
    )

    index = run(spark, folder, str(tmp_path / "out"))
    filtered, deduplicated, decontaminated, mixed = (
        spark.read.parquet(str(tmp_path / "out" / name)) for name, _ in STAGES[:-1]
    )
    assert values(filtered, "doc_id") == [
        None,
        *range(60),
        *range(200, 205),
        300,
        905,
        906,
        906,
        907,
        907,
    ]
    assert values(deduplicated, "doc_id") == [None, *range(60), 300, 905, 906, 907, 907]
    assert values(decontaminated, "doc_id") == [None, *range(60), 905, 906, 907, 907]
    assert mixed.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
    assert mixed.subtract(decontaminated).isEmpty()
    assert (
        mixed.filter("source = 'web'").count()
        == 3 * decontaminated.filter("source = 'web'").count()
    )
    assert values(index, "doc_id") == values(mixed, "doc_id")
    assert (
        read_token_files(spark, str(tmp_path / "out" / "tokens")).count()
        == mixed.count()
    )


def test_empty_corpus_returns_empty_index(spark, tmp_path):
    index = run(spark, write_corpus(spark, tmp_path, [], []))
    assert (index.columns, index.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
