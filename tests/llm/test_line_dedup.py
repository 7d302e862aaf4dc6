"""Tests for line-level deduplication, which removes lines shared by many documents."""

from __future__ import annotations

from shopstrata.llm.line_dedup import drop_common_lines, without_common_lines
from shopstrata.llm.queries import common_line_removal
from shopstrata.llm.statements import COMMON_LINE_REMOVAL_SQL
from tests.compare import assert_matches_sql, assert_same_rows, executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, corpus
from tests.rows import values


def test_drops_all_occurrences_of_lines_reaching_min_documents(spark):
    rows = [
        (1, "Menu\nfirst\n\n menu\t\r\nÉTÉ\ntwice"),
        (2, "second\n\nMENU\nété\ntwice\ntwice\ntwice"),
        (2, "second\n\nMENU\nété\ntwice\ntwice\ntwice"),
        (3, "\nété\n menu\n"),
        (None, "\x0bmenu\x0c"),
    ]
    assert values(drop_common_lines(corpus(spark, rows), min_documents=3)) == [
        (None, "", 1, 1),
        (1, "first\n\nÉTÉ\ntwice", 6, 2),
        (2, "second\n\nété\ntwice\ntwice\ntwice", 7, 1),
        (2, "second\n\nété\ntwice\ntwice\ntwice", 7, 1),
        (3, "\nété\n menu\n", 4, 0),
    ]


def test_keeps_lines_shorter_than_min_chars(spark):
    documents = corpus(spark, [(i, f"}}\nfooter\n{i}") for i in range(2)])
    assert values(
        drop_common_lines(documents, min_documents=2, min_chars=2), "text"
    ) == ["}\n0", "}\n1"]


def test_preserves_all_lines_of_edge_case_rows(spark):
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        drop_common_lines(corpus(spark, EDGE_CASE_ROWS), min_documents=2).collect(),
        expected,
    )


def test_without_common_lines_preserves_all_columns(spark):
    documents = corpus(
        spark, [*EDGE_CASE_ROWS, (1, "menu\none", "web"), (2, "two\nmenu", None)]
    )
    cleaned = without_common_lines(documents, min_documents=2)
    assert cleaned.dtypes == documents.dtypes
    assert_same_rows(
        cleaned.collect(),
        corpus(spark, [*EDGE_CASE_ROWS, (1, "one", "web"), (2, "two", None)]).collect(),
    )


def test_drop_common_lines_prunes_unused_columns(spark, tmp_path):
    corpus(spark, EDGE_CASE_ROWS[:4]).write.parquet(str(tmp_path / "documents"))
    plan = executed_plan(
        drop_common_lines(spark.read.parquet(str(tmp_path / "documents")))
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_handles_long_document_of_mostly_common_lines(strained_spark):
    documents = corpus(
        strained_spark, [(1, "advert\n" * 100_000 + "end"), (2, "advert")]
    )
    assert values(drop_common_lines(documents, min_documents=2)) == [
        (1, "end", 100_001, 100_000),
        (2, "", 1, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(corpus(spark, [])).count() == 0


def test_sample_matches_reference_sql(compiled_spark, sample):
    assert_matches_sql(
        common_line_removal(compiled_spark, sample), sample, COMMON_LINE_REMOVAL_SQL
    )
