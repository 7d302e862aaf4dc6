"""Tests for strict CSV parsing. All test data is synthetic, including the malformed records."""

from __future__ import annotations

import gzip
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from shopstrata.functions.csv_fields import cast_field
from shopstrata.operators.frames import literal_table
from shopstrata.operators.skew import HOT_KEY_ROWS_SETTING
from shopstrata.schema import MONEY, REVIEWS, TIME, TRANSLATIONS
from shopstrata.seed.inspection import check_headers, diff_exports
from shopstrata.seed.load import load_readable
from shopstrata.seed.records import validate_records
from shopstrata.sinks.store import Store
from shopstrata.sources import multiline
from shopstrata.sources.csv_export import RECORD_DDL, read_records
from tests.exports import header
from tests.rows import values
from tests.sessions import with_settings

CAST_CASES = {
    "smallint": {"5": 5, "32768": None},
    "int": {
        "01037": 1037,
        "+1": 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        " 1": None,
        "": None,
    },
    "double": {
        "-23.5": -23.5,
        "1e3": None,
        "NaN": None,
        "1.": None,
        "9" * 400: None,
        "0" * 400: 0.0,
    },
    MONEY: {
        "7.125": Decimal("7.13"),
        "-7.125": Decimal("-7.13"),
        "99999999.995": None,
        "1,5": None,
        "1\n": None,
    },
    TIME: {
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "2019-02-29 00:00:00": None,
        "2019-01-01 24:00:00": None,
        "2019-01-01": None,
    },
}


def create_raw_records_df(spark, table_name: str, raw_texts, **overrides):
    rows = (
        {
            "record_id": i,
            "export_no": 1,
            "table_name": table_name,
            "file_no": i,
            "record_no": 1,
            "raw_text": text,
        }
        for i, text in enumerate(raw_texts)
    )
    return literal_table(spark, (row | overrides for row in rows), RECORD_DDL)


@pytest.mark.parametrize("declared_type", CAST_CASES)
def test_cast_field_accepts_only_strict_formats(strained_spark, declared_type):
    expected = CAST_CASES[declared_type]
    input_df = literal_table(
        strained_spark, [{"text": text} for text in expected], "text string"
    )
    assert dict(values(input_df, "text", cast_field("text", declared_type))) == expected


def test_validate_records_reports_first_error(spark):
    errors = {
        "r,o,5,,,,": None,
        '"","",,NULL,"a\\",,': None,
        "r,o,5,,,": "malformed",
        'r,o,5,a"b,,,': "malformed",
        'r,o,5,"a"b,,,': "malformed",
        ',o,"",,,,': "bad_value",
        ",o,6,,,,": "missing_value",
        "r,o,6,,,,": "out_of_range",
    }
    assert (
        dict(
            values(
                validate_records(create_raw_records_df(spark, REVIEWS.name, errors)),
                "raw_text",
                "fault",
            )
        )
        == errors
    )


def test_headers_are_validated_against_schema(spark):
    first, second = TRANSLATIONS.field_names
    expected = {
        f'\ufeff{first},"{second}"': (True, "match", None),
        f"{first},{second.upper()}": (False, "case_differs", 2),
        f"{second},{first}": (False, "reordered", 1),
        f"{first},{second},": (False, "mismatch", 3),
        f'"{first},{second}': (False, "malformed", None),
    }
    result_df = check_headers(
        create_raw_records_df(spark, TRANSLATIONS.name, expected, record_no=0)
    )
    actual = values(result_df, "file_no", "has_bom", "verdict", "first_difference")
    assert [row[1:] for row in actual] == list(expected.values())


def test_exports_are_compared_by_value(spark):
    old_df = create_raw_records_df(
        spark, "sellers", ["same,01,a,SP", "moved,1,a,SP", "gone,1,a,SP"]
    )
    new_df = create_raw_records_df(
        spark,
        "sellers",
        ['same,1,"a",SP', "moved,2,a,RJ", "moved,1,a,SP", "new,1,a,SP"],
        export_no=2,
    )
    assert values(
        diff_exports(old_df.union(new_df), 1, 2), "key_1", "change", "changed_columns"
    ) == [
        ("gone", "deleted", None),
        ("moved", "changed", "seller_zip_code_prefix,seller_state"),
        ("new", "inserted", None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_free_text_round_trips_across_file_splits(spark, tmp_path, line_end):
    rng = Random(3)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "NULL",
        "é",
        "\U0001f600",
    ]
    texts = [None, "", 'long "text"\n' * 4000]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(1, 7))) for _ in range(300)
    ]
    reviews = [
        (f"r{i:03d}", title, message)
        for i, (title, message) in enumerate(zip(texts, reversed(texts)))
    ]

    def quote_field(text: str | None) -> str:
        return "" if text is None else '"{}"'.format(text.replace('"', '""'))

    def encode_csv(rows) -> bytes:
        lines = [
            f"{review_id},o,5,{quote_field(title)},{quote_field(message)},,"
            for review_id, title, message in rows
        ]
        return line_end.join([header(REVIEWS), *lines]).encode("utf-8-sig")

    (tmp_path / "a.csv").write_bytes(encode_csv(reviews[:250]))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(encode_csv(reviews[250:])))
    session = with_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"})
    loaded_df = load_readable(
        Store(session), read_records(session, {REVIEWS.name: [str(tmp_path)]}), REVIEWS
    )
    assert (
        values(loaded_df, "review_id", "review_comment_title", "review_comment_message")
        == reviews
    )


def read_reviews(spark, tmp_path, records: list[str]) -> tuple[list, list]:
    """Load records from a multi-split CSV file. Return (ID, message) pairs and rejects with their line numbers."""
    session = with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2000", HOT_KEY_ROWS_SETTING: "3"}
    )
    (tmp_path / "reviews.csv").write_text("\n".join([header(REVIEWS), *records]))
    store = Store(session)
    loaded_df = load_readable(
        store,
        read_records(session, {REVIEWS.name: [str(tmp_path / "reviews.csv")]}),
        REVIEWS,
    )
    rejected_df = store.read("reviews_unreadable")
    return values(loaded_df, "review_id", "review_comment_message"), values(
        rejected_df, "record_no", "raw_text"
    )


def test_only_lines_with_malformed_quotes_are_rejected(spark, tmp_path):
    malformed = [
        'stray,o,5,a"b,,,',
        'runaway,o,5,"open,,,',
        'far too late",',
        'unclosed,o,5,"open,,,',
    ]
    lines = [
        line
        for bad_line in malformed
        for line in (bad_line, "good,o,5,,,,", "good,o,4,,,,")
    ]
    assert read_reviews(spark, tmp_path, lines) == (
        [("good", None)] * 8,
        list(zip([1, 4, 7, 10], malformed)),
    )


@pytest.mark.parametrize("on_lines", ["two\nlines", "\nafter a break", ",\n,\n"])
def test_unclosed_quote_does_not_drop_subsequent_records(spark, tmp_path, on_lines):
    reviews = [
        (f"r{i:04d}", on_lines if i % 100 == 99 else "plain") for i in range(1000)
    ]
    valid = [
        f"{key},o,5,,{text},," if text == "plain" else f'{key},o,5,,"{text}",,'
        for key, text in reviews
    ]
    unclosed = 'bad,o,5,,"never closed,,'
    assert read_reviews(spark, tmp_path, [unclosed, *valid]) == (
        reviews,
        [(1, unclosed)],
    )


def test_distinguishes_unmatched_quotes_from_multiline_records(spark, tmp_path):
    records = [
        # The middle record has unescaped quotes, so it cannot be part of a quoted field.
        *['bad1,o,5,,"open', 'a,o,5,,"quoted",,', 'closer",,'],
        # The next line could close the unmatched quote, but parses better as the start of a new record.
        *['bad2,o,5,,"open', 'b,o,5,,"\nlate start",,'],
        # One field is missing, but there is no sign of a quoting error.
        'short,o,5,"one\nrecord",,',
        # The record matches the schema, so the embedded record-like line is field content.
        'c,o,5,,"x\nfake,o,5,,,,\n",,',
        # The middle line could end one well-formed record or start another; the earlier one takes precedence.
        *['d,o,5,,"y\n",",,,,",""', 'e,o,5,,,,"z\n"', '",,,,,,'],
    ]
    loaded, rejected = read_reviews(spark, tmp_path, records)
    assert loaded == [
        ("a", "quoted"),
        ("b", "\nlate start"),
        ("c", "x\nfake,o,5,,,,\n"),
    ]
    assert [text for _, text in rejected] == [records[i] for i in (0, 2, 3, 5, 7, 8, 9)]


def test_multiline_record_has_no_line_limit(compiled_spark, tmp_path):
    text = "\n" * 1_100_000
    (tmp_path / "reviews.csv").write_text(f'{header(REVIEWS)}\nr,o,5,,"{text}",,\n')
    records_df = read_records(compiled_spark, {REVIEWS.name: [str(tmp_path)]}).filter(
        "record_no > 0"
    )
    assert values(records_df, "length(raw_text)") == [len(text) + 11]


def test_read_fails_when_record_exceeds_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(multiline, "MAX_RECORD_BYTES", 20)
    with pytest.raises(Exception, match="line 1 of .*reviews.csv is too large"):
        read_reviews(spark, tmp_path, ['r,o,5,,"a long\ncomment",,'])
