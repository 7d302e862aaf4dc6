"""Test WARC I/O and WAT/WET derivatives using synthetic pages. Some inputs are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import time
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from shopstrata.llm.warc import (
    RECORD_SCHEMA,
    build_record_header,
    read_warc,
    write_warc,
)
from shopstrata.llm.warc_derivatives import build_derivatives, derive_records
from shopstrata.llm.web_pages import parse_html, parse_response
from shopstrata.operators.frames import literal_table, alias_columns
from tests.compare import assert_same_rows, executed_plan
from tests.rows import values

HTML = """<!DOCTYPE html><title>Caf&eacute; menu</title><style>p {}</style><script>x = "</p>"</script>
<p title="a > b">Tea &amp;\n <b>cake</b>: 1 < 2<!-- <p>hidden --><BR><A class=x HREF='/a?b=1&amp;c=2'>Crème</a>"""
EXPECTED_TEXT = "Tea & cake: 1 < 2\nCrème"
CHUNKED_BODY = b"3\r\n<p>\r\n%x\r\n%s\r\n0\r\n\r\n" % (
    len(HTML.encode()),
    HTML.encode(),
)


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def make_http_response(
    body: bytes, *headers: str, content_type: str = "text/html"
) -> bytes:
    return (
        "\r\n".join(
            ["HTTP/1.1 200 OK", f"Content-Type: {content_type}", *headers, "", ""]
        ).encode()
        + body
    )


def make_warc_record(name: str, block: bytes, record_type: str = "response") -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2020-02-02T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/{name}\r\nX-Note: folded\r\n over lines\r\n"
        f"WARC-Block-Digest: {digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def members(path: Path) -> list[tuple[dict[str, str], bytes]]:
    """Return a WARC file's records, asserting that each is one gzip member with a valid length and digest."""
    data, records = path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        header, _, rest = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = rest[:-4]
        data = decompressor.unused_data
        assert (version, rest[-4:]) == ("WARC/1.1", b"\r\n\r\n")
        assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
            str(len(block)),
            digest(block),
        )
        records.append((fields, block))
    return records


def test_parse_html_extracts_title_text_and_links():
    assert parse_html(HTML) == ("Café menu", EXPECTED_TEXT, ["/a?b=1&c=2"])


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<p a="', "<!--", "<script>", "<title ", "<a href=", "= "]
)
def test_unclosed_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    parse_html("<a " + piece * 100_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "block",
    [
        make_http_response(
            HTML.encode("latin-1"), content_type="text/html; charset=ISO-8859-1"
        ),
        make_http_response(f'<meta charset="cp850">{HTML}'.encode("cp850")),
        make_http_response(
            HTML.encode("cp1252"), content_type="text/html; charset=no-such-set"
        ),
        make_http_response(HTML.encode("utf-16")),
        make_http_response(gzip.compress(HTML.encode()), "Content-Encoding: gzip"),
        make_http_response(
            zlib.compress(HTML.encode(), wbits=-15), "Content-Encoding: deflate"
        ),
        make_http_response(CHUNKED_BODY, "Transfer-Encoding: chunked"),
        make_http_response(HTML.encode(), "Transfer-Encoding: chunked"),
        make_http_response(EXPECTED_TEXT.encode(), content_type="text/plain"),
    ],
    ids=[
        "header",
        "markup",
        "guess",
        "byte order mark",
        "gzip",
        "deflate",
        "chunks",
        "joined chunks",
        "plain",
    ],
)
def test_response_bodies_are_decoded(block):
    assert parse_response(block).text == EXPECTED_TEXT


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(
    spark, tmp_path
):
    page = make_http_response(HTML.encode(), "Set-Cookie: a=1", "Set-Cookie: b=2")
    records = [
        make_warc_record("info", b"software: made up", "warcinfo"),
        make_warc_record("page", page),
        make_warc_record("page", page),
        make_warc_record(
            "image",
            make_http_response(
                b"\x89PNG\r\n\r\nWARC/1.0\r\n", content_type="image/png"
            ),
        ),
        make_warc_record("altered", make_http_response(b"<p>before")).replace(
            b"before", b"after!"
        ),
        make_warc_record("empty", make_http_response(b"")),
        make_warc_record("long", make_http_response(b"<p>word</p>" * 500_000)),
        make_warc_record(
            "unreadable", make_http_response(b"?", "Content-Encoding: br")
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    summary_df = build_derivatives(
        spark, str(tmp_path / "crawl.warc.gz"), str(tmp_path / "derived")
    )
    assert values(summary_df) == [("crawl.warc.wat.gz", 7), ("crawl.warc.wet.gz", 5)]
    wat, wet = map(members, sorted((tmp_path / "derived").iterdir()))

    assert [block.decode() for _, block in wet] == [
        EXPECTED_TEXT,
        EXPECTED_TEXT,
        "after!",
        "",
        "\n".join(["word"] * 500_000),
    ]
    assert len({fields["WARC-Record-ID"] for fields, _ in wat + wet}) == 12
    (wat_headers, wat_block), (wet_headers, _) = wat[0], wet[0]
    assert (wat_headers["WARC-Type"], wet_headers["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    for headers, other_headers in [
        (wat_headers, wet_headers),
        (wet_headers, wat_headers),
    ]:
        assert headers["WARC-Concurrent-To"] == other_headers["WARC-Record-ID"]
        assert (headers["WARC-Refers-To"], headers["WARC-Target-URI"]) == (
            "<urn:test:page>",
            "http://example.org/page",
        )
        assert headers["WARC-Date"] == "2020-02-02T00:00:00Z"
        assert headers["WARC-Refers-To-Payload-Digest"] == digest(HTML.encode())

    envelope = json.loads(wat_block)["Envelope"]
    source_headers = {
        field["name"]: field["value"] for field in envelope["WARC-Header-Metadata"]
    }
    assert (source_headers["WARC-Block-Digest"], source_headers["X-Note"]) == (
        digest(page),
        "folded over lines",
    )
    http = envelope["HTTP-Response-Metadata"]
    assert (http["Status"], [field["value"] for field in http["Headers"]]) == (
        200,
        ["text/html", "a=1", "b=2"],
    )
    assert http["HTML-Metadata"] == {"Title": "Café menu", "Links": ["/a?b=1&c=2"]}
    envelopes = [json.loads(block)["Envelope"] for _, block in wat]
    assert [entry["Block-Digest-Verified"] for entry in envelopes] == [
        True,
        True,
        True,
        False,
        True,
        True,
        True,
    ]
    assert envelopes[-1]["Problem"] == "unknown content encoding br"


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid = make_warc_record("good", make_http_response(b"fine"))
    (tmp_path / "a b.warc").write_bytes(
        valid
        + b"stray\nbytes\n"
        + valid
        + b"WARC/1.0\r\n\r\nx\r\n"
        + valid
        + valid[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid) + gzip.compress(valid)[:40]
    )
    actual = values(
        read_warc(spark, str(tmp_path)),
        "file",
        "record_no",
        "substring_index(error, ':', 1)",
    )
    errors = [
        None,
        "bytes outside a record",
        None,
        "no Content-Length",
        None,
        "block cut short",
    ]
    assert actual == [
        *(("a b.warc", record_no, error) for record_no, error in enumerate(errors)),
        ("b.warc.gz", 0, None),
        ("b.warc.gz", 1, "broken compression"),
    ]
    derived_df = derive_records(read_warc(spark, str(tmp_path)))
    assert "Exchange" not in executed_plan(derived_df)
    assert derived_df.count() == 8 + 4


def test_split_read_matches_whole_file_read(spark, tmp_path):
    pages = [
        make_warc_record(str(i), make_http_response(b"<p>page %d" % i))
        for i in range(40)
    ]
    gzipped = b"".join(map(gzip.compress, pages))
    files = {
        "plain.warc": b"".join(pages),
        "members.warc.gz": gzipped,
        "one member.warc.gz": gzip.compress(b"".join(pages), compresslevel=0),
        "nested.warc": b"".join(
            [*pages, make_warc_record("archive", b"".join(pages)), *pages]
        ),
        "nested.warc.gz": gzipped
        + gzip.compress(make_warc_record("archive", gzipped), compresslevel=0)
        + gzipped,
        "stray.warc": b"".join([*pages, b"stray\n", *pages]),
        "broken.warc.gz": gzipped + gzipped[:40] + gzipped,
        "small.warc": pages[0],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    split_rows = (
        read_warc(spark, str(tmp_path), piece_bytes=4000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    actual = [
        (row.file, row.record_no, row.head, row.block, row.error) for row in split_rows
    ]
    assert_same_rows(actual, read_warc(spark, str(tmp_path)).drop("piece").collect())
    unsplit_files = {
        name
        for name in files
        if len({row.task for row in split_rows if row.file == name}) == 1
    }
    assert unsplit_files == {"one member.warc.gz", "small.warc"}


def test_each_split_writes_separate_derivatives_with_unchanged_records(spark, tmp_path):
    crawl_path = tmp_path / "crawl.warc"
    crawl_path.write_bytes(
        b"".join(
            make_warc_record(str(i), make_http_response(b"<p>page %d" % i))
            for i in range(20)
        )
    )
    build_derivatives(spark, str(crawl_path), str(tmp_path / "whole"))
    build_derivatives(spark, str(crawl_path), str(tmp_path / "cut"), piece_bytes=4000)
    for kind in ("wat", "wet"):
        first, second = (
            members(tmp_path / "cut" / f"crawl{suffix}.warc.{kind}.gz")
            for suffix in ("", ".piece-00001")
        )
        assert first + second == members(tmp_path / "whole" / f"crawl.warc.{kind}.gz")


def test_derive_records_handles_null_fields_and_extra_columns(spark):
    rows = [{"head": "WARC/1.1\r\nWARC-Type: response"}, {}]
    records_df = literal_table(spark, rows, RECORD_SCHEMA).select(
        "*", *alias_columns(page="extra", date="extra")
    )
    ((file, block),) = derive_records(records_df).select("file", "block").collect()
    assert (file, json.loads(block)["Envelope"]["Problem"]) == (
        "unnamed.warc.wat.gz",
        "not an HTTP response",
    )


def test_writer_escapes_headers_and_rejects_overwrites_and_multi_partition_files(
    spark, tmp_path
):
    block = lit(b"\xff\x00")
    header = build_record_header(
        block, {"WARC-Target-URI": "a\r\nForged: yes", "Left-Out": lit(None)}
    )
    records_df = spark.range(2, numPartitions=2).select(
        *alias_columns(file="one.warc.gz", head=header, block=block)
    )
    write_warc(records_df.coalesce(1), str(tmp_path / "out"))
    fields, written_block = members(tmp_path / "out" / "one.warc.gz")[1]
    assert (fields["WARC-Target-URI"], len(fields), written_block) == (
        "a%0D%0AForged: yes",
        3,
        b"\xff\x00",
    )
    with pytest.raises(FileExistsError):
        write_warc(records_df.coalesce(1), str(tmp_path / "out"))
    with pytest.raises(ValueError, match="2 partitions"):
        write_warc(records_df, str(tmp_path / "split"))


def test_empty_input_directory_produces_no_derivatives(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert (
        build_derivatives(
            spark, str(tmp_path / "none"), str(tmp_path / "derived")
        ).count()
        == 0
    )
