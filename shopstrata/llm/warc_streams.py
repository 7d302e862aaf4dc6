"""Executor-side helpers to locate and parse WARC records in a byte range of a file."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem

from shopstrata.llm.tasks import CHUNK_BYTES

GZIP_WBITS = 31

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_PLAIN_START = re.compile(rb"(?<=\r\n\r\n)" + _VERSION_LINE.pattern)
_GZIP_START = re.compile(rb"\x1f\x8b")
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_LINE_ENDS = (b"\r\n", b"\n")

# Enough bytes to cover a gzip member's header, Huffman tables and first line.
_PROBE_BYTES = 4096


class Record(NamedTuple):
    """A parsed record's `head` and `block`, or an `error` if parsing failed."""

    head: str | None = None
    block: bytes | None = None
    error: str | None = None


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a location in Spark's format (not percent-encoded) to a filesystem and path."""
    return FileSystem.from_uri(
        quote(location, safe="/:@")
        if urlsplit(location).scheme
        else Path(location).absolute().as_uri()
    )


def read_record_range(url: str, begin: int, end: int) -> Iterator[Record]:
    """Yield records from the byte range [`begin`, `end`), treating it as a standalone plain or gzipped file."""
    filesystem, path = resolve_filesystem(url)
    with filesystem.open_input_file(path) as file:
        reader = io.BufferedReader(file.get_stream(begin, end - begin), CHUNK_BYTES)
        yield from _iter_records(
            gzip.GzipFile(fileobj=reader, mode="rb")
            if _GZIP_START.match(reader.peek())
            else reader
        )


def likely_record_start(url: str, begin: int, end: int) -> int | None:
    """Find a candidate record offset in the byte range. It may be a false positive inside a nested archive."""
    if begin == 0:
        return 0
    filesystem, path = resolve_filesystem(url)
    with filesystem.open_input_file(path) as file:
        is_gzipped = _GZIP_START.match(file.read_at(2, 0))
        for offset in range(begin, end, CHUNK_BYTES):
            data = file.read_at(min(CHUNK_BYTES, end - offset), offset)
            for match in (_GZIP_START if is_gzipped else _PLAIN_START).finditer(data):
                if not is_gzipped or _is_gzip_record_start(
                    data[match.start() : match.start() + _PROBE_BYTES]
                ):
                    return offset + match.start()
    return None


def count_whole_records(url: str, begin: int, end: int | None) -> int | None:
    """Count the records from `read_record_range` if the last is valid (so none crosses `end`), else return None."""
    if end is None:
        return None
    count, last_is_valid = 0, False
    for record in read_record_range(url, begin, end):
        count = count + 1
        last_is_valid = record.error is None
    return count if last_is_valid else None


def _is_gzip_record_start(data: bytes) -> bool:
    try:
        return bool(
            _VERSION_LINE.match(zlib.decompressobj(GZIP_WBITS).decompress(data, 32))
        )
    except zlib.error:
        return False


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    is_resyncing = False
    try:
        while line := stream.readline(CHUNK_BYTES):
            if _VERSION_LINE.fullmatch(line):
                record = _read_record(line, stream)
                is_resyncing = record.error is not None
                yield record
            elif line not in _LINE_ENDS and not is_resyncing:
                is_resyncing = True
                yield Record(error="bytes outside a record")
    except (EOFError, zlib.error, gzip.BadGzipFile) as error:
        yield Record(error=f"broken compression: {error}")


def _read_record(version_line: bytes, stream: BinaryIO) -> Record:
    lines = [version_line]
    while (line := stream.readline(CHUNK_BYTES)) and line not in _LINE_ENDS:
        lines.append(line)
    header = b"".join(lines).rstrip(b"\r\n")
    if not (length_match := _CONTENT_LENGTH.search(header)):
        return Record(error="no Content-Length")
    # Read in chunks so an invalid Content-Length cannot allocate more memory than the file size.
    chunks, remaining = [], int(length_match[1])
    while remaining and (chunk := stream.read(min(remaining, CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return (
        Record(error="block cut short")
        if remaining
        else Record(header.decode(errors="replace"), b"".join(chunks))
    )
