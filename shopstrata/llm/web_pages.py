"""Extract the text, title and links from an HTTP response. Every regex runs in linear time on any input."""

from __future__ import annotations

import codecs
import re
import zlib
from html import unescape
from typing import NamedTuple

# Bodies that decompress beyond this limit are reported as errors instead of being held in memory.
MAX_INFLATED_BYTES = 256 << 20

# Elements that start a new line of text.
BLOCK_TAGS = """
    p li br div h[1-6] ul ol dl dt dd tr td th table caption article section aside nav header footer main
    blockquote pre hr form fieldset figure figcaption address details summary option body
""".split()

_END_OF_HEAD = re.compile(rb"\n\r?\n")
_HEADER_FIELD = re.compile(
    r"\n(content-type|content-encoding|transfer-encoding):[ \t]*([^\r\n]*)"
)
_CHUNK_SIZE = re.compile(rb"\r?\n?([0-9a-fA-F]++)[^\n]*+\n")
_CHARSET = re.compile(rb"""charset\s*+=\s*+["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

_REST_OF_TAG = r"""(?:[^<>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+>"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template)\b.*?(?:</\1\s*+>|\Z))",
    re.I | re.S | re.A,
)
_TITLE = re.compile(rf"<title\b{_REST_OF_TAG}([^<]*+)", re.I | re.A)
_LINK = re.compile(
    r"""<a\s[^<>]*?(?<=\s)href\s*+=\s*+(?:"([^"<]*+)"|'([^'<]*+)'|([^\s<>]++))""",
    re.I | re.A,
)
_BLOCK_TAG = re.compile(rf"</?(?:{'|'.join(BLOCK_TAGS)})\b{_REST_OF_TAG}", re.I | re.A)
_OTHER_TAG = re.compile(rf"<[a-zA-Z/!?]{_REST_OF_TAG}")


class Page(NamedTuple):
    """A parsed HTTP response. `text` is null if the content is neither HTML nor plain text, or `problem` is set."""

    http_head: str
    payload_start: int
    title: str | None = None
    text: str | None = None
    links: list[str] | None = None
    problem: str | None = None


def parse_response(response: bytes) -> Page:
    """Dechunk and decompress the body, decode it with the declared charset, and convert HTML to lines of text."""
    if not response.startswith(b"HTTP/") or not (
        separator := _END_OF_HEAD.search(response)
    ):
        return Page("", 0, problem="not an HTTP response")
    header = response[: separator.start()].decode("latin-1").rstrip("\r")
    fields = dict(_HEADER_FIELD.findall(header.lower()))
    content_type = fields.get("content-type", "text/html")
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return Page(header, separator.end())
    try:
        body = response[separator.end() :]
        body = (
            _decode_chunked_body(body)
            if "chunked" in fields.get("transfer-encoding", "")
            else body
        )
        content = _decode_text(
            _decompress_body(body, fields.get("content-encoding", "").strip()),
            content_type,
        )
    except (ValueError, zlib.error) as error:
        return Page(header, separator.end(), problem=str(error))
    if content_type.startswith("text/plain"):
        return Page(header, separator.end(), text=content)
    return Page(header, separator.end(), *parse_html(content))


def parse_html(html: str) -> tuple[str | None, str, list[str]]:
    """Return the title, the visible text (one line per block element) and all link targets."""
    visible_html, title = _HIDDEN.sub("", html), None
    if title_match := _TITLE.search(visible_html):
        visible_html, title = visible_html[: title_match.start()] + visible_html[
            title_match.end() :
        ], " ".join(unescape(title_match[1]).split())
    blocks = unescape(_OTHER_TAG.sub("", _BLOCK_TAG.sub("\0", visible_html))).split(
        "\0"
    )
    text = "\n".join(
        [" ".join(words) for block in blocks if block and (words := block.split())]
    )
    return (
        title,
        text,
        [
            "".join(target).replace("&amp;", "&")
            for target in _LINK.findall(visible_html)
        ],
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Unchunked bodies pass through, as some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while offset < len(body) and (chunk_header := _CHUNK_SIZE.match(body, offset)):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks) if offset >= len(body) else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    has_header = body.startswith((b"\x1f\x8b", b"\x78"))
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS + 32 if has_header else -zlib.MAX_WBITS
    )
    decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES + 1)
    if len(decompressed) > MAX_INFLATED_BYTES:
        raise ValueError(f"the body inflates to more than {MAX_INFLATED_BYTES} bytes")
    return decompressed


def _decode_text(body: bytes, content_type: str) -> str:
    """By the byte order mark, the header or the markup's declaration, in that order; else UTF-8 or Windows-1252."""
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.decode(encoding, "replace")
    # HTML requires the charset declaration to appear within the first 1024 bytes.
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    for encoding, errors in [
        *([(charset_match[1].decode(), "replace")] if charset_match else []),
        ("utf-8", "strict"),
    ]:
        try:
            return body.decode(encoding, errors)
        except (LookupError, UnicodeError):
            continue
    return body.decode("cp1252", "replace")
