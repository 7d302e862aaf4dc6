"""Column expressions for words, lines and shingles."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    concat_ws,
    from_json,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    translate,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    der die das und den von zu mit ist des sich im dem nicht ein eine als auf für
    le la les de et un une du en que est pour qui dans par sur au pas avec
    el y los del se las por con no una su para es al lo
""".split()


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def literal_array(values: Iterable[int | str], element_type: str) -> Column:
    """Build an array literal, sending it to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def extract_matches(text: Column, pattern: str | Column) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return extract_matches(text, WORD_PATTERN)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty text yields one empty line."""
    return split(text, "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike `lower`, this does not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shingles(tokens: Column, shingle_size: int) -> Column:
    """Return all n-grams of `shingle_size` tokens as structs, including duplicates.

    `tokens` should be a plain column reference. An array shorter than `shingle_size` yields one
    null-padded shingle, and an empty array yields none.
    """
    n_shingles = greatest(
        size(tokens) - (shingle_size - 1), least(size(tokens), lit(1))
    )
    return arrays_zip(
        *[F.slice(tokens, i + 1, n_shingles) for i in range(shingle_size)]
    )


def shingle_text(shingle: Column, shingle_size: int) -> Column:
    """Join the tokens of a struct from `shingles` with spaces."""
    return concat_ws(" ", *[shingle[str(i)] for i in range(shingle_size)])
