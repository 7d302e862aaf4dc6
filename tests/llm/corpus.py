"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "words",
    "size",
    "fingerprint",
    "kept",
    "score",
    "copies",
    "_key_hash",
    "a.b",
)

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
_FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is", "that", "with")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of pseudowords, one per line. Texts from different seeds have no phrases in common."""
    rng = Random(seed)

    def generate_word(position: int) -> str:
        pseudoword = "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = rng.choice(_FUNCTION_WORDS) if position % 3 == 1 else pseudoword
        return {0: f"{word.capitalize()} ", 11: f"{word}.\n"}.get(
            position % 12, f"{word} "
        )

    return "".join(map(generate_word, range(n_words))).strip()


def generate_junk_text(seed: int) -> str:
    """Generate one of four kinds of low-quality text, selected by the seed."""
    words = generate_prose(seed, 48).split(" ")
    variants = [
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:4] for _ in range(15)),
    ]
    return variants[seed % len(variants)]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_columns = [lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


# Nulls, empty and very long texts, unusual whitespace, a duplicate row, and an ID shared by two different texts.
EDGE_CASE_ROWS = [
    (901, None, "web"),
    (902, "", None),
    (903, " \t\n\x0b\x0c\r ", "web"),
    (904, "Ünï code \U0001f600 İ ß é \x00 \x85", "books"),
    (905, generate_prose(905, 30_000), "books"),
    (906, generate_prose(906), "web"),
    (906, generate_prose(906), "web"),
    (907, generate_prose(907), None),
    (907, generate_prose(908), "web"),
    (None, generate_prose(909), "web"),
    (None, None, None),
]
