"""Deterministic surrogate keys, content hashes and row comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, md5, sha2

from shopstrata.functions.sql import Sql, concat_matching_labels, quote_identifiers


def _serialize_columns(columns: Sequence[str]) -> Column:
    """Serialize columns to one string. Length prefixes mark column boundaries; null and empty strings stay distinct."""
    string_exprs = (f"CAST({name} AS STRING)" for name in quote_identifiers(*columns))
    return concat(
        *[
            F.expr(f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')")
            for expr in string_exprs
        ]
    )


def row_id(key_columns: Sequence[str]) -> Column:
    """Return the 32-character MD5 hex digest of a natural key, stable across reruns and task retries."""
    return md5(_serialize_columns(key_columns))


def content_hash(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash of the column values for exact content comparison."""
    return sha2(_serialize_columns(columns), 256)


def row_hash(columns: Sequence[str]) -> Sql:
    """Return a fast 64-bit content hash, independent of column order. `xxhash64` skips nulls, hence the null flags."""
    return "xxhash64({})".format(
        ", ".join(
            f"{name} IS NULL, {name}" for name in quote_identifiers(*sorted(columns))
        )
    )


def changed_columns(old_struct: str, new_struct: str, columns: Sequence[str]) -> Sql:
    """Return the comma-separated names of columns that differ between two structs, using null-safe equality."""
    return concat_matching_labels(
        {name: f"NOT {old_struct}.{name} <=> {new_struct}.{name}" for name in columns}
    )
