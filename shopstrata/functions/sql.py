"""Build SQL expression strings for `where`, `selectExpr` and `expr`.

All expressions generated from the table schemas are built this way. They can have hundreds of
terms, and a SQL string reaches the JVM in one call instead of several calls per term.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import TypeAlias

Sql: TypeAlias = str


def quote_identifiers(*names: str) -> list[Sql]:
    """Backtick-quote arbitrary column names, such as those reported by a source."""
    return ["`{}`".format(name.replace("`", "``")) for name in names]


def string_literal(text: str) -> Sql:
    """Quote arbitrary text as a SQL string literal. Escaping `$` prevents Spark variable substitution."""
    return "'{}'".format(
        text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Sql:
    """Return a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp}'"


def is_in(value: Sql, labels: Iterable[str]) -> Sql:
    return "{} IN ({})".format(value, ", ".join(f"'{label}'" for label in labels))


def any_of(conditions: Iterable[Sql]) -> Sql:
    """True if any condition is true; never null."""
    return "coalesce({}, false)".format(
        " OR ".join(f"({condition})" for condition in conditions) or "false"
    )


def concat_matching_labels(conditions: Mapping[str, Sql]) -> Sql:
    """Return the labels whose condition is true, comma-separated and in order; an empty string if none match."""
    labels = (
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(labels)})"


def array_of_structs(rows: Iterable[Mapping[str, Sql]]) -> Sql:
    """Build an array with one struct per row of named expressions, for use with `inline`."""
    structs = (
        ", ".join(f"{value} AS {name}" for name, value in row.items()) for row in rows
    )
    return "array({})".format(", ".join(f"struct({fields})" for fields in structs))
