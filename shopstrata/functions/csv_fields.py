"""Strict CSV field parsing for database bulk exports.

A field is either unquoted, with no commas, quotes or line breaks, or fully quoted with embedded quotes
doubled. An unquoted empty field is null and a quoted one is an empty string. Whitespace is not trimmed
and backslash is not an escape character. `from_csv` and `cast` repair or accept many violations of
these rules, which would hide the malformed data that the checks are meant to detect.
"""

from __future__ import annotations

from shopstrata.functions.sql import Sql
from shopstrata.schema import MONEY, TEXT, TIME

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|[^,"\r\n]*+)'

_INTEGER = "[+-]?[0-9]+"
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"

# The pattern a field must match to be cast to each declared type.
TYPE_PATTERNS = {
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _NUMBER,
    MONEY: _NUMBER,
    TIME: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _full_match(text: Sql, pattern: str) -> Sql:
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def has_valid_quoting(record: Sql) -> Sql:
    return _full_match(record, f"{_FIELD}(?:,{_FIELD})*+")


def _has_quote_and_matches(line: Sql, pattern: str) -> Sql:
    return f"""(contains({line}, '"') AND {_full_match(line, pattern)})"""


def starts_multiline_record(line: Sql) -> Sql:
    """True if the line can start a multiline record (one with a line break inside a quoted field)."""
    return _has_quote_and_matches(line, f'(?:{_FIELD},)*+"{_QUOTED_CONTENT}')


def continues_multiline_record(line: Sql) -> Sql:
    """True if the line can appear between the first and last lines of a multiline record."""
    return _full_match(
        line, f'{_QUOTED_CONTENT}(?:",(?:{_FIELD},)*+"{_QUOTED_CONTENT})?'
    )


def ends_multiline_record(line: Sql) -> Sql:
    """True if the line can end a multiline record."""
    return _has_quote_and_matches(line, rf'{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?')


def count_separators(line: Sql, starts_in_quotes: Sql) -> Sql:
    """Count the unquoted commas in a line."""
    prefixed_line = f"""concat(if({starts_in_quotes}, '"', ''), {line})"""
    return f"""length(regexp_replace({prefixed_line}, '"[^"]*+"?|[^,"]++', ''))"""


def split_fields(record: Sql) -> Sql:
    """Split a record into fields, keeping quotes; null if quoting is malformed. Most records skip the field regex."""
    return rf"""CASE
        WHEN NOT (contains({record}, '"') OR contains({record}, '\n') OR contains({record}, '\r'))
            THEN split({record}, ',')
        WHEN {has_valid_quoting(record)}
            THEN regexp_extract_all(concat({record}, ','), r'({_FIELD}),', 1)
    END"""


def unquote(field: Sql) -> Sql:
    """Strip a field's enclosing quotes and unescape doubled quotes. An unquoted empty field becomes null."""
    return f"""CASE
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        WHEN {field} != '' THEN {field}
    END"""


def cast_field(text: Sql, declared_type: str) -> Sql:
    """Cast a field to its declared type; null if the input is null, malformed or out of range."""
    if declared_type == TEXT:
        return text
    value = f"try_cast({text} AS {declared_type})"
    is_valid = _full_match(text, TYPE_PATTERNS[declared_type])
    if declared_type == "double":
        # The cast returns infinity on overflow, which is only possible with more than 308 digits.
        is_valid += (
            f" AND (octet_length({text}) <= 308 OR abs({value}) < double('Infinity'))"
        )
    return f"if({is_valid}, {value}, NULL)"


def is_castable(text: Sql, type_name: Sql) -> Sql:
    """True if the field can be cast to the non-string type given by the per-row expression `type_name`."""
    cases = " ".join(
        f"WHEN '{name}' THEN {cast_field(text, name)} IS NOT NULL"
        for name in TYPE_PATTERNS
    )
    return f"CASE {type_name} {cases} END"
