"""PII entity types and the patterns that detect their mentions in text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    when,
)

from shopstrata.llm import stand_ins
from shopstrata.llm.names import GIVEN_NAMES, TITLES
from shopstrata.llm.stand_ins import KeyedRandom
from shopstrata.llm.text import extract_matches
from shopstrata.operators.frames import alias_columns


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type. Each mention has a preserved prefix (`label`, e.g. a country code) and a value. The
    value's `significant` characters identify the entity; the rest is formatting that may vary between mentions.
    """

    name: str
    pattern: str
    stand_in: Callable[[Column, KeyedRandom], Column]
    label: str = ""
    significant: str = "."
    ignores_case: bool = False
    is_valid: Callable[[Column], Column] | None = None


_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"\p{XDigit}{1,4}"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_GIVEN_NAME = (
    f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})"
)
_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)"
# After a colon, the value must be quoted or contain a digit, to avoid matching prose like "the secret: patience".
_SECRET_LABEL = rf"""{_SECRET_NAME}["']? {{0,3}}(?:= {{0,3}}["']?|: {{0,3}}(?:["']|(?=[^\s\d]{{0,64}}\d)))"""

# Listed in priority order: if two kinds match at the same position, the first takes precedence.
KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}_.%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        stand_ins.email,
        ignores_case=True,
    ),
    EntityKind(
        "secret",
        rf"""{_SECRET_LABEL}[^\s"',;&]{{5,}}[^\s"',;&.)]""",
        stand_ins.code,
        label=_SECRET_LABEL,
    ),
    EntityKind(
        "access_key",
        rf"(?:{_KEY_PREFIX})(?=[a-z-]{{0,64}}[A-Z\d])[\w-]{{16,}}+",
        stand_ins.scrambled,
        label=_KEY_PREFIX,
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
        stand_ins.iban,
        significant=r"\S",
        is_valid=lambda number: stand_ins.iban_remainder(number) == 1,
    ),
    EntityKind(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        stand_ins.card,
        significant=r"\d",
        is_valid=lambda number: stand_ins.luhn_remainder(number) == 0,
    ),
    EntityKind(
        "social_security", r"\d{3}-\d\d-\d{4}", stand_ins.digits, significant=r"\d"
    ),
    EntityKind(
        "ipv4", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", stand_ins.ipv4
    ),
    EntityKind(
        "ipv6",
        rf"{_IPV6_GROUP}:(?:(?:{_IPV6_GROUP}:){{6}}{_IPV6_GROUP}|(?<=\p{{XDigit}}{{4}}:)(?:{_IPV6_GROUP}:){{0,5}}(?::{_IPV6_GROUP}){{1,6}})",
        stand_ins.code,
        ignores_case=True,
    ),
    EntityKind(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
        stand_ins.phone,
        label=r"\+[17]|1(?=[ .-])|\+\d{1,3}(?=\D)|\+\d\d",
        significant=r"\d",
    ),
)
NAME_KINDS = (
    EntityKind("given_name", _GIVEN_NAME, stand_ins.given_name),
    EntityKind("family_name", _NAME, stand_ins.family_name),
)
ALL_KINDS = (*KINDS, *NAME_KINDS)

_PERSON = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+|(?={_GIVEN_NAME}{_WORD_END}))"
    rf"((?:{_GIVEN_NAME} ){{0,3}}{_NAME}){_WORD_END}"
)


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every PII mention in `text`.

    Person names are detected by a title or a known given name. Each word of a detected name is then
    matched anywhere in the text, so a later standalone "Smith" is treated as the same person.
    """
    person_names = array_join(regexp_extract_all(text, lit(_PERSON), 1), " ")
    name_tokens_desc = sort_array(
        array_distinct(extract_matches(person_names, r"\S+")), asc=False
    )
    name_pattern = concat_ws("|", name_tokens_desc, lit("(?!)"))
    static_pattern = "|".join(kind.pattern for kind in KINDS)
    return concat(
        lit(rf"{_WORD_START}(?:{static_pattern}|(?=\p{{Lu}})(?:"),
        name_pattern,
        lit(f")){_WORD_END}"),
    )


def by_kind(value_fn: Callable[[EntityKind], Column | str | bool]) -> Column:
    """Return the result of `value_fn` for the entity type named in the row's `kind` column."""
    return coalesce(
        *[when(col("kind") == kind.name, value_fn(kind)) for kind in ALL_KINDS]
    )


def describe(mention: Column) -> Column:
    """Parse a mention into `kind`, `label`, `value` and `identity`; return null if it fails checksum validation."""

    def parse_as(kind: EntityKind) -> Column:
        label = regexp_extract(mention, rf"\A(?:{kind.label})", 0)
        value = substr(mention, length(label) + 1)
        identity = array_join(
            extract_matches(
                lower(value) if kind.ignores_case else value, kind.significant
            ),
            "",
        )
        is_valid = (
            kind.is_valid(identity) if kind.is_valid else value.rlike(r"[\p{L}\p{N}]")
        )
        fields = alias_columns(
            kind=kind.name, label=label, value=value, identity=identity
        )
        return when(
            mention.rlike(rf"\A(?:{kind.pattern})\z"), when(is_valid, struct(*fields))
        )

    return coalesce(*map(parse_as, ALL_KINDS))
