"""Declared not-null, length and range constraints as SQL predicates that are true for violating rows."""

from __future__ import annotations

from collections.abc import Iterable

from shopstrata.functions.sql import Sql, any_of
from shopstrata.schema import Field


def value_rules(field: Field, value: Sql) -> dict[str, Sql]:
    """Return a field's length and range violation predicates for `value`, keyed by rule kind. Nulls pass."""
    rules = {}
    if field.exact_length is not None:
        rules["exact_length"] = f"length({value}) != {field.exact_length}"
    if field.max_length is not None:
        rules["max_length"] = f"length({value}) > {field.max_length}"
    if field.lowest is not None:
        rules["range"] = f"({value} < {field.lowest} OR {value} > {field.highest})"
    return rules


def declared_rules(
    fields: Iterable[Field], struct: str | None = None
) -> dict[str, Sql]:
    """Return all violation predicates, keyed by `<kind>:<column>`. `struct` names the fields' parent struct, if any."""
    rules = {}
    for field in fields:
        value = f"{struct}.{field.name}" if struct else field.name
        if field.required:
            rules[f"not_null:{field.name}"] = f"{value} IS NULL"
        rules |= {
            f"{kind}:{field.name}": predicate
            for kind, predicate in value_rules(field, value).items()
        }
    return rules


def violates_any_rule(fields: Iterable[Field], struct: str | None = None) -> Sql:
    return any_of(declared_rules(fields, struct).values())
