"""Column expressions that generate format-preserving surrogates for personal data.

Each generator takes a value and a `KeyedRandom`, and is deterministic for those inputs.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    from_json,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    right,
    sequence,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from shopstrata.llm.names import (
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    LETTER_RANGES,
    SYLLABLE_LETTERS,
    get_alphabet,
)
from shopstrata.llm.text import let, extract_matches

_SHA256_BLOCK_BYTES = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of a string column."""
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


@dataclass(frozen=True)
class KeyedRandom:
    """Pseudorandom values derived from a keyed `seed`. If `extra` > 0, surrogates may deviate from the input format."""

    key: bytes
    seed: Column
    extra: Column

    def below(self, upper_bound: Column | int, draw_index: Column | int) -> Column:
        return pmod(xxhash64(self.seed, lit(draw_index)), lit(upper_bound)).cast("int")

    def pick(self, alphabet: Column | str, draw_index: Column | int) -> Column:
        return let(
            lit(alphabet),
            lambda chars: chars.substr(
                self.below(length(chars), draw_index) + 1, lit(1)
            ),
        )


def split_characters(text: Column) -> Column:
    return extract_matches(text, "(?s).")


def match_case(original: Column, letter: Column) -> Column:
    return when(original.rlike(r"\p{Lu}"), upper(letter)).otherwise(letter)


def scrambled(
    value: Column, dice: KeyedRandom, latin: Column | str = string.ascii_lowercase
) -> Column:
    """Randomize digits and letters, preserving script and case. Other characters are unchanged."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = when(char.rlike(r"\p{N}"), string.digits).when(
            char.rlike(r"\P{L}"), char
        )
        for script in LETTER_RANGES:
            alphabet = alphabet.when(
                char.rlike(rf"\p{{Is{script}}}"), get_alphabet(script)
            )
        return match_case(char, dice.pick(alphabet.otherwise(latin), index))

    return array_join(
        transform(
            split_characters(concat(value, repeat(lit("0"), dice.extra))), replace_char
        ),
        "",
    )


def code(value: Column, dice: KeyedRandom) -> Column:
    """Randomize a code like `scrambled`, but keep hexadecimal values hexadecimal."""
    is_hexadecimal = value.rlike(r"\A[\p{XDigit}:-]*\z")
    return scrambled(
        value, dice, when(is_hexadecimal, "abcdef").otherwise(string.ascii_lowercase)
    )


def email(value: Column, dice: KeyedRandom) -> Column:
    """Generate an email address with the same top-level domain."""
    prefix = regexp_replace(value, r"\.[^.]+\z", "")
    tld = substring_index(value, ".", -1)
    return concat_ws(".", scrambled(prefix, dice), tld)


def digits(value: Column, dice: KeyedRandom) -> Column:
    indices = sequence(lit(1), length(value) + dice.extra)
    return array_join(
        transform(indices, lambda index: dice.below(10, index).cast("string")), ""
    )


def phone(value: Column, dice: KeyedRandom) -> Column:
    """Generate a phone number that keeps a trunk prefix of 0, or otherwise starts with a valid area code digit (2-9)."""
    first_digit = when(value.startswith("0"), "0").otherwise(dice.pick("23456789", 0))
    return concat(first_digit, digits(substr(value, lit(2)), dice))


def luhn_remainder(number: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if the check digit is valid."""

    def digit_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split_characters(reverse(number)), digit_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def card(value: Column, dice: KeyedRandom) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    payload = concat(left(value, lit(1)), digits(substr(value, lit(3)), dice))
    return let(
        payload,
        lambda x: concat(
            x, pmod(-luhn_remainder(concat(x, lit("0"))), 10).cast("string")
        ),
    )


def iban_remainder(number: Column) -> Column:
    """Return the IBAN mod-97 remainder, which is 1 if the check digits are valid."""
    rotated = split_characters(concat(substr(number, lit(5)), left(number, lit(4))))
    char_values = transform(rotated, lambda char: conv(char, 36, 10))
    return aggregate(
        char_values,
        lit(0),
        lambda acc, x: concat(acc.cast("string"), x).cast("int") % 97,
    )


def iban(value: Column, dice: KeyedRandom) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country_code = left(value, lit(2))

    def build_iban(bban: Column) -> Column:
        check_digits = 98 - iban_remainder(concat(country_code, lit("00"), bban))
        return concat(country_code, lpad(check_digits.cast("string"), 2, "0"), bban)

    return let(scrambled(substr(value, lit(5)), dice), build_iban)


def ipv4(value: Column, dice: KeyedRandom) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless `dice.extra` > 0."""

    def replace_octet(octet: Column, index: Column) -> Column:
        width = length(octet)
        new_octet = when(dice.extra > 0, dice.below(256, index)).when(
            width == 1, dice.below(10, index)
        )
        return (
            new_octet.when(width == 2, 10 + dice.below(90, index))
            .otherwise(100 + dice.below(156, index))
            .cast("string")
        )

    return array_join(transform(split(value, r"\."), replace_octet), ".")


def given_name(value: Column, dice: KeyedRandom) -> Column:
    """Map a name to the next of the same script and gender in a keyed cycle, so no two names share a surrogate."""
    name_mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(dice.key, name.encode(), "sha256")
        )
        name_mapping.update(zip(shuffled, [*shuffled[1:], shuffled[0]]))
    return from_json(lit(json.dumps(name_mapping)), "map<string, string>")[value]


def family_name(value: Column, dice: KeyedRandom) -> Column:
    """Generate a pronounceable name of the same script and length, preserving any gendered suffix."""
    suffix = regexp_extract(value, rf"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})\z", 0)
    stem = concat(
        left(value, length(value) - length(suffix)),
        repeat(right(value, lit(1)), dice.extra),
    )

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = when(char.rlike(r"\P{L}"), char).when(
            char.rlike(r"\p{IsArmenian}"), get_alphabet("Armenian")
        )
        for script in ("Cyrillic", "Greek"):
            alphabet = alphabet.when(
                char.rlike(rf"\p{{Is{script}}}"),
                lit(list(SYLLABLE_LETTERS[script]))[index % 2],
            )
        return match_case(
            char,
            dice.pick(
                alphabet.otherwise(lit(list(SYLLABLE_LETTERS["Latin"]))[index % 2]),
                index,
            ),
        )

    return concat(
        array_join(transform(split_characters(stem), replace_char), ""), suffix
    )
