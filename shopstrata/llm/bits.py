"""Column expressions for bitwise operations on 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftleft, shiftright, shiftrightunsigned

from shopstrata.llm.text import literal_array

FINGERPRINT_BITS = 64


def to_signed_int64(mask: int) -> int:
    """Reinterpret an unsigned 64-bit mask as a signed BIGINT."""
    return mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def bit_blocks(num_blocks: int) -> list[range]:
    """Split the bit positions into `num_blocks` contiguous ranges of nearly equal length."""
    if not 1 <= num_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"A fingerprint cannot be cut into {num_blocks} blocks")
    return [
        range(
            FINGERPRINT_BITS * i // num_blocks, FINGERPRINT_BITS * (i + 1) // num_blocks
        )
        for i in range(num_blocks)
    ]


def blocks_to_mask(*blocks: Sequence[int]) -> int:
    return to_signed_int64(sum(1 << bit for block in blocks for bit in block))


def flip_masks(bits: Sequence[int], max_flips: int) -> Column:
    """Return an array of all masks that set at most `max_flips` of the given bits."""
    return literal_array(
        (
            blocks_to_mask(subset)
            for count in range(max_flips + 1)
            for subset in combinations(bits, count)
        ),
        "long",
    )


@dataclass(frozen=True)
class PackedBitCounter:
    """Counts how many hashes set each of the 64 bits, packing several `width`-bit counters into each BIGINT.

    Summing the `votes` of all hashes element-wise gives `width` sums, from which `majority` computes the
    SimHash. Sums can also be subtracted, so any window can be computed from two prefix sums.
    """

    width: int

    @classmethod
    def for_up_to(cls, max_hashes: int) -> PackedBitCounter:
        return cls(16 if max_hashes < 1 << 14 else 32)

    @property
    def _ones(self) -> int:
        return blocks_to_mask(range(0, FINGERPRINT_BITS, self.width))

    def votes(self, hash_value: Column) -> list[Column]:
        return [
            shiftrightunsigned(hash_value, shift).bitwiseAND(self._ones)
            for shift in range(self.width)
        ]

    def majority(self, sums: Sequence[Column], num_hashes: Column) -> Column:
        """Return the fingerprint of the bits set in more than half of the hashes, or 0 if there are no hashes."""
        # Bias each counter so that it carries into its flag bit exactly when the count is a majority.
        flag_bit = self.width - 2
        bias = (
            (1 << flag_bit) - 1 - shiftright(num_hashes.cast("long"), 1)
        ) * self._ones
        majority_bits = [
            shiftrightunsigned(total + bias, flag_bit).bitwiseAND(self._ones)
            for total in sums
        ]
        return reduce(
            lambda acc, x: acc.bitwiseOR(x),
            (shiftleft(bits, shift) for shift, bits in enumerate(majority_bits)),
        )
