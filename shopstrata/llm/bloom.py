"""A blocked Bloom filter, applied as a broadcast join to prefilter a large table before a selective shuffle join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftrightunsigned

# The filter is broadcast and has at most 2 ** 20 blocks of 64 bits, regardless of how many hashes it holds.
_ADDRESS_BITS = 20


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, hash_col: str
) -> DataFrame:
    """Return all rows of `probe_df` whose 64-bit `hash_col` occurs in `build_df`, plus some false positives.

    The false positive rate is about 5% when `build_df` has ten million hashes.
    """
    block_id = shiftrightunsigned(hash_col, 64 - _ADDRESS_BITS).alias("_cell")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    blocks = broadcast(build_df.groupBy(block_id).agg(bit_or(bit_mask).alias("_bits")))
    candidates = (
        probe_df.select("*", block_id)
        .join(blocks, "_cell")
        .filter(col("_bits").bitwiseAND(bit_mask) == bit_mask)
    )
    return candidates.select(probe_df.columns)
