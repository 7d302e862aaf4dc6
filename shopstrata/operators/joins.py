"""Joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    octet_length,
    struct,
    try_divide,
)

from shopstrata.functions.sql import Sql, quote_identifiers, string_literal
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.ordered import group_max, last_non_null, scan_distinct
from shopstrata.operators.skew import (
    estimate_hot_key_shares,
    has_hash_in,
    key_hash,
    get_shuffle_partitions,
    can_split_skewed_joins,
)
from shopstrata.schema import UPDATED_AT
from shopstrata.sinks.scratch import materialize, materialize_measured

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

MAX_PUSHED_KEYS = 256

# The Bloom filter is broadcast, and is capped at 2 ** 18 64-bit blocks regardless of the number of keys.
_BLOOM_ADDRESS_BITS = 18


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `facts` to a `dimension` with one row per key.

    Spark broadcasts the dimension if its measured size is small. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle and no downstream step
    relies on the join's partitioning. A dimension just aggregated by the same key prevents that. Adding
    the key's hash to the join keys restores both conditions, and lets the sort compare numbers first.
    Two bytes of the hash are enough, and any additional bytes would be shuffled uncompressed.

    If the session cannot split skewed partitions, hot keys are detected in a pass over `facts` and salted.
    """
    key = [key] if isinstance(key, str) else list(key)
    hot_keys = (
        {}
        if can_split_skewed_joins(facts.sparkSession)
        else estimate_hot_key_shares(facts, key)
    )
    left, right = (
        df.selectExpr("*", f"{key_hash(key)} >>> 48 AS _key_hash")
        for df in (facts, dimension)
    )
    join_keys = ["_key_hash", *key]
    if hot_keys:
        left, right = _salt_hot_keys(left, right, key, hot_keys)
        join_keys.append("_salt")
    return left.join(right, join_keys, how).drop("_key_hash", "_salt")


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], hot: Mapping[int, float]
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key in proportion to its share of the facts, and replicate its dimension row for each salt.

    A fact's salt is derived from its partition ID. This also distributes exact duplicates and,
    unlike a random salt, is deterministic across task retries.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    salt_map_entries = ", ".join(
        f"{hash_value}L, {math.ceil(2 * share * num_partitions)}"
        for hash_value, share in hot.items()
    )
    num_salts_sql = (
        f"if({has_hash_in(key, hot)}, map({salt_map_entries})[{key_hash(key)}], 1)"
    )
    return (
        facts.selectExpr("*", f"pmod(spark_partition_id(), {num_salts_sql}) AS _salt"),
        dimension.selectExpr(
            "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS _salt"
        ),
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows`, adding a broadcast hint if both the row count and the size as text are within limits."""
    size_bytes = F.sum(octet_length(struct(*rows.columns).cast("string")))
    materialized_df, metrics = materialize_measured(rows, {"bytes": size_bytes})
    is_small = (
        metrics["rows"] <= MAX_BROADCAST_ROWS
        and (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES
    )
    return broadcast(materialized_df) if is_small else materialized_df


def semi_join(
    rows: DataFrame, other_df: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Return the `rows` whose key exists in `other_df`. If `other_df` is small, `rows` is not shuffled."""
    key = [key] if isinstance(key, str) else list(key)
    return lookup_join(rows, other_df.select(key).distinct(), key, "left_semi")


def bloom_semi_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of `semi_join` without shuffling `rows`. The false positive rate is about 1/7 at 4M keys."""
    return rows.join(*_build_bloom_filter(other_df, key), "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key is not in `other_df`. Only rows that match a Bloom filter are shuffled."""
    key, other_df = list(key), other_df.select(*key)
    if rows.select(key).dtypes != other_df.dtypes:
        # Skip the Bloom filter: equal values of different types have different hashes.
        return rows.join(other_df, key, "left_anti").selectExpr(
            quote_identifiers(*rows.columns)
        )
    bloom_blocks, might_contain = _build_bloom_filter(other_df, key)
    possible_matches = rows.join(bloom_blocks, might_contain, "left_semi")
    return rows.join(bloom_blocks, might_contain, "left_anti").unionByName(
        possible_matches.join(other_df, key, "left_anti")
    )


def _build_bloom_filter(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Build a blocked Bloom filter over the keys, returning its blocks and a join condition that tests membership."""
    hash_sql = key_hash(key)
    block_index = expr(f"shiftrightunsigned({hash_sql}, {64 - _BLOOM_ADDRESS_BITS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    blocks = rows.groupBy(block_index.alias("_cell")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return broadcast(blocks), (block_index == col("_cell")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )


def build_pushdown_filter(rows: DataFrame, column: str) -> Sql:
    """Build a predicate matching all non-null values of `column`. It is selective only at low cardinality.

    Parquet can skip pages for OR-ed equalities, but checks a long IN list only by its min/max range.
    """
    (quoted_column,) = quote_identifiers(column)
    distinct_values = [
        value
        for (value,) in rows.selectExpr(quoted_column)
        .dropna()
        .distinct()
        .take(MAX_PUSHED_KEYS + 1)
    ]
    if len(distinct_values) > MAX_PUSHED_KEYS or not all(
        isinstance(value, str | int) for value in distinct_values
    ):
        return "true"
    literals = (
        string_literal(value) if isinstance(value, str) else value
        for value in distinct_values
    )
    return (
        " OR ".join(f"{quoted_column} = {literal}" for literal in literals) or "false"
    )


def with_share(
    counts: DataFrame,
    group_column: str,
    count_column: str,
    share_column: str,
    total: str = "_total",
) -> DataFrame:
    """Add each row's share of its group's `count_column` total, or null if the total is 0.

    Pass a column name as `total` to keep the group total in the output.
    """
    counts = materialize(counts)
    totals = counts.groupBy(group_column).agg(F.sum(count_column).alias(total))
    return (
        lookup_join(counts, totals, group_column)
        .withColumn(share_column, try_divide(count_column, total))
        .drop("_total")
    )


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    *,
    key: str,
    at: str,
    fact_key: Sequence[str],
    value: str,
    label: str,
) -> DataFrame:
    """Add the `value` from `history` for each fact's `key`, as of `at` (`<label>_then`) and latest (`<label>_now`).

    Facts and versions are sorted into one timeline per key and versions are forward-filled, so each
    fact matches at most one version. `fact_key` breaks ties between facts with the same timestamp.
    """
    facts = materialize(facts)
    version = struct(UPDATED_AT, value)
    timeline = union_all(
        [
            facts.select("*", *alias_columns(_at=col(at), _is_fact=True)),
            history.select(
                key,
                *alias_columns(_at=col(UPDATED_AT), _is_fact=False, _version=version),
            ),
        ]
    )
    order_by = ["_at", "_is_fact", *fact_key]
    filled_timeline = scan_distinct(
        timeline,
        [key],
        order_by,
        _then=last_non_null("_version"),
        _now=group_max("_version"),
    )
    return filled_timeline.filter("_is_fact").select(
        *facts.columns,
        col("_then")[value].alias(f"{label}_then"),
        col("_now")[value].alias(f"{label}_now"),
    )
