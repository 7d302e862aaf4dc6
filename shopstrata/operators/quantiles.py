"""Exact per-group quantiles, computed without loading a whole group into memory.

The built-in `percentile` buffers all values of a group. This module instead counts each distinct
value, derives ranks from the cumulative counts, and looks up the quantiles by rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from shopstrata.operators.frames import alias_columns
from shopstrata.operators.ordered import OrderedGroups, group_sum, running_sum
from shopstrata.sinks.scratch import materialize


def build_histogram(
    df: DataFrame, key: Sequence[str], value: Column, **aggregates: Column
) -> DataFrame:
    """Materialize one row per group and `value`, with its row count as `weight` and any extra `aggregates`."""
    histogram = df.groupBy(*key, value.alias("value")).agg(
        *alias_columns(weight=count("*"), **aggregates)
    )
    return materialize(histogram)


def compute_quantiles(
    histogram: DataFrame,
    key: Sequence[str],
    fractions: Mapping[str, float],
    **aggregates: Column,
) -> DataFrame:
    """Return one row per group of a `build_histogram` result, with a column per quantile and per aggregate.

    The quantile for fraction p is the linearly interpolated value at position p(n-1) of the n sorted
    non-null values. It is null if the group has no non-null values.
    """
    weight = expr("if(value IS NULL, 0, weight)")
    ranked = OrderedGroups(histogram, key).scan(
        histogram, ["value"], _through=running_sum(weight), _n=group_sum(weight)
    )

    def quantile(fraction: float) -> Column:
        position = f"{fraction!r}D * (_n - 1)"
        lower = (
            f"CAST(min(value) FILTER (WHERE _through > floor({position})) AS DOUBLE)"
        )
        upper = f"CAST(min(value) FILTER (WHERE _through > ceil({position})) AS DOUBLE)"
        return expr(
            f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
        )

    quantiles = {name: quantile(fraction) for name, fraction in fractions.items()}
    return ranked.groupBy(*key).agg(*alias_columns(**quantiles, **aggregates))
