"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy
counts. All intervals are shifted by one random offset, and a document is emitted once per integer in
its interval, so its copy count is the expected value rounded down or up. Documents are sorted by size,
which keeps each source's word count within one document of its target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shopstrata.llm.documents import document_key, with_keyed_row, text_or_empty
from shopstrata.llm.prefix import with_exclusive_prefix_sum
from shopstrata.llm.text import split_words
from shopstrata.operators.frames import literal_table, alias_columns
from shopstrata.operators.joins import lookup_join
from shopstrata.sinks.scratch import materialize

Weights = Mapping[str | None, float] | DataFrame

# Sum copies and weights as decimals so that the result does not depend on partitioning.
_COPIES = "decimal(24, 12)"
_WEIGHT = "decimal(38, 18)"
_OFFSET_STEPS = 10**9


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct()
    sources = sources.select(
        "source", *alias_columns(everyone=True, is_null=isnull("source"), one=1)
    )
    ranked = with_exclusive_prefix_sum(
        sources, "everyone", ["is_null", "source"], "one", "place"
    )
    return ranked.select(
        "source",
        lit(list(cycle))[(col("place") % len(cycle)).cast("int")].alias("weight"),
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a `target` word count to `source_sizes`, which has one row per `origin` with its `source_size`.

    A total of `budget` times the corpus word count is allocated by weight. Each source is capped at `max_epochs`
    times its size, and the excess is redistributed by weight (water-filling). Each iteration runs one aggregation
    to raise the words per unit weight, until no more sources reach their cap. Supports any number of sources.
    """
    weight = col("weight")
    size = col("source_size")
    weighted = materialize(
        source_sizes.join(weights, "origin", "left").withColumn(
            "weight", greatest(weight, lit(0.0))
        )
    )
    cap, rate = size * float(max_epochs), 0.0
    while True:
        is_capped = cap <= weight * rate
        sum_exprs = size, when(is_capped, size), when(~is_capped, weight.cast(_WEIGHT))
        total_words, capped_words, uncapped_weight = weighted.agg(
            *[zeroifnull(F.sum(expr)) for expr in sum_exprs]
        ).first()
        next_rate = (
            (budget * total_words - max_epochs * capped_words) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return weighted.select(
                "origin", size, least(cap, weight * rate).alias("target")
            )
        rate = next_rate


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per `doc`.

    The plan holds `source`, `size` (in words), `n_rows`, `source_size`, `target`, `copies` (per input row)
    and `taken` (words sampled).

    `weights` is a mapping from source to weight, or a DataFrame of `source` and `weight`. Sources without a
    positive weight are not sampled. See `compute_source_targets` for `budget` and `max_epochs`. The plan is
    deterministic for a given `seed` on any cluster; ties in document size are broken by a seeded hash.

    Null is treated as a separate source. Null and empty texts have size 0 and are sampled at their source's
    rate, which is 0 if the source has no words. Long texts are not truncated. Rows with a null id are sampled
    normally. Duplicate rows are all counted and get the same number of copies. Other columns are ignored,
    and empty input produces an empty plan.
    """
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    if not isinstance(weights, DataFrame):
        weight_rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights = literal_table(
            documents.sparkSession, weight_rows, "source string, weight double"
        )
    weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )

    row_sizes = documents.select(
        document_key("source"),
        source_key,
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
    )
    sampling_units = materialize(
        row_sizes.groupBy(*row_sizes.columns).agg(
            *alias_columns(n_rows=count("*"), words=F.sum("size"))
        )
    )
    source_sizes = sampling_units.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    targets = compute_source_targets(source_sizes, weights, budget, max_epochs)

    expected_copies = zeroifnull(try_divide("target", "source_size")).cast(_COPIES)
    with_rates = lookup_join(sampling_units, targets, "origin").select(
        "*", *alias_columns(expected=expected_copies, lot=xxhash64(lit(seed), "doc"))
    )
    intervals = with_exclusive_prefix_sum(
        with_rates, "origin", ["words", "lot", "doc"], "expected", "before"
    )

    offset = (
        pmod(xxhash64(lit(seed), "origin"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_COPIES)
    start = col("before").cast("decimal(34, 12)") + offset
    copies = (floor(start + col("expected")) - floor(start)).cast("long")
    sample_cols = alias_columns(copies=copies, taken=copies * col("words"))
    return intervals.select(
        "doc", "origin.source", "size", "n_rows", "source_size", "target", *sample_cols
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample `documents` using the copy counts from `plan_mix`, preserving all columns and the original ids."""
    copy_counts = (
        plan_mix(documents, weights, budget, max_epochs, seed)
        .filter("copies > 0")
        .select("doc", "copies")
    )
    sampled = lookup_join(
        with_keyed_row(documents, "source"), copy_counts, "doc", "inner"
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
