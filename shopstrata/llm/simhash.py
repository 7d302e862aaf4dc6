"""Near-duplicate detection using SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Fingerprints are split into bit blocks. Two fingerprints within Hamming distance `d` differ in at most `d`
blocks, so joining on every combination of all but `d` blocks finds every near-duplicate pair. Candidates
are then verified by Hamming distance. Fingerprints are deduplicated first, so exact copies add no join cost.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shopstrata.llm.bits import (
    FINGERPRINT_BITS,
    PackedBitCounter,
    bit_blocks,
    flip_masks,
    hamming_distance,
    blocks_to_mask,
)
from shopstrata.llm.documents import with_keyed_row, with_keyed_text
from shopstrata.llm.text import ascii_lower, shingle_text, shingles, split_words
from shopstrata.operators.components import connected_components
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.versions import get_earliest_records
from shopstrata.sinks.scratch import materialize

# Number of blocks a candidate pair must share. At a distance of 2 this gives a 38-bit join key, so
# unrelated fingerprints rarely collide even among tens of billions.
SHARED_BLOCKS = 3

# Buckets with more fingerprints than this skip the self-join; see `_find_hot_bucket_edges`.
HOT_BUCKET_THRESHOLD = 32


def compute_fingerprints(documents: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return one row per `doc` with its 64-bit SimHash `fingerprint` and its input row count, `n_rows`.

    ASCII letters are lowercased, and the XXH64 of every shingle, including duplicates, contributes to a
    per-bit majority vote. A text with fewer than `shingle_size` words forms a single shingle. Null texts
    and texts without words get fingerprint 0.
    """
    bit_counter = PackedBitCounter(32)
    position = col("place")
    tokenized = with_keyed_text(documents).select(
        "doc.*", split_words(ascii_lower(col("text"))).alias("words")
    )
    exploded = tokenized.select(
        "doc_id",
        "text_hash",
        posexplode_outer(shingles(col("words"), shingle_size)).alias(
            "place", "shingle"
        ),
    )
    hashed = exploded.withColumn(
        "hash",
        when(position.isNull(), 0).otherwise(
            xxhash64(shingle_text(col("shingle"), shingle_size))
        ),
    )
    vote_sums = {
        f"sum_{i}": F.sum(votes)
        for i, votes in enumerate(bit_counter.votes(col("hash")))
    }
    # Aggregate duplicate rows per partition, since millions in one group would overflow the counters.
    bit_counts = hashed.withColumn("part", spark_partition_id()).groupBy(
        "doc_id", "text_hash", "part"
    )
    bit_counts = bit_counts.agg(
        count(position).alias("n_shingles"),
        count_if(zeroifnull(position) == 0).alias("n_rows"),
        *[total.alias(name) for name, total in vote_sums.items()],
    )
    fingerprint = bit_counter.majority(
        [col(name) for name in vote_sums], col("n_shingles")
    )
    merged = bit_counts.groupBy("doc_id", "text_hash", fingerprint.alias("fingerprint"))
    merged = merged.agg(F.sum("n_rows").alias("n_rows"))
    return merged.select(
        struct("doc_id", "text_hash").alias("doc"), "fingerprint", "n_rows"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) between fingerprints within Hamming distance `max_distance`.

    Every such pair is connected, either directly or, in hot buckets, through a common neighbor.
    """
    fingerprint = col("fingerprint")
    bucket_cols = ["choice", "blocks"]
    block_combinations = combinations(
        bit_blocks(max_distance + SHARED_BLOCKS), SHARED_BLOCKS
    )
    join_keys = array(
        *[
            fingerprint.bitwiseAND(blocks_to_mask(*blocks))
            for blocks in block_combinations
        ]
    )
    bucketed = (
        fingerprints.select(fingerprint)
        .distinct()
        .select(fingerprint, posexplode(join_keys).alias(*bucket_cols))
    )
    bucket_stats = bucketed.groupBy(bucket_cols).agg(
        count("*").alias("members"),
        bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying"),
    )
    collisions = materialize(
        lookup_join(bucketed, bucket_stats.filter("members > 1"), bucket_cols, "inner")
    )

    small_buckets = collisions.filter(col("members") <= HOT_BUCKET_THRESHOLD).select(
        *bucket_cols, fingerprint
    )
    pairs = small_buckets.join(
        small_buckets.withColumnRenamed("fingerprint", "other"), bucket_cols
    ).filter("fingerprint > other")
    hot_bucket_edges = _find_hot_bucket_edges(
        collisions.filter(col("members") > HOT_BUCKET_THRESHOLD), max_distance
    )
    candidates = pairs.select(fingerprint, "other").unionByName(hot_bucket_edges)
    return candidates.filter(
        hamming_distance(fingerprint, col("other")) <= max_distance
    ).distinct()


def _find_hot_bucket_edges(hot_buckets: DataFrame, max_distance: int) -> DataFrame:
    """Connect near-duplicates in hot buckets exactly, in time linear in the number of fingerprints.

    Two near-duplicates have a midpoint in Hamming space, reached by flipping only bits that vary in
    their bucket. Each fingerprint probes all possible midpoints, and those that probe the same point
    are linked to the smallest one within `max_distance // 2` bits of it. The number of fingerprints
    per point is bounded (65 at a distance of 2) regardless of bucket size.
    """
    flip_mask = col("flip")
    all_masks = flip_masks(range(FINGERPRINT_BITS), (max_distance + 1) // 2)
    fingerprints = hot_buckets.groupBy("fingerprint").agg(
        bit_or("varying").alias("varying")
    )
    probe_masks = F.filter(
        all_masks, lambda mask: mask.bitwiseAND(col("varying")) == mask
    )
    probes = fingerprints.select("fingerprint", explode(probe_masks).alias("flip"))
    representative = F.min(
        when(bit_count(flip_mask) <= max_distance // 2, col("fingerprint"))
    )
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(flip_mask))
    return probes.select(
        "fingerprint", representative.over(midpoint_window).alias("other")
    ).filter("fingerprint != other")


def cluster_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `compute_fingerprints` rows with `first`, the smallest `doc` in each connected component.

    Null and empty texts get fingerprint 0 and are clustered like any other. Long texts are not truncated.
    Duplicate rows collapse into one. A document with a null id is `first` only if every id in its cluster
    is null, and ties on id are broken by text hash. Other columns are ignored, and empty input returns
    an empty result.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_size))
    components = connected_components(
        materialize(find_near_duplicate_edges(fingerprints, max_distance))
    ).toDF("fingerprint", "group")
    clustered = lookup_join(fingerprints, components, "fingerprint").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    clustered = materialize(clustered)
    representatives = get_earliest_records(
        clustered.select("group", "doc"),
        ["group"],
        "doc.doc_id NULLS LAST",
        "doc.text_hash",
    )
    return lookup_join(
        clustered, representatives.withColumnRenamed("doc", "first"), "group"
    ).select(*fingerprints.columns, "first")


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster: its `first` document, with all columns."""
    clusters = cluster_near_duplicates(documents, shingle_size, max_distance)
    representatives = materialize(
        clusters.filter("doc = first").select("doc", "n_rows")
    )
    rows = with_keyed_row(documents)
    duplicated = representatives.filter("n_rows > 1")
    deduped = lookup_join(
        rows, representatives.filter("n_rows = 1"), "doc", "left_semi"
    )
    if not duplicated.isEmpty():
        deduped = deduped.unionByName(
            get_earliest_records(
                lookup_join(rows, duplicated, "doc", "left_semi"),
                ["doc"],
                "string(row)",
            )
        )
    return deduped.select("row.*")
