"""Detect benchmark contamination in training documents.

1. Compute a SimHash fingerprint for every sliding window with the same word count as some benchmark item.
2. Use multi-index hashing on the items' fingerprint blocks (Norouzi, Punjani and Fleet, 2012) to match each
   window to all items of the same size within a Hamming radius.
3. Verify each candidate pair using the exact weighted Jaccard similarity of their shingles.

A corpus has one window per word position and item size, and almost none can pass step 3 because too few of
their shingles occur anywhere in the benchmark. A prefilter skips only those windows. It does not identify
which item a window matches, and it does not change the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shopstrata.concurrency import run_concurrently
from shopstrata.llm.bits import (
    PackedBitCounter,
    bit_blocks,
    flip_masks,
    hamming_distance,
    blocks_to_mask,
)
from shopstrata.llm.bloom import apply_bloom_filter
from shopstrata.llm.documents import with_keyed_text, text_or_empty, without
from shopstrata.llm.prefix import running_totals
from shopstrata.llm.text import (
    let,
    literal_array,
    extract_matches,
    shingle_text,
    shingles,
)
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import broadcast_if_small, lookup_join, semi_join
from shopstrata.operators.versions import get_earliest_records
from shopstrata.sinks.scratch import materialize, materialize_measured

# Windows are processed in chunks of this many start positions, which bounds the work per row.
WINDOW_STARTS_PER_CHUNK = 128

# Shingle weights are fixed-point integers (thousandths), so their sums are exact in any order.
_WEIGHT_SCALE = 1000

# Identifies a candidate pair: a document chunk and a benchmark item that some of its windows match.
_PAIR_KEY = ["doc", "first", "item", "size"]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Defines a leak as a window within Hamming distance `radius` of an item that also meets `min_similarity`.

    Fingerprints are built from words rather than shingles: an edit changes one word but five shingles, so
    using words keeps a leak well within the radius. Two fingerprints within the radius differ by at most
    `radius // blocks` bits in at least one block, and the index contains every such variant.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    blocks: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def shingles_in(self, size: int) -> int:
        return size - self.shingle_words + 1

    def known_needed(self, size: int) -> int:
        """Return the minimum number of a window's shingles that must occur in the benchmark.

        Unseen shingles have the maximum weight, so a window with fewer hits cannot reach `min_similarity`.
        """
        return max(1, math.ceil(self.min_similarity * self.shingles_in(size) - 1e-9))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the best window per `doc` and leaked `item_id`: `start_word`, `n_words`, `distance` and `similarity`.

    `benchmark` has `item_id` and `text`. Words are lowercased runs of letters and digits, so matching ignores
    case, punctuation and whitespace. A shingle's weight is log(1 + items / items containing it), which
    downweights templates shared by many items. Unseen shingles get the maximum weight.

    Null and empty texts never match, nor do items shorter than one shingle. A text shorter than an item is
    compared as a single window, with each missing word counted as an unseen shingle. Long texts and items are
    not truncated. Duplicate documents or items count once, and null ids are treated as regular keys. Ties
    resolve to the earliest window. Extra columns are ignored. If either input is empty, the result is empty.
    """
    items, item_stats = materialize_measured(
        _prepare_benchmark_items(benchmark, config), {"sizes": collect_set("size")}
    )
    sizes = sorted(item_stats["sizes"]) or [config.shingle_words]
    counter = PackedBitCounter.for_up_to(sizes[-1] + WINDOW_STARTS_PER_CHUNK)

    chunks, index, weights = run_concurrently(
        documents.sparkSession,
        lambda: materialize(
            _candidate_chunks(with_keyed_text(documents), items, sizes, config)
        ),
        lambda: broadcast_if_small(_build_block_index(items, counter, config)),
        lambda: _ShingleWeights(items, item_stats["rows"], config.shingle_words),
    )
    candidates = materialize(
        _match_within_radius(
            _fingerprint_windows(chunks, sizes, counter, config), index, config
        )
    )
    leaks = weights.compare(candidates, chunks).filter(
        col("similarity") >= config.min_similarity
    )
    leaks = leaks.selectExpr(
        "doc",
        "item.item_id",
        "first + start AS start_word",
        "n_words",
        "distance",
        "similarity",
    )
    return get_earliest_records(
        leaks,
        ["doc", "item_id"],
        "similarity DESC",
        "start_word",
        "n_words",
        "distance",
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Summarize `find_leaks` per input row: `doc_id`, `contaminated`, `n_items` and the highest `similarity` or 0."""
    leaks = find_leaks(documents, benchmark, config)
    leak_stats = leaks.groupBy("doc").agg(
        *alias_columns(n_items=count("*"), similarity=F.max("similarity"))
    )
    return lookup_join(
        with_keyed_text(documents).select("doc"), leak_stats, "doc"
    ).select(
        "doc.doc_id",
        isnotnull("n_items").alias("contaminated"),
        *alias_columns(
            n_items=zeroifnull("n_items"), similarity=zeroifnull("similarity")
        ),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`, preserving all columns. Duplicates are kept or dropped together."""
    return without(documents, find_leaks(documents, benchmark, config))


def _normalized_words(text: Column) -> Column:
    return extract_matches(lower(text), r"[\p{L}\p{N}\p{M}]+")


def _prepare_benchmark_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    tokenized = benchmark.select(
        "item_id", _normalized_words(text_or_empty()).alias("words")
    ).distinct()
    item_key = struct("item_id", xxhash64("words").alias("text_hash"))
    items = tokenized.select(
        "words", *alias_columns(item=item_key, size=F.size("words"))
    )
    return items.filter(col("size") >= config.shingle_words)


def _candidate_chunks(
    texts: DataFrame, items: DataFrame, sizes: list[int], config: LeakSearchConfig
) -> DataFrame:
    """Return the text chunks that may contain a matching window.

    Each chunk holds the `words` from word offset `first` onward and has `starts` window start positions.
    `known` lists the document positions of the chunk's shingles that occur in the benchmark.
    """

    def explode_shingle_hashes(df: DataFrame, *keep_cols: str) -> DataFrame:
        exploded = posexplode(shingles(col("words"), config.shingle_words)).alias(
            "place", "shingle"
        )
        return df.select(*keep_cols, exploded).select(
            *keep_cols, "place", xxhash64("shingle").alias("hash")
        )

    tokenized = texts.select("doc", _normalized_words(col("text")).alias("words"))
    vocabulary = materialize(explode_shingle_hashes(items).select("hash"))
    hits = semi_join(
        apply_bloom_filter(
            explode_shingle_hashes(tokenized, "doc"), vocabulary, "hash"
        ),
        vocabulary,
        "hash",
    )

    position = col("place")
    max_shingles = config.shingles_in(sizes[-1])
    earliest_start = greatest(position - (max_shingles - 1), lit(0))
    chunk_ids = sequence(
        floor(earliest_start / WINDOW_STARTS_PER_CHUNK),
        floor(position / WINDOW_STARTS_PER_CHUNK),
    )
    chunk_hits = hits.select("doc", position, explode(chunk_ids).alias("tile")).groupBy(
        "doc", "tile"
    )
    chunk_hits = chunk_hits.agg(collect_set(position).alias("known")).filter(
        F.size("known") >= config.known_needed(sizes[0])
    )

    max_misses = max_shingles - config.known_needed(sizes[-1])
    chunk_start = (col("tile") * WINDOW_STARTS_PER_CHUNK).cast("int")
    offset = greatest(chunk_start, array_min("known") - max_misses)
    num_starts = (
        least(chunk_start + WINDOW_STARTS_PER_CHUNK, array_max("known") + 1) - offset
    )
    length = array_max("known") + max_misses + config.shingle_words - offset
    bounds = struct(
        "known", *alias_columns(first=offset, starts=num_starts, length=length)
    )
    candidate_docs = materialize(
        chunk_hits.filter(num_starts > 0)
        .groupBy("doc")
        .agg(collect_list(bounds).alias("bounds"))
    )

    def slice_chunks(tokens: Column) -> Column:
        return transform(
            "bounds",
            lambda chunk: chunk.withField(
                "words", F.slice(tokens, chunk["first"] + 1, chunk["length"])
            ),
        )

    chunks = let(_normalized_words(col("text")), slice_chunks)
    candidate_texts = lookup_join(
        apply_bloom_filter(texts, candidate_docs, "doc.text_hash"),
        candidate_docs,
        "doc",
        "inner",
    )
    return candidate_texts.select("doc", inline(chunks)).distinct()


def _word_votes(tokens: Column, counter: PackedBitCounter) -> Column:
    return transform(
        transform(tokens, lambda word: xxhash64(word)),
        lambda h: array(*counter.votes(h)),
    )


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _fingerprint_windows(
    chunks: DataFrame,
    sizes: list[int],
    counter: PackedBitCounter,
    config: LeakSearchConfig,
) -> DataFrame:
    """Compute the SimHash `fingerprint` of each item-sized window that passes the prefilter, using two prefix sums."""
    vote_prefix_sums = running_totals(
        _word_votes(col("words"), counter),
        literal_array([0] * counter.width, "long"),
        _add_arrays,
    )
    prefix_sums = chunks.select(
        "doc",
        "first",
        "starts",
        *alias_columns(votes=vote_prefix_sums, known=_known_shingle_prefix_counts()),
    )

    start = col("start")
    size = col("size")
    votes = col("votes")
    hit_counts = col("known")
    size_thresholds = arrays_zip(
        literal_array(sizes, "int"),
        literal_array(map(config.known_needed, sizes), "int"),
    )
    windows = prefix_sums.select(
        "*", explode(sequence(lit(0), col("starts") - 1)).alias("start")
    )
    windows = windows.select("*", inline(size_thresholds).alias("size", "needed"))
    n_words = F.size(votes) - 1
    window_hits = get(
        hit_counts, least(start + size - (config.shingle_words - 1), n_words)
    ) - get(hit_counts, start)
    # A candidate window extends past its chunk only at the end of the text. Allow this only for the text's first window.
    is_valid = (start + size <= n_words) | (col("first") + start == 0)
    stop = least(start + size, n_words)
    candidates = windows.filter(is_valid & (window_hits >= col("needed")))
    boundary_cols = alias_columns(
        n_words=stop - start, before=votes[start], through=votes[stop]
    )
    boundary_sums = candidates.select("doc", "first", start, size, *boundary_cols)
    vote_sums = [get("through", i) - get("before", i) for i in range(counter.width)]
    # Use explode to stop Catalyst from inlining this into later filters, which makes the generated code too large to compile.
    fingerprint = explode(array(counter.majority(vote_sums, col("n_words")))).alias(
        "fingerprint"
    )
    return boundary_sums.select("doc", "first", start, size, "n_words", fingerprint)


def _known_shingle_prefix_counts() -> Column:
    """Count the `known` shingles that start before each word of a chunk, and before the end of the chunk."""

    def expand_counts(boundaries: Column) -> Column:
        return transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda position, i: array_repeat(i, position - boundaries[i]),
        )

    offset = col("first")
    return flatten(
        let(
            concat(
                array(offset - 1), sort_array("known"), array(offset + F.size("words"))
            ),
            expand_counts,
        )
    )


def _block_keys(config: LeakSearchConfig) -> Column:
    blocks = [
        col("fingerprint").bitwiseAND(blocks_to_mask(block))
        for block in bit_blocks(config.blocks)
    ]
    return posexplode(array(*blocks)).alias("block_no", "block")


def _build_block_index(
    items: DataFrame, counter: PackedBitCounter, config: LeakSearchConfig
) -> DataFrame:
    """Index each item by its size and by every variant of each fingerprint block within the per-block radius."""
    vote_sums = aggregate(
        _word_votes(col("words"), counter),
        literal_array([0] * counter.width, "long"),
        _add_arrays,
    )
    fingerprint = let(
        vote_sums,
        lambda sums: counter.majority(
            [sums[i] for i in range(counter.width)], col("size")
        ),
    )
    item_blocks = items.select("item", "size", fingerprint.alias("fingerprint")).select(
        "*", _block_keys(config)
    )
    masks_by_block = array(
        *[
            flip_masks(block, config.radius // config.blocks)
            for block in bit_blocks(config.blocks)
        ]
    )
    exploded = item_blocks.select(
        "*", explode(masks_by_block[col("block_no")]).alias("flip")
    )
    variant = col("block").bitwiseXOR(col("flip"))
    return exploded.select(
        "size",
        "block_no",
        "item",
        *alias_columns(block=variant, item_fingerprint=col("fingerprint")),
    )


def _match_within_radius(
    windows: DataFrame, index: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    candidates = windows.select("*", _block_keys(config)).join(
        index, ["size", "block_no", "block"]
    )
    with_distance = candidates.withColumn(
        "distance", hamming_distance(col("fingerprint"), col("item_fingerprint"))
    )
    matches = with_distance.filter(col("distance") <= config.radius)
    return matches.select(
        "doc", "first", "start", "size", "n_words", "item", "distance"
    ).distinct()


class _ShingleWeights:
    """Benchmark shingles and their IDF weights, used to score windows against items."""

    def __init__(self, items: DataFrame, n_items: int, shingle_words: int):
        self._n_items = n_items
        self._shingle_words = shingle_words
        shingle_counts = (
            self._shingles(items)
            .groupBy("item", "shingle")
            .agg(count("*").cast("int").alias("n_held"))
        )
        shingle_counts = materialize(shingle_counts)
        weights = shingle_counts.groupBy("shingle").agg(
            self._weight(count("*")).alias("weight")
        )
        self._held = broadcast_if_small(shingle_counts)
        self._weights = broadcast_if_small(weights)
        totals = (
            shingle_counts.join(self._weights, "shingle")
            .groupBy("item")
            .agg(expr("sum(weight * n_held) AS item_weight"))
        )
        self._totals = broadcast_if_small(totals)

    def compare(self, windows: DataFrame, chunks: DataFrame) -> DataFrame:
        """Add each window's weighted Jaccard `similarity` to its `item`. `n_words` may be less than the item's `size`.

        Windows in a chunk overlap, so the chunk's shingles are looked up once per item rather than once per window.
        """

        def sum_weights(start_field: str) -> Column:
            active_spans = F.filter(
                "spans",
                lambda span: col("start").between(span[start_field], span["last"]),
            )
            return aggregate(
                active_spans["weight"],
                lit(0).cast("long"),
                lambda acc, weight: acc + weight,
            )

        pairs = lookup_join(
            windows.select(_PAIR_KEY).distinct(),
            chunks.select("doc", "first", "words"),
            ["doc", "first"],
        )
        weighted_windows = lookup_join(
            windows, self._spans(pairs), _PAIR_KEY, "inner"
        ).select(
            *windows.columns,
            *alias_columns(
                window_weight=sum_weights("inside_from"),
                shared=sum_weights("shared_from"),
            ),
        )
        missing_weight = (col("size") - col("n_words")) * self._weight(lit(1))
        similarity = col("shared") / (
            expr("window_weight + item_weight - shared") + missing_weight
        )
        return weighted_windows.join(self._totals, "item").withColumn(
            "similarity", similarity
        )

    def _spans(self, pairs: DataFrame) -> DataFrame:
        """For each chunk and item, sum shingle `weight` by the range of window starts it applies to.

        A shingle is in the windows starting from `inside_from` to `last`. If the item contains it n times, only
        its first n occurrences in a window count towards the intersection, so `shared_from` is the first start
        that excludes the n-th previous occurrence. All three bounds are clamped to the chunk's start positions,
        which leaves at most a few hundred spans for any item.
        """
        position = col("place")
        positions = col("places")
        by_shingle = self._shingles(pairs.repartition(*_PAIR_KEY)).groupBy(
            *_PAIR_KEY, "shingle"
        )
        by_shingle = by_shingle.agg(sort_array(collect_list(position)).alias("places"))
        by_shingle = by_shingle.join(self._weights, "shingle", "left").join(
            self._held, ["item", "shingle"], "left"
        )
        occurrences = by_shingle.select(
            "*", posexplode(positions).alias("repeat", "place")
        )

        inside_from = greatest(position - (col("size") - self._shingle_words), lit(0))
        shared_from = greatest(
            inside_from, get(positions, col("repeat") - zeroifnull("n_held")) + 1
        )
        bounds = {
            "inside_from": inside_from,
            "shared_from": shared_from,
            "last": position,
        }
        clamped_bounds = [
            least(bound, lit(WINDOW_STARTS_PER_CHUNK)).alias(name)
            for name, bound in bounds.items()
        ]
        weight = coalesce("weight", self._weight(lit(1)))
        spans = occurrences.groupBy(*_PAIR_KEY, *clamped_bounds).agg(
            F.sum(weight).alias("weight")
        )
        return spans.groupBy(_PAIR_KEY).agg(
            collect_list(struct(*bounds, "weight")).alias("spans")
        )

    def _weight(self, item_frequency: Column) -> Column:
        return ceil(_WEIGHT_SCALE * log1p(self._n_items / item_frequency))

    def _shingles(self, df: DataFrame) -> DataFrame:
        """Explode `words` into one row per `shingle`, with its position in `place`."""
        exploded = df.select(
            "*",
            posexplode(shingles(col("words"), self._shingle_words)).alias(
                "place", "shingle"
            ),
        )
        return exploded.drop("words").withColumn(
            "shingle", shingle_text(col("shingle"), self._shingle_words)
        )
