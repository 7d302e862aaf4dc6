"""Pseudonymize personal data with realistic surrogates, so that texts still read naturally.

Each entity maps to one surrogate across the corpus, derived from a keyed hash of its identity. Surrogates
preserve the entity's kind, script, gender and format, and each mention keeps its spacing and case. Collision
checks ensure that distinct entities get distinct surrogates and that no surrogate matches a real entity in
the corpus. Given names are exempt from the latter check because they are permuted among themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    greatest,
    isnull,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shopstrata.llm.documents import pack_rows, unpack_rows, with_keyed_text
from shopstrata.llm.entities import by_kind, describe, mention_pattern
from shopstrata.llm.stand_ins import (
    KeyedRandom,
    split_characters,
    hmac_sha256,
    match_case,
)
from shopstrata.llm.text import let, extract_matches
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.sinks.scratch import materialize, materialize_measured

# After this many collisions, assume the format's value space is exhausted and add one character per retry.
FORMAT_PRESERVING_DRAWS = 8
MAX_DRAWS = 24


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return each `mention` with its `doc`, match index (`place`), preceding `gap` length and `describe` fields."""
    text = col("text")

    def extract_with_gaps(pattern: Column) -> Column:
        def zip_with_gaps(matches: Column) -> Column:
            gaps = transform(
                F.slice(split(text, pattern), 1, size(matches)), lambda gap: length(gap)
            )
            return when(
                size(matches) > 0,
                zip_with(
                    matches, gaps, lambda m, g: struct(*alias_columns(mention=m, gap=g))
                ),
            )

        return let(extract_matches(text, pattern), zip_with_gaps)

    mentions = let(mention_pattern(text), extract_with_gaps)
    exploded = with_keyed_text(documents).select(
        "doc", posexplode(mentions).alias("place", "at")
    )
    annotated = (
        exploded.select("doc", "place", "at.*")
        .distinct()
        .withColumn("entity", let(col("mention"), describe))
    )
    return annotated.select("doc", "place", "mention", "gap", "entity.*")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `identity`) pair.

    Each pass generates candidates for all pending entities. An entity is retried if its candidate matches
    a real entity, is already assigned, or was also generated for a smaller identity. Collisions are rare,
    so later passes are small. For a given key, an entity gets the same surrogate in every corpus unless
    it has a collision there.
    """
    entities = materialize(entities.select("kind", "identity").dropna().distinct())
    seed = hmac_sha256(key, concat_ws(":", "draw", "kind", "identity"))
    rng = KeyedRandom(
        key, col("seed"), greatest(col("draw") - (FORMAT_PRESERVING_DRAWS - 1), lit(0))
    )
    surrogate = let(
        col("identity"),
        lambda identity: by_kind(lambda kind: kind.stand_in(identity, rng)),
    )
    is_first = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity"))
        == 1
    )

    real_entities = entities.filter("kind != 'given_name'").withColumn(
        "surrogate", col("identity")
    )
    pending, assigned = entities, []
    for attempt in range(MAX_DRAWS):
        candidates = pending.withColumn("draw", lit(attempt)).withColumn("seed", seed)
        candidates = materialize(
            candidates.select("kind", "identity", surrogate.alias("surrogate"))
        )
        reserved = union_all([real_entities, *assigned]).select(
            "kind", "surrogate", *alias_columns(is_taken=True)
        )
        checked = candidates.join(reserved, ["kind", "surrogate"], "left").withColumn(
            "won", is_first & isnull("is_taken")
        )
        checked, metrics = materialize_measured(
            checked, {"lost": count_if(~col("won"))}
        )
        assigned.append(checked.filter("won").select("kind", "identity", "surrogate"))
        if not metrics["lost"]:
            return union_all(assigned)
        pending = checked.filter("NOT won").select("kind", "identity")
    raise RuntimeError(f"No unused surrogate is left for {metrics['lost']} entities")


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text`, `n_entities` and their `spans` for each input row.

    Each span has a `kind`, a zero-based `start` and a `length`, in code points of the new text. See
    `entities.ALL_KINDS` for the detected kinds. Anyone with `key` can confirm a guessed original value,
    and values derived from the key appear in query plans, so treat event logs as equally sensitive.

    Null texts become empty, and texts without entities are unchanged. Long texts are scanned in full.
    Duplicate rows and rows with a null id are all returned. Other columns are ignored, and empty input
    returns an empty result.
    """
    replaced = _replace_mentions(documents, key)
    return replaced.select(
        "doc.doc_id", "text", size("spans").cast("long").alias("n_entities"), "spans"
    )


def with_surrogates(documents: DataFrame, key: bytes) -> DataFrame:
    """Return all rows with their text pseudonymized as in `replace_personal_data`. Null texts stay null.

    Other columns pass through unchanged, so drop any that contain personal data.
    """
    return unpack_rows(_replace_mentions(documents, key))


def _replace_mentions(documents: DataFrame, key: bytes) -> DataFrame:
    if not key:
        raise ValueError("Surrogates need a key")
    mentions = materialize(find_mentions(documents))
    assigned = lookup_join(
        mentions, assign_surrogates(mentions, key), ["kind", "identity"]
    )
    replacement = when(isnull("kind"), col("mention")).otherwise(_format_surrogate())
    replaced = assigned.select("doc", "place", "kind", "gap", replacement.alias("new"))

    end_offset = F.sum(col("gap") + length("new")).over(
        Window.partitionBy("doc").orderBy("place")
    )
    span = struct(
        "kind",
        *alias_columns(
            start=(end_offset - length("new")).cast("int"), length=length("new")
        ),
    )
    edits = replaced.select(
        "doc", struct("place", "new", span.alias("span")).alias("edit")
    )
    edits = edits.groupBy("doc").agg(sort_array(collect_list("edit")).alias("edits"))

    text = col("text")
    segments = zip_with(
        split(text, mention_pattern(text)),
        "edits.new",
        lambda gap, new: concat_ws("", gap, new),
    )
    spans = coalesce(
        F.filter("edits.span", lambda span: span["kind"].isNotNull()), array()
    )
    new_text = when(isnull("edits"), text).otherwise(array_join(segments, ""))
    return lookup_join(pack_rows(documents), edits, "doc").select(
        "doc", "row", *alias_columns(text=new_text, spans=spans)
    )


def _format_surrogate() -> Column:
    """Format the row's `surrogate` with the label, separators and case of the original mention."""
    significant_pattern = by_kind(lambda kind: kind.significant)
    value = col("value")

    def restore_case(original: Column, char: Column) -> Column:
        return when(
            by_kind(lambda kind: kind.ignores_case), match_case(original, char)
        ).otherwise(char)

    chars = zip_with(
        extract_matches(value, significant_pattern),
        split_characters(col("surrogate")),
        restore_case,
    )
    formatted = zip_with(
        split(value, significant_pattern),
        chars,
        lambda sep, char: concat_ws("", sep, char),
    )
    return concat("label", array_join(formatted, ""))
