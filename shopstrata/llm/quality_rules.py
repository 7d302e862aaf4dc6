"""Quality filtering by weak supervision.

Heuristic rules vote on each document or abstain. A label model estimates their accuracies from the whole
corpus, and documents are filtered on their posterior probability of being good. A single BAD vote
therefore does not reject a document that the other rules vote GOOD on.

Texts are read once and signals are computed map-side. Only vote pattern counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    expr,
    get,
    least,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shopstrata.llm.documents import with_keyed_text, without
from shopstrata.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from shopstrata.llm.text import (
    STOP_WORDS,
    WORD_PATTERN,
    let,
    split_lines,
    literal_array,
    extract_matches,
    split_words,
)
from shopstrata.operators.frames import alias_columns
from shopstrata.sinks.scratch import materialize

REPEAT_WINDOW = 5

# Texts this short or repetitive are rejected regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes BAD if `bad` is true, else GOOD if `good` is true, and otherwise abstains.

    Both are SQL predicates over the output of `compute_text_signals`.
    """

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad), BAD)
            .when(expr(self.good), GOOD)
            .otherwise(ABSTAIN)
            .alias(self.name)
        )


RULES = (
    Rule("length", good="n_words >= 50", bad="n_words < 10"),
    Rule(
        "word_length",
        good="word_chars > 3 * n_words AND word_chars < 10 * n_words",
        bad="word_chars < 2 * n_words OR word_chars > 15 * n_words",
    ),
    Rule("symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "digits",
        good="n_digits < 0.05 * word_chars",
        bad="n_digits > 0.5 * word_chars AND n_words >= 30",
    ),
    Rule("marks", good="n_marks < 0.1 * word_chars", bad="n_marks > 0.25 * word_chars"),
    Rule(
        "lone_marks",
        good="n_lone_marks < 0.05 * n_words",
        bad="n_lone_marks > 0.25 * n_words",
    ),
    Rule(
        "punctuation_runs",
        good="n_mark_runs < 0.05 * n_words",
        bad="n_mark_runs > 0.25 * n_words",
    ),
    Rule(
        "capitals",
        good="n_capitals < 0.15 * word_chars",
        bad="n_capitals > 0.4 * word_chars",
    ),
    Rule(
        "stop_words", good="n_stop_words >= 4", bad="n_stop_words < 2 AND n_words >= 30"
    ),
    Rule(
        "vocabulary",
        good="n_distinct_words > 4 * sqrt(n_words)",
        bad="n_distinct_words < least(2.5 * sqrt(n_words), 0.55 * n_words)",
    ),
    Rule(
        "repeated_lines",
        good="n_dup_lines < 0.1 * n_lines AND n_lines >= 4",
        bad="n_dup_lines > 0.4 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        good="n_repeat_words < 0.05 * n_words",
        bad="n_repeat_words > 0.3 * n_words",
    ),
)


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return `doc` and the text statistics used by the rules for each input row. Null text is treated as empty.

    `word_chars` counts code points in words, and `n_symbols` counts the characters `#*$%&|<>`. Marks are
    non-alphanumeric characters: `n_mark_runs` counts runs of two or more, and `n_lone_marks` counts words made
    only of marks. `n_stop_words` counts distinct stop words. `n_lines` counts lines containing a word, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts words covered by a repeated 5-gram.
    """
    text = col("text")
    tokens = col("words")
    non_letters = col("non_letters")
    tokenized = with_keyed_text(documents).select(
        "*",
        *alias_columns(
            words=split_words(text),
            lines=F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN)),
            non_letters=array_join(extract_matches(text, r"[^\p{L}\s\p{M}]+"), " "),
        ),
    )
    tokenized = tokenized.withColumns(
        {
            "vocabulary": array_distinct(tokens),
            "marks": regexp_replace(non_letters, r"[\p{N} ]+", ""),
        }
    )
    counts = {
        "n_words": size(tokens),
        "word_chars": F.length(array_join(tokens, "")),
        "n_symbols": F.length(regexp_replace("marks", r"[^#*$%&|<>]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(tokens),
        "n_lines": size("lines"),
        "n_distinct_words": size("vocabulary"),
        "n_stop_words": size(
            array_intersect("vocabulary", literal_array(STOP_WORDS, "string"))
        ),
        "n_digits": F.length(replace(non_letters, lit(" "))) - F.length("marks"),
        "n_marks": F.length("marks"),
        "n_mark_runs": regexp_count(non_letters, lit(r"[^\p{N} ]{2,}")),
        "n_lone_marks": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\p{L}\p{N}\s]++(?!\S)")
        ),
        "n_capitals": F.length(array_join(extract_matches(text, r"\p{Lu}+"), "")),
    }
    return tokenized.select(
        "doc", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact match."""

    def hash_ngram(word: Column, start: Column) -> Column:
        return F.hash(
            word, *[get(tokens, start + offset) for offset in range(1, REPEAT_WINDOW)]
        )

    def pack_hash_and_start(ngram_hash: Column, start: Column) -> Column:
        return shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            *alias_columns(
                text=array_join(F.slice(tokens, start + 1, REPEAT_WINDOW), " "),
                start=start,
            )
        )

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    def count_repeated_words(hashes: Column) -> Column:
        candidates = _filter_duplicated(
            transform(hashes, pack_hash_and_start),
            lambda packed: shiftright(packed, 32),
        )
        duplicates = _filter_duplicated(
            transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(duplicates["start"]), count_covered_words)
        )

    # The last four n-grams are each truncated to a different length, so they cannot match any other.
    return let(transform(tokens, hash_ngram), count_repeated_words)


def _filter_duplicated(elements: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose `key` occurs more than once. Elements must sort primarily by that key."""

    def filter_sorted(sorted_elements: Column) -> Column:
        def is_duplicate(element: Column, i: Column) -> Column:
            return key(element).isin(
                key(get(sorted_elements, i - 1)), key(get(sorted_elements, i + 1))
            )

        return F.filter(sorted_elements, is_duplicate)

    return let(sort_array(elements), filter_sorted)


@dataclass(frozen=True)
class QualityResult:
    """Per-row filter decisions and the fitted label model, whose accuracies are in rule order."""

    verdicts: DataFrame
    model: LabelModel


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> QualityResult:
    """Compute `doc`, the text signals, `votes`, `quality_probability`, `base_failed` and `kept` for each row.

    A row is kept if it passes the base check and its probability is at least `min_probability`. Null and
    empty texts have no words and fail the base check. Long texts are not truncated. Rows with a null id
    are evaluated normally, and every duplicate row is evaluated and contributes to the fit. Other
    columns are ignored. Empty input produces no rows and the prior model.
    """
    signals = materialize(compute_text_signals(documents))
    with_votes = signals.withColumn("votes", struct(*[rule.vote() for rule in rules]))
    model = fit_label_model(with_votes.select("votes.*"))
    probability = model.probability([col("votes")[rule.name] for rule in rules])
    scored = with_votes.withColumns(
        {
            "quality_probability": probability,
            "base_failed": expr(BASE_FAILURE_CONDITION),
        }
    )
    passes_filter = ~col("base_failed") & (
        col("quality_probability") >= min_probability
    )
    return QualityResult(scored.withColumn("kept", passes_filter), model)


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns. Duplicate rows are kept or dropped together."""
    return without(
        documents,
        evaluate_quality(documents, rules, min_probability).verdicts.filter("NOT kept"),
    )
