"""Tests for reconstructing and formatting chats from event logs. All turns are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from shopstrata.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    compute_conversation_digests,
    reconstruct_messages,
    format_chats,
)
from shopstrata.operators.frames import literal_table, alias_columns
from shopstrata.operators.skew import HOT_KEY_ROWS_SETTING
from tests.compare import assert_same_rows, executed_plan
from tests.rows import values
from tests.sessions import with_settings

FIELDS = dict(
    conv_id="long",
    seq="long",
    message_id="string",
    kind="string",
    role="string",
    text="string",
)


def make_event_log(spark, events):
    shuffled = Random(0).sample(events, len(events))
    schema = ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items())
    df = literal_table(spark, [dict(zip(FIELDS, event)) for event in shuffled], schema)
    return df.repartition(3).select(
        "*", *alias_columns(event="extra", restart="extra", start="extra")
    )


def test_applies_deltas_edits_regenerations_and_deletes(spark):
    events = [
        (1, 1, "q", "message", "user", "Wat is 2+2"),
        (1, 2, "a", "message", "assistant", "It"),
        (1, 3, "a", "delta", None, " is 5"),
        (1, 4, "q", "edit", None, "What is 2+2?"),
        (1, 5, "a", "regenerate", None, None),
        (1, 6, "a", "delta", None, "Fo"),
        (1, 6, "a", "delta", None, "Fo"),
        (1, 7, "x", "message", "user", "Never mind"),
        (1, 8, "a", "delta", None, "o"),
        (1, 9, "a", "delta", None, "o"),
        (1, 10, "a", "delta", None, "ur"),
        (1, 11, "x", "delete", None, None),
        (1, 12, "x", "delta", None, " late"),
        (2, 1, "q", "delete", "user", None),
        (2, 2, "q", "edit", None, "Back again"),
    ]
    rendered = format_chats(make_event_log(spark, events)).orderBy("conv_id").collect()
    assert [
        (row.formatted, [tuple(span) for span in row.loss_spans]) for row in rendered
    ] == [
        ("### user\nWhat is 2+2?</turn>\n### assistant\nFooour</turn>\n", [(43, 6)]),
        ("### user\nBack again</turn>\n", []),
    ]


def test_handles_nulls_and_ties_deterministically(spark):
    events = [
        (None, None, None, "delta", None, "last"),
        (None, 1, None, "delta", None, "b"),
        (None, 1, None, "delta", None, "a"),
        (None, 1, None, "message", None, None),
        (None, 2, None, None, "user", "no kind"),
        (None, 3, None, "typing", "user", "another kind"),
    ]
    assert values(reconstruct_messages(make_event_log(spark, events))) == [
        (None, None, 1, "", "ablast")
    ]
    assert values(
        format_chats(make_event_log(spark, events)), "conv_id", "formatted"
    ) == [(None, "### \nablast</turn>\n")]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>\n")]
)
def test_adversarial_text_round_trips(spark, template):
    rng = Random(4)
    fragments = [
        template.opening,
        template.closing,
        "\\",
        "\\\\",
        "#",
        "<",
        "\n",
        "\r",
        "$1",
        "assistant",
        "\U0001f600",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (
            rng.choice(["assistant", "user", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(300)
    ]
    events = [
        (1, seq, str(seq), "message", role, text)
        for seq, (role, text) in enumerate(turns)
    ]
    formatted = col("formatted")
    spans = col("loss_spans")
    rendered = format_chats(make_event_log(spark, events), template)
    decoded_columns = template.parse(formatted), template.masked_text(formatted, spans)
    text, parsed, masked = rendered.select(formatted, *decoded_columns).first()
    assert [tuple(turn) for turn in parsed] == turns
    assert masked == "".join(text for role, text in turns if role == "assistant")
    assert (
        text.count(template.opening.strip())
        == text.count(template.closing.strip())
        == len(turns)
    )


@pytest.mark.parametrize(
    "crowded_from", ["10000", "3"], ids=["in one task", "in slices"]
)
def test_splits_long_conversation_into_contiguous_parts(spark, crowded_from):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_SETTING: crowded_from,
    }
    session = with_settings(spark, settings)
    turns = [
        (("user", "assistant")[seq % 2], "é" * (200_000 if seq == 251 else seq % 50))
        for seq in range(500)
    ]
    events = [
        (1, seq, str(seq), "message", role, text)
        for seq, (role, text) in enumerate(turns)
    ]
    parts = format_chats(make_event_log(session, events), part_chars=1000)

    full_text = "".join(f"### {role}\n{text}</turn>\n" for role, text in turns)
    actual = values(parts, "start", "formatted")
    assert len(actual) > 20 and "".join(text for _, text in actual) == full_text
    assert all(full_text.startswith(text, start) for start, text in actual)

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    digests = (
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    assert values(compute_conversation_digests(parts)) == [
        (1, 500, *digests, len(full_text))
    ]


def test_skew_handling_does_not_change_results(spark, strained_spark):
    rng = Random(6)
    choices = (
        [1, None],
        [*range(40), None],
        [*"abcdefgh", None],
        [*EVENT_KINDS, "delta"],
        ["user", None],
        [*"xy", None],
    )
    events = [tuple(map(rng.choice, choices)) for _ in range(300)]
    expected, actual = (
        format_chats(make_event_log(session, 2 * events)).collect()
        for session in (spark, strained_spark)
    )
    assert len(expected) == 2
    assert_same_rows(actual, expected)


def test_superseded_events_are_not_collected(spark):
    kind_expr = "if(id < 99998, 'edit', 'delta') AS kind"
    events = spark.range(100_000).selectExpr(
        "1 AS conv_id", "id AS seq", "1 AS message_id", kind_expr, "string(id) AS text"
    )
    messages = reconstruct_messages(events.withColumn("role", lit("user")))
    assert "Window" not in executed_plan(messages)
    assert values(messages) == [(1, 1, 0, "user", "999979999899999")]


def test_event_log_is_shuffled_once(spark, tmp_path):
    make_event_log(
        spark, [(i, 1, "m", "message", "user", "Hello") for i in range(9)]
    ).write.parquet(str(tmp_path / "log"))
    plan = executed_plan(
        compute_conversation_digests(
            format_chats(spark.read.parquet(str(tmp_path / "log")))
        )
    )
    assert plan.split("Initial Plan")[0].count("Exchange ") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(format_chats(make_event_log(spark, []))).count()
        == 0
    )


@pytest.mark.parametrize("closing", ["\n", "a\\b", "<<", "end turn"])
def test_rejects_markers_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(closing=closing)
