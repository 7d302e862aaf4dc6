"""Convert chat event logs into training text with a loss mask.

A log has one row per event: `conv_id`, `seq` (a sort key of any orderable type), `message_id`, `kind`,
`role` and `text`. The event kinds are:

    message      creates a message with its role and initial text
    delta        appends streamed text
    edit         replaces the text
    regenerate   resets the text; further deltas follow
    delete       removes the message, unless a later edit or regeneration restores it

The log is shuffled once by conversation, then sorted, aggregated and rendered within each partition. The few
conversations too large for one task (hot keys) take a separate path with the same result: partial aggregation
drops duplicate and superseded events before the shuffle, and offsets come from a distributed prefix sum. Long
conversations are rendered in parts, so no row has to hold an entire conversation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from shopstrata.llm.documents import text_or_empty
from shopstrata.llm.prefix import with_exclusive_prefix_sum
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.skew import estimate_hot_key_shares, has_hash_in
from shopstrata.sinks.scratch import materialize

# Events with the same `seq` are applied in this order.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

PART_CHARS = 100_000

_MESSAGE_KEY = ["conv_id", "message_id"]
_TURN_ORDER = ["unnumbered", "seq", "message_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `opening`, the role, a newline, the text and `closing`.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash is inserted
    after the first character of either marker. Unescaping removes one level of backslashes.
    """

    opening: str = "### "
    closing: str = "</turn>\n"

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"[^\s\\]{2,}", marker) for marker in self._markers):
            raise ValueError(
                "A marker needs two or more characters, without backslashes or inner white space"
            )
        if any(
            self.closing.endswith(self.closing[:length])
            for length in range(1, len(self.closing))
        ):
            raise ValueError("The closing marker must not end as it begins")

    @property
    def _markers(self) -> tuple[str, str]:
        return self.opening.strip(), self.closing.strip()

    def escape(self, text: Column) -> Column:
        second_char_patterns = [
            rf"(?<=\Q{marker[0]}\E)(?=\Q{marker[1:]}\E)." for marker in self._markers
        ]
        return regexp_replace(text, "|".join([r"\\", *second_char_patterns]), r"\\$0")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return concat(
            lit(self.opening),
            replace(self.escape(role), lit("\n"), lit("\\\n")),
            lit("\n"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns, each a struct of `role` and `text`."""
        turn_pattern = rf"(?s)\A\Q{self.opening}\E([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n(.*)"

        def parse_turn(turn: Column) -> Column:
            role, text = (
                self.unescape(regexp_extract(turn, turn_pattern, group))
                for group in (1, 2)
            )
            return struct(*alias_columns(role=role, text=text))

        return transform(
            array_remove(split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Unescape and concatenate the text covered by the loss spans."""
        span_texts = transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )
        return array_join(span_texts, "")


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """Return each message's final state: `conv_id`, `message_id`, `role`, `text` and the `seq` of its first event.

    The text is that of the last non-delta event plus all later deltas. The role is the first non-null role.
    Null texts and missing roles become empty strings. A null `seq` sorts last, and a null conversation or
    message id is treated as a regular key. Events are deduplicated, and ties are broken by `EVENT_KINDS`
    order, then by text. Events with an unknown or null kind are ignored, as are extra columns.
    """
    # A struct join key is null-safe, so messages with null ids still match.
    keyed_events = _to_sortable_events(events).withColumn(
        "message", struct(*_MESSAGE_KEY)
    )
    return _aggregate_message_events(
        lookup_join(
            keyed_events,
            keyed_events.groupBy("message").agg(
                _last_non_delta_event().alias("restart")
            ),
            "message",
        )
    )


def _reconstruct_prepartitioned(events: DataFrame) -> DataFrame:
    """Like `reconstruct_messages`, but avoids a shuffle when events are already partitioned by conversation."""
    return _aggregate_message_events(
        _to_sortable_events(events).withColumn(
            "restart", _last_non_delta_event().over(Window.partitionBy(_MESSAGE_KEY))
        )
    )


def _to_sortable_events(events: DataFrame) -> DataFrame:
    """Pack each event (`event`) and its role, if any (`naming`), into structs that sort in replay order."""
    seq, kind = col("seq"), col("kind")
    kind_rank = array_position(lit(list(EVENT_KINDS)), kind)
    sort_keys = [
        *alias_columns(unnumbered=seq.isNull()),
        seq,
        *alias_columns(rank=kind_rank),
    ]
    return events.filter(kind.isin(*EVENT_KINDS)).select(
        *_MESSAGE_KEY,
        struct(*sort_keys, kind, text_or_empty()).alias("event"),
        when(isnotnull("role"), struct(*sort_keys, "role")).alias("naming"),
    )


def _last_non_delta_event() -> Column:
    return F.max(when(col("event.kind") != "delta", col("event")))


def _aggregate_message_events(events: DataFrame) -> DataFrame:
    """Aggregate events into messages, collecting only the distinct events from `restart` onward to build the text."""
    is_current = col("restart").isNull() | (col("event") >= col("restart"))
    messages = events.groupBy(_MESSAGE_KEY).agg(
        F.min("event.seq").alias("seq"),
        coalesce(F.min("naming")["role"], lit("")).alias("role"),
        sort_array(collect_set(when(is_current, col("event")))).alias("pieces"),
    )
    active_messages = messages.filter(col("pieces")[0]["kind"] != "delete")
    return active_messages.select(
        *_MESSAGE_KEY, "seq", "role", array_join("pieces.text", "").alias("text")
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render the output of `reconstruct_messages` as `conv_id`, `start`, `n_turns`, `formatted` and `loss_spans`.

    Each conversation is one row unless it exceeds `part_chars` code points. In that case, each row holds the
    complete turns that begin in one interval of that size, and `start` is its offset in the conversation. A loss
    span is the zero-based `start` and `length`, in code points, of the escaped text of a turn whose role is in
    `loss_roles`. Ties in `seq` are broken by `message_id`. Long texts are not split, and an empty log yields no rows.
    """
    hot_keys = estimate_hot_key_shares(events, ["conv_id"])
    is_hot_key = expr(has_hash_in(["conv_id"], hot_keys)) if hot_keys else lit(False)

    turns = _render_turns(
        _reconstruct_prepartitioned(events.filter(~is_hot_key).repartition("conv_id")),
        template,
        loss_roles,
    )
    preceding_turns = (
        Window.partitionBy("conv_id")
        .orderBy(_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = _parts(
        turns.withColumn("start", zeroifnull(F.sum("chars").over(preceding_turns))),
        template,
        part_chars,
    )
    if not hot_keys:
        return parts

    turns = materialize(
        _render_turns(
            reconstruct_messages(events.filter(is_hot_key)), template, loss_roles
        )
    )
    turns_with_offsets = with_exclusive_prefix_sum(
        turns, "conv_id", _TURN_ORDER, "chars", "start"
    )
    return parts.unionByName(_parts(turns_with_offsets, template, part_chars))


def _render_turns(
    messages: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    turns = messages.select(
        "conv_id",
        "seq",
        "message_id",
        *alias_columns(unnumbered=isnull("seq"), learnt=col("role").isin(*loss_roles)),
        *alias_columns(
            header=template.header(col("role")), body=template.escape(col("text"))
        ),
    )
    return turns.withColumn(
        "chars", F.length("header") + F.length("body") + len(template.closing)
    )


def _parts(
    turns_with_offsets: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    parts = turns_with_offsets.groupBy("conv_id", expr(f"start div {part_chars}")).agg(
        F.min("start").alias("start"),
        sort_array(collect_list(struct("start", "header", "body", "learnt"))).alias(
            "turns"
        ),
    )

    def to_loss_span(turn: Column) -> Column:
        start = turn["start"] - col("start") + F.length(turn["header"])
        return struct(
            *alias_columns(start=start.cast("int"), length=F.length(turn["body"]))
        )

    turn_texts = transform("turns", lambda turn: concat(turn["header"], turn["body"]))
    return parts.select(
        "conv_id",
        "start",
        size("turns").cast("long").alias("n_turns"),
        concat(array_join(turn_texts, template.closing), lit(template.closing)).alias(
            "formatted"
        ),
        transform(F.filter("turns", lambda turn: turn["learnt"]), to_loss_span).alias(
            "loss_spans"
        ),
    )


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and return the sizes and SHA-256 digests of their turns and loss span text.

    Used to audit the output. SHA-256 cannot be computed from independently hashed parts, so unlike
    rendering, this requires each conversation to fit in a single row.
    """
    formatted = col("formatted")
    parsed_parts = parts.select("*", template.parse(formatted).alias("turns")).select(
        "conv_id",
        *alias_columns(n_turns=size("turns"), chars=F.length(formatted)),
        struct(
            "start",
            array_join(transform("turns", _serialize_turn), "").alias("listing"),
            template.masked_text(formatted, col("loss_spans")).alias("masked"),
        ).alias("part"),
    )
    conversations = parsed_parts.groupBy("conv_id").agg(
        *alias_columns(
            n_turns=F.sum("n_turns"),
            formatted_chars=F.sum("chars"),
            parts=sort_array(collect_list("part")),
        )
    )
    loss_text = array_join("parts.masked", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.listing", ""), 256).alias("turns_sha256"),
        *alias_columns(
            loss_chars=F.length(loss_text).cast("long"),
            loss_sha256=sha2(loss_text, 256),
        ),
        "formatted_chars",
    )


def _serialize_turn(turn: Column) -> Column:
    return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
