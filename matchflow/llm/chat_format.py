"""Converts chat event logs into training transcripts with a loss mask, using only built-in functions.

A log has one row per event: `conv_id`, `turn`, `message_id` (unique within the turn), `seq` (the event
order within a message), `kind`, `role` and `text`. The event kinds are:

- `message`, `edit`, `regenerate`: overwrites the message's text with `text`.
- `delta`: appends `text`, as in a streamed response.
- `delete`: deletes the message, unless a `message`, `edit` or `regenerate` event follows.

The log is shuffled once, by conversation and turn range. Events are reduced and rendered within these
*parts*, so long conversations are distributed across tasks and row size does not grow with their length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.lists import evaluate_once
from matchflow.llm.columns import stash_columns

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")

_MIN_SEQ = -(2**63)


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for rendering a turn as `turn_start`, `role_start`, the role, `role_end`, the text and `turn_end`.

    Within roles and texts, `escape` is encoded as `escape` followed by 0, and the four markers as `escape`
    followed by 1 to 4. This prevents a text from injecting a turn and keeps the escaping reversible.
    """

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            not control or control[0].isdigit() for control in self._controls
        ):
            raise ValueError(
                "the escape is one character, and no control string is empty or starts with a digit"
            )
        for (i, control), (j, other) in product(enumerate(self._controls), repeat=2):
            if (i != j and control in other) or any(
                other.startswith(control[offset:]) for offset in range(1, len(control))
            ):
                raise ValueError(
                    f"{control!r} and {other!r} can overlap, so turns could not be told apart"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (
            self.escape,
            self.turn_start,
            self.role_start,
            self.role_end,
            self.turn_end,
        )

    def escaped(self, text: Column) -> Column:
        """Return the text with all control strings escaped."""
        for code, control in enumerate(self._controls):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        """Return the original text; the inverse of `escaped`."""
        for code, control in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(control))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a transcript into an array of `(role, text)` structs."""

        def parse_turn(rendered: Column) -> Column:
            content = F.substr(
                rendered, F.lit(len(self.turn_start + self.role_start) + 1)
            )
            role, text = (
                self.unescaped(F.substring_index(content, self.role_end, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of each loss mask span."""
        return F.transform(
            spans,
            lambda span: self.unescaped(
                F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert final `(conv_id, turn, role, text)` rows to an event log with one message per row, including duplicates."""
    return stash_columns(turns, "conv_id", "turn", "role", "text").select(
        "conv_id",
        "turn",
        F.monotonically_increasing_id().alias("message_id"),
        F.lit(0).cast("long").alias("seq"),
        F.lit(MESSAGE).alias("kind"),
        "role",
        "text",
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    learn_turn_end: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Reduce an event log to its final messages and render them as one row per conversation part.

    Returns `conv_id`, `part` (the turn divided by `turns_per_part`), `is_whole` (true if this is the
    conversation's only part in the log), `n_turns`, `formatted` and `loss_spans`. The spans are the
    `(start, end)` code point offsets in `formatted` of each text from `loss_roles`, including the end
    marker if `learn_turn_end` is set. Concatenating a conversation's parts in order gives its transcript.

    Messages are ordered by turn, with ties broken by role and text. Messages with a null turn form a final
    part whose `part` is null. Null conversation and message ids are treated as ordinary ids. Null roles and
    texts become empty strings; a message takes its latest non-null role. A null `seq` sorts first, a null kind
    defaults to `message`, and unknown kinds are ignored. Events with the same `seq` are applied in order of
    kind and text, with deltas last, and duplicate events are applied once. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("a part has at least one turn")
    normalized_events = (
        stash_columns(events, *EVENT_COLUMNS)
        .select(
            F.struct(
                "conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")
            ).alias("unit"),
            "turn",
            "message_id",
            F.coalesce(F.col("seq").cast("long"), F.lit(_MIN_SEQ)).alias("seq"),
            F.coalesce("kind", F.lit(MESSAGE)).alias("kind"),
            F.col("role").cast("string").alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .filter(F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
    )
    is_single_part = F.count("*").over(Window.partitionBy("unit.conv_id")) == 1
    parts = (
        normalized_events.select("unit")
        .distinct()
        .withColumn("is_whole", is_single_part)
    )
    rendered = _render(
        _reduce_message_events(normalized_events.repartition("unit")),
        template,
        loss_roles,
        learn_turn_end,
    )
    return rendered.join(parts, "unit").select(
        "unit.*", "is_whole", "n_turns", "formatted", "loss_spans"
    )


def audit_formatted_chats(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from the `formatted` and `loss_spans` output of `format_chats`.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over role, newline, text, newline for each turn),
    `loss_chars` and `loss_sha256` (over all masked text, unescaped) and `formatted_chars`. A digest needs
    its entire input in one task, so the text of multi-part conversations is shuffled; the text of
    single-part conversations is not.
    """
    formatted = F.col("formatted")
    is_single_part = F.col("is_whole")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    texts = F.struct(
        F.array_join(lines, "").alias("turns"),
        F.array_join(template.masked_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
    )

    def compute_digest(field: str) -> Column:
        text = F.col("texts")[field]
        part_texts = F.collect_list(
            F.when(
                ~is_single_part,
                F.struct(F.col("part").isNull(), "part", text.alias("text")),
            )
        )
        multi_part_digest = F.sha2(
            F.array_join(F.sort_array(part_texts)["text"], ""), 256
        )
        return F.coalesce(
            F.max(F.when(is_single_part, F.sha2(text, 256))), multi_part_digest
        ).alias(f"{field}_sha256")

    parsed = parts.withColumn(
        "turns", evaluate_once(template.parse(formatted))
    ).withColumn("texts", evaluate_once(texts))
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest("turns"),
        F.sum(F.length("texts.loss")).alias("loss_chars"),
        compute_digest("loss"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )


def _reduce_message_events(events: DataFrame) -> DataFrame:
    """Compute each message's final state from its latest non-delta event and any subsequent deltas."""
    message_keys = ["unit", "turn", "message_id"]
    is_delta = F.col("kind") == DELTA
    last_reset_seq = F.max(F.when(is_delta, _MIN_SEQ).otherwise(F.col("seq"))).over(
        Window.partitionBy(*message_keys)
    )
    states = (
        events.withColumn("is_live", is_delta & (F.col("seq") >= last_reset_seq))
        .groupBy(*message_keys)
        .agg(
            F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))[
                "role"
            ].alias("role"),
            F.max(F.when(~is_delta, F.struct("seq", "kind", "text"))).alias("reset"),
            F.sort_array(
                F.collect_set(F.when(F.col("is_live"), F.struct("seq", "text")))
            )["text"].alias("deltas"),
        )
    )
    return states.filter(~F.col("reset.kind").eqNullSafe(DELETE)).select(
        "unit",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat_ws("", "reset.text", "deltas").alias("text"),
    )


def _render(
    messages: DataFrame,
    template: ChatTemplate,
    loss_roles: tuple[str, ...],
    learn_turn_end: bool,
) -> DataFrame:
    role = template.escaped(F.col("role"))
    text = template.escaped(F.col("text"))
    header = F.concat(
        F.lit(template.turn_start + template.role_start), role, F.lit(template.role_end)
    )
    cumulative_window = (
        Window.partitionBy("unit")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = messages.withColumn(
        "rendered", F.concat(header, text, F.lit(template.turn_end))
    )
    turns_with_offsets = turns.withColumn(
        "end", F.sum(F.length("rendered")).over(cumulative_window).cast("int")
    )
    span = F.struct(
        (F.col("end") - F.length("rendered") + F.length(header)).alias("start"),
        (F.col("end") - (0 if learn_turn_end else len(template.turn_end))).alias("end"),
    )
    return turns_with_offsets.groupBy("unit").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"], ""
        ).alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*loss_roles), span))
        ).alias("loss_spans"),
    )
