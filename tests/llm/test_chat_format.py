"""Test event compaction against a sequential replay, and that the template round-trips exactly. All turns are synthetic."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchflow.llm.chat_format import (
    ChatTemplate,
    events_from_turns,
    format_chats,
    audit_formatted_chats,
)
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, sha256
from tests.support import assert_same_rows, create_df, collect_rows

EVENTS_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "␛",
    "␛0",
    "␛4",
    "<",
    "/s>",
    "[",
    "\n",
    "😀",
    "ok",
    "1",
]


def compute_expected_audit(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return dict(
        conv_id=conv_id,
        n_turns=len(turns),
        turns_sha256=sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        loss_chars=len(loss_text),
        loss_sha256=sha256(loss_text),
    )


def replay(events):
    """Apply ordered events sequentially and return the final turns of each conversation."""
    messages = defaultdict(dict)
    for conv_id, turn, _, _, kind, role, text in events:
        _, current_text = messages[conv_id].get(turn, (role, ""))
        if kind == "delta":
            messages[conv_id][turn] = role, (
                None if current_text is None else current_text + text
            )
        elif kind != "typing":
            messages[conv_id][turn] = role, None if kind == "delete" else text
    return {
        conv_id: [
            message for _, message in sorted(turns.items()) if message[1] is not None
        ]
        for conv_id, turns in messages.items()
    }


@pytest.mark.usefixtures("spread_out")
def test_out_of_order_events_with_duplicates_match_sequential_replay(spark):
    generator, events = TextGenerator(1), []
    for seq in range(3_000):
        conv_id = generator.choice([None, 0, 0, 0, *range(12)])
        turn = generator.randrange(40 if conv_id in (0, 1) else 4)
        kind = generator.choices(
            ["message", "delta", "edit", "regenerate", "delete", "typing"],
            [1, 9, 1, 1, 1, 1],
        )[0]
        text = "".join(
            generator.choices(ADVERSARIAL_FRAGMENTS, k=generator.randrange(5))
        )
        events.append(
            (
                conv_id,
                turn,
                "m",
                seq,
                kind,
                ["user", "assistant", "tool</s>"][turn % 3],
                text,
            )
        )
    delivered_events = generator.sample(events + events[:500], 3_500)
    parts_df = format_chats(
        create_df(spark, EVENTS_SCHEMA, delivered_events), turns_per_part=4
    )
    assert max(row["n_turns"] for row in collect_rows(parts_df)) == 4
    expected = [
        compute_expected_audit(conv_id, turns)
        for conv_id, turns in replay(events).items()
        if turns
    ]
    assert_same_rows(audit_formatted_chats(parts_df).drop("formatted_chars"), expected)


def test_formats_transcript_and_loss_mask(spark):
    turns = create_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "Hi")]
    )
    template = ChatTemplate("<|turn|>", "<|role|>", "<|text|>", "<|end|>", escape="\\")
    (default_row,) = collect_rows(format_chats(events_from_turns(turns)))
    (custom_row,) = collect_rows(
        format_chats(events_from_turns(turns), template, ("user",), learn_turn_end=True)
    )
    assert (
        default_row["formatted"]
        == "<s>[INST]user[/INST]Hi</s><s>[INST]assistant[/INST]é␛4</s>"
    )
    assert [
        row["formatted"][span["start"] : span["end"]]
        for row in (default_row, custom_row)
        for span in row["loss_spans"]
    ] == [
        "é␛4",
        "Hi<|end|>",
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = TextGenerator(2).text(5_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    rows += [
        (None, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    turns = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        {name: F.lit("?") for name in ("seq", "kind", "unit", "formatted")}
    )
    expected = [
        compute_expected_audit(
            1, [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
        ),
        compute_expected_audit(
            None, [("assistant", text or "") for text in [*EDGE_CASE_TEXTS, long_text]]
        ),
    ]
    assert_same_rows(
        audit_formatted_chats(format_chats(events_from_turns(turns))).drop(
            "formatted_chars"
        ),
        expected,
    )
    assert (
        audit_formatted_chats(format_chats(events_from_turns(turns.limit(0)))).collect()
        == []
    )


def test_handles_events_with_null_fields_and_tied_sequence_numbers(spark):
    events = [
        (None, None, "user", "x"),
        (5, "delta", None, "b"),
        (5, "delta", None, "a"),
        (5, "edit", None, "y"),
    ]
    rows = [(1, 0, None, *event) for event in events] + [
        (1, 1, None, None, "delta", None, None)
    ]
    (row,) = collect_rows(format_chats(create_df(spark, EVENTS_SCHEMA, rows)))
    assert row["formatted"] == "<s>[INST]user[/INST]yab</s><s>[INST][/INST]</s>"


@pytest.mark.parametrize(
    "change",
    [{"turn_end": "<s>"}, {"turn_end": "##"}, {"escape": "s"}, {"role_end": ""}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
