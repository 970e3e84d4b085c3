"""Tests for chat template formatting. All conversations are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from fleetgauge.llm import chat
from fleetgauge.llm.chat import CHATML, ChatTemplate, Segment
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversations(spark, *role_lists: str):
    rows = [
        (conv_id, *turn, "x")
        for conv_id, roles in enumerate(role_lists)
        for turn in enumerate(roles.split())
    ]
    return make_df(spark, rows[::-1], TURN_SCHEMA)


def test_formats_text_and_loss_mask(spark):
    examples_df = chat.format_conversations(
        make_df(spark, [(1, 1, "assistant", "4"), (1, 0, "user", "2+2?")], TURN_SCHEMA)
    )
    [example] = examples_df.collect()
    assert (
        example.text
        == "<|im_start|>user\n2+2?<|im_end|>\n<|im_start|>assistant\n4<|im_end|>\n"
    )
    assert [segment.text for segment in example.segments if segment.loss] == ["4"]
    assert "Python" not in examples_df._jdf.queryExecution().executedPlan().toString()


def test_turn_order_is_validated_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_BITS", 1)
    turns_df = make_conversations(
        spark,
        "system user assistant tool assistant",
        "user assistant user",
        "assistant user",
        "user assistant " * 20 + "assistant user assistant",
        "user system",
    )
    assert collect_rows(
        chat.format_conversations(turns_df),
        "conv_id",
        "valid",
        "complete",
        "rejected_at",
    ) == [
        (0, True, True, None),
        (1, True, False, None),
        (2, False, False, 0),
        (3, False, False, 40),
        (4, False, False, 1),
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_BITS", 2)
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<\\|im_end|>",
        "<|im_",
        "\\",
        "\n",
        "<",
        "$1",
        "assistant",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(150)),
    ]
    roles = ["user", "assistant", "assistant", None, "a b\n<|im_end|>%"]
    turn_numbers = [None, *range(-5, 30)]
    rows = [
        (rng.choice([1, 2, None]), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:9]

    expected = []
    for conv_id in (None, 1, 2):
        turns = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(sorted_turns), len(loss_text), *digests))
    audit_df = chat.audit_examples(
        chat.format_conversations(
            with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA))
        )
    )
    assert (
        collect_rows(
            audit_df, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
        )
        == expected
    )


def test_custom_template_can_limit_turns_and_include_end_marker_in_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(chat, "BLOCK_BITS", 0)
    template = ChatTemplate(
        segments=(Segment("{text}", ["bot"]), Segment("###", ["bot"])),
        control_strings=("###",),
        transitions={"none": {"bot": "one"}, "one": {"bot": "two"}, "two": {}},
        start="none",
        final=("two",),
    )
    turns_df = make_df(
        spark, [(1, 10 * turn, "bot", "####") for turn in range(3)], TURN_SCHEMA
    )
    rows = sorted(chat.turn_segments(turns_df, template).collect())
    assert [(row.position, row.state) for row in rows] == [
        (0, "one"),
        (1, "two"),
        (2, "rejected"),
    ]
    assert rows[0].segments == [("#\\#\\##", True), ("###", True)]


def test_template_with_undeclared_state_raises():
    with pytest.raises(ValueError, match="every state"):
        replace(CHATML, start="elsewhere")


def test_empty_input(spark):
    assert chat.format_conversations(make_df(spark, [], TURN_SCHEMA)).count() == 0
