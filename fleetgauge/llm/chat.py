"""Format conversations as training text with a loss mask, using only built-in Spark functions.

A template defines a finite-state machine over roles and the text that each turn emits. Long
conversations are split into blocks of turns. Each block's exit state is first computed for every
possible entry state, and a prefix scan over those results gives its actual entry state, so no task
needs to hold a whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from fleetgauge.llm.words import text_or_empty

# A block spans 2**BLOCK_BITS turn numbers.
BLOCK_BITS = 8
REJECTED = "rejected"
ESCAPE = "\\"


@dataclass(frozen=True)
class Segment:
    """One part of a formatted turn. A ``text`` of ``{role}`` or ``{text}`` is a placeholder for that turn field."""

    text: str
    loss_roles: Sequence[str] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """A turn format and a state machine that validates the order of roles.

    ``transitions`` maps a state and a role to the next state. Any other role leads to the sink state ``REJECTED``.
    """

    segments: Sequence[Segment]
    control_strings: Sequence[str]
    transitions: Mapping[str, Mapping[str, str]]
    start: str
    final: Sequence[str]

    def __post_init__(self):
        if not self.control_strings or any(
            len(text) < 2 or ESCAPE in text for text in self.control_strings
        ):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        used_states = {
            self.start,
            *self.final,
            *(s for targets in self.transitions.values() for s in targets.values()),
        }
        if REJECTED in self.transitions or not used_states <= set(self.transitions):
            raise ValueError(
                f"every state needs an entry in transitions, and none may be called {REJECTED}"
            )

    @property
    def states(self) -> list[str]:
        return [*self.transitions, REJECTED]


CHATML = ChatTemplate(
    segments=(
        Segment("<|im_start|>"),
        Segment("{role}"),
        Segment("\n"),
        Segment("{text}", loss_roles=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>"),
    transitions={
        "opening": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    start="opening",
    final=("answered",),
)


def escape(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Double each backslash, and insert a backslash after the first character of each control string."""
    control_pattern = "|".join(
        rf"\Q{control}\E" for control in template.control_strings
    )
    return regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_segments(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format each (``conv_id``, ``turn``, ``role``, ``text``) row. Supports conversations of any length.

    The result has ``conv_id``, a zero-based ``position``, the ``state`` after the turn, and its
    ``segments``, each a ``text`` with a ``loss`` flag. Texts are escaped and roles are percent-encoded.

    Turns are ordered by number (nulls last), then by role and text. Null roles and texts are treated
    as empty, rows with a null ``conv_id`` form one conversation, and duplicate rows are separate
    turns. Turns that violate the role order are still formatted, with state ``REJECTED``. Other
    columns are ignored, and empty input produces empty output.
    """
    rows = _format_blocks(turns, template).select(
        "conv_id", "first", posexplode("turns").alias("place", "turn")
    )
    state = lit(template.states)[col("turn.state")]
    position = col("first") + col("place")
    return rows.select(
        "conv_id", position.alias("position"), state.alias("state"), "turn.segments"
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Concatenate the segments of ``turn_segments`` into one training example per conversation.

    The result has ``conv_id``, ``text``, its ``segments``, ``valid`` (no turn was rejected),
    ``complete`` (it ends in a final state) and ``rejected_at`` (the position of the first rejected
    turn). Each example is a single row, so use ``turn_segments`` if a conversation may not fit in memory.
    """
    blocks = _format_blocks(turns, template)
    sorted_turns = flatten(sort_array(collect_list(struct("first", "turns")))["turns"])
    multi_block = (
        blocks.filter("blocks > 1").groupBy("conv_id").agg(sorted_turns.alias("turns"))
    )
    convs = blocks.filter("blocks = 1").select("conv_id", "turns").union(multi_block)
    convs = convs.select(
        "conv_id",
        col("turns.state").alias("states"),
        flatten("turns.segments").alias("segments"),
    )
    rejected_at = array_position("states", template.states.index(REJECTED)) - 1
    return convs.select(
        "conv_id",
        array_join("segments.text", "").alias("text"),
        "segments",
        (rejected_at < 0).alias("valid"),
        element_at("states", -1)
        .isin(*map(template.states.index, template.final))
        .alias("complete"),
        when(rejected_at >= 0, rejected_at).alias("rejected_at"),
    )


def parse_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text into an array of (``role``, ``text``) structs. The template must emit each field once."""
    fields = [
        segment.text
        for segment in template.segments
        if segment.text in ("{role}", "{text}")
    ]
    regex = "(?s)" + "".join(
        "(.*?)" if seg.text in fields else rf"\Q{seg.text}\E"
        for seg in template.segments
    )
    roles, texts = (
        regexp_extract_all(text, lit(regex), fields.index(field) + 1)
        for field in ("{role}", "{text}")
    )
    roles = transform(roles, lambda role: url_decode(role))
    texts = transform(texts, unescape)
    return arrays_zip(roles.alias("role"), texts.alias("text"))


def audit_examples(examples: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse formatted examples and compute counts and checksums for reconciliation with their source.

    ``turns_sha256`` covers each turn's role and text, both followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text of the segments that contribute to the loss.
    """
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_texts = transform(loss_segments["text"], unescape)
    df = examples.withColumns(
        {
            "turns": parse_turns(col("text"), template),
            "trained": array_join(loss_texts, ""),
        }
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
        "rejected_at",
    )


def _format_blocks(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per block, with its ``turns`` (state and segments) and its starting position, ``first``."""
    turn_number = col("turn").cast("long")
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(shiftright(turn_number, BLOCK_BITS), lit(2**62)).alias("block"),
        turn_number.alias("number"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    blocks = rows.groupBy("conversation", "block")
    block_roles = blocks.agg(
        sort_array(collect_list(struct("number", "role")))["role"].alias("roles")
    )
    block_turns = blocks.agg(
        sort_array(collect_list(struct("number", "role", "text"))).alias("turns")
    )

    states = _scan(
        col("turns.role"),
        col("entry"),
        lambda state, role: _next_state(template, state, role),
    )
    formatted = zip_with(
        "turns",
        F.slice(states, 2, F.size("turns")),
        lambda turn, state: struct(
            state.alias("state"), _segments(template, turn).alias("segments")
        ),
    )
    with_entry_states = block_turns.join(
        _block_entry_states(block_roles, template), ["conversation", "block"]
    )
    return with_entry_states.select(
        "conversation.conv_id", "first", "blocks", formatted.alias("turns")
    )


def _block_entry_states(blocks: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each block's entry state, its turn offset and the number of blocks in its conversation."""

    def get_exit_state(entry_state: Column) -> Column:
        return aggregate(
            "roles", entry_state, lambda state, role: _next_state(template, state, role)
        )

    exit_states = transform(
        sequence(lit(0), lit(len(template.states) - 1)), get_exit_state
    )
    summary = struct("block", F.size("roles").alias("size"), exit_states.alias("exits"))
    summaries = blocks.groupBy("conversation").agg(
        sort_array(collect_list(summary)).alias("outlines")
    )
    states = _scan(
        col("outlines.exits"),
        lit(template.states.index(template.start)),
        lambda acc, exits: exits[acc],
    )
    offsets = _scan(
        col("outlines.size"), lit(0).cast("long"), lambda acc, size: acc + size
    )
    block_entries = arrays_zip(
        col("outlines.block").alias("block"),
        states.alias("entry"),
        offsets.alias("first"),
    )
    num_blocks = F.size("outlines")
    return summaries.select(
        "conversation",
        num_blocks.alias("blocks"),
        inline(F.slice(block_entries, 1, num_blocks)),
    )


def _scan(
    items: Column, start: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: an array of ``start`` followed by the accumulated value after each item."""

    def append_next(acc: Column, item: Column) -> Column:
        return concat(acc, array(merge(element_at(acc, -1), item)))

    return aggregate(items, array(start), append_next)


def _next_state(template: ChatTemplate, state: Column, role: Column) -> Column:
    state_index = template.states.index
    cases = [
        when(
            (state == state_index(source)) & (role == allowed_role), state_index(target)
        )
        for source, targets in template.transitions.items()
        for allowed_role, target in targets.items()
    ]
    return coalesce(*cases, lit(state_index(REJECTED)))


def _segments(template: ChatTemplate, turn: Column) -> Column:
    fields = {
        "{role}": url_encode(turn["role"]),
        "{text}": escape(turn["text"], template),
    }

    def render_segment(segment: Segment) -> Column:
        text = fields.get(segment.text, lit(segment.text))
        loss = turn["role"].isin(*segment.loss_roles)
        return struct(text.alias("text"), loss.alias("loss"))

    return array(*map(render_segment, template.segments))
