"""Format conversations for fine-tuning: validate turn order, add role markers and build the loss mask.

Input rows have ``conv_id``, an integer ``turn``, ``role`` and ``text``. A :class:`ChatTemplate` defines a
finite-state machine whose states are the roles, along with the output of each transition. Spark evaluates it with
window functions. Very long conversations are split into chunks of turns that are processed in parallel, each starting
from the previous chunk's final state, and are rendered in parts, so no task or row has to hold one in full.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.llm.rows import materialize_join_side, text_or_empty

TURNS_PER_PART = 1024
# A chunk with more than this many parts is split again.
PARTS_PER_CHUNK = 8
ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A template state: the markers around its text, the roles allowed next, and whether its text is trained on."""

    opener: str
    closer: str
    followed_by: tuple[str, ...]
    loss: bool = False
    may_start: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions and the control strings reserved for markers. Every marker starts with one of ``controls``.

    A turn with an unknown role is rendered as ``other[0]``, the role, ``other[1]``, the text and ``other[2]``. With
    ``loss_on_closer``, the loss mask also covers a trained turn's closing marker, which teaches the model to stop.
    """

    roles: Mapping[str, Role]
    other: tuple[str, str, str]
    controls: tuple[str, ...]
    start: str = ""
    loss_on_closer: bool = False

    def __post_init__(self):
        openers = [self.other[0], *(role.opener for role in self.roles.values())]
        markers = [
            *openers,
            *self.other[1:],
            *(role.closer for role in self.roles.values()),
        ]
        if not all(marker.startswith(self.controls) for marker in markers):
            raise ValueError("Every marker must start with a control string")
        if any(
            sum(other.startswith(opener) for other in openers) > 1 for opener in openers
        ):
            raise ValueError("No opener may begin another")
        for left, right in product(self.controls, repeat=2):
            suffixes = [left[i:] for i in range(left == right, len(left))]
            if (
                len(left) < 2
                or ESCAPE in left
                or any(right.startswith(s) or s.startswith(right) for s in suffixes)
            ):
                raise ValueError(
                    "Control strings need two characters, no backslash and no overlap with each other"
                )

    def escaped(self, text: Column) -> Column:
        """Escape text by doubling backslashes and inserting one after the first character of each control string."""
        patterns = [
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(
            text, "|".join([_escape_regex(ESCAPE), *patterns]), "$0" + 2 * ESCAPE
        )

    def of_role(self, role: Column, attribute: str) -> Column:
        """Look up an attribute of ``role``; null if the template does not define the role."""
        values = {name: getattr(state, attribute) for name, state in self.roles.items()}
        pairs = (
            (name, list(value) if isinstance(value, tuple) else value)
            for name, value in values.items()
        )
        return F.try_element_at(
            F.create_map(*map(F.lit, chain.from_iterable(pairs))), role
        )


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", ("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", ("assistant",), may_start=True),
        "assistant": Role(
            "[ANSWER]", "</s>", ("user", "tool"), loss=True, may_end=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", ("assistant", "tool")),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
    controls=(
        *(
            "<s>",
            "</s>",
            "[SYS]",
            "[/SYS]",
            "[INST]",
            "[/INST]",
            "[ANSWER]",
            "[TOOL]",
            "[/TOOL]",
        ),
        *("[ROLE]", "[TEXT]", "[/TEXT]"),
    ),
    start="<s>",
)


def _escape_regex(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9]", lambda match: f"\\x{{{ord(match[0]):x}}}", text)


def unescape_text(text: Column) -> Column:
    """Remove the escaping added by :meth:`ChatTemplate.escaped`."""
    return F.regexp_replace(text, f"(?s){_escape_regex(ESCAPE)}(.)", "$1")


def _assign_chunks(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the chunk key ``stretch``, which is empty for short conversations and otherwise sorts in turn order.

    Long conversations are split into equal-width ranges of turn numbers. Ranges left oversized by skew or outliers
    are split again, so the key is a path of range indices. Turns with the same number stay in the same chunk.
    """
    keys = ["conversation", "stretch"]
    limit = turns_per_part
    range_index = f"coalesce(floor((double(turn) - low) / (high - low + 1) * ceil(n / {turns_per_part})), 0)"
    aggs = [
        F.expr(expr)
        for expr in (
            "count(*) AS n",
            "double(min(turn)) AS low",
            "double(max(turn)) AS high",
        )
    ]
    turns = turns.withColumn("stretch", F.array().cast("array<long>"))
    while not (
        oversized := materialize_join_side(
            turns.groupBy(keys).agg(*aggs).filter(f"n > {limit} AND low < high")
        )
    ).isEmpty():
        chunk_key = F.expr(
            f"if(n IS NULL, stretch, array_append(stretch, {range_index}))"
        )
        turns = (
            turns.join(oversized, keys, "left")
            .withColumn("stretch", chunk_key)
            .drop("n", "low", "high")
        )
        limit = PARTS_PER_CHUNK * turns_per_part
    return turns


def _with_chunk_context(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the chunk key, the previous chunk's last role, the chunk's turn offset and the next chunk's size."""
    turns = _assign_chunks(turns, turns_per_part)
    chunk_window = Window.partitionBy("conversation").orderBy("stretch")
    chunk_context = (
        turns.filter("size(stretch) > 0")
        .groupBy("conversation", "stretch")
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct("turn", "role"))["role"].alias("last_role"),
        )
        .select(
            "conversation",
            "stretch",
            F.lag("last_role").over(chunk_window).alias("role_before"),
            (F.sum("n").over(chunk_window) - F.col("n")).alias("n_before"),
            F.lead("n").over(chunk_window).alias("n_next"),
        )
    )
    return turns.join(
        materialize_join_side(chunk_context), ["conversation", "stretch"], "left"
    )


def _transitions(
    conversations: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Return one row per turn with its ``position``, whether its transition is valid, and its ``segments``."""
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    turn_window = Window.partitionBy("conversation", "stretch").orderBy(
        "turn", "role", "text"
    )
    role = F.col("role")
    prev_role = F.col("state")
    index_in_chunk = F.col("number")
    is_allowed = F.when(
        prev_role.isNull(), template.of_role(role, "may_start")
    ).otherwise(F.array_contains(template.of_role(prev_role, "followed_by"), role))
    fallback_opener = F.concat(
        F.lit(template.other[0]), template.escaped(role), F.lit(template.other[1])
    )
    opener = F.coalesce(template.of_role(role, "opener"), fallback_opener)
    loss = template.of_role(role, "loss").eqNullSafe(True)
    segments = [
        (
            F.concat(F.when(prev_role.isNull(), template.start).otherwise(""), opener),
            F.lit(False),
        ),
        (template.escaped(F.col("text")), loss),
        (
            F.coalesce(template.of_role(role, "closer"), F.lit(template.other[2])),
            loss & template.loss_on_closer,
        ),
    ]
    return (
        _with_chunk_context(turns, turns_per_part)
        .withColumns(
            {
                "state": F.coalesce(F.lag("role").over(turn_window), "role_before"),
                "number": F.row_number().over(turn_window) - 1,
                "is_last": F.lead("role").over(turn_window).isNull()
                & F.col("n_next").isNull(),
            }
        )
        .withColumns(
            {
                "position": index_in_chunk + F.coalesce("n_before", F.lit(0)),
                "part": F.floor(index_in_chunk / turns_per_part),
                "in_order": is_allowed.eqNullSafe(True),
                "complete": F.col("is_last")
                & template.of_role(role, "may_end").eqNullSafe(True),
                "segments": F.array(
                    *(
                        F.struct(text.alias("text"), flag.alias("loss"))
                        for text, flag in segments
                    )
                ),
            }
        )
    )


def chat_segments(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the template and return one row of ``segments`` (``text``, ``loss``) per conversation part.

    A conversation of up to ``turns_per_part`` turns is a single part. Each row has the position of its ``first_turn``,
    its ``n_turns``, the positions of ``out_of_order`` turns, an ``is_last`` flag, and a ``complete`` flag that is set
    if the part ends the conversation in a valid final state. Out-of-order turns are never dropped.

    Turns are ordered by ``turn`` with nulls first, then by role and text; duplicate rows count as separate turns. A
    null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns an empty result.
    """
    return (
        _transitions(conversations, template, turns_per_part)
        .groupBy("conversation", "stretch", "part")
        .agg(
            F.min("position").alias("first_turn"),
            F.count("*").alias("n_turns"),
            F.sort_array(
                F.collect_list(F.when(~F.col("in_order"), F.col("position")))
            ).alias("out_of_order"),
            F.max("is_last").alias("is_last"),
            F.max("complete").alias("complete"),
            F.flatten(
                F.sort_array(F.collect_list(F.struct("position", "segments")))[
                    "segments"
                ]
            ).alias("segments"),
        )
        .select(
            "conversation.conv_id",
            "first_turn",
            "n_turns",
            "out_of_order",
            "is_last",
            "complete",
            "segments",
        )
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return :func:`chat_segments` with the concatenated ``text``. ``first_turn`` orders a conversation's parts."""
    return chat_segments(conversations, template, turns_per_part).withColumn(
        "text", F.array_join("segments.text", "")
    )


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text back into the ``role`` and original ``text`` of each turn."""
    openers = [template.other[0], *(role.opener for role in template.roles.values())]
    opener_pattern = "|".join(map(_escape_regex, openers))

    def strip_markers(turn: Column, opener: str, closer: str) -> Column:
        return F.substring(
            turn, len(opener) + 1, F.length(turn) - len(opener) - len(closer)
        )

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape_text(text).alias("text"))

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            strip_markers(turn, template.other[0], template.other[2]),
            _escape_regex(template.other[1]),
            2,
        )
        known_role_cases = (
            F.when(
                turn.startswith(role.opener),
                build_turn(F.lit(name), strip_markers(turn, role.opener, role.closer)),
            )
            for name, role in template.roles.items()
        )
        return F.coalesce(
            *known_role_cases, build_turn(unescape_text(fields[0]), F.get(fields, 1))
        )

    fragments = F.split(formatted, f"(?={opener_pattern})")
    return F.transform(
        F.filter(fragments, lambda fragment: fragment.rlike(f"^(?:{opener_pattern})")),
        parse_turn,
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the segments included in the loss, in order and without separators, and unescape the result."""
    return unescape_text(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )
