"""Format conversations as training texts with a loss mask, and parse them back, using only Spark expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are merged
into one message, and the messages are concatenated:

    <|start|>user<|body|>Hello<|next|>Anyone there?<|end|><|start|>assistant<|body|>Yes.<|end|>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character
of every control string. This prevents a text from injecting a turn, and unescaping restores it exactly.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.operators.joins import Lookup, join_lookup
from roundstats.operators.ordering import add_running_total

# Fixed overhead added to each turn's size, which bounds the number of turns per part however short they are.
_TURN_OVERHEAD_BYTES = 1024
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, reserved strings that a tokenizer may treat as control tokens, and loss mask settings.

    With `loss_on_end`, the mask also covers the end marker of `loss_roles` messages, which teaches a model to stop.
    """

    start: str = "<|start|>"
    body: str = "<|body|>"
    next: str = "<|next|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|startoftext|>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self):
        controls = self.controls
        first_chars = {control[:1] for control in controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and no other's first one inside."
            )
        if any(
            sum(other.startswith(control) for other in controls) > 1
            for control in controls
        ):
            raise ValueError("No control string may begin with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.next, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns_of(self, formatted: Column | str) -> Column:
        """Parse a formatted text back into the `role` and `text` of its original turns."""

        def parse_message(message: Column) -> Column:
            role = F.substring(
                F.substring_index(message, self.body, 1), len(self.start) + 1, 2**31 - 1
            )
            texts = F.split(
                F.substring_index(message, self.body, -1), re.escape(self.next)
            )
            return F.transform(
                texts,
                lambda text: F.struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )

        return F.flatten(
            F.transform(
                F.array_remove(F.split(formatted, re.escape(self.end)), ""),
                parse_message,
            )
        )

    def loss_text(self, formatted: Column | str, spans: Column | str) -> Column:
        """Return the unescaped text covered by the loss mask."""
        parts = F.transform(
            spans,
            lambda span: F.substring(
                formatted, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(parts, ""))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    Spans are zero-based, end-exclusive code point offsets, one per text whose role is in `loss_roles`.
    A conversation normally yields one row, part 0. One larger than `part_bytes` is split at turn boundaries
    into parts of about that size, each a valid text, so that no task has to hold the whole conversation.

    Turns are ordered by turn number (nulls last), then by role and text. A null role or text is treated as
    empty, duplicate rows are kept as separate turns, and rows with a null `conv_id` form one conversation.
    Other columns are ignored.
    """
    rows_df = turns_df.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    rows_df = rows_df.withColumn(
        "size",
        F.octet_length("role")
        + F.octet_length("text").cast("long")
        + _TURN_OVERHEAD_BYTES,
    )
    sizes_df = rows_df.groupBy("conv_id").agg(F.sum("size").alias("size"))
    oversized_ids = Lookup.of(
        sizes_df.filter(F.col("size") > part_bytes).select("conv_id")
    )
    turn_struct = F.struct(F.isnull("turn"), "turn", "role", "text")
    sorted_turns = F.sort_array(F.collect_list(turn_struct)).alias("turns")
    if oversized_ids.n_rows:
        grouped_df = (
            _split_oversized_conversations(rows_df, oversized_ids, part_bytes)
            .groupBy("conv_id", "part")
            .agg(sorted_turns)
        )
    else:
        grouped_df = rows_df.groupBy("conv_id").agg(
            F.lit(0).cast("long").alias("part"), sorted_turns
        )
    messages_df = grouped_df.withColumn(
        "messages", _merge_consecutive_turns(F.col("turns"))
    )
    segments_df = messages_df.withColumn(
        "pieces", _render_segments(F.col("messages"), template)
    )
    return segments_df.select(
        "conv_id",
        "part",
        F.array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def _split_oversized_conversations(
    rows_df: DataFrame, oversized_ids: Lookup, part_bytes: int
) -> DataFrame:
    """Assign part numbers to oversized conversations using a distributed running total of turn sizes."""
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role", "text"]
    oversized_df = add_running_total(
        join_lookup(rows_df, oversized_ids, ["conv_id"], "left_semi"),
        sort_keys,
        "size",
        "before",
    )
    start_offsets = Lookup.of(
        oversized_df.groupBy("conv_id").agg(F.min("before").alias("first"))
    )
    part = F.floor((F.col("before") - F.col("first")) / part_bytes)
    split_df = join_lookup(oversized_df, start_offsets, ["conv_id"]).select(
        *rows_df.columns, part.alias("part")
    )
    return split_df.union(
        join_lookup(rows_df, oversized_ids, ["conv_id"], "left_anti").withColumn(
            "part", F.lit(0)
        )
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, combining consecutive turns that have the same role."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        same_role = last_message["role"] == turn["role"]
        preceding = F.when(
            same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        texts = F.when(
            same_role, F.concat(last_message["texts"], F.array(turn["text"]))
        ).otherwise(F.array(turn["text"]))
        return F.concat(
            preceding,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _render_segments(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as ordered segments (markers and escaped texts), each flagged if it is in the loss mask."""

    def make_segment(text: Column, in_loss_mask: Column) -> Column:
        return F.struct(text.alias("text"), in_loss_mask.alias("bears_loss"))

    def render_message(message: Column) -> Column:
        is_loss_role = message["role"].isin(*template.loss_roles)
        header = F.concat(
            F.lit(template.start),
            template.escape(message["role"]),
            F.lit(template.body),
        )

        def render_text(text: Column, index: Column) -> Column:
            marker = F.when(index == 0, header).otherwise(template.next)
            return F.array(
                make_segment(marker, F.lit(False)),
                make_segment(template.escape(text), is_loss_role),
            )

        end_segment = make_segment(
            F.lit(template.end), is_loss_role & F.lit(template.loss_on_end)
        )
        return F.concat(
            F.flatten(F.transform(message["texts"], render_text)), F.array(end_segment)
        )

    return F.flatten(F.transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("place"), spans.alias("spans"))

    def update_state(acc: Column, segment: Column) -> Column:
        end = acc["place"] + F.length(segment["text"])
        span = F.array(F.struct(acc["place"].alias("start"), end.alias("end")))
        return make_state(
            end,
            F.when(segment["bears_loss"], F.concat(acc["spans"], span)).otherwise(
                acc["spans"]
            ),
        )

    return F.aggregate(
        segments,
        make_state(F.lit(0).cast("long"), F.array().cast(_SPANS_TYPE)),
        update_state,
    )["spans"]
