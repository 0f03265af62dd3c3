"""Tests for chat formatting. All turns are synthetic, and many imitate the template's control markers."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roundstats.llm.chat import ChatTemplate, format_conversations
from roundstats.llm.reports import compute_chat_digests
from roundstats.sources.tables import read_table
from tests.by_hand import group_rows
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)

FRAGMENTS = [
    *ChatTemplate().controls,
    "\\",
    "\\\\",
    "<",
    "|",
    "<|",
    "end|>",
    "<\\|end|>",
    "\n",
    "$1",
    "é😀",
    "ok",
    " ",
]


def create_turns_df(spark, turns: list[tuple]):
    rows = [dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns]
    return spark.createDataFrame(
        to_arrow_table(rows, "conv_id bigint, turn bigint, role string, text string")
    )


def generate_edge_case_turns(n_turns: int = 900) -> list[tuple]:
    """Generate turns with nulls in every column, duplicate rows and turn numbers, and a third in one conversation."""
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "a<|body|>\\"]
    turns = [
        (
            0 if i % 3 == 0 else rng.choice([None, *range(1, 100)]),
            rng.choice([None, *range(-2, 20), 2**62]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) if i % 17 else None,
        )
        for i in range(n_turns)
    ]
    return turns + turns[:20]


def compute_expected_digests(turns: list[dict]) -> list[dict]:
    expected = []
    for conv_id, conv_turns in group_rows(turns, lambda turn: turn["conv_id"]).items():
        sorted_turns = sorted(
            (t["turn"] is None, t["turn"] or 0, t["role"] or "", t["text"] or "")
            for t in conv_turns
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        expected.append(
            {
                "conv_id": conv_id,
                "n_turns": len(conv_turns),
                "turns_sha256": hashlib.sha256(full_text.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
            }
        )
    return expected


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 2, "assistant", "é</s>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "a\\b"),
        (1, 3, "assistant", "Bye"),
    ]
    [row] = collect_rows(format_conversations(create_turns_df(spark, turns)))
    assert row["text"] == (
        r"<|start|>user<|body|>Hi<|next|>a\\b<|end|><|start|>assistant<|body|>é<\/s><|next|>Bye<|end|>"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        r"é<\/s>",
        "Bye",
    ]


def test_loss_on_end_includes_end_marker_in_loss_span(spark):
    template = ChatTemplate(loss_on_end=True)
    formatted_df = format_conversations(
        create_turns_df(spark, [(1, 0, "user", "Q"), (1, 1, "assistant", "A")]),
        template,
    )
    assert (
        formatted_df.select(template.loss_text("text", "loss_spans")).first()[0]
        == "A<|end|>"
    )


def test_sample_conversations_round_trip_without_python_udfs(spark, medium_data):
    turns_df = read_table(spark, medium_data, "conversations")
    digests_df = compute_chat_digests(turns_df)
    assert not any(
        operator in get_executed_plan(digests_df)
        for operator in ("Python", "Pandas", "Arrow")
    )
    assert_same_rows(
        digests_df.drop("formatted_chars"),
        compute_expected_digests(collect_rows(turns_df)),
    )


@pytest.mark.parametrize("count", [0, 900, 4500])
def test_adversarial_turns_round_trip(spark, count):
    turns_df = create_turns_df(spark, generate_edge_case_turns(count)).withColumns(
        dict.fromkeys(["part", "size", "turns"], F.lit("x"))
    )
    assert_same_rows(
        compute_chat_digests(turns_df).drop("formatted_chars"),
        compute_expected_digests(collect_rows(turns_df)),
    )


def test_splits_large_conversation_into_bounded_parts(spark, like_a_large_run):
    turns_df = create_turns_df(spark, generate_edge_case_turns())
    template = ChatTemplate()
    parts_df = format_conversations(turns_df, part_bytes=20_000).withColumn(
        "turns", template.turns_of("text")
    )
    conv_parts = collect_rows(parts_df.where("conv_id = 0").orderBy("part"))
    assert len(conv_parts) > 10 and max(len(part["turns"]) for part in conv_parts) <= 20
    assert not any(
        token in part["text"] for part in conv_parts for token in template.reserved
    )
    unsplit_df = (
        format_conversations(turns_df)
        .where("conv_id = 0")
        .select(template.turns_of("text").alias("turns"))
    )
    assert [turn for part in conv_parts for turn in part["turns"]] == collect_rows(
        unsplit_df
    )[0]["turns"]


def test_splits_duplicate_turns_into_bounded_parts(spark, like_a_large_run):
    turns_df = create_turns_df(spark, [(1, 0, "assistant", "again")] * 600)
    template = ChatTemplate()
    sizes_df = format_conversations(turns_df, part_bytes=20_000).select(
        F.size(template.turns_of("text"))
    )
    part_sizes = [size for (size,) in sizes_df.collect()]
    assert sum(part_sizes) == 600 and max(part_sizes) <= 20


def test_very_long_turn_is_not_split_or_truncated(spark):
    turns_df = create_turns_df(
        spark,
        [
            (1, 0, "user", "?"),
            (1, 1, "assistant", "é<|end|>\\" * 300_000),
            (1, 2, "user", "!"),
        ],
    )
    assert_same_rows(
        compute_chat_digests(turns_df).drop("formatted_chars"),
        compute_expected_digests(collect_rows(turns_df)),
    )


@pytest.mark.parametrize(
    "markers", [{"next": "|"}, {"end": "<<e>"}, {"end": "<|start|>x"}, {"body": "\\n"}]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
