import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roundstats.llm.chat import format_conversations
from roundstats.llm.packing import SequenceLimits, pack_bins, pack_examples
from roundstats.llm.reports import FILE_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from roundstats.llm.tokens import Tokenization, tokenize_with_loss_mask
from tests.by_hand import group_rows
from tests.llm import slow
from tests.support import assert_same_rows, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def instructions(spark):
    """Synthetic instruction examples: half are mostly prompt tokens and half are mostly response tokens."""
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        length = rng.randint(5, 60) if doc_id else 1000
        prompt_length = length * 9 // 10 if doc_id % 2 else length // 10
        rows.append(
            (
                doc_id,
                slow.pack_token_ids([doc_id] * length),
                bytes(prompt_length) + b"\1" * (length - prompt_length),
            )
        )
    return spark.createDataFrame(rows, "doc_id long, ids binary, mask binary")


def test_every_token_is_packed_exactly_once(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents")
    row_counts = Counter(row["doc_id"] for row in documents)
    texts = {row["doc_id"]: row["text"] for row in documents}
    token_ids_by_doc = dict(
        zip(texts, slow.encode_texts(PACKING_TOKENIZER, list(texts.values())))
    )
    pieces = collect_rows(packed_pieces(spark, corpus_dir))
    coverage = {
        doc_id: np.zeros(len(token_ids), int)
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    for piece in pieces:
        token_ids, span = token_ids_by_doc[piece["doc_id"]], slice(
            piece["start"], piece["start"] + piece["length"]
        )
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            slow.crc(token_ids[span]),
            len(token_ids),
        )
        assert piece["length"] == len(token_ids) or len(token_ids) > 4096
        coverage[piece["doc_id"]][span] += 1
    assert all(
        (counts == row_counts[doc_id]).all() for doc_id, counts in coverage.items()
    )

    sequences = group_rows(
        sorted(pieces, key=lambda piece: piece["offset"]),
        lambda piece: piece["sequence_id"],
    )
    for sequence_pieces in sequences.values():
        offsets = np.cumsum([0, *(piece["length"] for piece in sequence_pieces)])
        assert [piece["offset"] for piece in sequence_pieces] == offsets[
            :-1
        ].tolist() and offsets[-1] <= 4096
    assert len(sequences) <= 1.005 * sum(piece["length"] for piece in pieces) / 4096 + 1


def test_packs_efficiently_within_token_segment_and_loss_limits(instructions):
    limits = SequenceLimits(tokens=200, segments=8, loss_tokens=110)
    sequences = collect_rows(pack_examples(instructions, limits, loss_mask="mask"))
    masks = {row.doc_id: row.mask for row in instructions.collect()}
    for sequence in sequences:
        pieces = sequence["pieces"]
        assert sequence["ids"] == slow.pack_token_ids(
            [piece["doc_id"] for piece in pieces for _ in range(piece["length"])]
        )
        assert sequence["loss_mask"] == b"".join(
            masks[p["doc_id"]][p["start"] :][: p["length"]] for p in pieces
        )
        assert (
            len(sequence["loss_mask"]) == sequence["n_tokens"] <= 200
            and len(pieces) <= 8
        )
        assert sum(sequence["loss_mask"]) == sequence["n_loss_tokens"] <= 110
    n_tokens = sum(map(len, masks.values()))
    n_loss_tokens = sum(map(sum, masks.values()))
    assert sum(sequence["n_tokens"] for sequence in sequences) == n_tokens
    assert len(sequences) <= 1.15 * max(n_tokens / 200, n_loss_tokens / 110)


def test_packed_loss_mask_covers_only_assistant_turns(spark):
    # Synthetic conversations, each with one user turn and one assistant turn.
    turns = [
        turn
        for n in range(40)
        for turn in ((n, 0, "user", "Why? " * n), (n, 1, "assistant", "So"))
    ]
    chats_df = format_conversations(
        spark.createDataFrame(
            turns, "conv_id long, turn long, role string, text string"
        )
    )
    tokens = tokenize_with_loss_mask(
        "text", "loss_spans", Tokenization.named(FILE_TOKENIZER, 2)
    )
    limits = SequenceLimits(tokens=1000, loss_tokens=8)
    packed_df = pack_examples(
        chats_df,
        limits,
        doc_id="conv_id",
        ids=tokens["ids"],
        loss_mask=tokens["loss_mask"],
    )
    loss_token_ids = [
        np.frombuffer(row.ids, "<u4")[np.frombuffer(row.loss_mask, bool)].tolist()
        for row in packed_df.collect()
    ]
    assert loss_token_ids == [slow.encode_texts(FILE_TOKENIZER, ["So"])[0] * 4] * 10


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array([(7, 2), (7, 2), (3, 3), (2, 7), (2, 7)])
    assert pack_bins(demands, np.array([10, 10])) == [[0, 3], [1, 4], [2]]


def test_sequences_are_independent_of_partitioning(instructions):
    baseline_df, repartitioned_df = (
        pack_examples(df, SequenceLimits(200), pool_size=100)
        for df in (instructions, instructions.repartition(5))
    )
    assert_same_rows(baseline_df, collect_rows(repartitioned_df))


def test_packs_duplicate_rows_and_skips_rows_without_tokens(spark):
    rows = [(None, slow.pack_token_ids([7] * 10))] * 500 + [(1, None), (2, b"")]
    examples_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    sequences = collect_rows(
        pack_examples(examples_df, SequenceLimits(100), pool_size=10)
    )
    assert (
        len({sequence["sequence_id"] for sequence in sequences}) == len(sequences) == 50
    )
    assert {
        piece["doc_id"] for sequence in sequences for piece in sequence["pieces"]
    } == {None}


def test_spreads_duplicate_rows_across_partitions(spark):
    example = slow.pack_token_ids([7] * 10)
    duplicates_df = spark.range(9000).select(
        F.lit(1).alias("doc_id"), F.lit(example).alias("ids")
    )
    packed_df = pack_examples(duplicates_df, SequenceLimits(100), pool_size=50)
    sequences = collect_rows(packed_df.withColumn("task", F.spark_partition_id()))
    assert [sequence["ids"] for sequence in sequences] == [example * 10] * 900
    assert max(Counter(sequence["task"] for sequence in sequences).values()) < 900 / 4


def test_limits_must_be_positive():
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)
