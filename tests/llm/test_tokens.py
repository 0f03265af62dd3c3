import itertools
import os
import tracemalloc
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from roundstats.llm import tokens
from roundstats.llm.reports import FILE_TOKENIZER, PACKING_TOKENIZER
from roundstats.llm.tokens import Encoder, Tokenization, tokenize_with_loss_mask
from tests.llm import slow

FRAGMENTS = [
    *" \n\t\r.,!?'sA1é語Σİ\u0301\u0085\u00a0\u2003\u3000\x1c😀",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module", params=[FILE_TOKENIZER, PACKING_TOKENIZER])
def both_ways(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_to_lists(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(both_ways, texts):
    encoder, reference = both_ways
    assert encode_to_lists(encoder, texts) == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_has_low_memory_overhead(both_ways):
    encoder, _ = both_ways
    words = list(map("".join, itertools.product("etaoins", repeat=5)))
    texts = pa.array([" ".join(words)])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 40 * len(words)
    with mock.patch.object(encoder, "_tokenizer", None):
        assert len(encoder.encode(texts)[0]) >= len(words)


def test_encodes_evicted_and_oversized_words(both_ways):
    encoder, reference = both_ways
    with mock.patch.object(tokens, "_REMEMBERED_PIECES", 4):
        for text in [
            "one two three four five six",
            "six seven " + "long" * 20,
            "five one two eight six",
        ] * 2:
            assert encode_to_lists(encoder, [text]) == [
                reference.encode(text, add_special_tokens=False).ids
            ]


def test_encodes_whole_text_when_merges_cross_word_boundaries():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"e": 0, " ": 1, "t": 2, "e ": 3}, [("e", " ")])
    )
    assert encode_to_lists(
        Encoder(cross_word_tokenizer.to_str()), ["e t", None, "t e"]
    ) == [[3, 2], [], [2, 1, 0]]


def test_special_tokens_can_be_encoded_as_plain_text():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], FILE_TOKENIZER).read_text()
    assert encode_to_lists(Encoder(tokenizer_json), ["<|endoftext|>"]) == [[50256]]
    assert (
        50256
        not in encode_to_lists(
            Encoder(tokenizer_json, specials_as_text=True), ["<|endoftext|>"]
        )[0]
    )


def test_converts_loss_spans_to_token_mask(spark):
    rows = [("é one two three", [(2, 9)]), ("no loss", None), (None, [])]
    texts_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: long, end: long>>"
    )
    actual = texts_df.select(
        tokenize_with_loss_mask("text", "spans", Tokenization.named(FILE_TOKENIZER, 2))
    ).collect()
    prefix_ids, span_ids, suffix_ids = (
        ids[:-1]
        for ids in slow.encode_texts(FILE_TOKENIZER, ["é ", "one two", " three"])
    )
    (with_span,), (null_spans,), (null_text,) = actual
    assert np.frombuffer(with_span.ids, "<u4").tolist() == [
        *prefix_ids,
        *span_ids,
        *suffix_ids,
        2,
    ]
    assert list(with_span.loss_mask) == [0] * len(prefix_ids) + [1] * len(span_ids) + [
        0
    ] * len(suffix_ids) + [1]
    assert not any(null_spans.loss_mask) and (null_text.ids, null_text.loss_mask) == (
        slow.pack_token_ids([2]),
        b"\0",
    )
