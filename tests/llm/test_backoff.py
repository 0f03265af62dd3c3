import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roundstats.llm import varints
from roundstats.llm.arrays import lengths_to_offsets
from roundstats.llm.backoff import (
    BackoffSettings,
    NgramCounts,
    assign_blocks,
    score_documents,
)
from roundstats.llm.reports import backoff_scores
from tests.llm import corpus, slow
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_rows, read_table_rows


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for words in (slow.words(text, slow.ALPHANUMERIC_PATTERN) for text in texts):
        counts[()] += len(words)
        for length in range(1, order + 1):
            counts.update(slow.sliding_windows(words, length))
    return counts


def score_document(
    row: dict, counts: Counter, held_out_counts: Counter, order: int
) -> dict:
    words = slow.words(row["text"], slow.ALPHANUMERIC_PATTERN)
    log10_score = 0.0
    n_backed_off = 0
    n_unknown = 0
    for end in range(1, len(words) + 1):
        ngram = full_ngram = tuple(words[max(0, end - order) : end])
        while ngram and counts[ngram] == held_out_counts[ngram]:
            ngram = ngram[1:]
        context_count = counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
        frequency = (
            (counts[ngram] - held_out_counts[ngram]) / context_count
            if ngram
            else 1 / (context_count + 1)
        )
        log10_score += math.log10(frequency * 0.4 ** (len(full_ngram) - len(ngram)))
        n_backed_off = n_backed_off + (ngram != full_ngram)
        n_unknown = n_unknown + (not ngram)
    word_stats = {
        "n_words": len(words),
        "n_backed_off": n_backed_off,
        "n_unknown": n_unknown,
    }
    return {"doc_id": row["doc_id"], **word_stats, "log10_score": log10_score}


def score_leave_one_out(rows: list[dict], order: int) -> list[dict]:
    counts = count_ngrams([row["text"] for row in rows], order)
    return [
        score_document(row, counts, count_ngrams([row["text"]], order), order)
        for row in rows
    ]


def test_score_matches_hand_computed_example(spark):
    training_df = corpus.make_documents_df(spark, ["a b c", "a b a", "b d"])
    [row] = collect_rows(
        score_documents(corpus.make_documents_df(spark, ["A b, d c z"]), training_df)
    )
    # "a" is 3 of 8 words, and "b" follows 2 of those 3. "b d" backs off once, "c" twice, and "z" is out of vocabulary.
    expected = (3 / 8) * (2 / 3) * (0.4 * 1 / 3) * (0.4**2 * 1 / 8) * (0.4**3 / 9)
    assert (row["n_words"], row["n_backed_off"], row["n_unknown"]) == (5, 3, 1)
    assert (row["log10_score"], row["perplexity"]) == pytest.approx(
        (math.log10(expected), expected ** (-1 / 5))
    )


def test_scores_match_leave_one_out_reference(spark, corpus_dir):
    expected = score_leave_one_out(read_table_rows(corpus_dir, "documents"), 3)
    assert_same_rows(
        backoff_scores(spark, corpus_dir).drop("perplexity"), expected, tolerance=1e-5
    )


@pytest.mark.parametrize("order", [1, 2, 5])
def test_ngram_orders_with_many_blocks_and_skewed_data(spark, order, like_a_large_run):
    texts = (
        [generate_text(40, i % 30) for i in range(40)]
        + ["ka ka ka ka ka ka"] * 40
        + [None, "", "ka"]
    )
    documents_df = corpus.make_documents_df(
        spark, texts, [None, None, *range(40), *[7] * 41]
    )
    scores_df = score_documents(
        documents_df, settings=BackoffSettings(order, block_bytes=500)
    )
    assert_same_rows(
        scores_df.drop("perplexity"),
        score_leave_one_out(collect_rows(documents_df), order),
    )


def test_saved_counts_score_corpus_with_more_blocks_than_buckets(spark, tmp_path):
    training_texts = [generate_text(60, seed) for seed in range(20)] + [None]
    NgramCounts.of(corpus.make_documents_df(spark, training_texts)).save(str(tmp_path))
    loaded_counts = NgramCounts.load(spark, str(tmp_path))
    crawl_df = corpus.make_documents_df(
        spark, [generate_text(60, seed) for seed in range(10, 70)] + [None]
    )
    block_bytes = 40
    assert assign_blocks(crawl_df, block_bytes)[1] > 2**loaded_counts.keying.bucket_bits
    for backoff_settings in (
        BackoffSettings(3, block_bytes=block_bytes),
        BackoffSettings(2),
    ):
        counts = count_ngrams(training_texts, backoff_settings.order)
        expected = [
            score_document(row, counts, Counter(), backoff_settings.order)
            for row in collect_rows(crawl_df)
        ]
        assert_same_rows(
            score_documents(crawl_df, loaded_counts, backoff_settings).drop(
                "perplexity"
            ),
            expected,
        )
    with pytest.raises(ValueError):
        score_documents(crawl_df, loaded_counts, BackoffSettings(4))


def test_all_words_are_unknown_with_empty_training_corpus(spark):
    rows = collect_rows(
        score_documents(
            corpus.make_documents_df(spark, ["a", None]),
            corpus.make_documents_df(spark, []),
        ).orderBy("doc_id")
    )
    assert [(row["n_unknown"], row["perplexity"]) for row in rows] == [
        (1, pytest.approx(2.5)),
        (0, None),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=6).map(sorted),
        max_size=5,
    )
)
def test_varint_encoding_round_trips(rows):
    values = np.array(sum(rows, []), np.uint64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    for pack, unpack in (
        (varints.pack, varints.unpack),
        (varints.pack_ascending, varints.unpack_ascending),
    ):
        assert [array.tolist() for array in unpack(pack(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    texts = [generate_text(20, seed) for seed in range(600)] + [
        generate_text(20, -1)
    ] * 300
    skewed_df = corpus.make_documents_df(spark, texts, [*range(600), *[None] * 300])
    backoff_settings = BackoffSettings(block_bytes=10_000)
    blocks_df, n_blocks = assign_blocks(skewed_df, backoff_settings.block_bytes)
    block_sizes = [size for _, size in blocks_df.groupBy("block").count().collect()]
    assert (
        sum(block_sizes) == 900
        and n_blocks > 10
        and max(block_sizes) < 2 * 900 / n_blocks
    )

    unique_id_scores = collect_rows(
        score_documents(
            corpus.make_documents_df(spark, texts), settings=backoff_settings
        )
    )
    expected = [
        row | {"doc_id": row["doc_id"] if row["doc_id"] < 600 else None}
        for row in unique_id_scores
    ]
    assert_same_rows(score_documents(skewed_df, settings=backoff_settings), expected)
