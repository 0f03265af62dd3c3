import itertools
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roundstats.llm.arrays import lengths_to_offsets
from roundstats.llm.repetition import drop_low_quality, find_longest_repeats, quality
from roundstats.llm.reports import repetition_verdicts
from tests.llm import corpus, slow
from tests.llm.corpus import generate_text
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)


def count_words_in_repeated_ngrams(words: list[str], n: int) -> int:
    ngrams = slow.sliding_windows(words, n)
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
    )


def compute_expected_metrics(row: dict) -> dict:
    text = row["text"] or ""
    words = slow.words(text, lower=False)
    lines = [line for line in text.split("\n") if slow.words(line)]
    n_repeat_words = count_words_in_repeated_ngrams(words, 3)
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
        "covered_fraction": count_words_in_repeated_ngrams(words, 10)
        / max(len(words), 1),
    }


def make_unique_words(count: int, prefix: str) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_longest_repeats_match_brute_force(rows):
    expected = [
        max(
            (len(commonprefix([row[i:], row[j:]])) for j in range(len(row)) if j != i),
            default=0,
        )
        for row in rows
        for i in range(len(row))
    ]
    symbols = np.array([*itertools.chain(*rows)], int)
    assert (
        find_longest_repeats(
            symbols, lengths_to_offsets([len(row) for row in rows])
        ).tolist()
        == expected
    )


def test_metrics_match_reference_implementation(spark, corpus_dir):
    metrics_df = repetition_verdicts(spark, corpus_dir)
    expected = [
        compute_expected_metrics(row)
        for row in read_table_rows(corpus_dir, "documents")
    ]
    assert_same_rows(metrics_df.drop("kept", "longest_repeat"), expected)
    assert metrics_df.filter("kept AND base_failed").isEmpty()


def test_each_maximal_repeat_rule_rejects_independently(spark):
    short_repeat = make_unique_words(23, "r")
    long_repeat = make_unique_words(101, "r")
    texts = [
        f"{short_repeat} {make_unique_words(54, 'a')} {short_repeat}",
        f"{short_repeat} {make_unique_words(108, 'a')} {short_repeat}",
        f"{long_repeat} {make_unique_words(2000, 'a')} {long_repeat}",
        make_unique_words(50, "a"),
    ]
    actual = [
        row["q"]
        for row in collect_rows(
            corpus.make_documents_df(spark, texts).select(quality("text").alias("q"))
        )
    ]
    assert not any(row["base_failed"] for row in actual)
    assert [(row["kept"], row["longest_repeat"]) for row in actual] == [
        (False, 23),
        (True, 23),
        (False, 101),
        (True, 0),
    ]
    assert actual[0]["covered_fraction"] == 0.46
    assert actual[0]["repeats"] == [{"start": 0, "end": 23}, {"start": 77, "end": 100}]


def test_filters_each_document_independently_without_shuffle(spark):
    filtered_df = drop_low_quality(
        corpus.make_documents_df(
            spark,
            [generate_text(80, 1), generate_text(80, 1), generate_text(49, 2), None],
        )
    )
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert sorted(row["doc_id"] for row in collect_rows(filtered_df)) == [0, 1]
