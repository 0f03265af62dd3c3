import itertools
import math
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from roundstats.llm import minhash, near_duplicates
from roundstats.llm.minhash import SimilaritySettings
from roundstats.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from roundstats.llm.reports import near_copies
from tests.llm import corpus, slow
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import assert_same_rows, collect_rows, read_table_rows


def find_duplicate_groups_brute_force(
    rows: list[dict], threshold_pct: int
) -> list[dict]:
    shingle_sets = [
        set(slow.sliding_windows(words, min(5, len(words)))) - {()}
        for words in (slow.words(row["text"]) for row in rows)
    ]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    labels = list(range(len(rows)))
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(postings, 2)
    }:
        if labels[a] != labels[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_doc_ids = {
        label: row["doc_id"]
        for label, row in sorted(zip(labels, rows), key=lambda pair: -pair[1]["doc_id"])
    }
    return [
        {
            "doc_id": row["doc_id"],
            "n_shingles": len(shingles),
            "component_id": min_doc_ids[label],
            "kept": min_doc_ids[label] == row["doc_id"],
        }
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def make_numbered_words(start: int, end: int, tag: int = 0) -> str:
    return " ".join(f"w{tag}x{i}" for i in range(start, end))


def test_duplicate_groups_match_brute_force(spark, corpus_dir):
    assert_same_rows(
        near_copies(spark, corpus_dir),
        find_duplicate_groups_brute_force(read_table_rows(corpus_dir, "documents"), 85),
    )


def test_skewed_buckets_preserve_connected_components(spark, like_a_large_run):
    """A third of the texts are exact duplicates. The rest straddle the threshold, form a chain, or are distant pairs."""
    base_text = generate_text(200, 1)
    texts = [base_text] * 150 + [
        replace_random_words(base_text, 1 + seed % 7, seed) for seed in range(150)
    ]
    distant_texts = [
        replace_random_words(base_text, 8, seed) for seed in range(1000, 1050)
    ]
    texts += distant_texts + [
        replace_random_words(text, 4, seed)
        for seed, text in enumerate(distant_texts, 2000)
    ]
    texts += [make_numbered_words(10 * step, 10 * step + 104) for step in range(20)]
    documents_df = corpus.make_documents_df(spark, texts[::-1])
    with mock.patch.multiple(
        near_duplicates, _BLOCK_NODES=16, _BLOCK_SHINGLES=16 * 200
    ):
        actual = collect_rows(find_near_duplicate_groups(documents_df))
    expected = find_duplicate_groups_brute_force(collect_rows(documents_df), 80)
    assert 50 < len({row["component_id"] for row in expected}) < 150
    assert_same_rows(actual, expected)


def test_duplicates_similar_only_to_their_original_skip_tiled_search(spark):
    base_text = make_numbered_words(0, 300)
    documents_df = corpus.make_documents_df(
        spark,
        [
            *(replace_random_words(base_text, 4, seed) for seed in range(3000)),
            base_text,
        ],
    )
    with mock.patch.object(
        near_duplicates, "_links_in_tiles", wraps=near_duplicates._links_in_tiles
    ) as tiled_search_spy:
        assert (
            find_near_duplicate_groups(documents_df, SimilaritySettings(0.85))
            .filter("component_id = 0")
            .count()
            == 3001
        )
    assert tiled_search_spy.call_args.args[0].isEmpty()


def test_links_pairs_at_threshold_but_not_just_below(spark):
    texts = [
        make_numbered_words(0, end, tag)
        for tag in range(200)
        for end in (104, 89 - tag % 2)
    ]
    actual = collect_rows(
        find_near_duplicate_groups(
            corpus.make_documents_df(spark, texts), SimilaritySettings(0.85)
        ).orderBy("doc_id")
    )
    assert [row["kept"] for row in actual] == [True, False, True, True] * 100


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(100, seed) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (9, replace_random_words(a, 1, 1)),
        (9, b),
        (None, c),
        (1, None),
        (2, None),
        (3, ""),
    ]
    ids, texts = map(list, zip(*rows))
    deduplicated_df = drop_near_duplicates(
        corpus.make_documents_df(spark, texts, ids).selectExpr(
            "*", "'x' AS kept", "'y' AS text_key"
        )
    )
    expected = [(5, a), (9, b), (None, c), (1, None), (2, None), (3, "")]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        ((*row, "x", "y") for row in expected), key=str
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99, 1.0])
def test_banding_and_pruning_stay_within_miss_probability(threshold):
    similarity = SimilaritySettings(threshold)
    n_bands, band_width = similarity.banding
    batch_pmf = [
        math.comb(32, m) * threshold**m * (1 - threshold) ** (32 - m) for m in range(33)
    ]
    survival_probs = np.ones(1)
    for min_matches in similarity.least_matches:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    assert (1 - threshold**band_width) ** n_bands + (
        1 - survival_probs.sum()
    ) <= similarity.miss_probability


def test_signatures_estimate_similarity_and_dissimilar_pairs_are_pruned():
    texts = [
        make_numbered_words(0, end, tag)
        for tag in range(100)
        for end in (204, 164, 104)
    ]
    signatures = minhash.decode_signatures(
        minhash.sketch(pa.array(texts), SimilaritySettings()).field("signature")
    )
    base_indices = np.arange(0, 300, 3)
    match_rates = (signatures[base_indices] == signatures[base_indices + 1]).mean(
        axis=1
    )
    assert match_rates.mean() == pytest.approx(
        0.8, abs=0.01
    ) and match_rates.std() < 1.25 * math.sqrt(0.8 * 0.2 / 256)
    assert (
        len(
            minhash.prune_candidate_pairs(
                signatures, base_indices, base_indices + 1, SimilaritySettings()
            )
        )
        == 100
    )
    assert (
        len(
            minhash.prune_candidate_pairs(
                signatures, base_indices, base_indices + 2, SimilaritySettings()
            )
        )
        == 0
    )
