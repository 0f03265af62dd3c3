import hashlib
from collections import defaultdict
from unittest import mock

import pyarrow as pa

from roundstats.llm import decontamination
from roundstats.llm.decontamination import (
    BenchmarkIndex,
    cut_contaminated_spans,
    drop_contaminated,
)
from roundstats.llm.reports import benchmark_overlap
from roundstats.sources.tables import read_table
from tests.llm import corpus, slow
from tests.llm.corpus import generate_text
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)


def compute_expected_overlaps(data_dir: str) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item in read_table_rows(data_dir, "benchmark"):
        if words := slow.words(item["text"], slow.ALPHANUMERIC_PATTERN):
            for ngram in slow.sliding_windows(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(item["item_id"])
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        words = slow.words(row["text"], slow.ALPHANUMERIC_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(slow.sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids.update(
                        str(item_id)
                        for item_id in item_ids_by_ngram[ngram]
                        if item_id is not None
                    )
        digest = hashlib.sha256(",".join(sorted(matched_item_ids)).encode()).hexdigest()
        counts = {
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "n_items": len(matched_item_ids),
        }
        expected.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "items_sha256": digest,
                "contaminated": bool(matched_positions),
            }
        )
    return expected


def test_overlap_matches_brute_force_ngram_search(spark, corpus_dir):
    assert_same_rows(
        benchmark_overlap(spark, corpus_dir), compute_expected_overlaps(corpus_dir)
    )


def test_benchmark_above_broadcast_limit_is_broadcast_in_chunks(
    spark, tmp_path, like_a_large_run
):
    extra_items = [
        {"item_id": 20 + i, "text": generate_text(80, 100 + 3 * i)} for i in range(30)
    ]
    data_dir = corpus.write_corpus(
        tmp_path,
        corpus.make_edge_case_documents(),
        corpus.make_edge_case_benchmark() + extra_items,
    )
    with mock.patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        assert_same_rows(
            benchmark_overlap(spark, data_dir), compute_expected_overlaps(data_dir)
        )
    assert broadcast_spy.call_count > 1


def test_hash_collisions_do_not_cause_false_matches():
    with mock.patch.object(
        decontamination, "window_hashes", lambda hashes, length: hashes * 0
    ):
        index = BenchmarkIndex(
            pa.table({"item_id": ["1", "2"], "text": ["a b", "b c"]}), 2
        )
        rows = index.scan(pa.array(["b a", "c b c", "x a", "b y"])).to_pylist()
    assert [(row["n_hit"], row["item_ids"]) for row in rows] == [
        (0, []),
        (2, ["2"]),
        (0, []),
        (0, []),
    ]


def test_drop_contaminated_preserves_columns_without_shuffle(spark, odd_corpus):
    documents_df = read_table(spark, odd_corpus, "documents")
    clean_df = drop_contaminated(
        documents_df, read_table(spark, odd_corpus, "benchmark")
    )
    contaminated_ids = {
        row["doc_id"]
        for row in compute_expected_overlaps(odd_corpus)
        if row["contaminated"]
    }
    assert contaminated_ids and "Exchange" not in get_executed_plan(clean_df)
    assert_same_rows(
        clean_df,
        [
            row
            for row in collect_rows(documents_df)
            if row["doc_id"] not in contaminated_ids
        ],
    )


def test_cut_contaminated_spans_removes_only_matched_spans(spark):
    texts = [
        "Olá 😀 Red, green BLUE! é red green blue",
        "red green",
        None,
        "red red green blue green blue",
    ]
    benchmark_df = corpus.make_documents_df(
        spark, ["red green blue"]
    ).withColumnRenamed("doc_id", "item_id")
    clean_df = cut_contaminated_spans(
        corpus.make_documents_df(spark, texts), benchmark_df
    )
    assert sorted(map(tuple, clean_df.collect())) == [
        (0, "Olá 😀 ! é "),
        (1, "red green"),
        (2, None),
    ]
