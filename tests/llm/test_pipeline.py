from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roundstats.llm.reports import PACKING_TOKENIZER
from roundstats.sources.tables import read_table
from tests.llm import corpus, slow
from tests.llm.corpus import SYLLABLES, replace_random_words, generate_text
from tests.support import Interrupted, assert_same_rows, collect_rows

# Synthetic documents that each stage should filter out, keyed by doc_id.
REJECTED_DOCS_BY_STAGE = {
    "quality_rules": {
        1: None,
        2: generate_text(20, 1),
        3: f"{generate_text(40, 2)} " * 3,
    },
    "language_id": {
        4: " ".join(map(str, range(80))),
        5: " ".join(generate_text(30, 3, lang) for lang in SYLLABLES),
    },
    "near_dedup": {
        1000: generate_text(150, 102).upper(),
        1001: replace_random_words(generate_text(150, 105), 3, 1),
    },
    "decontamination": {6: f"{generate_text(70, 4)} {generate_text(10, 1)}"},
}


def test_each_stage_drops_expected_documents_and_interrupted_run_resumes(
    spark, tmp_path
):
    langs = {doc_id: list(SYLLABLES)[doc_id % 3] for doc_id in range(100, 190)}
    clean_texts = {
        doc_id: generate_text(150, doc_id, lang) for doc_id, lang in langs.items()
    } | {7: generate_text(5000, 5, "ol")}
    texts = clean_texts | {
        doc_id: text
        for rejected_docs in REJECTED_DOCS_BY_STAGE.values()
        for doc_id, text in rejected_docs.items()
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": langs.get(doc_id)}
        for doc_id, text in texts.items()
    ]
    data_dir = corpus.write_corpus(tmp_path, rows, corpus.make_edge_case_benchmark())
    output_dir = f"{tmp_path}/out"

    failing_stages = [
        (name, mock.Mock(side_effect=Interrupted)) for name, _ in corpus_pipeline.STAGES
    ]
    stages = corpus_pipeline.STAGES
    with mock.patch.object(
        corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:]
    ), pytest.raises(Interrupted):
        corpus_pipeline.run(spark, data_dir, output=output_dir)
    with mock.patch.object(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:]):
        pieces_df = corpus_pipeline.run(spark, data_dir, output=output_dir)

    remaining_rows = collect_rows(read_table(spark, data_dir, "documents"))
    for name, rejected_docs in REJECTED_DOCS_BY_STAGE.items():
        remaining_rows = [
            row for row in remaining_rows if row["doc_id"] not in rejected_docs
        ]
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/{name}/attempt-0"), remaining_rows
        )
    token_counts = map(
        len, slow.encode_texts(PACKING_TOKENIZER, list(clean_texts.values()))
    )
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == dict(
        zip(clean_texts, token_counts)
    )


def test_handles_edge_case_rows_and_removes_duplicates(spark, odd_corpus):
    doc_ids = [
        row["doc_id"]
        for row in collect_rows(
            corpus_pipeline.run(spark, odd_corpus).filter("start = 0")
        )
    ]
    assert len(doc_ids) == len(set(doc_ids)) and {
        2**40 + i for i in range(60)
    } <= set(doc_ids)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_language_stage_keeps_all_rows_when_corpus_is_unlabelled(spark, odd_corpus):
    unlabelled_df = corpus.make_documents_df(spark, [generate_text(60, 1)]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert (
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, odd_corpus).count()
        == 1
    )
