import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roundstats.llm.arrays import lengths_to_offsets
from roundstats.llm.crf import forward_backward
from roundstats.llm.language_id import (
    LanguageModel,
    LanguageTrainingSettings,
    filter_by_language,
)
from roundstats.llm.reports import predicted_languages
from tests.llm import corpus
from tests.llm.corpus import SYLLABLES, generate_text
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def labelled(spark):
    """Imbalanced training data: two large languages, one with thousands of duplicates, and one with only two texts."""
    docs_per_lang = dict(zip(SYLLABLES, (700, 400, 2)))
    rows = [
        (generate_text(200, seed, lang), lang)
        for lang, n_docs in docs_per_lang.items()
        for seed in range(n_docs)
    ]
    return spark.createDataFrame(
        rows + [("ol ul", "ol")] * 2000, "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(
        labelled, LanguageTrainingSettings(documents_per_language=300)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([2, 0, 5, 1, 5])
    scores = rng.normal(size=(13, 3))
    transitions = rng.normal(size=(3, 3))
    start = rng.normal(size=3)
    expected_posteriors = np.zeros((13, 3))
    expected_counts = np.zeros((3, 3))
    for positions in (
        np.arange(first, end)
        for first, end in itertools.pairwise(offsets)
        if end > first
    ):
        paths = np.array([*itertools.product(range(3), repeat=len(positions))])
        log_scores = (
            start[paths[:, 0]]
            + scores[positions, paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(
            paths, np.exp(log_scores) / np.exp(log_scores).sum()
        ):
            expected_posteriors[positions, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    posteriors, counts = forward_backward(scores, offsets, transitions, start)
    assert posteriors == pytest.approx(expected_posteriors) and counts == pytest.approx(
        expected_counts
    )


def test_predicts_held_out_documents_accurately(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_data, "documents")
    }
    predictions = collect_rows(predicted_languages(spark, medium_data))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.99
    )


def test_only_texts_without_letters_are_undetermined_and_held_out_labels_do_not_leak(
    spark, odd_corpus, tmp_path
):
    texts = {
        row["doc_id"]: row["text"] or "" for row in corpus.make_edge_case_documents()
    }
    predictions = collect_rows(predicted_languages(spark, odd_corpus))
    for row in predictions:
        assert row["lang_pred"] in (
            SYLLABLES if any(map(str.isalpha, texts[row["doc_id"]])) else ["und"]
        )
    mislabelled = [
        row | {"lang": "wrong"} if is_held_out(row["doc_id"]) else row
        for row in corpus.make_edge_case_documents()
    ]
    assert_same_rows(
        predicted_languages(spark, corpus.write_corpus(tmp_path, mislabelled, [])),
        predictions,
    )


def test_labels_spans_in_code_switched_text(spark, model):
    segments = [("ka", 30), ("çé", 12), ("ol", 18)]
    text = " ".join(generate_text(length, 5000, lang) for lang, length in segments)
    [(prediction,)] = (
        corpus.make_documents_df(spark, [text]).select(model.identify("text")).collect()
    )
    assert [span.lang for span in prediction.spans] == [lang for lang, _ in segments]
    assert [span.first_word for span in prediction.spans] == pytest.approx(
        [0, 30, 42], abs=1
    )
    assert (
        prediction.score < 0.6 and sum(span.n_words for span in prediction.spans) == 60
    )


def test_resolves_ambiguous_word_from_context(spark, model):
    documents_df = corpus.make_documents_df(
        spark, ["shito kuna ka mira tashi", "gronvald berul ka isterol valdber"]
    )
    predictions = [
        row[0] for row in documents_df.select(model.identify("text")).collect()
    ]
    assert [[span.lang for span in row.spans] for row in predictions] == [
        ["ka"],
        ["ol"],
    ]
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = LanguageModel.fit(
        labelled.repartition(3), LanguageTrainingSettings(documents_per_language=300)
    )
    assert (retrained.weights == model.weights).all() and (
        retrained.transitions == model.transitions
    ).all()


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    documents_df = corpus.make_documents_df(
        spark,
        [
            " ".join(generate_text(9, 7, lang) for lang in SYLLABLES),
            generate_text(5, 8, "çé"),
            "12",
            None,
        ],
    )
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert (
        documents_df.select(loaded.identify("text")).collect()
        == documents_df.select(model.identify("text")).collect()
    )
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_filters_by_language_and_purity_without_shuffle(spark, model):
    mixed_text = " ".join(generate_text(20, 1, lang) for lang in SYLLABLES)
    documents_df = corpus.make_documents_df(
        spark,
        [
            generate_text(20, 9000),
            generate_text(20, 9000, "ol"),
            mixed_text,
            "123",
            None,
        ],
    )
    assert [
        row.doc_id for row in filter_by_language(documents_df, model).collect()
    ] == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(documents_df, model, ["ol"]).collect()
    ] == [1]
    assert "Exchange" not in get_executed_plan(filter_by_language(documents_df, model))


def test_handles_empty_and_unlabelled_training_data(spark, empty_corpus):
    assert predicted_languages(spark, empty_corpus).isEmpty()
    unlabelled_df = corpus.make_documents_df(spark, ["some words"]).withColumn(
        "lang", F.lit(None)
    )
    assert tuple(
        unlabelled_df.select(LanguageModel.fit(unlabelled_df).identify("text")).first()[
            0
        ]
    ) == ("und", 0, [])
