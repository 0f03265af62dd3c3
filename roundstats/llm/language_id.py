"""Word-level and document-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character n-grams, and the set of languages in
which it is a frequent word. Learned transition weights resolve ambiguous words from their context.
Corpora have document-level labels only, so training concatenates runs of words from documents in
different languages into synthetic code-switched chains with word-level labels.

The model is trained on a bounded sample. Each shard is fitted independently, and Spark averages the
weights (Mann et al., "Efficient Large-Scale Distributed Training of Conditional Maximum Entropy
Models", 2009). Prediction uses the full text and requires no shuffle.
"""

import io
import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.functions.literals import typed_literal
from roundstats.llm import crf
from roundstats.llm.arrays import (
    get_bytes_and_offsets,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mark_run_starts,
    struct_column,
)
from roundstats.llm.tasks import (
    iter_sorted_groups,
    repartition_groups_evenly,
    map_text_chunks,
)
from roundstats.llm.words import Words
from roundstats.operators.ordering import get_top_k_per_group
from roundstats.sources.folders import HadoopFolder
from roundstats.workspace import materialize, prepare_workers

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LANGUAGE_SCHEMA = "lang string, score double, spans array<struct<first_word: long, n_words: long, lang: string>>"

_MODEL_FILE = "languages.npz"
_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_BOUNDARY = " "
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"

_RUNS_PER_DOCUMENT = 16
_MIN_RUNS = 512
_MEAN_RUN_WORDS = 6
_RUNS_PER_CHAIN = 4
_DOCUMENTS_PER_SHARD = 500


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Per-language and per-document sample size limits, and training hyperparameters."""

    documents_per_language: int = 1000
    characters_per_document: int = 2000
    lexicon_words: int = 500
    epochs: int = 3
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Maps each frequent word to a feature id that encodes the set of languages in which it is frequent."""

    words: pa.Array
    features: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame, words_per_language: int) -> "Lexicon":
        tokens = sample.select(
            "label", F.explode(F.split("text", r"\s+")).alias("token")
        )
        words = tokens.select(
            "label",
            F.regexp_replace(F.lower("token"), _NON_LETTER_PATTERN, "").alias("word"),
        )
        word_counts = (
            words.filter(F.col("word") != "")
            .groupBy("label", "word")
            .count()
            .filter(F.col("count") > 1)
        )
        top_words = get_top_k_per_group(
            word_counts, ["label"], [F.desc("count"), "word"], words_per_language
        )
        feature_id = F.pmod(
            F.hash(F.sort_array(F.collect_list("label"))), F.lit(1 << _FEATURE_BITS)
        )
        entries = top_words.groupBy("word").agg(feature_id.alias("feature")).toArrow()
        return cls(entries["word"].combine_chunks(), entries["feature"].to_numpy())

    def features_of(self, words: pa.Array) -> np.ndarray:
        return np.append(self.features, 0)[
            pc.index_in(words, self.words).fill_null(-1).to_numpy()
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Feature hashing keeps it at one MiB per language, regardless of corpus size."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        training: LanguageTrainingSettings = LanguageTrainingSettings(),
        *,
        text: str = "text",
        lang: str = "lang",
    ) -> "LanguageModel":
        """Train on the rows that have a language label and at least one letter, deduplicating the sampled texts.

        If no row qualifies, the model has no languages. The result does not depend on partitioning.
        """
        prepare_workers(labelled_df.sparkSession)
        df = labelled_df.select(
            F.make_valid_utf8(text), F.col(lang).cast("string")
        ).toDF("text", "lang")
        df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        doc_counts = dict(
            df.groupBy("lang")
            .agg(F.approx_count_distinct("text"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"The column {lang} has over {MAX_LANGUAGES} values, too many for a broadcast model."
            )
        languages = sorted(doc_counts)
        sample = materialize(_sample_training_texts(df, doc_counts, training))
        lexicon = Lexicon.of(sample, training.lexicon_words)
        parameters = _fit_and_average_shards(sample, lexicon, len(languages), training)
        weights, transitions = np.split(parameters, [1 << _FEATURE_BITS])
        start = np.log([max(doc_counts[language], 1) for language in languages])
        return cls(languages, lexicon, weights.astype(np.float32), transitions, start)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as plain arrays (no pickled code) to the directory `path`, which must not already contain one."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            languages=json.dumps(self.languages),
            words=json.dumps(self.lexicon.words.to_pylist()),
            features=self.lexicon.features,
            weights=self.weights,
            transitions=self.transitions,
            start=self.start,
        )
        HadoopFolder(spark, path).publish_bytes(_MODEL_FILE, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = np.load(io.BytesIO(HadoopFolder(spark, path).read_bytes(_MODEL_FILE)))
        languages, words = (
            json.loads(arrays[name].item()) for name in ("languages", "words")
        )
        lexicon = Lexicon(pa.array(words, pa.string()), arrays["features"])
        return cls(
            languages,
            lexicon,
            arrays["weights"],
            arrays["transitions"],
            arrays["start"],
        )

    def identify(self, text: Column | str) -> Column:
        """Identify the language of each full text, returning a `LANGUAGE_SCHEMA` struct column.

        `lang` is the language with the largest expected fraction of the text's letters, and `score` is
        that fraction; ties are broken alphabetically. `spans` are runs of consecutive words with the same
        most probable language. Words are split on ASCII whitespace and indexed from 0. The result is
        `UNDETERMINED` with score 0 and no spans if the text is null or has no letters, or if the model
        has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_text_chunks(
            lambda texts: broadcast_model.value._label(texts),
            LANGUAGE_SCHEMA,
            F.make_valid_utf8(text),
        )

    def _label(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        features, n_letters = extract_word_features(words.vocabulary, self.lexicon)
        posteriors = np.zeros((len(words), 1))
        if self.languages:
            scores = features.scores(self.weights).take(words.codes, axis=0)
            posteriors, _ = crf.forward_backward(
                scores, words.offsets, self.transitions, self.start
            )
        expected_letters = row_sums(
            posteriors * n_letters[words.codes, None], words.offsets
        )
        total_letters = expected_letters.sum(axis=1)
        label_names = pa.array([*self.languages, UNDETERMINED])
        is_determined = total_letters > 0

        labels = posteriors.argmax(axis=1)
        text_indices = words.texts()
        span_starts = np.flatnonzero(
            mark_run_starts(labels) | mark_run_starts(text_indices)
        )
        span_lengths = np.diff(span_starts, append=len(words))
        span_mask = is_determined[text_indices[span_starts]]
        spans = struct_column(
            first_word=words.places()[span_starts],
            n_words=span_lengths,
            lang=label_names.take(labels[span_starts]),
        )
        return struct_column(
            lang=label_names.take(
                np.where(
                    is_determined, expected_letters.argmax(axis=1), len(self.languages)
                )
            ),
            score=expected_letters.max(axis=1)
            / np.where(is_determined, total_letters, 1),
            spans=list_column(
                spans.filter(span_mask),
                np.searchsorted(span_starts[span_mask], words.offsets),
            ),
        )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    *,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep the rows whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Texts that are null or have no letters are
    always dropped. All columns are preserved.
    """
    allowed_languages = model.languages if languages is None else languages
    prediction = model.identify(text)
    return documents.filter(
        prediction["lang"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
        & (prediction["score"] > 0)
    )


def extract_word_features(
    vocabulary: pa.Array, lexicon: Lexicon
) -> tuple[crf.WordFeatures, np.ndarray]:
    """Return the features and letter count of each distinct word. A word without letters has no features.

    Each word is lowercased, stripped of non-letters and padded with a boundary marker on both sides.
    Each position holds the n-grams that start there; those that include a marker are the affixes. The
    unigram of the leading marker carries no information, so its slot stores the lexicon feature.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary.cast(pa.string())), _NON_LETTER_PATTERN, ""
    )
    n_letters = pc.utf8_length(normalized).to_numpy()
    padded_bytes, _ = get_bytes_and_offsets(
        pc.binary_join_element_wise(_WORD_BOUNDARY, normalized, _WORD_BOUNDARY, "")
    )
    code_points = np.frombuffer(
        padded_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(n_letters + 2)
    has_letter = pc.match_substring_regex(normalized, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    remaining_chars = np.repeat(offsets[1:] * has_letter, n_letters + 2) - np.arange(
        len(code_points)
    )

    feature_ids = np.zeros((_MAX_NGRAM_LENGTH, len(code_points)), np.int32)
    ngram_hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes ^ (ngram_hashes >> 15) ^ np.roll(code_points, -shift)
        ) * _NGRAM_HASH_MULTIPLIER
        feature_ids[shift] = (ngram_hashes >> (32 - _FEATURE_BITS)) * (
            remaining_chars > shift
        )
    feature_ids[0, offsets[:-1]] = lexicon.features_of(normalized)
    return crf.WordFeatures(feature_ids.T, offsets), n_letters * has_letter


def _sample_training_texts(
    df: DataFrame, doc_counts: dict[str, int], training: LanguageTrainingSettings
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, taking an excerpt of each at a pseudorandom offset."""
    sample_size = training.documents_per_language
    excerpt_length = training.characters_per_document
    # Downsample to about twice the sample size first, to avoid shuffling the whole corpus.
    fractions = typed_literal(
        {lang: 2 * sample_size / max(count, 1) for lang, count in doc_counts.items()},
        "map<string,double>",
    )
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(training.seed), "text"), 1)
    excerpt_start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - excerpt_length + 1, F.lit(1))
        )
        + 1
    )
    downsampled = df.filter(sample_hash / 2.0**63 < fractions[F.col("lang")]).select(
        (
            F.array_position(
                typed_literal(sorted(doc_counts), "array<string>"), F.col("lang")
            )
            - 1
        ).alias("label"),
        sample_hash.alias("draw"),
        F.substring("text", excerpt_start, excerpt_length).alias("text"),
    )
    return get_top_k_per_group(downsampled.distinct(), ["label"], ["draw"], sample_size)


def _fit_and_average_shards(
    sample: DataFrame,
    lexicon: Lexicon,
    n_labels: int,
    training: LanguageTrainingSettings,
) -> np.ndarray:
    """Fit each shard and return the averaged parameters: one row per feature, followed by the transition matrix."""
    doc_counts = dict(sample.groupBy("label").count().collect())
    n_shards = math.ceil(sum(doc_counts.values()) / _DOCUMENTS_PER_SHARD)
    parameters = np.zeros(((1 << _FEATURE_BITS) + n_labels, n_labels))
    if not n_shards:
        return parameters
    # Every shard needs every language, so replicate the documents of languages with fewer documents than shards.
    stride = typed_literal(
        [min(doc_counts.get(label, 1), n_shards) for label in range(n_labels)],
        "array<int>",
    )[F.col("label")]
    sharded = sample.withColumn(
        "share",
        F.explode(F.sequence(F.col("rank") % stride, F.lit(n_shards - 1), stride)),
    )

    def fit_partition(batches):
        for shard in iter_sorted_groups(batches, "share"):
            yield _fit_shard(shard, lexicon, n_labels, training)

    partitioned = repartition_groups_evenly(
        sharded, "share", n_shards
    ).sortWithinPartitions("share", "label", "rank")
    # Sum as decimals so that the result does not depend on aggregation order.
    total = F.sum(F.col("value").cast("decimal(18,9)")).cast("double").alias("total")
    totals = (
        partitioned.mapInArrow(fit_partition, "place long, value double")
        .groupBy("place")
        .agg(total)
        .toArrow()
    )
    parameters.flat[totals["place"].to_numpy()] = totals["total"].to_numpy() / n_shards
    return parameters


def _fit_shard(
    shard: pa.Table, lexicon: Lexicon, n_labels: int, training: LanguageTrainingSettings
) -> pa.RecordBatch:
    rng = np.random.default_rng([training.seed, shard["share"][0].as_py()])
    words = Words(shard["text"])
    features, _ = extract_word_features(words.vocabulary, lexicon)
    used_feature_ids = np.union1d(features.numbers, 0)
    reindexed_features = crf.WordFeatures(
        np.searchsorted(used_feature_ids, features.numbers), features.offsets
    )
    indices, labels, offsets = _generate_code_switched_chains(
        words, shard["label"].to_numpy(), rng
    )
    parameters = crf.fit(
        reindexed_features,
        words.codes[indices],
        labels,
        offsets,
        n_labels,
        training.epochs,
        rng,
    )
    parameter_rows = np.append(
        used_feature_ids, (1 << _FEATURE_BITS) + np.arange(n_labels)
    )
    indices = parameter_rows[:, None] * n_labels + np.arange(n_labels)
    return pa.record_batch(
        {"place": indices.ravel(), "value": np.concatenate(parameters).ravel()}
    )


def _generate_code_switched_chains(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build chains of random word runs, sampling languages uniformly. Return word indices, labels and chain offsets."""
    weights = 1 / np.bincount(labels)[labels]
    text_indices = rng.choice(
        len(labels),
        max(_MIN_RUNS, _RUNS_PER_DOCUMENT * len(labels)),
        p=weights / weights.sum(),
    )
    lengths = np.minimum(
        rng.geometric(1 / _MEAN_RUN_WORDS, len(text_indices)),
        words.counts[text_indices],
    )
    starts = words.offsets[text_indices] + rng.integers(
        words.counts[text_indices] - lengths + 1
    )
    return (
        concat_ranges(starts, lengths),
        np.repeat(labels[text_indices], lengths),
        lengths_to_offsets(lengths)[::_RUNS_PER_CHAIN],
    )
