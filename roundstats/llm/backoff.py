"""Document scoring with stupid backoff (Brants et al., "Large Language Models in Machine Translation", 2007).

A word's score is the relative frequency of the longest corpus n-gram ending at that word,
multiplied by `alpha` for each context word dropped. The model is fully distributed:

1. Documents, including duplicates, are partitioned into balanced blocks, and n-grams are counted per block.
2. The partial counts are shuffled by hash bucket and summed into the count table.
3. Each block's n-grams are joined to the count table by bucket.
4. The matched counts are shuffled back to their blocks, where scores are summed per document.

Pre-aggregation leaves one entry per n-gram and block, which avoids key skew. The entries for a block and
bucket are shuffled as one varint-packed row, about five bytes per entry as long as entries outnumber buckets.
N-grams are identified by their bucket and a 40-bit fingerprint. The bucket count scales with the corpus, so
the hash collision rate stays at about one lookup in a million at any size.

The count table of a trusted corpus can be saved as `NgramCounts` and reused to score later crawls.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundstats.llm import varints
from roundstats.llm.arrays import lookup_sorted, row_sums, mark_run_starts, run_offsets
from roundstats.llm.tasks import number_duplicates
from roundstats.llm.words import NON_ALPHANUMERIC, Words, window_hashes
from roundstats.sources.folders import HadoopFolder
from roundstats.workspace import prepare_workers

SCORE_SCHEMA = "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double, perplexity double"

_NGRAMS_SCHEMA = (
    f"bucket int, block int, keys {varints.SORTED_KEYS_TYPE}, counts binary"
)
_COUNT_TABLE_SCHEMA = (
    f"table_bucket int, keys {varints.SORTED_KEYS_TYPE}, counts binary"
)
_KEY_CONFIG_FILE = "keying.json"
_ROW_OVERHEAD_BYTES = 16
_FINGERPRINT_BITS = 40
_BUCKET_BITS = range(8, 64 - _FINGERPRINT_BITS + 1)
# Key of the empty n-gram, whose count is the total number of words. It sorts first in every block.
_EMPTY_NGRAM_KEY = np.uint64(0)


@dataclass(frozen=True)
class BackoffSettings:
    """Maximum n-gram order, penalty per backoff step, and target size of the text a task holds in memory."""

    order: int = 3
    alpha: float = 0.4
    block_bytes: int = 1 << 22

    def __post_init__(self):
        if self.order < 1 or not 0 < self.alpha <= 1:
            raise ValueError(
                "The order must be at least 1, and alpha above 0 and at most 1."
            )


@dataclass(frozen=True)
class Keying:
    """Key layout for n-grams up to `order`: the top `key_bits` of the hash form the key, the top `bucket_bits` the bucket."""

    order: int
    key_bits: int
    bucket_bits: int

    @classmethod
    def for_blocks(cls, order: int, n_blocks: int) -> "Keying":
        bucket_bits = min(max(n_blocks.bit_length(), _BUCKET_BITS[0]), _BUCKET_BITS[-1])
        return cls(order, bucket_bits + _FINGERPRINT_BITS, bucket_bits)


@dataclass(frozen=True)
class NgramCounts:
    """Distributed n-gram count table with one row per hash bucket. Its size grows with the corpus."""

    table: DataFrame
    keying: Keying

    @classmethod
    def of(
        cls,
        corpus: DataFrame,
        settings: BackoffSettings = BackoffSettings(),
        *,
        text: str = "text",
    ) -> "NgramCounts":
        """Count all n-grams without shuffling the text. Null texts are ignored, and duplicate rows each count."""
        prepare_workers(corpus.sparkSession)
        texts_df = corpus.select(text, F.lit(0)).toDF("text", "block")
        n_bytes = texts_df.agg(F.sum(_estimate_row_bytes())).first()[0] or 0
        keying = Keying.for_blocks(
            settings.order, math.ceil(n_bytes / settings.block_bytes)
        )
        ngrams_df = texts_df.mapInArrow(
            lambda batches: (_count_block_ngrams(batch, keying) for batch in batches),
            _NGRAMS_SCHEMA,
        )
        return cls(_build_count_table(ngrams_df, min_count=1), keying)

    def save(self, path: str) -> None:
        """Write the counts to `path`, which must not already contain any. An incomplete write cannot be loaded."""
        folder = HadoopFolder(self.table.sparkSession, path)
        self.table.write.parquet(folder / "counts")
        folder.publish_text(_KEY_CONFIG_FILE, json.dumps(asdict(self.keying)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramCounts":
        folder = HadoopFolder(spark, path)
        keying = Keying(**json.loads(folder.read_text(_KEY_CONFIG_FILE)))
        return cls(spark.read.parquet(folder / "counts"), keying)

    def split(self, bucket_bits: int) -> "NgramCounts":
        """Rebucket to at least `bucket_bits` bits, so groups stay small when a small table is joined to far more text."""
        if bucket_bits <= self.keying.bucket_bits:
            return self
        keying = replace(self.keying, bucket_bits=bucket_bits)

        def rebucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                (keys, _), (counts, _) = varints.unpack_ascending(
                    row["keys"]
                ), varints.unpack(row["counts"])
                yield _pack_by_bucket(keys, counts, keying).rename_columns(
                    row.column_names
                )

        return NgramCounts(self.table.mapInArrow(rebucket, _COUNT_TABLE_SCHEMA), keying)


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | NgramCounts | None = None,
    settings: BackoffSettings = BackoffSettings(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score documents against the n-gram counts of `corpus`, returning one `SCORE_SCHEMA` row per input row.

    Without a corpus, scoring is leave-one-out: each row is scored against all other rows, including
    its duplicates. Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z
    lowercased. The first words of a text use the available context without a penalty. An
    out-of-vocabulary word has a unigram score of `alpha / (N + 1)`, where N is the number of words
    counted. A null text or one without words has a `log10_score` of 0 and a null `perplexity`.
    Ids may be null or duplicated, and other columns are ignored. Precomputed counts support any order up to their own.
    """
    prepare_workers(documents.sparkSession)
    docs_df = documents.select(F.col(doc_id).cast("long"), text).toDF("doc_id", "text")
    leave_one_out, (blocks_df, n_blocks) = corpus is None, assign_blocks(
        docs_df, settings.block_bytes
    )
    keying = Keying.for_blocks(settings.order, n_blocks)
    if not leave_one_out:
        corpus_counts = (
            corpus
            if isinstance(corpus, NgramCounts)
            else NgramCounts.of(corpus, settings, text=text)
        )
        if corpus_counts.keying.order < settings.order:
            raise ValueError(
                f"The counts reach only order {corpus_counts.keying.order}."
            )
        corpus_counts = corpus_counts.split(keying.bucket_bits)
        keying = replace(corpus_counts.keying, order=settings.order)

    ngrams_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: pa.table(_count_block_ngrams(block, keying)), _NGRAMS_SCHEMA
    )
    # A singleton n-gram appears in no other document, so pruning it does not affect leave-one-out scores.
    count_table_df = (
        _build_count_table(ngrams_df, min_count=2)
        if leave_one_out
        else corpus_counts.table
    )
    block_counts_df = _join_corpus_counts(ngrams_df, count_table_df)

    def score(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        totals, _ = varints.unpack(block_counts.sort_by("bucket")["counts"])
        return _score_block(
            block, totals.view(np.int64), settings, keying, leave_one_out
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(block_counts_df.groupBy("origin"))
        .applyInArrow(score, SCORE_SCHEMA)
    )


def assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each (`doc_id`, `text`) row a `block` by hash, and return the result with the number of blocks.

    Duplicate rows hash to the same block, so they are salted with a copy number if one id's duplicates could fill a block.
    """
    id_sizes_df = df.groupBy("doc_id").agg(
        F.sum(_estimate_row_bytes()).alias("all"),
        F.max(_estimate_row_bytes()).alias("longest"),
    )
    n_bytes, max_duplicate_bytes = (
        n or 0
        for n in id_sizes_df.agg(
            F.sum("all"), F.max(F.col("all") - F.col("longest"))
        ).first()
    )
    n_blocks = max(
        math.ceil(n_bytes / block_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    salted_df = (
        number_duplicates(df, "copy") if max_duplicate_bytes > block_bytes else df
    )
    block_id = F.pmod(F.xxhash64(*salted_df.columns), F.lit(n_blocks)).cast("int")
    return salted_df.select("doc_id", "text", block_id.alias("block")), n_blocks


def _estimate_row_bytes() -> Column:
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )


def _count_block_ngrams(
    block: pa.Table | pa.RecordBatch, keying: Keying
) -> pa.RecordBatch:
    """Count a block's n-grams of all orders, returning one row per bucket."""
    words = Words(block["text"], NON_ALPHANUMERIC, lower=True)
    keys = np.concatenate(
        [[_EMPTY_NGRAM_KEY], *(keys for _, keys in _iter_ngram_keys(words, keying))]
    )
    keys.sort()
    key_offsets = run_offsets(keys)
    keys, counts = keys[key_offsets[:-1]], np.diff(key_offsets)
    counts[0] = len(words)
    batch = _pack_by_bucket(keys, counts, keying)
    return batch.add_column(1, "block", pa.repeat(block["block"][0], len(batch)))


def _pack_by_bucket(
    keys: np.ndarray, counts: np.ndarray, keying: Keying
) -> pa.RecordBatch:
    """Pack ascending keys and their counts into one row per bucket."""
    buckets = (keys >> (keying.key_bits - keying.bucket_bits)).astype(np.int32)
    offsets = run_offsets(buckets)
    columns = {
        "bucket": buckets[offsets[:-1]],
        "keys": varints.pack_ascending(keys, offsets),
        "counts": varints.pack(counts, offsets),
    }
    return pa.record_batch(columns)


def _build_count_table(ngrams_df: DataFrame, min_count: int) -> DataFrame:
    """Sum the per-block counts into one row per bucket, dropping n-grams below `min_count`."""

    def sum_counts(partials: pa.Table) -> pa.Table:
        (keys, _), (counts, _) = varints.unpack_ascending(
            partials["keys"]
        ), varints.unpack(partials["counts"])
        sort_order = np.argsort(keys)
        key_offsets = run_offsets(keys[sort_order])
        totals = row_sums(counts[sort_order].view(np.int64), key_offsets)
        keys = keys[sort_order[key_offsets[:-1]]][totals >= min_count]
        totals = totals[totals >= min_count]
        row_offsets = np.unique([0, len(keys)])
        columns = {
            "table_bucket": partials["bucket"][: len(row_offsets) - 1],
            "keys": varints.pack_ascending(keys, row_offsets),
            "counts": varints.pack(totals, row_offsets),
        }
        return pa.table(columns)

    return ngrams_df.groupBy("bucket").applyInArrow(sum_counts, _COUNT_TABLE_SCHEMA)


def _join_corpus_counts(ngrams_df: DataFrame, count_table_df: DataFrame) -> DataFrame:
    """Left-join n-grams to their corpus counts, with 0 for no match. Counts stay in key order, so keys are omitted."""

    def lookup_counts(queries: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        query_keys, offsets = varints.unpack_ascending(queries["keys"])
        found, indices = lookup_sorted(
            varints.unpack_ascending(corpus_counts["keys"])[0], query_keys
        )
        counts = np.zeros(len(query_keys), np.uint64)
        counts[found] = varints.unpack(corpus_counts["counts"])[0][indices[found]]
        return pa.table(
            [queries["block"], queries["bucket"], varints.pack(counts, offsets)],
            ["origin", "bucket", "counts"],
        )

    cogrouped = ngrams_df.groupBy("bucket").cogroup(
        count_table_df.groupBy("table_bucket")
    )
    return cogrouped.applyInArrow(
        lookup_counts, "origin int, bucket int, counts binary"
    )


def _iter_ngram_keys(
    words: Words, keying: Keying
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end word indices and keys of the n-grams of each length, starting with unigrams."""
    hashes = words.hashes()
    remaining = words.remaining()
    for length in range(1, keying.order + 1):
        starts = np.flatnonzero(remaining >= length)
        keys = window_hashes(hashes, length)[starts] >> (64 - keying.key_bits)
        yield starts + length - 1, np.maximum(keys, _EMPTY_NGRAM_KEY + 1)


def _get_ngram_counts_by_word(
    words: Words, totals: np.ndarray, keying: Keying, leave_one_out: bool
) -> np.ndarray:
    """Return a matrix whose row n holds the count of the n-gram ending at each word, or 0 if there is none."""
    doc_indices, ngrams = words.texts(), []
    for ends, keys in _iter_ngram_keys(words, keying):
        sort_order = np.argsort(keys)
        ngrams.append((ends[sort_order], keys[sort_order]))
    distinct_keys = np.sort(
        np.concatenate([[_EMPTY_NGRAM_KEY], *(keys for _, keys in ngrams)])
    )
    distinct_keys = distinct_keys[mark_run_starts(distinct_keys)]
    counts = np.zeros((keying.order + 1, len(words)), np.int64)
    counts[0] = totals[0] - leave_one_out * words.counts[doc_indices]
    for row, (ends, keys) in zip(counts[1:], ngrams):
        # Sort by word index within each key so that occurrences in the same document are contiguous.
        key_indices, ends = np.divmod(
            np.sort(np.searchsorted(distinct_keys, keys) * len(words) + ends),
            max(len(words), 1),
        )
        in_doc_counts = np.diff(
            run_offsets(key_indices * len(words.counts) + doc_indices[ends])
        )
        row[ends] = totals[key_indices] - leave_one_out * np.repeat(
            in_doc_counts, in_doc_counts
        )
    return np.maximum(counts, 0, out=counts)


def _score_block(
    block: pa.Table,
    totals: np.ndarray,
    settings: BackoffSettings,
    keying: Keying,
    leave_one_out: bool,
) -> pa.Table:
    words = Words(block["text"], NON_ALPHANUMERIC, lower=True)
    counts = _get_ngram_counts_by_word(words, totals, keying, leave_one_out)
    matched_order = np.zeros(len(words), np.int64)
    frequency = 1 / (counts[0] + 1)
    for length in range(1, settings.order + 1):
        context_counts = np.roll(counts[length - 1], 1) if length > 1 else counts[0]
        seen = np.flatnonzero(counts[length])
        matched_order[seen] = length
        frequency[seen] = counts[length, seen] / np.maximum(
            context_counts[seen], counts[length, seen]
        )
    backoff_steps = np.minimum(words.places() + 1, settings.order) - matched_order
    log_scores = row_sums(
        np.log10(frequency) + backoff_steps * math.log10(settings.alpha), words.offsets
    )
    columns = {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_backed_off": row_sums(backoff_steps > 0, words.offsets),
        "n_unknown": row_sums(matched_order == 0, words.offsets),
        "log10_score": log_scores,
        "perplexity": pa.array(
            10 ** (-log_scores / np.maximum(words.counts, 1)), mask=words.counts == 0
        ),
    }
    return pa.table(columns)
