"""Detect and remove benchmark contamination in training documents.

The word windows (n-grams) of the benchmark items are stored in a broadcast hash index. Every window of
every document is looked up in it, and each match is verified word by word, so hash collisions never
cause false positives. Documents are not shuffled. If the index would exceed the broadcast limit, the
benchmark is split into chunks that fit, and the documents are scanned against each chunk in turn.

Words are runs of digits, ASCII letters and non-ASCII characters. Only ASCII letters are lowercased.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.llm.arrays import (
    list_column,
    lookup_sorted,
    merge_spans,
    concat_ranges,
    struct_column,
    take_rows,
)
from roundstats.llm.tasks import map_text_chunks
from roundstats.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    mark_code_point_starts,
    window_hashes,
)
from roundstats.operators.joins import get_broadcast_limit
from roundstats.operators.ordering import add_running_total
from roundstats.workspace import stage

WINDOW_WORDS = 10
OVERLAP_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<first_word: long, n_words: long, start: long, end: long>>"
)

# Upper bound on index size per word, excluding its text: a window's hash, start, item and flags, plus the word's code.
_BYTES_PER_WORD = 44
_WORD = r"[0-9A-Za-z[^\x00-\x7F]]+"
_LEAST_PORTION_BYTES = 1 << 16


class WindowSet:
    """Distinct windows of a fixed length, sorted by hash, each mapped to the benchmark items that contain it."""

    def __init__(self, words: Words, starts: np.ndarray, length: int):
        self.length = length
        hashes = window_hashes(words.hashes(), length)[starts]
        window_codes = words.codes[starts[:, None] + np.arange(length)]
        order = np.lexsort([*window_codes.T, hashes])
        starts = starts[order]
        is_new = np.diff(window_codes[order], axis=0, prepend=-1).any(axis=1)
        self.items = words.texts()[starts].astype(np.int32)
        self.item_offsets = np.append(np.flatnonzero(is_new), len(starts)).astype(
            np.int32
        )
        self._hashes = hashes[order[is_new]]
        self._starts = starts[is_new].astype(np.int32)
        self._codes = words.codes
        # Prefilter on the leading hash bits so that most lookups skip the binary search.
        self._shift = 64 - (8 * len(self._hashes)).bit_length()
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[self._hashes >> self._shift] = True

    def find(
        self, word_hashes: np.ndarray, codes: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and the index of the matching window in this set."""
        query_hashes = window_hashes(word_hashes, self.length)
        starts = np.flatnonzero(
            self._occupied[query_hashes >> self._shift] & (remaining >= self.length)
        )
        found, first_indices = lookup_sorted(self._hashes, query_hashes[starts])
        starts = starts[found]
        first_indices = first_indices[found]
        n_candidates = (
            np.searchsorted(self._hashes, query_hashes[starts], "right") - first_indices
        )
        starts = np.repeat(starts, n_candidates)
        window_ids = concat_ranges(first_indices, n_candidates)
        for offset in range(self.length):
            is_match = (
                codes[starts + offset] == self._codes[self._starts[window_ids] + offset]
            )
            starts = starts[is_match]
            window_ids = window_ids[is_match]
        return starts, window_ids


class BenchmarkIndex:
    """An index of the windows in benchmark items. An item shorter than the window size is indexed as one window."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"], NON_ALPHANUMERIC, lower=True)
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = words.vocabulary
        lengths = np.repeat(np.minimum(words.counts, window), words.counts)
        lengths[words.remaining() < lengths] = 0
        self._sets = [
            WindowSet(words, np.flatnonzero(lengths == n), int(n))
            for n in np.unique(lengths)
            if n
        ]

    def scan(
        self, texts: pa.Array, previous_overlap: pa.StructArray | None = None
    ) -> pa.Array:
        """Return each text's overlap with the indexed items, merged with its `previous_overlap` with other items."""
        words = Words(texts, NON_ALPHANUMERIC, lower=True)
        codes = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        word_hashes = words.hashes()
        remaining = words.remaining()
        match_lengths = np.zeros(len(words), np.int64)
        item_ids = [set() for _ in range(len(texts))]
        if previous_overlap is not None:
            item_ids = [
                set(ids) for ids in previous_overlap.field("item_ids").to_pylist()
            ]
            for row_offset, spans in zip(
                words.offsets, previous_overlap.field("spans").to_pylist()
            ):
                for span in spans:
                    match_lengths[row_offset + span["first_word"]] = span["n_words"]
        for window_set in self._sets:
            starts, window_ids = window_set.find(word_hashes, codes, remaining)
            match_lengths[starts] = np.maximum(match_lengths[starts], window_set.length)
            match_offsets = np.searchsorted(starts, words.offsets)
            for row in np.flatnonzero(np.diff(match_offsets)):
                row_window_ids = np.unique(
                    window_ids[match_offsets[row] : match_offsets[row + 1]]
                )
                item_indices, _ = take_rows(
                    window_set.items, window_set.item_offsets, row_window_ids
                )
                item_ids[row].update(self._item_ids[i] for i in np.unique(item_indices))
        return _build_overlap_column(
            words, match_lengths, [sorted(ids - {None}) for ids in item_ids]
        )


def mark_overlap(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    text: str = "text",
    name: str = "overlap",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Add or replace the column `name` with each text's overlap with `benchmark_df` (`item_id`, `text`).

    The column is a struct of `OVERLAP_SCHEMA`. A word is matched if it is part of any matching window.
    `spans` holds the matched ranges in words and in code points, zero-based and end-exclusive.
    `item_ids` holds the distinct IDs of the matched items as sorted strings; an item with a null ID still
    matches but is not listed. Null texts have no words, in both documents and benchmark. Rows are processed
    independently, including duplicates, and an empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    marked_df = None
    for items in _split_benchmark(benchmark_df):
        broadcast_index = documents_df.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(items, window)
        )
        if marked_df is None:
            marked_df = documents_df.withColumn(
                name, _scan_for_overlap(broadcast_index, text)
            )
        else:
            marked_df = stage(marked_df).withColumn(
                name, _scan_for_overlap(broadcast_index, text, F.col(name))
            )
    return marked_df


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the rows with no benchmark overlap, preserving all columns. Null and empty texts are kept."""
    overlap_col = f"overlap_{uuid.uuid4().hex}"
    marked_df = mark_overlap(
        documents_df, benchmark_df, text=text, name=overlap_col, window=window
    )
    return marked_df.filter(F.col(overlap_col)["n_hit"] == 0).drop(overlap_col)


def cut_contaminated_spans(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove the matched spans from each text, leaving everything else unchanged, including null texts.

    In rare cases, removing a span joins the surrounding words into a new match. Such rows are dropped.
    """
    overlap_col = f"overlap_{uuid.uuid4().hex}"
    marked_df = mark_overlap(
        documents_df, benchmark_df, text=text, name=overlap_col, window=window
    )
    spans = F.col(overlap_col)["spans"]
    full_text = F.col(text)
    clean_starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    clean_ends = F.array_append(spans["start"], F.length(full_text).cast("long"))
    clean_segments = F.zip_with(
        clean_starts,
        clean_ends,
        lambda start, end: F.substring(full_text, start + 1, end - start),
    )
    cleaned_df = marked_df.withColumn(
        text,
        F.when(F.size(spans) > 0, F.array_join(clean_segments, "")).otherwise(
            full_text
        ),
    ).drop(overlap_col)
    return drop_contaminated(cleaned_df, benchmark_df, text=text, window=window)


def _scan_for_overlap(broadcast_index, text: str, *previous_overlap: Column) -> Column:
    return map_text_chunks(
        lambda *columns: broadcast_index.value.scan(*columns),
        OVERLAP_SCHEMA,
        text,
        *previous_overlap,
    )


def _split_benchmark(benchmark_df: DataFrame) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more chunks whose indexes exceed the broadcast limit by at most one item."""
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text").isNotNull()
    )
    n_words = F.regexp_count("text", F.lit(_WORD))
    n_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    items_df = items_df.withColumn(
        "size", (n_words.cast("long") + 1) * _BYTES_PER_WORD + n_bytes
    )
    max_chunk_bytes = max(
        get_broadcast_limit(benchmark_df.sparkSession), _LEAST_PORTION_BYTES
    )
    total_bytes = items_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= max_chunk_bytes:
        yield items_df.toArrow()
        return
    items_df = stage(add_running_total(items_df, ["item_id", "text"], "size", "before"))
    for chunk_start in range(0, total_bytes, max_chunk_bytes):
        chunk = items_df.filter(
            F.col("before").between(chunk_start, chunk_start + max_chunk_bytes - 1)
        ).toArrow()
        if len(chunk):
            yield chunk


def _build_overlap_column(
    words: Words, match_lengths: np.ndarray, item_ids: list[list[str]]
) -> pa.Array:
    """Build the overlap struct column from the length, in words, of the match starting at each word."""
    starts = np.flatnonzero(match_lengths)
    starts, ends = merge_spans(starts, starts + match_lengths[starts])
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    continuation_offsets = np.flatnonzero(~mark_code_point_starts(words.content))

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_start = to_char_offsets(words.text_offsets[rows])
    spans = struct_column(
        first_word=starts - words.offsets[rows],
        n_words=ends - starts,
        start=to_char_offsets(words.starts[starts]) - text_start,
        end=to_char_offsets(words.ends[ends - 1]) - text_start,
    )
    return struct_column(
        n_words=words.counts,
        n_hit=np.bincount(rows, ends - starts, len(item_ids)).astype(np.int64),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        spans=list_column(spans, np.searchsorted(starts, words.offsets)),
    )
