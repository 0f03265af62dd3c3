"""Repetition-based quality filters, computed exactly from a word-level suffix array of each text.

Suffixes that start with the same word sequence are adjacent in the suffix array, forming an interval
whose longest common prefix (LCP) values are at least the sequence length. The deepest LCP interval
containing a suffix gives the longest repeat starting at that position. Repeats that cannot be
extended to the left are maximal, and the union of their spans is the repeated part of the text.
Unlike fixed-size n-gram counts, this detects repeats of any length and at any distance.

Each text is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from roundstats.llm.arrays import (
    list_column,
    merge_spans,
    row_maxima,
    row_sums,
    mark_run_starts,
    struct_column,
)
from roundstats.llm.tasks import map_text_chunks
from roundstats.llm.words import (
    WHITESPACE,
    Words,
    mark_matching_bytes,
    mark_code_point_starts,
)

QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, covered_fraction double, longest_repeat long, repeats array<struct<start: long, end: long>>"
)

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_SHORT_WINDOW = 3
# The suffix sort makes many passes over the data, so keep chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. All lengths are in words.

    The base rules require at least `min_words` words, with at most `max_window_percent` percent of
    them in repeated trigrams. Maximal repeats of `min_repeat` words or more may cover at most
    `max_covered_fraction` of the text, and no repeat may be longer than `max_longest_repeat`.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 10
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 100


def quality(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return the quality metrics and pass/fail flags for a full text as a `QUALITY_SCHEMA` struct.

    Words are split on ASCII whitespace and compared without normalization. Every occurrence of a
    repeat counts, including the first and overlapping ones. `repeats` holds the merged spans as
    zero-based, end-exclusive word positions. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line. A null text is treated as empty: all counts are 0, and it fails `min_words`.
    """
    return map_text_chunks(
        lambda texts: _evaluate_quality(texts, rules),
        QUALITY_SCHEMA,
        text,
        chunk_bytes=_CHUNK_BYTES,
    )


def drop_low_quality(
    df: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Filter to rows whose text meets the rules, preserving all columns. Duplicate rows are kept or dropped together."""
    return df.filter(quality(text, rules)["kept"])


def find_longest_repeats(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each position, the length of the longest sequence starting there that also occurs elsewhere in its row."""
    # Give each row a disjoint alphabet and a unique sentinel so that matches cannot cross row boundaries.
    alphabet_size = int(symbols.max(initial=0)) + 2
    terminated = np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)
    terminated += alphabet_size * np.repeat(
        np.arange(len(offsets) - 1), np.diff(offsets) + 1
    )
    suffixes, ranks = _build_suffix_array(terminated)
    lcp = np.concatenate([[0], _build_lcp_array(suffixes, ranks), [0]])
    repeat_lengths = np.empty(len(terminated), np.int64)
    repeat_lengths[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    return np.delete(repeat_lengths, offsets[1:] + np.arange(len(offsets) - 1))


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes each step (Larsson and Sadakane, 2007).

    Two suffixes have the same `ranks[k]` value if and only if their first 2**k symbols match.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank, ranks = np.zeros(size, np.int32), []
    while len(tied):
        order = np.argsort(keys)
        sorted_suffixes = suffixes[tied][order]
        is_run_start = mark_run_starts(keys[order])
        suffixes[tied] = sorted_suffixes
        rank = rank.copy()
        rank[sorted_suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied = tied[still_tied]
        sorted_suffixes = sorted_suffixes[still_tied]
        keys = (
            rank[sorted_suffixes].astype(np.int64) * size
            + rank[sorted_suffixes + (1 << len(ranks))]
        )
        ranks.append(rank)
    return suffixes, ranks


def _build_lcp_array(suffixes: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Compute the LCP length of each pair of adjacent suffixes by binary lifting, highest bit first."""
    left, right = suffixes[:-1], suffixes[1:]
    pairs, pairs_by_level = np.arange(len(left)), []
    for rank in ranks:
        pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
        pairs_by_level.append(pairs)
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        pairs, rank = pairs_by_level[level], ranks[level]
        match_lengths = lcp[pairs]
        lcp[
            pairs[
                rank[left[pairs] + match_lengths] == rank[right[pairs] + match_lengths]
            ]
        ] += (1 << level)
    return lcp


def _evaluate_quality(texts: pa.Array, rules: QualityRules) -> pa.Array:
    words = Words(texts)
    repeat_lengths = find_longest_repeats(words.codes, words.offsets)
    n_repeat_words, _ = _compute_repeat_coverage(repeat_lengths, words, _SHORT_WINDOW)
    n_covered, spans = _compute_repeat_coverage(repeat_lengths, words, rules.min_repeat)
    covered_fraction = n_covered / np.maximum(words.counts, 1)
    longest = row_maxima(repeat_lengths, words.offsets)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_window_percent * words.counts
    )
    return struct_column(
        n_words=words.counts,
        word_chars=row_sums(
            words.in_word & mark_code_point_starts(words.content), words.text_offsets
        ),
        n_symbols=row_sums(
            mark_matching_bytes(words.content.tobytes(), SYMBOLS), words.text_offsets
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest <= rules.max_longest_repeat),
        covered_fraction=covered_fraction,
        longest_repeat=longest,
        repeats=spans,
    )


def _compute_repeat_coverage(
    repeat_lengths: np.ndarray, words: Words, min_length: int
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's count of words in maximal repeats of at least `min_length`, and their merged spans."""
    is_left_maximal = np.diff(repeat_lengths, prepend=0) >= 0
    starts = np.flatnonzero(is_left_maximal & (repeat_lengths >= max(min_length, 1)))
    starts, ends = merge_spans(starts, starts + repeat_lengths[starts])
    offsets = np.searchsorted(starts, words.offsets)
    row_starts = np.repeat(words.offsets[:-1], np.diff(offsets))
    spans = list_column(
        struct_column(start=starts - row_starts, end=ends - row_starts), offsets
    )
    return row_sums(ends - starts, offsets), spans


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    has_word = (
        pc.binary_length(pc.ascii_trim(lines, WHITESPACE.decode())).to_numpy() > 0
    )
    codes = lines.dictionary_encode().indices.to_numpy()
    keys = np.sort(
        (pc.list_parent_indices(lines_per_text).to_numpy() * len(lines) + codes)[
            has_word
        ]
    )
    return np.bincount(keys[~mark_run_starts(keys)] // len(lines), minlength=len(texts))
