"""Vectorized word splitting and n-gram hashing."""

import numpy as np
import pyarrow as pa
import xxhash

from roundstats.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)

# Sets of ASCII word separators. Any other character is part of a word.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()
# The odd-valued increment and multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words:
    """The words of a text column, flattened in row order. A null text has no words.

    `offsets` delimit each text's words. Word `i` spans `content[starts[i]:ends[i]]`, and
    `vocabulary[codes[i]]` is its dictionary value, with ASCII letters lowercased if `lower` is set.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        self.content, self.text_offsets = get_bytes_and_offsets(texts)
        raw = self.content.tobytes()
        self.in_word = mark_matching_bytes(
            raw, bytes(set(range(256)) - set(separators))
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        np.logical_and(self.in_word[1:], self.in_word[:-1], out=continues_word[1:-1])
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.in_word > continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        word_bytes = np.frombuffer(
            raw.translate(_LOWERCASE_TABLE if lower else None, separators), np.uint8
        )
        dict_encoded = binary_column(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.codes = dict_encoded.indices.to_numpy()
        self.vocabulary = dict_encoded.dictionary

    def __len__(self) -> int:
        return len(self.codes)

    def texts(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return offsets_to_row_indices(self.offsets)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]


def mark_matching_bytes(raw: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_set`."""
    return np.frombuffer(
        raw.translate(bytes(code in byte_set for code in range(256))), bool
    )


def mark_code_point_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the leading byte of each UTF-8 code point."""
    return (data & 0xC0) != 0x80


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each index. Callers must skip windows that run past the end of a text."""
    windows = hashes + np.uint64(window_size)
    for shift in range(1, min(window_size, len(hashes))):
        windows *= _STEP
        windows[:-shift] += hashes[shift:]
    return mix_bits(windows)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all 64 input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)
