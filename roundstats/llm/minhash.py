"""Shingle sets, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012). Signatures are compared one batch of hashes at a time. After each batch,
a pair is pruned if the posterior probability that it meets the threshold is negligible.
"""

import functools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from roundstats.llm.arrays import (
    get_bytes_and_offsets,
    lookup_sorted,
    lengths_to_offsets,
    row_sums,
    mark_run_starts,
    struct_column,
)
from roundstats.llm.words import Words, mix_bits, window_hashes

SIGNATURE_TYPE = np.dtype("<u2")
SKETCH_SCHEMA = "n_shingles long, set_key binary, signature binary"

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """The similarity threshold and false negative bound for near-duplicate detection.

    A pair whose Jaccard similarity equals `threshold` is missed with probability at most `miss_probability`,
    split evenly between LSH banding and pruning. More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-5
    n_hashes: int = 256
    batch_hashes: int = 32

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the miss probability in (0, 1)."
            )
        if (
            min(self.shingle_words, self.batch_hashes) < 1
            or self.n_hashes % self.batch_hashes
        ):
            raise ValueError(
                "Shingles and batches must not be empty, and the batches must divide the signature."
            )

    @functools.cached_property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and hashes per band, using the widest bands that meet the false negative bound."""
        for band_width in range(self.n_hashes, 0, -1):
            for n_bands in range(1, self.n_hashes // band_width + 1):
                if (
                    1 - self.threshold**band_width
                ) ** n_bands <= self.miss_probability / 2:
                    return n_bands, band_width
        raise ValueError(
            "The signature is too short for this threshold and miss probability."
        )

    @functools.cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching hashes a pair needs after each batch to remain a candidate.

        With a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above t is the probability of at most m successes in n + 1 trials at rate t.
        A pair with similarity exactly t has m or fewer matches with at most 1 / (1 - t) times that probability.
        """
        threshold = self.threshold
        n_batches = self.n_hashes // self.batch_hashes
        posterior_cutoff = self.miss_probability / 2 / n_batches * (1 - threshold)
        min_matches = []
        for n in range(self.batch_hashes, self.n_hashes + 1, self.batch_hashes):
            posterior = np.cumsum(
                [
                    math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                    for m in range(n)
                ]
            )
            min_matches.append(
                int(np.searchsorted(posterior, posterior_cutoff, "right"))
            )
        return min_matches

    def reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Return whether `numerator / denominator` meets the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return numerator * ratio.denominator >= denominator * ratio.numerator


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with fewer than `shingle_words` words has a single shingle, and a text with no words has none.
    """
    words = Words(texts, lower=True)
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, n_words in zip(words.offsets.tolist(), words.counts.tolist()):
        if n_words < shingle_words:
            shingle_sets.append(
                window_hashes(word_hashes[start : start + n_words], n_words)[:1]
            )
        else:
            sorted_shingles = np.sort(
                shingles[start : start + n_words - shingle_words + 1]
            )
            shingle_sets.append(sorted_shingles[mark_run_starts(sorted_shingles)])
    return shingle_sets


def sketch(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    """Compute a `SKETCH_SCHEMA` struct for each text. `set_key` is a 128-bit hash of the full shingle set."""
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    permutations = (
        mix_bits(np.arange(1, similarity.n_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.full(
        (len(shingle_sets), similarity.n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for row_mins, shingles in zip(min_hashes, shingle_sets):
        odd_hashes = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row_mins,
                (odd_hashes[start : start + _SHINGLE_BATCH_SIZE] * permutations).min(
                    axis=0
                ),
                out=row_mins,
            )
    # Keep 16 bits of each minimum. Collisions can add false candidates but never cause false negatives.
    signatures = (min_hashes >> 1).astype(SIGNATURE_TYPE)
    return struct_column(
        n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
        set_key=pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            pa.binary(),
        ),
        signature=pa.array(
            [signature.tobytes() for signature in signatures], pa.binary()
        ),
    )


def decode_signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        get_bytes_and_offsets(column)[0].view(SIGNATURE_TYPE).reshape(len(column), -1)
    )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilaritySettings,
) -> np.ndarray:
    """Return the indices of the (`left`, `right`) row pairs that pass the sequential test."""
    remaining = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for batch_index, min_matches in enumerate(similarity.least_matches):
        if not len(remaining):
            break
        batch = signatures[
            :,
            batch_index
            * similarity.batch_hashes : (batch_index + 1)
            * similarity.batch_hashes,
        ]
        matches += (batch[left[remaining]] == batch[right[remaining]]).sum(axis=1)
        remaining = remaining[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return remaining


def meets_jaccard_threshold(
    query_set: np.ndarray,
    candidate_sets: list[np.ndarray],
    similarity: SimilaritySettings,
) -> np.ndarray:
    """Return, for each candidate set, whether its exact Jaccard similarity to `query_set` meets the threshold."""
    candidate_sizes = np.array([len(candidate) for candidate in candidate_sets])
    intersection_sizes = row_sums(
        lookup_sorted(query_set, np.concatenate(candidate_sets))[0],
        lengths_to_offsets(candidate_sizes),
    )
    return similarity.reached(
        intersection_sizes, len(query_set) + candidate_sizes - intersection_sizes
    )
