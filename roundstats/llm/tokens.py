"""Tokenize text columns using a tokenizer file from the `tokenizers` library.

Token ids are serialized as binary values of little-endian uint32, which Spark can copy in bulk.

Most words in a corpus repeat, and common tokenizers never merge across words. Texts are therefore
split into pieces at word boundaries, and only pieces missing from the worker's cache are tokenized.
The ids match those of the unsplit text. Tokenizers that do merge across words receive whole texts.

Each worker's cache persists across jobs. It is stored in two Arrow arrays, which use a fraction of
the memory of the equivalent Python objects.
"""

import functools
import itertools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roundstats.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    struct_column,
)
from roundstats.llm.tasks import map_text_chunks
from roundstats.llm.words import mark_matching_bytes

ID_TYPE = np.dtype("<u4")

_REMEMBERED_PIECES = 680_000
_LONGEST_REMEMBERED_BYTES = 48
_PIECES_PER_CALL = 256

# Space markers used by byte-level and SentencePiece vocabularies.
_BLANKS = ("Ġ", "▁")
_ASCII_LETTERS = bytes(code for code in range(128) if chr(code).isalpha())
# Leading bytes of UTF-8 characters that cannot be whitespace.
_VISIBLE = bytes({*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3})
# Every sequence of three probes is encoded both whole and split, to check that splitting is safe for a tokenizer.
_PROBES = (
    "the",
    "It's",
    "é",
    "12",
    ".",
    ",",
    "!?",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u0301",
    "語",
)


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer settings: the file path, the EOS token id, and whether to treat special tokens as plain text."""

    path: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def named(cls, file: str, end_id: int, folder: str | None = None) -> "Tokenization":
        """Create settings for a file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), end_id)


def tokenize_text(text: Column | str, tokenization: Tokenization) -> Column:
    """Return the token ids of each text followed by the EOS id. Null or empty text yields only the EOS id."""
    broadcast_json = _broadcast_tokenizer_definition(tokenization)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = _get_encoder(
            broadcast_json.value, tokenization.specials_as_text
        ).encode(texts)
        return binary_column(
            np.insert(ids, offsets[1:], tokenization.end_id),
            offsets + np.arange(len(offsets)),
        )

    return map_text_chunks(encode, "binary", text)


def tokenize_with_loss_mask(
    text: Column | str, loss_spans: Column | str, tokenization: Tokenization
) -> Column:
    """Return a struct of `ids` and a `loss_mask` with one byte per token, set to 1 inside `loss_spans`.

    Spans are sorted, non-overlapping structs of `start` and `end` in code points; null means no spans.
    Tokens never cross a span boundary. The EOS token counts toward the loss if the text has any span.
    """
    broadcast_json = _broadcast_tokenizer_definition(tokenization)

    def encode(texts: pa.Array, spans: pa.Array) -> pa.Array:
        segments, loss_flags, segment_counts = [], [], []
        for row_text, row_spans in zip(
            texts.fill_null("").to_pylist(), spans.to_pylist()
        ):
            boundaries = [
                0,
                *(
                    span[field]
                    for span in row_spans or ()
                    for field in ("start", "end")
                ),
                len(row_text),
            ]
            segments += [
                row_text[start:end] for start, end in itertools.pairwise(boundaries)
            ]
            loss_flags += [i % 2 for i in range(len(boundaries) - 1)]
            segment_counts.append(len(boundaries) - 1)
        ids, segment_offsets = _get_encoder(
            broadcast_json.value, tokenization.specials_as_text
        ).encode(pa.array(segments))
        offsets = segment_offsets[lengths_to_offsets(segment_counts)]
        mask = np.repeat(np.array(loss_flags, np.uint8), np.diff(segment_offsets))
        offsets_with_eos = offsets + np.arange(len(offsets))
        return struct_column(
            ids=binary_column(
                np.insert(ids, offsets[1:], tokenization.end_id), offsets_with_eos
            ),
            loss_mask=binary_column(
                np.insert(mask, offsets[1:], np.array(segment_counts) > 1),
                offsets_with_eos,
            ),
        )

    return map_text_chunks(encode, "ids binary, loss_mask binary", text, loss_spans)


def count_token_ids(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


def _broadcast_tokenizer_definition(tokenization: Tokenization):
    """Broadcast the tokenizer JSON so executors need no local copy. Its size depends only on the vocabulary."""
    return SparkSession.active().sparkContext.broadcast(
        Path(tokenization.path).read_text(encoding="utf-8")
    )


class Encoder:
    """Caching, single-process encoder for text columns, built from the contents of a tokenizer file."""

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._known_pieces = self._known_ids = pa.array([], pa.binary())
        # Tokenizers mark word boundaries on either the last or the first token of a word.
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._marks_word[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_BLANKS)
            )
        self._may_cut = self._allows_cuts()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._may_cut
            else np.unique(offsets)
        )
        pieces = binary_column(data, boundaries).dictionary_encode()
        ids, piece_offsets = get_bytes_and_offsets(
            self._recall(pieces.dictionary).cast(pa.large_binary()).take(pieces.indices)
        )
        return (
            ids.view(ID_TYPE),
            piece_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces in the cache, tokenizing and caching any misses."""
        # This argument order builds the hash table on the chunk's pieces rather than on the whole cache.
        match_indices = pc.index_in(self._known_pieces, pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = self._known_ids.filter(match_indices.is_valid())
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        new_ids = self._ask(new_pieces)
        self._remember(new_pieces, new_ids)
        return _concat_and_reorder([cached_ids, new_ids], [hit_indices, miss_indices])

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(pieces).to_numpy() <= _LONGEST_REMEMBERED_BYTES
        )[:_REMEMBERED_PIECES]
        if len(cacheable):
            # Frequent words tend to be cached early, so evict the newest entries first.
            n_retained = _REMEMBERED_PIECES - len(cacheable)
            self._known_pieces = pa.concat_arrays(
                [self._known_pieces[:n_retained], pieces.take(cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids[:n_retained], ids.take(cacheable)]
            )

    def _ask(self, pieces: pa.Array) -> pa.Array:
        """Run the underlying tokenizer in batches and return the token ids of each piece."""
        texts = np.array(
            [
                piece.decode(errors="replace")
                for piece in pieces.to_numpy(zero_copy_only=False)
            ],
            object,
        )
        is_word = np.array(
            [text[0] == " " and text[1:].isalpha() for text in texts], bool
        )
        encoded = [pa.array([], pa.binary())]
        index_groups = [np.flatnonzero(is_word), np.flatnonzero(~is_word)]
        for encode, indices in zip((self._in_one_text, self._one_by_one), index_groups):
            for start in range(0, len(indices), _PIECES_PER_CALL):
                encoded.append(
                    binary_column(
                        *encode(
                            texts[indices[start : start + _PIECES_PER_CALL]].tolist()
                        )
                    )
                )
        return _concat_and_reorder(encoded, index_groups)

    def _one_by_one(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(pieces) + 1)
        )
        return np.array(encoding.ids, ID_TYPE), offsets

    def _in_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as one string for speed, falling back unless each has exactly one boundary marker."""
        [encoding] = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        marker_indices = np.flatnonzero(self._marks_word[ids])
        offsets = (
            np.append(0, marker_indices + 1)
            if self._word_end
            else np.append(marker_indices, len(ids))
        )
        is_aligned = (
            len(marker_indices) == len(words)
            and offsets[0] == 0
            and offsets[-1] == len(ids)
        )
        return (
            (ids, offsets) if is_aligned and self._may_cut else self._one_by_one(words)
        )

    def _allows_cuts(self) -> bool:
        added_token_probes = [
            f"a  {token.content}  a"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "".join(
            [*map("".join, itertools.product(_PROBES, repeat=3)), *added_token_probes]
        )
        data, offsets = get_bytes_and_offsets(pa.array([probe]))
        pieces = (
            binary_column(data, _find_word_boundaries(data, offsets))
            .cast(pa.string())
            .to_pylist()
        )
        return (
            self._one_by_one(pieces)[0].tolist()
            == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str, specials_as_text: bool) -> Encoder:
    """Return this process's encoder. Spark reuses Python workers, so its cache is shared across tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, specials_as_text)


def _concat_and_reorder(arrays: list[pa.Array], places: list[np.ndarray]) -> pa.Array:
    """Concatenate arrays and move each value to its target index in `places`."""
    return pa.concat_arrays(arrays).take(np.argsort(np.concatenate(places)))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: at text boundaries, at a space or newline before a word, and at punctuation after one."""
    raw = data.tobytes()
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[:-2] = (
        mark_matching_bytes(raw, b" \n")[:-1] & mark_matching_bytes(raw, _VISIBLE)[1:]
    )
    # Trailing whitespace does not start a word, regardless of how the next text begins.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (
        mark_matching_bytes(raw, _ASCII_LETTERS)[:-1]
        & mark_matching_bytes(raw, b".,;:!?")[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
