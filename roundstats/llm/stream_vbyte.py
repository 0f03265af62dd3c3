"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored in a separate control stream.

See Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression" (2018). Each
integer takes one to four little-endian data bytes. A control byte stores `length - 1` for four
integers in two bits each, starting from the least significant bits. It indexes a lookup table that
marks which of those integers' 16 bytes are stored, so encoding and decoding are fully vectorized.

Each row is zero-padded to a multiple of four integers so that it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from roundstats.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

_LENGTH_TABLE = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1
_DATA_BYTES_TABLE = _LENGTH_TABLE.sum(axis=1).astype(np.uint8)
_STORED_BYTE_MASK = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)


def count_control_bytes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes per row, given the number of values in each row."""
    return (counts.astype(np.int64) + 3) // 4


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row and return its control bytes and data bytes."""
    counts = np.diff(offsets)
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], -counts % 4), 0
    )
    length_codes = sum(
        (padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )
    control_offsets = lengths_to_offsets(count_control_bytes(counts))
    data_offsets = lengths_to_offsets(
        row_sums(_DATA_BYTES_TABLE.take(control), control_offsets)
    )
    return binary_column(control, control_offsets), binary_column(data, data_offsets)


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode consecutive rows into a flat array, given both streams and the number of values in each row."""
    counts = counts.astype(np.int64)
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))] = data
    padding_indices = concat_ranges(
        4 * lengths_to_offsets(count_control_bytes(counts))[:-1] + counts, -counts % 4
    )
    return np.delete(padded.view("<u4"), padding_indices)
