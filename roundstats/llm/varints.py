"""LEB128 varint encoding for rows of integers: 7 bits per byte, low bits first, with a continuation bit on top."""

import numpy as np
import pyarrow as pa

from roundstats.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    struct_column,
)

SORTED_KEYS_TYPE = "struct<low: binary, gaps: binary>"

_LOW_BYTES = 3


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of non-negative integers as one binary value."""
    values = values.astype(np.uint64)
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    write_indices = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[write_indices] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        write_indices = write_indices[has_more] + 1
    return binary_column(data, byte_offsets[offsets])


def unpack(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` back into values and row offsets."""
    data, byte_offsets = get_bytes_and_offsets(column)
    last_byte_indices = np.flatnonzero(data <= 0x7F)
    byte_lengths = np.diff(last_byte_indices, prepend=-1).astype(np.uint8)
    values = data[last_byte_indices].astype(np.uint64)
    for lookback in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > lookback)
        values[pending] = (
            values[pending] << 7 | data[last_byte_indices[pending] - lookback] & 0x7F
        )
    return values, np.searchsorted(last_byte_indices, byte_offsets)


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-empty rows of ascending hashes as `SORTED_KEYS_TYPE` structs.

    The low bytes are effectively random and are stored as is. The high bits are delta-encoded to save space.
    """
    high_bits = values >> (8 * _LOW_BYTES)
    deltas = np.diff(high_bits, prepend=high_bits[:1])
    deltas[offsets[:-1]] = high_bits[offsets[:-1]]
    low_bytes = np.column_stack(
        [(values >> (8 * i)).astype(np.uint8) for i in range(_LOW_BYTES)]
    )
    return struct_column(
        low=binary_column(low_bytes.ravel(), offsets * _LOW_BYTES),
        gaps=pack(deltas, offsets),
    )


def unpack_ascending(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    low_bytes, packed_deltas = column.flatten()
    deltas, offsets = unpack(packed_deltas)
    values = np.cumsum(deltas)
    values -= np.repeat(values[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets))
    for byte_values in (
        get_bytes_and_offsets(low_bytes)[0].reshape(-1, _LOW_BYTES).T[::-1]
    ):
        values <<= 8
        values |= byte_values
    return values, offsets
