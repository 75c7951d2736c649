"""Helpers for ragged arrays (flat values plus offsets) and their serialisation to Spark binary columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

VARINT_BITS = 7
CONTINUATION_BIT = 1 << VARINT_BITS


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers, returning the sorted values and their original indices.

    Sorting keys that pack each value's high bits with its index is much faster than ``argsort``.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 64)
    packed = values.view(np.uint64) >> dropped_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        exact_order = np.argsort(sorted_values, kind="stable")
        return sorted_values[exact_order], order[exact_order]
    return sorted_values, order


def bit_length(values: np.ndarray) -> np.ndarray:
    """Return the bit length of each integer. Valid for values from 0 to 2**53."""
    return np.frexp(np.asarray(values, np.float64))[1].astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values.copy()
    shifted = np.empty_like(values)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        mixed ^= np.right_shift(mixed, shift, out=shifted)
        mixed *= np.uint64(multiplier)
    return mixed


def assign_buckets(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``num_buckets`` buckets, preserving their sort order."""
    return ((hashes >> 32) * np.asarray(num_buckets, np.uint64) >> 32).view(np.int64)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each list to bytes. Spark copies binary values in bulk but converts arrays per element."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``to_binary``, but encode non-negative, mostly small integers as varints (7 bits per byte)."""
    sizes = np.maximum(1, -(-bit_length(values) // VARINT_BITS))
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values >= CONTINUATION_BIT
        data[positions] = values % CONTINUATION_BIT + has_more * CONTINUATION_BIT
        values = values[has_more] >> VARINT_BITS
        positions = positions[has_more] + 1
    return to_binary(data, byte_offsets[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a ``to_varints`` column into a single flat array of integers."""
    data, _ = from_binary(column, np.uint8)
    last_byte_idx = np.flatnonzero(data < CONTINUATION_BIT)
    values = data[last_byte_idx].astype(np.int64)
    sizes = np.diff(last_byte_idx, prepend=-1)
    for i in range(1, sizes.max(initial=1)):
        pending = np.flatnonzero(sizes > i)
        values[pending] = (
            values[pending] << VARINT_BITS
            | data[last_byte_idx[pending] - i] % CONTINUATION_BIT
        )
    return values
