"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block stores its minimum and the deltas from it, bit-packed at
the width needed for a chosen percentile of the deltas. The high bits of larger deltas are exceptions.

The encoding is little-endian: the value count (4 bytes), the byte offset of each block (4 bytes each),
then the blocks. Each block contains:

- a header: the minimum (4 bytes), bit width, exception count and bytes per exception's high bits;
- one bit plane per bit of the width, lowest first, holding that bit of all 128 deltas (16 bytes);
- the position of each exception (1 byte each), followed by the high bits of each exception.
"""

from __future__ import annotations

import math

import numpy as np

from cohortpay.llm.ragged import bit_length, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
VALUE_DTYPE = np.dtype("<u4")
HEADER_DTYPE = np.dtype(
    [
        ("minimum", VALUE_DTYPE),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("high_bytes", "u1"),
    ]
)
HEAD, PLANES, POSITIONS, HIGHS = range(4)


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode ``values`` as PFOR blocks, padding the final block with the last value."""
    padded = np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
    blocks = padded.astype(VALUE_DTYPE).reshape(-1, BLOCK_SIZE)
    ordered = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = ordered[:, 0]
    headers["width"] = bit_length(
        ordered[:, max(1, math.ceil(BLOCK_SIZE * percentile / 100)) - 1] - ordered[:, 0]
    )
    deltas = blocks - ordered[:, :1]
    widths = headers["width"][:, None]
    high_bits = deltas >> widths
    block_idx, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["high_bytes"] = (bit_length(high_bits.max(axis=1)) + 7) // 8

    planes = np.empty((len(blocks), widths.max(initial=0), PLANE_BYTES), np.uint8)
    octets = [
        (deltas >> shift).astype(np.uint8) for shift in range(0, planes.shape[1], 8)
    ]
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(octets[bit // 8] & (1 << bit % 8)).reshape(
            -1, PLANE_BYTES
        )
    high_octets = (
        high_bits[block_idx, positions]
        .astype(VALUE_DTYPE)
        .view(np.uint8)
        .reshape(-1, VALUE_DTYPE.itemsize)
    )

    sizes, section = _compute_block_layout(headers)
    body = np.empty(len(section), np.uint8)
    body[section == HEAD] = headers.view(np.uint8)
    body[section == PLANES] = planes[np.arange(planes.shape[1]) < widths].ravel()
    body[section == POSITIONS] = positions
    body[section == HIGHS] = high_octets[
        np.arange(VALUE_DTYPE.itemsize) < headers["high_bytes"][block_idx, None]
    ]
    starts = VALUE_DTYPE.itemsize * (1 + len(blocks)) + lengths_to_offsets(sizes)[:-1]
    return np.append(len(values), starts).astype(VALUE_DTYPE).tobytes() + body.tobytes()


def decode(encoded: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    count = int(np.frombuffer(encoded, VALUE_DTYPE, 1)[0])
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.empty(0, VALUE_DTYPE)
    block_offsets = np.frombuffer(
        encoded, VALUE_DTYPE, -(-count // BLOCK_SIZE), VALUE_DTYPE.itemsize
    )
    starts = block_offsets[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)].astype(
        np.int64
    )
    data = np.frombuffer(encoded, np.uint8)
    headers = data[
        concat_ranges(starts, np.full(len(starts), HEADER_DTYPE.itemsize))
    ].view(HEADER_DTYPE)
    _, section = _compute_block_layout(headers)
    body = data[starts[0] : starts[0] + len(section)]
    widths = headers["width"]

    planes = np.zeros((len(headers), widths.max(), PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < widths[:, None]] = body[
        section == PLANES
    ].reshape(-1, PLANE_BYTES)
    values = np.zeros(len(headers) * BLOCK_SIZE, VALUE_DTYPE)
    for shift in range(0, planes.shape[1], 8):
        octet = np.zeros(len(values), np.uint8)
        for bit in range(shift, min(shift + 8, planes.shape[1])):
            octet |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
        values |= octet.astype(VALUE_DTYPE) << shift

    block_idx = np.repeat(np.arange(len(headers)), headers["exceptions"])
    high_octets = np.zeros((len(block_idx), VALUE_DTYPE.itemsize), np.uint8)
    high_octets[
        np.arange(VALUE_DTYPE.itemsize) < headers["high_bytes"][block_idx, None]
    ] = body[section == HIGHS]
    values[block_idx * BLOCK_SIZE + body[section == POSITIONS]] |= (
        high_octets.view(VALUE_DTYPE).ravel() << widths[block_idx]
    )
    values += np.repeat(headers["minimum"], BLOCK_SIZE)
    return values[start % BLOCK_SIZE :][: stop - start]


def _compute_block_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each block in bytes, and the section that each byte belongs to."""
    width, exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
    )
    header_sizes = np.full(len(headers), HEADER_DTYPE.itemsize)
    sizes = np.column_stack(
        [header_sizes, width * PLANE_BYTES, exceptions, exceptions * high_bytes]
    )
    sections = np.tile(
        np.array([HEAD, PLANES, POSITIONS, HIGHS], np.uint8), len(headers)
    )
    return sizes.sum(axis=1), np.repeat(sections, sizes.ravel())
