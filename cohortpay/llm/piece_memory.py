"""Per-worker cache of token ids for text pieces, stored in flat arrays for vectorised batch lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortpay.llm.ragged import from_binary, lengths_to_offsets, concat_ranges, mix64

POSITION_BITS = 32
POSITION_MASK = np.uint64((1 << POSITION_BITS) - 1)
# Overhead per piece, excluding its text and ids: two offsets, a hit count and an index entry.
ENTRY_BYTES = 20


class PieceCache:
    """Hash-indexed cache of token ids. Hits are verified by value, so a collision only causes a cache miss."""

    def __init__(self) -> None:
        self._clear()

    @property
    def nbytes(self) -> int:
        arrays = (
            self._pieces,
            self._ids,
            self._offsets,
            self._times_found,
            self._index,
        )
        return sum(array.nbytes for array in arrays)

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache position of each of the distinct ``pieces``, or -1 on a miss."""
        positions = np.full(len(pieces), -1)
        if len(self._index):
            queries = _build_index_entries(pieces, 0)
            candidates = self._index.take(
                np.searchsorted(self._index, queries & ~POSITION_MASK), mode="clip"
            )
            positions[queries & POSITION_MASK] = candidates & POSITION_MASK
            positions[
                pc.not_equal(self._pieces.take(positions), pieces).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
            self._times_found[positions[positions >= 0]] += 1
        return positions

    def add(self, pieces: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Cache ``pieces`` and return their positions. ``lengths`` gives the number of ``ids`` per piece."""
        first_position = len(self._pieces)
        self._index = np.append(
            self._index, _build_index_entries(pieces, first_position)
        )
        # A stable sort only has to merge the two sorted runs.
        self._index.sort(kind="stable")
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.cumsum(lengths, dtype=np.int32)
        )
        self._ids = np.append(self._ids, ids)
        self._times_found = np.pad(self._times_found, (0, len(pieces)))
        return first_position + np.arange(len(pieces))

    def ids_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the pieces at ``positions``, and each piece's offset into them."""
        starts = self._offsets[positions]
        lengths = self._offsets[1:][positions] - starts
        return self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def shrink(self, max_bytes: int) -> None:
        """Evict the least frequently used pieces, oldest first on ties, to fit within ``max_bytes``.

        This invalidates existing positions. Hit counts are halved so that entries from earlier sources
        eventually age out.
        """
        sizes = pc.binary_length(
            self._pieces
        ).to_numpy() + self._ids.itemsize * np.diff(self._offsets)
        ranked = np.argsort(self._times_found, kind="stable")[::-1]
        retained = np.sort(ranked[np.cumsum(sizes[ranked] + ENTRY_BYTES) <= max_bytes])
        pieces = self._pieces.take(retained)
        hit_counts = self._times_found[retained]
        ids, offsets = self.ids_at(retained)
        self._clear()
        self.add(pieces, ids, np.diff(offsets))
        self._times_found = hit_counts / 2

    def _clear(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int32)
        self._times_found, self._index = np.empty(0, np.float32), np.empty(0, np.uint64)


def _build_index_entries(pieces: pa.Array, first_position: int) -> np.ndarray:
    """Return sorted entries packing each piece's position with a hash of its first, middle and last 8 bytes."""
    data, offsets = from_binary(pieces, np.uint8)
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.diff(offsets)
    last_window = np.maximum(0, lengths - 8)
    unused_bits = 8 * np.maximum(0, 8 - lengths).view(np.uint64)
    hashes = lengths.view(np.uint64)
    for window_start in (0, last_window // 2, last_window):
        hashes = mix64(hashes + (windows[offsets[:-1] + window_start] << unused_bits))
    return np.sort(
        hashes & ~POSITION_MASK
        | np.arange(first_position, first_position + len(pieces), dtype=np.uint64)
    )
