"""Shingle sets and their parity sketches.

Each shingle is XOR-ed into one position of a sketch. Shingles common to two sets cancel out, so the
Hamming distance between their sketches is at most the size of their symmetric difference. Join sketches
use a 64-bit word per position, so unrelated sets rarely collide. Pairwise comparison uses one bit.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortpay.llm import ragged
from cohortpay.llm.words import TokenizedTexts, grams

# The low bits of a signature encode its size band.
NUM_BANDS = 64
MIN_BAND = 3
# Oversize sketches by this factor relative to the pigeonhole bound, so frequent signatures can be dropped.
SKETCH_SLACK = 1.5
BITS_PER_SHINGLE = 6


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, stored as sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle each text. Texts under ``width`` words yield one shingle, or none if they have no words."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        padding = np.where(words.lengths > 0, np.maximum(0, width - words.lengths), 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        hashes, _ = grams(
            padded, ragged.lengths_to_offsets(words.lengths + padding), width
        )
        offsets = ragged.lengths_to_offsets(
            np.maximum(0, words.lengths + padding - width + 1)
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_distinct = ragged.is_run_start(ragged.parent_indices(offsets), hashes)
        return cls(hashes[is_distinct], ragged.lengths_to_offsets(is_distinct)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]


@dataclass(frozen=True)
class Sketches:
    """Parity sketches of shingle sets, one per size band in which a set could have a match.

    A signature encodes a band, a position and the word at that position. Two matching sets share more
    signatures than either one's ``spare`` count, so each can drop that many (prefix filtering), provided
    all sets use the same global ordering.
    """

    rows: np.ndarray
    bands: np.ndarray
    spare: np.ndarray
    signatures: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, threshold_pct: int) -> Sketches:
        """Build the sketches. Band ``b`` covers sizes up to ``2 ** b``; pairs join in the larger set's band."""
        first_band = _size_band(sets.sizes)
        last_band = _size_band(sets.sizes * 100 // threshold_pct)
        band_counts = np.where(sets.sizes > 0, last_band - first_band + 1, 0)
        rows = np.repeat(np.arange(len(first_band)), band_counts)
        bands = ragged.concat_ranges(first_band, band_counts)
        sizes = sets.sizes[rows]
        min_signatures = _max_symmetric_difference(sizes, threshold_pct) + 1
        sketch_sizes = (
            SKETCH_SLACK * _max_symmetric_difference(1 << bands, threshold_pct)
        ).astype(np.int64) + 2

        hashes = sets.hashes[ragged.concat_ranges(sets.offsets[rows], sizes)]
        sketch_idx = np.repeat(np.arange(len(rows)), sizes)
        positions = ragged.assign_buckets(hashes, sketch_sizes[sketch_idx])
        run_starts = ragged.run_offsets(sketch_idx, positions)[:-1]
        words = np.bitwise_xor.reduceat(ragged.mix64(hashes), run_starts)
        sketch_idx, positions = sketch_idx[run_starts], positions[run_starts]

        # Empty positions yield the most frequent signatures, so use them only to reach the minimum count.
        offsets = ragged.run_offsets(sketch_idx)
        pad_counts = np.maximum(0, min_signatures - np.diff(offsets))
        empty_positions = [
            np.setdiff1d(
                np.arange(sketch_sizes[i]), positions[offsets[i] : offsets[i + 1]]
            )[: pad_counts[i]]
            for i in np.flatnonzero(pad_counts)
        ]
        if empty_positions:
            pad_idx = np.repeat(offsets[1:], pad_counts)
            positions, words = np.insert(
                positions, pad_idx, np.concatenate(empty_positions)
            ), np.insert(words, pad_idx, 0)
        counts = np.diff(offsets) + pad_counts
        mixed = ragged.mix64(words + ragged.mix64(positions.view(np.uint64) + 1)).view(
            np.int64
        )
        signatures = mixed & -NUM_BANDS | np.repeat(bands, counts)
        return cls(
            rows,
            bands,
            counts - min_signatures,
            signatures,
            ragged.lengths_to_offsets(counts),
        )


def find_spanning_links(
    sets: ShingleSets, components: np.ndarray, threshold_pct: int
) -> list[tuple[int, int]]:
    """Return verified links that give the same connected components as the full similarity graph.

    Sets with the same label in ``components`` are already connected. Other pairs are prefiltered by the
    Hamming distance of their bit sketches, and only the remaining candidates get an exact Jaccard check.
    """
    sizes = sets.sizes
    bit_sketches = build_bit_sketches(sets)
    components = components.copy()
    links = []
    for row in range(1, len(sizes)):
        candidates = np.flatnonzero(components[:row] != components[row])
        distances = np.bitwise_count(bit_sketches[candidates] ^ bit_sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        may_match = distances * (100 + threshold_pct) <= (
            sizes[candidates] + sizes[row]
        ) * (100 - threshold_pct)
        candidates = candidates[may_match][
            np.argsort(distances[may_match], kind="stable")
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = len(
                np.intersect1d(sets[row], sets[candidate], assume_unique=True)
            )
            if 100 * overlap >= threshold_pct * (
                sizes[row] + sizes[candidate] - overlap
            ):
                links.append((row, candidate))
                components[components == components[row]] = components[candidate]
                candidates = candidates[components[candidates] != components[row]]
    return links


def build_bit_sketches(sets: ShingleSets) -> np.ndarray:
    """Return one fixed-width bit vector per set, packed into 64-bit words. Each shingle flips one bit."""
    num_words = BITS_PER_SHINGLE * int(sets.sizes.max(initial=0)) // 64 + 1
    sketches = np.zeros(len(sets.sizes) * num_words, np.uint64)
    word_idx = ragged.parent_indices(sets.offsets) * num_words + ragged.assign_buckets(
        sets.hashes, num_words
    )
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (sets.hashes & np.uint64(63)))
    return sketches.reshape(-1, num_words)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(MIN_BAND, ragged.bit_length(np.maximum(sizes - 1, 0)))


def _max_symmetric_difference(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the largest symmetric difference that still meets the Jaccard threshold, for each set size."""
    return sizes * (100 - threshold_pct) // threshold_pct
