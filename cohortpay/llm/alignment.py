"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP = -1


def align(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the best local alignment of each row of ``items`` with the corresponding row of ``passages``.

    Returns the scores and the start (inclusive) and end (exclusive) word offsets in each passage.
    Rows may be padded with values that do not occur in the other array.

    Each dynamic programming cell packs ``score * scale + start``, so taking a maximum also propagates
    the start offset. Gaps within a matrix row are computed as a cumulative maximum, so only one
    vectorised iteration is needed per item word.
    """
    num_pairs, width = passages.shape
    scale, col_idx = width + 1, np.arange(width + 1)
    gap_penalties = GAP * scale * col_idx
    pair_idx = np.arange(num_pairs)
    cells = np.tile(col_idx, (num_pairs, 1))
    best = np.zeros(num_pairs, np.int64)
    end = np.zeros(num_pairs, np.int64)
    for word in items.T:
        diagonal = cells[:, :-1] + np.where(
            passages == word[:, None], MATCH_SCORE * scale, MISMATCH_SCORE * scale
        )
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + GAP * scale), col_idx[1:]
        )
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        max_col = (cells >= cells.max(axis=1, keepdims=True) // scale * scale).argmax(
            axis=1
        )
        improved = cells[pair_idx, max_col] // scale > best // scale
        best = np.where(improved, cells[pair_idx, max_col], best)
        end = np.where(improved, max_col, end)
    return best // scale, best % scale, end
