"""Group subtrees into bundles that are grown in the same task and share one copy of their rows.

Row overlap is estimated from a sample. This only affects task placement, never the fitted trees.
"""

from __future__ import annotations

import numpy as np


def bundle_subtrees(
    subtree_ids: np.ndarray, weights: np.ndarray, max_rows: float, max_weight: float
) -> np.ndarray:
    """Return the zero-based bundle ID of each subtree.

    ``subtree_ids`` holds the subtree ID, or -1, for each sampled row and tree. Each bundle greedily adds the
    subtree with the highest row overlap until it would exceed ``max_rows`` sampled rows or ``max_weight``.
    """
    order = subtree_ids.argsort(axis=None)
    offsets = subtree_ids.ravel()[order].searchsorted(np.arange(len(weights) + 1))
    sizes = np.diff(offsets)
    bundle_ids = np.full(len(weights), -1, np.int32)
    bundle_id = 0
    for subtree in np.argsort(-weights, kind="stable"):
        if bundle_ids[subtree] >= 0:
            continue
        in_bundle = np.zeros(len(subtree_ids), bool)
        uncovered = sizes.copy()
        candidates = np.empty(0, int)
        rows_left, weight_left = max_rows, max_weight
        while True:
            bundle_ids[subtree] = bundle_id
            # Count one extra row to account for rows of the subtree that the sample missed.
            rows_left = rows_left - uncovered[subtree] - 1
            weight_left = weight_left - weights[subtree]
            row_indices = (
                order[offsets[subtree] : offsets[subtree + 1]] // subtree_ids.shape[1]
            )
            new_row_subtrees = subtree_ids[row_indices[~in_bundle[row_indices]]]
            in_bundle[row_indices] = True
            overlapping, overlap_counts = np.unique(
                new_row_subtrees[new_row_subtrees >= 0], return_counts=True
            )
            candidates = np.concatenate(
                [candidates, overlapping[uncovered[overlapping] == sizes[overlapping]]]
            )
            candidates = candidates[bundle_ids[candidates] < 0]
            uncovered[overlapping] -= overlap_counts
            eligible = candidates[
                (uncovered[candidates] < rows_left)
                & (weights[candidates] <= weight_left)
            ]
            if not len(eligible):
                break
            subtree = eligible[np.argmin(uncovered[eligible] / sizes[eligible])]
        bundle_id += 1
    return bundle_ids


def assign_tasks(costs: np.ndarray, num_tasks: int) -> np.ndarray:
    """Return a task ID per item, assigning items in descending order of cost to the least-loaded task."""
    loads = np.zeros(num_tasks)
    task_ids = np.empty(len(costs), np.int32)
    for item in np.argsort(-costs, kind="stable"):
        task_ids[item] = loads.argmin()
        loads[task_ids[item]] += costs[item]
    return task_ids
