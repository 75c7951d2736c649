"""A bounding-box tree (k-d tree) for pruning distant points in the nearest-neighbour search.

The same structure partitions points into cells in Spark and searches within a cell. Distances are stored
as sums of ``p``-th powers, which preserves their order and avoids taking the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 16
# (point, box) pairs are processed in chunks of this size to bound a task's memory.
PAIRS_AT_ONCE = 16_384


class KnnSearchConfig(NamedTuple):
    """Settings for finding ``k`` neighbours by Minkowski distance of order ``p``.

    With a ``tolerance``, a returned neighbour may be up to ``1 + tolerance`` times as far as the true one.
    """

    k: int
    p: float = 2
    tolerance: float = 0.0

    def powered(self, differences: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return sum(
                np.abs(column) ** self.p for column in np.moveaxis(differences, -1, 0)
            )


class BoxTree(NamedTuple):
    """A complete binary tree in heap order: box ``n`` encloses boxes ``2n`` and ``2n + 1``."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def over(cls, low: np.ndarray, high: np.ndarray) -> BoxTree:
        """Build the tree from a power-of-two number of leaf boxes. An empty box has low +inf and high -inf."""
        lows, highs = [low], [high]
        while len(lows[0]) > 1:
            lows.insert(0, np.minimum(lows[0][::2], lows[0][1::2]))
            highs.insert(0, np.maximum(highs[0][::2], highs[0][1::2]))
        return cls(np.concatenate([lows[0], *lows]), np.concatenate([highs[0], *highs]))

    @property
    def leaf_count(self) -> int:
        return len(self.low) // 2

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return, for each point, a leaf that contains it or is close to it."""
        node = np.ones(len(points), np.intp)
        manhattan = KnnSearchConfig(k=1, p=1)
        for _ in range(self.leaf_count.bit_length() - 1):
            node = 2 * node + (
                self._gap(points, 2 * node + 1, manhattan)
                < self._gap(points, 2 * node, manhattan)
            )
        return node - self.leaf_count

    def within(
        self, points: np.ndarray, reach: np.ndarray, config: KnnSearchConfig
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (point, leaf) pairs within each point's search radius ``reach``, ordered by point."""
        reach = reach / (1 + config.tolerance) ** config.p
        stack = [(np.arange(len(points)), np.ones(len(points), np.intp))]
        while stack:
            point_idx, node = stack.pop()
            in_range = self._gap(points[point_idx], node, config) <= reach[point_idx]
            point_idx = point_idx[in_range]
            node = node[in_range]
            if not len(point_idx) or node[0] >= self.leaf_count:
                yield from _split_into_chunks(point_idx, node - self.leaf_count)
            else:
                stack += reversed(
                    _split_into_chunks(
                        np.repeat(point_idx, 2), (2 * node[:, None] + [0, 1]).ravel()
                    )
                )

    def _gap(
        self, points: np.ndarray, node: np.ndarray, config: KnnSearchConfig
    ) -> np.ndarray:
        return config.powered(
            np.maximum(np.maximum(self.low[node] - points, points - self.high[node]), 0)
        )


def build_box_tree(points: np.ndarray, depth: int) -> tuple[BoxTree, np.ndarray]:
    """Split the points ``depth`` times at the median of each node's widest axis.

    Returns the tree and each leaf's point indices as a matrix padded with -1.
    """
    order = np.arange(len(points))
    for level in range(depth + 1):
        offsets = np.arange(2**level + 1) * len(points) >> level
        starts = offsets[:-1]
        node_idx = np.repeat(np.arange(2**level), np.diff(offsets))
        low = np.minimum.reduceat(points[order], starts)
        high = np.maximum.reduceat(points[order], starts)
        if level < depth:
            order = order[
                np.lexsort(
                    (points[order, (high - low).argmax(axis=1)[node_idx]], node_idx)
                )
            ]
    positions = starts[:, None] + np.arange(np.diff(offsets).max())
    members = np.where(
        positions < offsets[1:, None], order[positions.clip(max=len(order) - 1)], -1
    )
    return BoxTree.over(low, high), members


def nearest(
    points: np.ndarray, queries: np.ndarray, reach: np.ndarray, config: KnnSearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's k nearest points within its search radius ``reach``, breaking ties by lower point index.

    Returns query indices, point indices and distances to the power ``p``, sorted by query and distance.
    """
    tree, members = build_box_tree(
        points, max(len(points) // max(LEAF_POINTS, config.k), 1).bit_length() - 1
    )
    leaf_points = np.where(members[:, :, None] >= 0, points[members], np.nan)
    initial_leaf, reach, candidates = tree.home(queries), reach.copy(), []

    def scan_leaves(query_idx: np.ndarray, leaf: np.ndarray) -> None:
        distances = config.powered(leaf_points[leaf] - queries[query_idx, None])
        if len(points) >= config.k:
            np.minimum.at(
                reach, query_idx, np.partition(distances, config.k - 1)[:, config.k - 1]
            )
        pair, slot = np.nonzero(distances <= reach[query_idx, None])
        candidates.append(
            _select_k_nearest(
                query_idx[pair],
                members[leaf[pair], slot],
                distances[pair, slot],
                config.k,
            )
        )

    for query_idx, leaf in _split_into_chunks(np.arange(len(queries)), initial_leaf):
        scan_leaves(query_idx, leaf)
    for query_idx, leaf in tree.within(queries, reach, config):
        unvisited = leaf != initial_leaf[query_idx]
        scan_leaves(query_idx[unvisited], leaf[unvisited])
    return _select_k_nearest(
        *map(np.concatenate, zip(*candidates, strict=True)), config.k
    )


def _split_into_chunks(
    point_idx: np.ndarray, node: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    split_offsets = range(PAIRS_AT_ONCE, len(point_idx), PAIRS_AT_ONCE)
    return list(
        zip(
            np.split(point_idx, split_offsets),
            np.split(node, split_offsets),
            strict=True,
        )
    )


def _select_k_nearest(
    query_idx: np.ndarray, point_idx: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((point_idx, distances, query_idx))
    top_k = order[
        np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order]) < k
    ]
    return query_idx[top_k], point_idx[top_k], distances[top_k]
