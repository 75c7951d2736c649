"""NumPy routines run by the random forest's Spark tasks: histograms, split selection and tree traversal.

Node IDs use binary heap numbering: the root is 1 and the children of ``n`` are ``2n`` and ``2n + 1``.
A row goes right when its feature exceeds the threshold, so a missing value goes left.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortpay.models.arrays import to_list_array

CRITERIA = ("squared_error", "gini", "entropy")
# Maximum depth at which node IDs still fit in a bigint.
MAX_DEPTH = 62
DEFAULT_BINS = 4096
LEAF_FEATURE = -1
# Gains below this fraction of the node's score are treated as floating-point noise.
EPSILON = 1e-12
# Poisson(1) CDF, used to draw each row's bootstrap weight independently.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
NODE_SCHEMA = (
    "tree int, node bigint, feature int, threshold double, gain double, "
    "weight double, left_weight double, value array<double>"
)
NODE_KEY = ["tree", "node"]
NODE_ORDER = [(name, "ascending") for name in NODE_KEY]
SPLIT_COLUMNS = [*NODE_KEY, "feature", "threshold"]


@dataclass(frozen=True)
class TreeSettings:
    """Forest hyperparameters. ``features_per_split=None`` considers every feature at each split.

    A feature with up to ``max_bins`` distinct values gets one bin per value. Beyond that, adjacent values share a bin.
    """

    n_estimators: int
    max_depth: int
    criterion: str
    seed: int
    features_per_split: int | None = None
    bootstrap: bool = True
    max_bins: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"criterion must be one of {CRITERIA}, got {self.criterion!r}"
            )
        if self.n_estimators < 1 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"a forest needs at least one tree and a depth from 0 to {MAX_DEPTH}"
            )
        if self.max_bins < 2:
            raise ValueError(f"a feature needs at least two bins, got {self.max_bins}")


def uniform(keys: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Hash keys and salts to uniform values in [0, 1), so that task retries are deterministic."""
    state = keys.astype(np.uint64)
    for salt in salts:
        # The increment, shifts and multipliers of the SplitMix64 generator.
        state = (
            state + np.asarray(salt).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        )
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return (state >> 11) * 2.0**-53


class Histogram(NamedTuple):
    """A sparse histogram over nodes (``slots``) and feature bins (``cells``), sorted by feature, node and bin.

    ``sums`` holds the total row weight, followed by the weighted target sum or the weight of each class.
    Histograms of disjoint rows are additive, which lets Spark distribute a node across many tasks.
    """

    slots: np.ndarray
    cells: np.ndarray
    sums: np.ndarray


class TreeBuilder:
    """Bins rows and chooses splits from their histograms. ``class_count`` is 0 for regression."""

    def __init__(
        self, settings: TreeSettings, thresholds: Sequence[np.ndarray], class_count: int
    ) -> None:
        self.settings = settings
        self.class_count = class_count
        self.edges = [
            np.concatenate([[-np.inf], inner_edges, [np.inf]])
            for inner_edges in thresholds
        ]
        bin_counts = [len(edges) for edges in self.edges]
        self.width = len(bin_counts)
        self.first_cell = np.cumsum([0, *bin_counts[:-1]])
        self.feature_of_cell = np.repeat(np.arange(self.width), bin_counts)
        self.edge_of_cell = np.concatenate(self.edges)
        bin_dtype = np.min_scalar_type(max(bin_counts))
        target_dtype = np.min_scalar_type(class_count) if class_count else "f8"
        fields = [
            ("key", "i4"),
            ("bins", bin_dtype, (self.width,)),
            ("weight", "u1"),
            ("target", target_dtype),
        ]
        self.row_type = np.dtype(fields)

    def binned(
        self, points: np.ndarray, targets: np.ndarray | int, keys: np.ndarray | int = 0
    ) -> np.ndarray:
        """Bin rows into a compact structured array. ``keys`` seed the sampling; bin 0 holds missing values."""
        rows = np.ones(len(points), self.row_type)
        rows["target"], rows["key"] = targets, keys
        for feature, values in enumerate(points.T):
            rows["bins"][:, feature] = np.where(
                np.isnan(values), 0, self.edges[feature].searchsorted(values)
            )
        return rows

    def routes(self, nodes: pa.Table) -> TreeArrays:
        """Convert sorted ``nodes`` to tree arrays whose thresholds are bin indexes, for traversing binned rows."""
        tree_arrays = TreeArrays.of(nodes)
        last_left_bin = np.empty(len(nodes), self.row_type["bins"].base)
        for feature, edges in enumerate(self.edges):
            mask = tree_arrays.feature == feature
            last_left_bin[mask] = (
                edges.searchsorted(tree_arrays.threshold[mask], "right") - 1
            )
        return tree_arrays._replace(threshold=last_left_bin)

    def draws(self, keys: np.ndarray, tree_id: int) -> np.ndarray:
        """Return the number of times each row occurs in a tree's sample."""
        if not self.settings.bootstrap:
            return np.ones(len(keys), np.uint8)
        return POISSON_CDF.searchsorted(
            uniform(keys, self.settings.seed, tree_id)
        ).astype(np.uint8)

    def drawn(self, rows: np.ndarray, tree_id: int) -> np.ndarray:
        """Return the rows in a tree's sample, weighted by their number of occurrences."""
        weights = self.draws(rows["key"], tree_id)
        sample_indexes = np.flatnonzero(weights)
        sample = rows.take(sample_indexes)
        sample["weight"] = weights[sample_indexes]
        return sample

    def histogram(self, rows: np.ndarray, slots: np.ndarray) -> Histogram:
        """Build the histogram of several nodes at once. ``slots`` holds each row's 0-based node index."""
        weights = rows["weight"].astype(float)
        targets = rows["target"]
        slot_count = slots.max() + 1
        target_values = (
            targets.astype(np.intp) if self.class_count else weights * targets
        )
        feature_histograms = []
        for feature, edges in enumerate(self.edges):
            keys, key_indexes = _compact_keys(
                slots * len(edges) + rows["bins"][:, feature], slot_count * len(edges)
            )
            if self.class_count:
                class_sums = np.bincount(
                    target_values * len(keys) + key_indexes,
                    weights,
                    self.class_count * len(keys),
                )
                class_sums = class_sums.reshape(self.class_count, -1)
                sums = np.vstack([class_sums.sum(axis=0), class_sums])
            else:
                sums = np.stack(
                    [
                        np.bincount(key_indexes, weights),
                        np.bincount(key_indexes, target_values),
                    ]
                )
            non_empty = np.flatnonzero(sums[0] > 0)
            slot, bin_index = np.divmod(keys[non_empty], len(edges))
            feature_histograms.append(
                (
                    slot,
                    bin_index + self.first_cell[feature],
                    sums.take(non_empty, axis=1),
                )
            )
        return Histogram(
            *(
                np.concatenate(arrays, axis=-1)
                for arrays in zip(*feature_histograms, strict=True)
            )
        )

    def decide(
        self, tree_id: int, node_ids: np.ndarray, histogram: Histogram
    ) -> tuple[pa.Table, np.ndarray]:
        """Find each node's highest-gain split. Return the node table and the last bin of each left branch."""
        slots, cells, sums = histogram
        # A segment holds the bins of one (feature, node) pair and covers all of that node's rows.
        segment_ids = self.feature_of_cell[cells] * len(node_ids) + slots
        starts = np.flatnonzero(np.diff(segment_ids, prepend=-1) > 0)
        lengths = np.diff(starts, append=len(segment_ids))
        segment_totals = np.add.reduceat(sums, starts, axis=1)
        left_sums = np.cumsum(sums, axis=1)
        left_sums -= np.repeat(left_sums[:, starts] - sums[:, starts], lengths, axis=1)
        scores = self._score(left_sums) + self._score(
            np.repeat(segment_totals, lengths, axis=1) - left_sums
        )
        scores[starts + lengths - 1] = -np.inf

        node_totals = segment_totals[:, : len(node_ids)]
        parent_scores = self._score(node_totals)
        segment_scores = np.maximum.reduceat(scores, starts)
        gains = self._offered(
            tree_id,
            node_ids,
            segment_scores.reshape(self.width, -1).T - parent_scores[:, None],
        )
        # Features that produce the same split must tie regardless of floating-point error in their sums.
        feature = (
            gains >= (gains.max(axis=1) - EPSILON * np.abs(parent_scores))[:, None]
        ).argmax(axis=1)
        best_segment = feature * len(node_ids) + np.arange(len(node_ids))
        max_indexes = np.flatnonzero(scores == np.repeat(segment_scores, lengths))
        split_index = max_indexes[max_indexes.searchsorted(starts[best_segment])]
        gain = gains.T.ravel()[best_segment]
        is_split = (gain > EPSILON * np.abs(parent_scores)) & (
            node_ids < 2**self.settings.max_depth
        )
        # Place the threshold midway through any empty bins between the two branches.
        edge_index = (cells[split_index] + cells[split_index + is_split]) // 2
        table = pa.table(
            {
                "tree": np.full(len(node_ids), tree_id, np.int32),
                "node": node_ids,
                "feature": np.where(is_split, feature, LEAF_FEATURE).astype(np.int32),
                "threshold": np.where(is_split, self.edge_of_cell[edge_index], np.inf),
                "gain": np.where(is_split, gain, 0.0),
                "weight": node_totals[0],
                "left_weight": np.where(is_split, left_sums[0, split_index], 0.0),
                "value": to_list_array((node_totals[1:] / node_totals[0]).T),
            }
        )
        return table, edge_index - self.first_cell[feature]

    def grow(self, tree_id: int, root_id: int, rows: np.ndarray) -> pa.Table:
        """Build the subtree under ``root_id`` breadth-first. ``rows`` must contain all of that node's rows."""
        levels = []
        node_ids = np.array([root_id])
        slots = np.zeros(len(rows), np.intp)
        while len(node_ids):
            level, last_left_bin = self.decide(
                tree_id, node_ids, self.histogram(rows, slots)
            )
            levels.append(level)
            feature = level["feature"].to_numpy()
            is_split = feature != LEAF_FEATURE
            active_indexes = np.flatnonzero(is_split[slots])
            rows = rows.take(active_indexes)
            slots = slots[active_indexes]
            goes_right = (
                rows["bins"][np.arange(len(rows)), feature[slots]]
                > last_left_bin[slots]
            )
            slots = 2 * (np.cumsum(is_split) - 1)[slots] + goes_right
            node_ids = (2 * node_ids[is_split, None] + [0, 1]).ravel()
        return pa.concat_tables(levels).combine_chunks()

    def _score(self, sums: np.ndarray) -> np.ndarray:
        """Return the negative total impurity, up to a constant. Squared error and Gini share one formula."""
        weight = np.maximum(sums[0], 1)
        target_sums = sums[1:]
        if self.settings.criterion == "entropy":
            return (target_sums * np.log(np.maximum(target_sums, 1) / weight)).sum(
                axis=0
            )
        return (target_sums * target_sums).sum(axis=0) / weight

    def _offered(
        self, tree_id: int, node_ids: np.ndarray, gains: np.ndarray
    ) -> np.ndarray:
        """Subsample the features that can split each node, setting all other gains to ``-inf``."""
        if self.settings.features_per_split is None:
            return gains
        priority = uniform(
            node_ids[:, None], self.settings.seed, tree_id, np.arange(self.width)
        ) + np.isinf(gains)
        rank = priority.argsort(axis=1).argsort(axis=1)
        return np.where(rank < self.settings.features_per_split, gains, -np.inf)


def _compact_keys(
    keys: np.ndarray, key_space_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode keys below ``key_space_size``. Return a small sorted superset and each key's index in it."""
    if key_space_size <= 2 * len(keys):
        return np.arange(key_space_size), keys
    if key_space_size > 32 * len(keys):
        return np.unique(keys, return_inverse=True)
    is_present = np.zeros(key_space_size, bool)
    is_present[keys] = True
    distinct_keys = np.flatnonzero(is_present)
    index_by_key = np.empty(key_space_size, np.int32)
    index_by_key[distinct_keys] = np.arange(len(distinct_keys))
    return distinct_keys, index_by_key[keys].astype(np.intp)


class TreeArrays(NamedTuple):
    """Trees stored as parallel arrays, sorted by tree and node. A leaf is its own left child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> TreeArrays:
        """Build from a node table, which must be sorted so that children of consecutive splits are contiguous."""
        feature = nodes["feature"].to_numpy()
        is_root = nodes["node"].to_numpy() == 1
        is_split = feature != LEAF_FEATURE
        left = np.where(
            is_split,
            2 * (np.cumsum(is_split) - 1) + np.cumsum(is_root),
            np.arange(len(is_split)),
        )
        return cls(
            np.flatnonzero(is_root),
            feature * is_split,
            nodes["threshold"].to_numpy(),
            left,
        )

    def leaves(self, root_index: int, points: np.ndarray) -> np.ndarray:
        """Traverse the tree from ``root_index`` and return each point's leaf index."""
        leaf_indexes = np.empty(len(points), np.intp)
        values = points.ravel()
        active_rows = np.arange(len(points))
        current_nodes = np.full(len(points), root_index)
        offsets = active_rows * points.shape[1]
        while len(active_rows):
            goes_right = values.take(
                offsets + self.feature.take(current_nodes)
            ) > self.threshold.take(current_nodes)
            next_nodes = self.left.take(current_nodes) + goes_right
            moved = next_nodes != current_nodes
            current_nodes = next_nodes
            if np.count_nonzero(moved) * 2 < len(active_rows):
                leaf_indexes[active_rows] = current_nodes
                active_rows = active_rows[moved]
                current_nodes = current_nodes[moved]
                offsets = offsets[moved]
        return leaf_indexes
