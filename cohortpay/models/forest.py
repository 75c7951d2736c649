"""Random forests, stored as a table with one row per node."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.functions.barrier import evaluate_once
from cohortpay.models.growing import grow_trees
from cohortpay.models.thresholds import find_thresholds
from cohortpay.models.trees import LEAF_FEATURE, NODE_SCHEMA, TreeBuilder, TreeSettings
from cohortpay.models.walking import (
    pack_trees,
    with_leaf_of_large_tree,
    with_leaf_sums,
    with_leaf_sums_in_lanes,
)
from cohortpay.sources.scratch import materialize, scratch_scope
from cohortpay.sources.tables import create_small_df

# Maximum size of the tree data sent to each task per pass. 100 regression trees of depth 15 always fit.
SHIPPED_BYTES = 256 * 1024 * 1024
ROUTE_BYTES = 20


@dataclass(frozen=True)
class Forest:
    """A tree ensemble whose leaves hold ``outputs`` values: the mean target or the class proportions."""

    nodes: DataFrame
    outputs: int

    @classmethod
    def fit(
        cls, df: DataFrame, width: int, settings: TreeSettings, class_count: int = 0
    ) -> Forest:
        """Fit on a materialized DataFrame with a unique ``id``, a ``point`` of ``width`` features and a ``label``.

        The label is a zero-based class index if ``class_count`` is given, and otherwise the regression target.
        """
        if (settings.criterion == "squared_error") != (class_count == 0):
            raise ValueError(
                f"the criterion {settings.criterion!r} does not suit this kind of label"
            )
        row_count = df.count()
        num_outputs = class_count or 1
        if not row_count:
            return cls(create_small_df(df.sparkSession, [], NODE_SCHEMA), num_outputs)
        with scratch_scope():
            builder = TreeBuilder(
                settings, find_thresholds(df, width, settings.max_bins), class_count
            )
        return cls(grow_trees(df, row_count, builder), num_outputs)

    def score(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``scores``, each row's leaf values averaged over all trees, or null if the forest is empty.

        A small forest is broadcast. A larger one stays on the executors: its trees are shuffled to the rows
        in groups of bounded size. If a single tree exceeds the limit, the rows are shuffled to its subtrees.
        """
        node_counts = sorted(self.nodes.groupBy("tree").count().collect())
        if not node_counts:
            return df.withColumn("scores", F.lit(None).cast("array<double>"))
        init_cols = {
            "_point": F.array(*features).cast("array<double>"),
            "scores": F.lit([0.0] * self.outputs),
        }
        scored_df = df.withColumns(init_cols)
        for pass_index, (score_fn, trees_df) in enumerate(
            self._passes(dict(node_counts))
        ):
            scored_df = materialize(scored_df, "leaf-sums") if pass_index else scored_df
            scored_df = score_fn(scored_df, trees_df, len(features), self.outputs)
            summed_scores = F.zip_with("scores", "_leaves", lambda acc, x: acc + x)
            scored_df = scored_df.withColumn("scores", summed_scores).drop("_leaves")
        mean_scores = F.transform("scores", lambda total: total / len(node_counts))
        return scored_df.withColumn("scores", evaluate_once(mean_scores)).drop("_point")

    def importances(self) -> DataFrame:
        """Return the number of ``splits`` and the total ``gain`` for each ``feature`` index."""
        splits_df = self.nodes.filter(F.col("feature") != LEAF_FEATURE)
        return splits_df.groupBy("feature").agg(
            F.count("*").alias("splits"), F.sum("gain").alias("gain")
        )

    def _passes(
        self, node_counts: dict[int, int]
    ) -> Iterator[tuple[Callable[..., DataFrame], DataFrame]]:
        """Yield the scoring function and trees for each pass over the data, given each tree's node count."""
        max_nodes = SHIPPED_BYTES // (ROUTE_BYTES + 8 * self.outputs)
        tree_col = F.col("tree")
        if sum(node_counts.values()) <= max_nodes:
            yield with_leaf_sums, pack_trees(self.nodes, self.outputs)
            return
        large_ids = [
            tree_id
            for tree_id, node_count in node_counts.items()
            if node_count > max_nodes
        ]
        if len(large_ids) < len(node_counts):
            packed_df = materialize(
                pack_trees(self.nodes.filter(~tree_col.isin(large_ids)), self.outputs),
                "packed",
            )
            sizes_df = packed_df.select(
                tree_col, sum(map(F.octet_length, packed_df.drop("tree").columns))
            )
            for tree_ids, _ in _group_trees_by_size(
                sorted(sizes_df.collect()), SHIPPED_BYTES
            ):
                yield with_leaf_sums_in_lanes, packed_df.filter(tree_col.isin(tree_ids))
        for tree_id in large_ids:
            yield partial(with_leaf_of_large_tree, limit=max_nodes), self.nodes.filter(
                tree_col == tree_id
            )


def _group_trees_by_size(
    tree_sizes: Sequence[tuple[int, int]], limit: int
) -> list[tuple[list[int], int]]:
    """Group consecutive trees into (tree IDs, total size). Only a single-tree group can exceed ``limit``."""
    groups = []
    for tree_id, size in tree_sizes:
        tree_ids, total_size = (
            groups.pop() if groups and groups[-1][1] + size <= limit else ([], 0)
        )
        groups.append(([*tree_ids, tree_id], total_size + size))
    return groups
