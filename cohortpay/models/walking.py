"""Distributed tree traversal. Reads features from ``_point`` and adds leaf values as ``_leaves``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.functions.barrier import evaluate_once
from cohortpay.models.arrays import from_bytes, to_bytes, to_list_array, to_matrix
from cohortpay.models.trees import LEAF_FEATURE, MAX_DEPTH, SPLIT_COLUMNS, TreeArrays
from cohortpay.operators.joins import join_lookup
from cohortpay.operators.ordering import with_surrogate_key
from cohortpay.sources.scratch import materialize

# Target maximum number of rows scored against a subtree, or a group of trees, in one task.
LANE_ROWS = 200_000
# A packed tree stores each node's feature, plus dictionary-encoded split thresholds and leaf values.
PACKED = {
    "features": "i4",
    "cuts": "f8",
    "cut_codes": "i4",
    "values": "f8",
    "value_codes": "i4",
}

Tree = tuple[TreeArrays, np.ndarray]


def pack_trees(nodes: DataFrame, outputs: int) -> DataFrame:
    """Serialize each tree's scoring fields to one row, at a few bytes per node. A tree must fit in one task."""

    def pack_tree(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("node")
        features = tree["feature"].to_numpy()
        encoded_thresholds = np.unique(
            tree["threshold"].to_numpy()[features != LEAF_FEATURE], return_inverse=True
        )
        leaf_values = to_matrix(tree["value"], outputs)[features == LEAF_FEATURE]
        # View each leaf's values as fixed-size binary to deduplicate them without a sort.
        leaf_bytes = pa.Array.from_buffers(
            pa.binary(8 * outputs), len(leaf_values), [None, pa.py_buffer(leaf_values)]
        )
        value_codes = leaf_bytes.dictionary_encode().indices.to_numpy()
        distinct_values = leaf_values[np.unique(value_codes, return_index=True)[1]]
        fields = zip(
            PACKED.items(),
            [features, *encoded_thresholds, distinct_values.ravel(), value_codes],
            strict=True,
        )
        packed = {
            name: [to_bytes(array.astype(dtype))] for (name, dtype), array in fields
        }
        return pa.table({"tree": tree["tree"][:1], **packed})

    schema = "tree int, " + ", ".join(f"{name} binary" for name in PACKED)
    return (
        nodes.select(*SPLIT_COLUMNS, "value")
        .groupBy("tree")
        .applyInArrow(pack_tree, schema)
    )


def with_leaf_sums(
    rows: DataFrame, packed: DataFrame, width: int, outputs: int
) -> DataFrame:
    """Sum each row's leaf values across packed trees that are small enough to broadcast."""
    broadcast_trees = rows.sparkSession.sparkContext.broadcast(
        list(_unpack_trees(packed.toArrow(), outputs))
    )

    @F.arrow_udf("array<double>")
    def leaf_sums(points: pa.Array) -> pa.Array:
        return _sum_leaf_values(broadcast_trees.value, to_matrix(points, width))

    return rows.withColumn("_leaves", evaluate_once(leaf_sums("_point")))


def with_leaf_sums_in_lanes(
    rows: DataFrame, packed: DataFrame, width: int, outputs: int
) -> DataFrame:
    """Sum leaf values by replicating packed trees to each hash bucket of rows and unpacking one at a time."""

    def score_bucket(batch: pa.Table, trees: pa.Table) -> pa.Table:
        sums = _sum_leaf_values(
            _unpack_trees(trees, outputs), to_matrix(batch["_point"], width)
        )
        return batch.append_column("_leaves", sums)

    keyed_df = with_surrogate_key(rows, "_row")
    bucket_count = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        keyed_df.count() // LANE_ROWS + 1,
    )
    bucketed_df = keyed_df.withColumn(
        "_lane", F.pmod(F.hash("_row"), F.lit(bucket_count))
    ).drop("_row")
    replicated_df = packed.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(bucket_count - 1)))
    )
    schema = bucketed_df.withColumn("_leaves", F.lit(None).cast("array<double>")).schema
    bucketed_df = bucketed_df.repartitionById(bucket_count, "_lane")
    replicated_df = replicated_df.repartitionById(bucket_count, "lane")
    cogrouped = bucketed_df.groupBy("_lane").cogroup(replicated_df.groupBy("lane"))
    return cogrouped.applyInArrow(score_bucket, schema).drop("_lane")


def with_leaf_of_large_tree(
    rows: DataFrame, nodes: DataFrame, width: int, outputs: int, limit: int
) -> DataFrame:
    """Score one large tree by routing each row through its top levels and shuffling it once to its subtree.

    A subtree has fewer than twice as many nodes as training rows, so partitioning the tree at low-weight nodes
    keeps every subtree within ``limit`` nodes. Subtrees that receive many rows are salted to mitigate skew.
    """
    top_nodes = _top(
        nodes.filter(
            (F.col("weight") > limit // 2) & (F.col("feature") != LEAF_FEATURE)
        )
    )
    top_tree = TreeArrays.of(top_nodes)
    node_ids = top_nodes["node"].to_numpy()
    subtree_roots = node_ids[top_nodes["feature"].to_numpy() == LEAF_FEATURE]

    @F.arrow_udf("bigint")
    def find_row_subtree(points: pa.Array) -> pa.Array:
        return pa.array(node_ids[top_tree.leaves(0, to_matrix(points, width))])

    @F.arrow_udf("bigint")
    def find_node_subtree(node: pa.Array) -> pa.Array:
        ancestors = node.to_numpy()[:, None] >> np.arange(MAX_DEPTH + 1)
        return pa.array((ancestors * np.isin(ancestors, subtree_roots)).max(axis=1))

    def score_subtree(batch: pa.Table, subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("node")
        renumbered = subtree.drop_columns("node").append_column(
            "node", [np.arange(len(subtree)) + 1]
        )
        leaf_indexes = TreeArrays.of(renumbered).leaves(
            0, to_matrix(batch["_point"], width)
        )
        return batch.append_column(
            "_leaves", to_list_array(to_matrix(subtree["value"], outputs)[leaf_indexes])
        )

    routed_df = with_surrogate_key(
        rows.withColumn("_subtree", find_row_subtree("_point")), "_row"
    )
    salt_counts_df = materialize(
        routed_df.groupBy("_subtree").agg(
            F.ceil(F.count("*") / LANE_ROWS).alias("_lanes")
        ),
        "load",
    )
    salted_df = join_lookup(routed_df, salt_counts_df, ["_subtree"], spread_by=["_row"])
    salted_df = salted_df.withColumn("_lane", F.pmod(F.xxhash64("_row"), "_lanes"))
    subtrees_df = join_lookup(
        nodes.withColumn("_subtree", find_node_subtree("node")),
        salt_counts_df,
        ["_subtree"],
        spread_by=["node"],
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    subtrees_df = subtrees_df.select(
        *SPLIT_COLUMNS, "value", F.col("_subtree").alias("root"), salt.alias("lane")
    )
    schema = salted_df.withColumn("_leaves", F.lit(None).cast("array<double>")).schema
    cogrouped = salted_df.groupBy("_subtree", "_lane").cogroup(
        subtrees_df.groupBy("root", "lane")
    )
    return cogrouped.applyInArrow(score_subtree, schema).select(
        *rows.columns, "_leaves"
    )


def _unpack_trees(packed: pa.Table, outputs: int) -> Iterator[Tree]:
    """Yield each tree's arrays and node values in tree ID order. Values are zero for non-leaf nodes."""
    for row_index in packed["tree"].to_numpy().argsort():
        arrays = (
            from_bytes(packed[name][row_index].as_py(), dtype)
            for name, dtype in PACKED.items()
        )
        features, distinct_thresholds, threshold_codes, distinct_values, value_codes = (
            arrays
        )
        thresholds = np.full(len(features), np.inf)
        node_values = np.zeros((len(features), outputs))
        thresholds[features != LEAF_FEATURE] = distinct_thresholds[threshold_codes]
        node_values[features == LEAF_FEATURE] = distinct_values.reshape(-1, outputs)[
            value_codes
        ]
        nodes = {
            "node": np.arange(len(features)) + 1,
            "feature": features,
            "threshold": thresholds,
        }
        yield TreeArrays.of(pa.table(nodes)), node_values


def _sum_leaf_values(trees: Iterable[Tree], points: np.ndarray) -> pa.ListArray:
    return to_list_array(sum(values[tree.leaves(0, points)] for tree, values in trees))


def _top(top_splits_df: DataFrame) -> pa.Table:
    """Collect the top split nodes, sorted by node ID, with their remaining children as placeholder leaves."""
    children_df = top_splits_df.select(
        "tree",
        F.explode(F.array(2 * F.col("node"), 2 * F.col("node") + 1)).alias("node"),
    )
    leaves_df = children_df.join(top_splits_df, "node", "left_anti").withColumns(
        {"feature": F.lit(LEAF_FEATURE), "threshold": F.lit(np.inf)}
    )
    return (
        top_splits_df.select(*SPLIT_COLUMNS)
        .unionByName(leaves_df)
        .toArrow()
        .sort_by("node")
    )
