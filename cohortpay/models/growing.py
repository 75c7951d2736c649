"""Distributed training of deep decision trees on Spark.

MLlib's random forest shuffles a dense histogram for every node and builds the trees in one JVM, which
takes minutes on a few thousand rows at depth 15. This module follows the PLANET approach
(Panda et al., VLDB 2009) instead:

* While a node has too many rows for one task, or there are fewer nodes than cores, each partition
  computes partial histograms, Spark aggregates them, and the best splits for the whole level are
  chosen in parallel.
* Every few such levels the rows are repartitioned by the nodes of one tree, so that each partition
  holds similar rows and contributes to few histograms.
* The remaining nodes are bundled across trees by row overlap. A task receives a bundle's rows once,
  draws each tree's bootstrap sample locally and finishes the subtrees.

The histogram and in-task paths choose the same splits, and every training row is used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.models.arrays import from_bytes, sample_points, to_bytes, to_matrix
from cohortpay.models.bundling import bundle_subtrees, assign_tasks
from cohortpay.models.trees import (
    LEAF_FEATURE,
    NODE_KEY,
    NODE_ORDER,
    NODE_SCHEMA,
    SPLIT_COLUMNS,
    TreeBuilder,
    Histogram,
    uniform,
)
from cohortpay.sources.scratch import materialize, scratch_scope

# Maximum number of feature values (rows x features) that a task processes at once.
TASK_VALUES = 4_000_000
LEVELS_PER_REGROUPING = 6
CHUNKS_PER_PARTITION = 8
SUBTREES_PER_TASK = 64
# Nodes with fewer rows are not worth a distributed split just to increase parallelism.
SPREAD_ROWS = 1000
# Every task receives the top levels of the trees, at about 33 bytes per node. Trees are grown in groups
# expected to stay below TOP_NODES, assuming TOP_NODES_PER_TASK nodes per task-sized chunk of rows.
TOP_NODES = 2_000_000
TOP_NODES_PER_TASK = 8
# Rows are binned and packed to a few bytes each, then shuffled in blocks that each belong to one bundle.
BLOCK_ROWS = 8192
BLOCK_SCHEMA = "bundle int, block binary"
# Sample size for bundling subtrees: rows sampled per task-sized chunk, and the overall cap.
LANDMARKS_PER_TASK = 512
MAX_LANDMARKS = 100_000

Batches = Iterator[pa.RecordBatch]


def grow_trees(df: DataFrame, row_count: int, builder: TreeBuilder) -> DataFrame:
    """Return the materialized nodes of all trees. ``df`` needs a unique ``id``, a ``point`` and a ``label``."""
    settings = builder.settings
    top_nodes = min(
        TOP_NODES_PER_TASK * row_count * builder.width // TASK_VALUES + 1,
        2 ** (settings.max_depth + 1),
    )
    tree_ids = np.arange(settings.n_estimators)
    group_size = max(1, TOP_NODES // top_nodes)
    groups = (
        _grow_tree_group(df, row_count, builder, tree_ids[i : i + group_size])
        for i in tree_ids[::group_size]
    )
    return reduce(
        DataFrame.unionByName, (materialize(nodes_df, "trees") for nodes_df in groups)
    )


def _grow_tree_group(
    df: DataFrame, row_count: int, builder: TreeBuilder, tree_ids: np.ndarray
) -> DataFrame:
    spark = df.sparkSession
    rows_per_task = TASK_VALUES // builder.width
    source_df = partitioned_df = df.select(F.hash("id").alias("key"), "point", "label")
    levels: list[pa.Table] = []
    pending = _make_pending_nodes(tree_ids, 1, row_count)
    with scratch_scope():
        while True:
            has_idle_cores = len(pending) < spark.sparkContext.defaultParallelism
            is_large = pc.field("weight") > (
                min(SPREAD_ROWS, rows_per_task) if has_idle_cores else rows_per_task
            )
            large_nodes, small_nodes = pending.filter(is_large), pending.filter(
                ~is_large
            )
            if not len(large_nodes):
                break
            if levels and len(levels) % LEVELS_PER_REGROUPING == 0:
                partitioned_df = _repartition_by_leaf(
                    partitioned_df, builder, [large_nodes, small_nodes, *levels]
                )
            levels.append(
                _split_large_nodes(
                    partitioned_df,
                    _SubtreeRouter(builder, large_nodes, [small_nodes, *levels]),
                )
            )
            pending = pa.concat_tables([small_nodes, *_make_child_nodes(levels[-1])])

    if not levels:
        return _grow_whole_trees(source_df, _SubtreeRouter(builder, pending, []))
    node_dfs = [spark.createDataFrame(pa.concat_tables(levels))]
    if len(pending):
        sample_size = min(
            row_count,
            MAX_LANDMARKS,
            LANDMARKS_PER_TASK * (row_count // rows_per_task + 1),
        )
        sample = builder.binned(
            sample_points(df, row_count, sample_size, builder.width), 0
        )
        max_rows = CHUNKS_PER_PARTITION * rows_per_task * sample_size / row_count
        node_dfs.append(
            _grow_subtrees(
                source_df, _SubtreeRouter(builder, pending, levels), sample, max_rows
            )
        )
    return reduce(DataFrame.unionByName, node_dfs)


def _split_large_nodes(source: DataFrame, dealer: _SubtreeRouter) -> pa.Table:
    """Split the router's target nodes. Only histograms are shuffled, and one row per node is collected."""
    builder = dealer.grower
    chunk_rows = TASK_VALUES * 16 // dealer.grower.row_type.itemsize
    shape = (1 + (builder.class_count or 1), len(builder.edge_of_cell))

    def compute_partial_histograms(batches: Batches) -> Batches:
        for chunk in _iter_binned_chunks(batches, builder, chunk_rows):
            for rows, subtree_ids in dealer.deal(chunk):
                min_id = subtree_ids.min()
                slots, cells, sums = builder.histogram(rows, subtree_ids - min_id)
                unique_slots, groups = _group_indices_by_owner(slots)
                cell_deltas = [
                    to_bytes(np.diff(cells[group], prepend=0).astype(np.int32))
                    for group in groups
                ]
                packed_sums = [to_bytes(sums[:, group].ravel()) for group in groups]
                yield pa.record_batch(
                    {
                        "subtree": min_id + unique_slots,
                        "steps": cell_deltas,
                        "sums": packed_sums,
                    }
                )

    def choose_split(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        subtree, sums = key[0].as_py(), np.zeros(shape)
        for batch in batches:
            for cell_deltas, packed_sums in zip(
                batch["steps"], batch["sums"], strict=True
            ):
                cells = from_bytes(cell_deltas.as_py(), np.int32).cumsum()
                sums[:, cells] += from_bytes(packed_sums.as_py(), float).reshape(
                    len(sums), -1
                )
        cells = np.flatnonzero(sums[0])
        histogram = Histogram(np.zeros_like(cells), cells, sums.take(cells, axis=1))
        yield from builder.decide(
            dealer.tree[subtree], dealer.node[[subtree]], histogram
        )[0].to_batches()

    histograms_df = source.mapInArrow(
        compute_partial_histograms, "subtree int, steps binary, sums binary"
    )
    splits_df = histograms_df.groupBy("subtree").applyInArrow(choose_split, NODE_SCHEMA)
    level = splits_df.toArrow()
    # Waiting for garbage collection would let every level's shuffle files accumulate on executor disks.
    splits_df.rdd.cleanShuffleDependencies(blocking=True)
    return level


def _repartition_by_leaf(
    source: DataFrame, builder: TreeBuilder, node_tables: Sequence[pa.Table]
) -> DataFrame:
    """Range-partition and materialize rows by leaf of the first node's tree. A leaf may span partitions."""
    nodes = pa.concat_tables(
        table.select([*SPLIT_COLUMNS, "weight"]) for table in node_tables
    )
    nodes = nodes.filter(pc.field("tree") == nodes["tree"][0]).sort_by("node")
    routes = builder.routes(nodes)
    weights = nodes["weight"].to_numpy() * (nodes["feature"].to_numpy() == LEAF_FEATURE)
    num_cores = source.sparkSession.sparkContext.defaultParallelism
    rows_per_task = TASK_VALUES // builder.width
    num_partitions = max(
        num_cores, int(weights.sum() // (rows_per_task * CHUNKS_PER_PARTITION))
    )
    spans = weights / weights.sum() * num_partitions
    block_rows = BLOCK_ROWS
    # The bits of a node ID encode its path, so sorting by mantissa orders the leaves from left to right.
    order = np.frexp(nodes["node"].to_numpy())[0].argsort()
    starts = np.cumsum(spans[order])[order.argsort()] - spans

    def assign_partitions(batches: Batches) -> Batches:
        for rows in _iter_binned_chunks(batches, builder, rows_per_task):
            leaves = routes.leaves(0, rows["bins"])
            positions = starts[leaves] + uniform(rows["key"], 0) * spans[leaves]
            yield from _pack_blocks(
                rows, np.arange(len(rows)), positions.astype(np.int32), block_rows
            )

    blocks_df = source.mapInArrow(assign_partitions, BLOCK_SCHEMA)
    return materialize(
        blocks_df.repartitionById(num_partitions, "bundle").drop("bundle"), "blocks"
    )


def _grow_whole_trees(source: DataFrame, dealer: _SubtreeRouter) -> DataFrame:
    """Grow trees whose rows fit in one task, replicating the binned rows once per task rather than per tree."""
    num_tasks = min(
        len(dealer.tree), source.sparkSession.sparkContext.defaultParallelism
    )

    def pack_rows(batches: Batches) -> Batches:
        for rows in _iter_binned_chunks(batches, dealer.grower, BLOCK_ROWS):
            yield pa.record_batch({"block": [to_bytes(rows)]})

    task_ids = F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
    replicated_df = source.mapInArrow(pack_rows, "block binary").withColumn(
        "task", task_ids
    )
    bundle_ids = np.arange(len(dealer.tree)) % num_tasks
    return _grow_bundles(
        replicated_df.withColumn("bundle", F.col("task")), dealer, bundle_ids, num_tasks
    )


def _grow_subtrees(
    source: DataFrame, dealer: _SubtreeRouter, sample: np.ndarray, max_rows: float
) -> DataFrame:
    """Grow the subtrees under the router's target nodes, in bundles of at most ``max_rows`` sampled rows."""
    # Tree building is compute-heavy relative to its input size, so set the task count explicitly.
    min_tasks = 2 * source.sparkSession.sparkContext.defaultParallelism
    max_weight = dealer.weight.sum() / min_tasks
    bundle_ids = bundle_subtrees(
        dealer.reached(sample), dealer.weight, max_rows, max_weight
    )
    bundle_weights = np.bincount(bundle_ids, dealer.weight)
    num_tasks = min(
        len(bundle_weights), max(min_tasks, len(bundle_ids) // SUBTREES_PER_TASK)
    )
    task_by_bundle = assign_tasks(bundle_weights, num_tasks)
    block_rows = BLOCK_ROWS
    chunk_rows = TASK_VALUES // max(len(dealer.roots), dealer.grower.width)

    def pack_rows(batches: Batches) -> Batches:
        for rows in _iter_binned_chunks(batches, dealer.grower, chunk_rows):
            subtree_ids = dealer.reached(rows)
            row_bundles = np.sort(
                np.where(subtree_ids < 0, -1, bundle_ids[subtree_ids]), axis=1
            )
            row_indices, col_indices = np.nonzero(
                np.diff(row_bundles, axis=1, prepend=-1)
            )
            for blocks in _pack_blocks(
                rows, row_indices, row_bundles[row_indices, col_indices], block_rows
            ):
                yield blocks.append_column(
                    "task", pa.array(task_by_bundle[blocks["bundle"].to_numpy()])
                )

    return _grow_bundles(
        source.mapInArrow(pack_rows, f"{BLOCK_SCHEMA}, task int"),
        dealer,
        bundle_ids,
        num_tasks,
    )


def _grow_bundles(
    blocks: DataFrame, dealer: _SubtreeRouter, bundle_ids: np.ndarray, num_tasks: int
) -> DataFrame:
    """Partition ``blocks`` by their ``task`` column and grow each subtree from its bundle's blocks."""
    builder = dealer.grower

    def grow_bundle(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        rows = np.concatenate(
            [
                records
                for batch in batches
                for records in _iter_binned_records(batch, builder)
            ]
        )
        columns = np.ascontiguousarray(rows["bins"].T)
        for subtree in np.flatnonzero(bundle_ids == key[1].as_py()):
            tree_id = dealer.tree[subtree]
            root = dealer.node[subtree]
            if len(
                sampled_rows := builder.drawn(
                    rows.take(dealer.members(subtree, columns)), tree_id
                )
            ):
                yield from builder.grow(tree_id, root, sampled_rows).to_batches()

    return (
        blocks.repartitionById(num_tasks, "task")
        .groupBy("task", "bundle")
        .applyInArrow(grow_bundle, NODE_SCHEMA)
    )


class _SubtreeRouter:
    """Routes binned rows to the target nodes (``wanted``) on executors. Targets get zero-based subtree IDs."""

    def __init__(
        self, builder: TreeBuilder, wanted: pa.Table, other_nodes: Sequence[pa.Table]
    ) -> None:
        nodes = pa.concat_tables(
            table.select([*SPLIT_COLUMNS, "weight"]) for table in [wanted, *other_nodes]
        )
        order = pc.sort_indices(nodes, NODE_ORDER).to_numpy()
        nodes, is_target = nodes.take(order), order < len(wanted)
        self.grower = builder
        self.routes = builder.routes(nodes)
        self.subtree = np.where(is_target, np.cumsum(is_target) - 1, -1).astype(
            np.int32
        )
        self.tree, self.node = (nodes[name].to_numpy()[is_target] for name in NODE_KEY)
        self.weight = nodes["weight"].to_numpy()[is_target]
        roots = dict(
            zip(nodes["tree"].unique().to_pylist(), self.routes.roots, strict=True)
        )
        self.roots = {tree_id: roots[tree_id] for tree_id in np.unique(self.tree)}

    def deal(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree, yield the sampled rows that reach a target node, along with their subtree IDs."""
        for tree_id, root in self.roots.items():
            sampled_rows = self.grower.drawn(rows, tree_id)
            subtree_ids = self.subtree[self.routes.leaves(root, sampled_rows["bins"])]
            if len(row_indices := np.flatnonzero(subtree_ids >= 0)):
                yield sampled_rows.take(row_indices), subtree_ids[row_indices]

    def reached(self, rows: np.ndarray) -> np.ndarray:
        """Return the subtree ID for each row and tree, or -1 where the row reaches no target node."""
        bins = np.ascontiguousarray(rows["bins"])
        return np.column_stack(
            [
                self.subtree[self.routes.leaves(root, bins)]
                for root in self.roots.values()
            ]
        )

    def members(self, subtree: int, columns: np.ndarray) -> np.ndarray:
        """Return the indices of the rows that reach a subtree, given their bins in feature-major layout."""
        routes = self.routes
        node_index = self.roots[self.tree[subtree]]
        mask = np.ones(columns.shape[1], bool)
        for bit in f"{self.node[subtree]:b}"[1:]:
            goes_right = (
                columns[routes.feature[node_index]] > routes.threshold[node_index]
            )
            mask &= goes_right if bit == "1" else ~goes_right
            node_index = routes.left[node_index] + int(bit)
        return np.flatnonzero(mask)


def _iter_binned_records(
    batch: pa.RecordBatch, builder: TreeBuilder
) -> Iterator[np.ndarray]:
    """Yield binned record arrays from a batch of either packed blocks or raw training rows."""
    if "block" in batch.column_names:
        yield from (
            from_bytes(block.as_py(), builder.row_type) for block in batch["block"]
        )
    else:
        points = to_matrix(batch["point"], builder.width)
        yield builder.binned(points, batch["label"].to_numpy(), batch["key"].to_numpy())


def _iter_binned_chunks(
    batches: Batches, builder: TreeBuilder, size: int
) -> Iterator[np.ndarray]:
    """Yield a partition's binned rows in chunks of about ``size`` rows."""
    buffer, row_count = [], 0
    for rows in (
        records for batch in batches for records in _iter_binned_records(batch, builder)
    ):
        buffer.append(rows)
        if (row_count := row_count + len(rows)) >= size:
            chunk = np.concatenate(buffer)
            buffer = []
            row_count = 0
            yield chunk
    if row_count:
        yield np.concatenate(buffer)


def _group_indices_by_owner(
    owner_ids: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct owner IDs and, for each, the indices where it occurs in ascending order."""
    order = owner_ids.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(owner_ids[order], prepend=-1))
    return owner_ids[order[starts]].astype(np.int32), np.split(order, starts)[1:]


def _pack_blocks(
    rows: np.ndarray, row_indices: np.ndarray, bundle_ids: np.ndarray, size: int
) -> Batches:
    """Serialize the rows at ``row_indices`` into blocks, grouped by the corresponding ``bundle_ids``."""
    for bundle_id, group in zip(*_group_indices_by_owner(bundle_ids), strict=True):
        blocks = [
            to_bytes(rows.take(row_indices[group[i : i + size]]))
            for i in range(0, len(group), size)
        ]
        yield pa.record_batch(
            {"bundle": np.full(len(blocks), bundle_id), "block": blocks}
        )


def _make_pending_nodes(
    tree_ids: np.ndarray, node_ids: np.ndarray | int, weights: np.ndarray | int
) -> pa.Table:
    """Create placeholder leaves for nodes whose split has not been chosen yet."""
    num_nodes = len(tree_ids)
    return pa.table(
        {
            "tree": tree_ids.astype(np.int32),
            "node": np.full(num_nodes, node_ids, np.int64),
            "feature": np.full(num_nodes, LEAF_FEATURE, np.int32),
            "threshold": np.full(num_nodes, np.inf),
            "weight": np.full(num_nodes, weights, float),
        }
    )


def _make_child_nodes(level: pa.Table) -> list[pa.Table]:
    splits = level.filter(pc.field("feature") != LEAF_FEATURE)
    tree, node, weight, left_weight = (
        splits[name].to_numpy() for name in (*NODE_KEY, "weight", "left_weight")
    )
    return [
        _make_pending_nodes(tree, 2 * node, left_weight),
        _make_pending_nodes(tree, 2 * node + 1, weight - left_weight),
    ]
