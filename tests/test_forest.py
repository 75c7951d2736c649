import os

import numpy as np
import pytest

from cohortpay.models import forest as forests
from cohortpay.models import growing, walking
from cohortpay.models.forest import Forest
from cohortpay.models.thresholds import between, find_thresholds
from cohortpay.models.trees import NODE_ORDER, TreeBuilder, TreeArrays, TreeSettings
from cohortpay.sources.tables import create_small_df
from tests.support import assert_same_rows, collect_stage_metrics, collect_tuples

RNG = np.random.default_rng(5)
POINTS = RNG.integers(0, 40, (600, 3)).astype(float)
POINTS[::17, 1] = np.nan
TARGETS = (
    POINTS[:, 0] * 100 + np.isnan(POINTS[:, 1]) * 5000 + RNG.normal(0, 300, 600)
).round()
CLASSES = np.digitize(TARGETS, [1200, 2600])


def candidate_thresholds(points):
    distinct = (np.unique(values[~np.isnan(values)]) for values in points.T)
    return [between(values[:-1], values[1:]) for values in distinct]


def make_training_df(spark, labels):
    points = [
        [None if np.isnan(value) else value for value in point] for point in POINTS
    ]
    rows = zip(range(len(points)), points, labels.astype(float).tolist(), strict=True)
    return create_small_df(spark, rows, "id long, point array<double>, label double")


def scores(forest, df):
    features_df = df.selectExpr("id", "point[0] AS a", "point[1] AS b", "point[2] AS c")
    return np.array(
        [
            row.scores
            for row in forest.score(features_df, ["a", "b", "c"])
            .orderBy("id")
            .collect()
        ]
    )


def impurity(labels, criterion):
    if criterion == "squared_error":
        return labels.var() * len(labels)
    probs = np.unique(labels, return_counts=True)[1] / len(labels)
    return len(labels) * (
        1 - probs @ probs if criterion == "gini" else -probs @ np.log(probs)
    )


@pytest.mark.parametrize("criterion", ["squared_error", "gini", "entropy"])
def test_splits_match_exhaustive_search(criterion):
    labels, class_count = (TARGETS, 0) if criterion == "squared_error" else (CLASSES, 3)
    builder = TreeBuilder(
        TreeSettings(1, 4, criterion, seed=0, bootstrap=False),
        candidate_thresholds(POINTS),
        class_count,
    )
    node_masks = {1: np.ones(len(POINTS), bool)}
    for node in builder.grow(0, 1, builder.binned(POINTS, labels)).to_pylist():
        in_node = node_masks[node["node"]]
        assert node["weight"] == in_node.sum()
        if node["feature"] < 0:
            assert node["node"] >= 16 or len(set(labels[in_node])) == 1
            continue

        def split_impurity(right, in_node=in_node):
            return sum(
                impurity(labels[in_node & side], criterion) for side in (right, ~right)
            )

        splits = [
            values > threshold for values in POINTS.T for threshold in range(-1, 40)
        ]
        min_impurity = min(
            split_impurity(right)
            for right in splits
            if 0 < (in_node & right).sum() < in_node.sum()
        )
        right = POINTS[:, node["feature"]] > node["threshold"]
        assert split_impurity(right) == pytest.approx(min_impurity, abs=1e-6)
        node_masks |= {
            2 * node["node"]: in_node & ~right,
            2 * node["node"] + 1: in_node & right,
        }


def test_unpruned_tree_reproduces_training_labels():
    points = np.unique(POINTS[~np.isnan(POINTS[:, 1])], axis=0)
    labels = RNG.normal(0, 1e4, len(points)).round()
    builder = TreeBuilder(
        TreeSettings(1, 62, "squared_error", seed=0, bootstrap=False),
        candidate_thresholds(points),
        0,
    )
    nodes = builder.grow(0, 1, builder.binned(points, labels))
    leaf_values = nodes["value"].take(TreeArrays.of(nodes).leaves(0, points))
    assert [value for (value,) in leaf_values.to_pylist()] == list(labels)


def test_binning_is_robust_to_scaler_rounding_error():
    codes = np.arange(200.0)[:, None]
    settings = TreeSettings(1, 1, "squared_error", seed=0)

    def compute_bins(mean):
        scaled = (codes - mean) / 57.7
        return (
            TreeBuilder(settings, candidate_thresholds(scaled[::2]), 0)
            .binned(scaled, np.zeros(200))["bins"]
            .tolist()
        )

    assert compute_bins(99.3) == compute_bins(np.nextafter(99.3, 100))


def test_bootstrap_weights_are_poisson_and_uncorrelated_across_trees():
    builder = TreeBuilder(
        TreeSettings(2, 1, "squared_error", seed=42), candidate_thresholds(POINTS), 0
    )
    first, second = (builder.draws(np.arange(100_000), tree) for tree in (0, 1))
    assert (first.mean(), first.var(), (first == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


@pytest.mark.parametrize(
    ("labels", "class_count", "settings"),
    [
        (TARGETS, 0, TreeSettings(4, 3, "squared_error", seed=1)),
        (CLASSES, 3, TreeSettings(4, 6, "entropy", seed=1, features_per_split=2)),
    ],
)
def test_distributed_fit_matches_single_partition_fit(
    spark, monkeypatch, labels, class_count, settings
):
    df = make_training_df(spark, labels)
    baseline = Forest.fit(df.coalesce(1), 3, settings, class_count)
    monkeypatch.setattr(growing, "TASK_VALUES", 3 * 150)
    monkeypatch.setattr(growing, "LEVELS_PER_REGROUPING", 2)
    monkeypatch.setattr(growing, "BLOCK_ROWS", 16)
    monkeypatch.setattr(growing, "TOP_NODES", 70)
    distributed = Forest.fit(df.repartition(3), 3, settings, class_count)
    assert_same_rows(collect_tuples(distributed.nodes), collect_tuples(baseline.nodes))


def test_shuffled_rows_are_shared_across_trees(spark, monkeypatch):
    df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id",
        "array(double(id % 16), double(id % 13)) point",
        "id % 16 * 9e9 + hash(id) label",
    )
    monkeypatch.setattr(growing, "TASK_VALUES", 2 * 12_000)
    stages = collect_stage_metrics(
        spark, lambda: Forest.fit(df, 2, TreeSettings(100, 3, "squared_error", seed=0))
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 40_000 * 100 * 2


def test_histogram_shuffle_files_are_removed_after_each_level(spark, monkeypatch):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    leaked_files = []
    original_split = growing._split_large_nodes

    def list_shuffle_files():
        entries = (
            entry
            for local_dir in disk_manager.localDirsString()
            for entry in os.walk(local_dir)
        )
        return {
            name
            for _, _, names in entries
            for name in names
            if name.startswith("shuffle")
        }

    def split_spy(source, partitioner):
        files_before, results = list_shuffle_files(), []
        stages = collect_stage_metrics(
            spark, lambda: results.append(original_split(source, partitioner))
        )
        assert sum(stage.shuffleWriteBytes() > 0 for stage in stages) == 1
        leaked_files.append(list_shuffle_files() - files_before)
        return results[0]

    monkeypatch.setattr(growing, "_split_large_nodes", split_spy)
    monkeypatch.setattr(growing, "TASK_VALUES", 3 * 150)
    forest = Forest.fit(
        make_training_df(spark, TARGETS), 3, TreeSettings(2, 1, "squared_error", seed=1)
    )
    assert forest.nodes.count() == 6 and leaked_files == [set(), set()]


@pytest.mark.parametrize("feature", ["int(id < 30)", "id % 9973 + if(id < 30, 1e5, 0)"])
def test_split_isolates_rare_class_in_imbalanced_data(spark, feature):
    df = spark.range(1_000_030).selectExpr(
        "id", f"array(double({feature}), 0D, 0D, 0D) point", "int(id < 30) label"
    )
    tree = Forest.fit(
        df, 4, TreeSettings(1, 62, "entropy", seed=0, bootstrap=False, max_bins=64), 2
    )
    assert sorted(collect_tuples(tree.nodes, "node", "weight")) == [
        (1, 1_000_030),
        (2, 1_000_000),
        (3, 30),
    ]


def test_distinct_values_get_separate_bins_up_to_max_bins(spark):
    df = spark.range(3000).selectExpr("array(double(id % 600), double(id), NULL) point")
    low_cardinality, high_cardinality, all_null = find_thresholds(df, 3, max_bins=600)
    assert np.floor(low_cardinality).tolist() == list(range(599)) and len(all_null) == 0
    assert (
        500 < len(high_cardinality) < 600
        and np.diff([0, *high_cardinality, 2999]).max() < 7
    )


def test_single_tree_is_trained_in_parallel(spark):
    df = spark.range(9000).selectExpr(
        "id", "array(double(id % 97), double(id % 89)) point", "id % 97 + id % 89 label"
    )
    tree = Forest.fit(
        df, 2, TreeSettings(1, 6, "squared_error", seed=0, bootstrap=False)
    )
    cores = min(spark.sparkContext.defaultParallelism, 8)
    assert tree.nodes.count() == 127
    assert (
        tree.nodes.filter("node >= 64")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        >= cores
    )


@pytest.mark.parametrize(("trees", "shipped_nodes"), [(5, 70), (2, 10)])
def test_partitioned_scoring_matches_broadcast_scoring(
    spark, monkeypatch, trees, shipped_nodes
):
    df = make_training_df(spark, CLASSES)
    forest = Forest.fit(df, 3, TreeSettings(trees, 4, "gini", seed=2), 3)
    broadcast_scores = scores(forest, df)
    monkeypatch.setattr(
        forests, "SHIPPED_BYTES", shipped_nodes * (forests.ROUTE_BYTES + 3 * 8)
    )
    monkeypatch.setattr(walking, "LANE_ROWS", 50)
    assert scores(forest, df) == pytest.approx(broadcast_scores)
    assert (broadcast_scores.argmax(axis=1) == CLASSES).mean() > 0.85


@pytest.mark.parametrize("broadcast", [True, False])
def test_scoring_does_not_collect_node_table(spark, monkeypatch, broadcast):
    df = spark.range(0, 8000, 1, 2).selectExpr(
        "id",
        "array(double(id % 97), double(id % 89), double(id % 83)) point",
        "pmod(hash(id), 3) label",
    )
    forest = Forest.fit(df, 3, TreeSettings(8, 62, "gini", seed=2), 3)
    nodes = forest.nodes.toArrow().sort_by(NODE_ORDER)
    tree_arrays = TreeArrays.of(nodes)
    values = np.array(nodes["value"].to_pylist())
    points = np.arange(3.0).repeat(3).reshape(3, 3)
    expected = (
        sum(values[tree_arrays.leaves(root, points)] for root in tree_arrays.roots) / 8
    )
    if not broadcast:
        monkeypatch.setattr(
            forests, "SHIPPED_BYTES", len(nodes) // 2 * (forests.ROUTE_BYTES + 3 * 8)
        )
    collected = []
    original_to_arrow = type(df).toArrow

    def to_arrow_spy(self):
        collected.append(original_to_arrow(self))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", to_arrow_spy)
    assert scores(forest, df.filter("id < 3")) == pytest.approx(expected)
    assert sum(table.nbytes for table in collected) <= (
        4 * len(nodes) if broadcast else 0
    )


def test_deep_tree_scored_by_subtree_matches_broadcast_scoring(spark, monkeypatch):
    df = make_training_df(spark, TARGETS)
    tree = Forest.fit(df, 3, TreeSettings(1, 62, "squared_error", seed=2))
    broadcast_scores = scores(tree, df)
    monkeypatch.setattr(forests, "SHIPPED_BYTES", 100 * (forests.ROUTE_BYTES + 8))
    assert scores(tree, df).tolist() == broadcast_scores.tolist()


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="criterion"):
        TreeSettings(1, 5, "luck", seed=0)
    with pytest.raises(ValueError, match="at least one tree"):
        TreeSettings(0, 5, "gini", seed=0)
    with pytest.raises(ValueError, match="does not suit"):
        Forest.fit(
            make_training_df(spark, TARGETS), 3, TreeSettings(1, 5, "gini", seed=0)
        )
