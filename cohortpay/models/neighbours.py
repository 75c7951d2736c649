"""Exact k-nearest-neighbour search between two large datasets, without a cross join.

The training points are partitioned into cells of roughly equal size. A query first searches its home
cell, which gives an upper bound on the distance to its k-th neighbour, and then searches only the
other cells within that distance. Most queries need no other cell.

Skew is limited in three ways: duplicate points are capped at the k lowest IDs, as the rest can never
be selected; an oversized cell is split into a grid of shards, and a query searches only those within
its radius; and a shard with many queries is salted (the ``lane`` column).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.functions.conditions import all_not_null
from cohortpay.models.arrays import group_into_lists, sample_points, to_matrix
from cohortpay.models.boxes import BoxTree, KnnSearchConfig, build_box_tree, nearest
from cohortpay.operators.joins import join_lookup, estimate_row_bytes
from cohortpay.operators.ordering import top_n_per_group, with_surrogate_key
from cohortpay.sources.scratch import materialize, materialize_with_totals
from cohortpay.sources.tables import create_small_df

# Maximum number of training points, and of queries, that a task compares at once.
BLOCK_ROWS = 200_000
SMALLEST_CELL = 1000
# Cap the cell count at 2**15 so that tables with one row per cell can be broadcast.
MAX_CELL_DEPTH = 15
LANDMARKS_PER_CELL = 64
CUTS = "cell bigint, cuts array<array<double>>"
BLOCK = ["cell", "shard"]
# Relative padding on the per-axis search radius, to cover rounding error from taking the p-th root.
ROUNDING = 1e-9
VISIT_SCHEMA = (
    "id bigint, point array<double>, cell bigint, shard bigint, "
    "found array<struct<powered: double, neighbour_id: bigint, label: int>>"
)


@dataclass(frozen=True)
class KnnModel:
    """Training ``points`` indexed by cell, ``cells`` with bounding boxes and split points, and search settings."""

    points: DataFrame
    cells: list[dict]
    k: int
    p: float
    class_count: int

    @classmethod
    def fit(
        cls, df: DataFrame, width: int, class_count: int, k: int, p: float = 2
    ) -> KnnModel:
        """Index materialized rows with a unique ``id``, a ``point`` of ``width`` features and a class ``label``."""
        if k < 1 or not 1 <= p < math.inf:
            raise ValueError(
                f"the neighbour count and the Minkowski power must be at least 1, got {k}, {p}"
            )
        row_count = df.count()
        rows_per_core = row_count / df.sparkSession.sparkContext.defaultParallelism
        rows_per_cell = min(BLOCK_ROWS / 2, max(rows_per_core, SMALLEST_CELL))
        depth = min(
            MAX_CELL_DEPTH, max(0, math.ceil(math.log2(row_count / rows_per_cell)))
        )
        sample = np.unique(
            sample_points(df, row_count, LANDMARKS_PER_CELL << depth, width), axis=0
        )
        box_tree, _ = build_box_tree(sample, min(depth, len(sample).bit_length() - 1))

        eligible_df = top_n_per_group(df, ["point"], ["id"], k).select(
            "id", "label", "point"
        )
        points_df = materialize(
            eligible_df.withColumn("cell", _assign_home_cell(box_tree)), "points"
        )
        coords = [F.col("point")[axis] for axis in range(width)]
        cells_df = points_df.groupBy("cell").agg(
            F.count("*").alias("size"),
            F.array(*map(F.min, coords)).alias("low"),
            F.array(*map(F.max, coords)).alias("high"),
        )
        return cls(
            points_df,
            _split_oversized_cells(points_df, cells_df.toArrow().to_pylist()),
            k,
            p,
            class_count,
        )

    def find(
        self, queries: DataFrame, p: float | None = None, tolerance: float = 0.0
    ) -> DataFrame:
        """Find the k nearest neighbours of each query (unique ``id``, ``point``), breaking ties by lowest ID.

        Returns ``id``, ``position`` (rank, nearest first), ``neighbour_id``, ``label`` and ``distance``.
        """
        config = KnnSearchConfig(self.k, p or self.p, tolerance)
        box_tree = self._boxes()
        home_df = queries.select(
            "id", "point", _assign_home_cell(box_tree).alias("cell")
        )
        home_df = _with_shard(home_df, self.cells)
        results_df = self._visit(home_df.withColumn("reach", F.lit(math.inf)), config)
        if len(self.cells) > 1 or any(self.cells[0]["cuts"]):
            results_df = materialize(results_df, "found")
            results_df = results_df.unionByName(
                self._visit(self._other_blocks(results_df, box_tree, config), config)
            )
        candidates_df = results_df.select("id", F.inline("found"))
        nearest_df = top_n_per_group(
            candidates_df, ["id"], ["powered", "neighbour_id"], self.k, "position"
        )
        distance = F.pow("powered", 1 / config.p).alias("distance")
        return nearest_df.select("id", "position", "neighbour_id", "label", distance)

    def score(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``scores``, the fraction of the neighbours' votes for each class."""
        keyed_df = with_surrogate_key(df, "_row")
        queries_df = keyed_df.filter(all_not_null(features)).select(
            F.col("_row").alias("id"), F.array(*features).alias("point")
        )
        votes_df = (
            self.find(queries_df)
            .groupBy(F.col("id").alias("_row"))
            .agg(self.vote_shares().alias("scores"))
        )
        return keyed_df.join(votes_df, "_row", "left").drop("_row")

    def vote_shares(self) -> Column:
        """Return an aggregate expression for the fraction of neighbours in each class."""
        votes = [
            F.count_if(F.col("label") == label) for label in range(self.class_count)
        ]
        return F.array(*(count / F.count("*") for count in votes))

    @property
    def _block_count(self) -> int:
        return sum(-(-cell["size"] // BLOCK_ROWS) for cell in self.cells)

    def _boxes(self) -> BoxTree:
        cell_ids = [cell["cell"] for cell in self.cells]
        shape = (1 << max(cell_ids).bit_length(), len(self.cells[0]["low"]))
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        low[cell_ids], high[cell_ids] = (
            [cell[bound] for cell in self.cells] for bound in ("low", "high")
        )
        return BoxTree.over(low, high)

    def _other_blocks(
        self, home_results_df: DataFrame, box_tree: BoxTree, config: KnnSearchConfig
    ) -> DataFrame:
        """Return one row per query and non-home shard that could contain one of the query's neighbours."""

        @F.arrow_udf("array<bigint>")
        def find_candidate_cells(points: pa.Array, bounds: pa.Array) -> pa.Array:
            pairs = box_tree.within(
                to_matrix(points, box_tree.low.shape[1]), bounds.to_numpy(), config
            )
            query_indices, cell_ids = map(np.concatenate, zip(*pairs, strict=True))
            return group_into_lists(query_indices, pa.array(cell_ids), len(points))

        bound = F.coalesce(F.get("found", self.k - 1)["powered"], F.lit(math.inf))
        bounded_df = home_results_df.select(
            "id", "point", F.struct(*BLOCK).alias("home"), bound.alias("reach")
        )
        cell_probes_df = bounded_df.withColumn(
            "cell", F.explode_outer(find_candidate_cells("point", "reach"))
        )
        radius = F.pow("reach", 1 / config.p) * (1 + ROUNDING)
        shard_probes_df = _with_cuts(cell_probes_df, self.cells).withColumn(
            "shard", F.explode(_shards_within_radius(radius, box_tree.low.shape[1]))
        )
        non_home_df = shard_probes_df.filter(F.struct(*BLOCK) != F.col("home"))
        return non_home_df.select("id", "point", "cell", "shard", "reach")

    def _visit(self, probes_df: DataFrame, config: KnnSearchConfig) -> DataFrame:
        """For each (query, shard) pair, return the nearest points in that shard as ``found``."""
        width = len(self.cells[0]["low"])

        def search_block(queries: pa.Table, points: pa.Table) -> pa.Table:
            points = points.sort_by("id").combine_chunks()
            query_indices = np.empty(0, int)
            point_indices = np.empty(0, int)
            powered_dists = np.empty(0)
            if len(queries) and len(points):
                matrices = to_matrix(points["point"], width), to_matrix(
                    queries["point"], width
                )
                query_indices, point_indices, powered_dists = nearest(
                    *matrices, queries["reach"].to_numpy(), config
                )
            neighbours = pa.StructArray.from_arrays(
                [
                    powered_dists,
                    points["id"].to_numpy()[point_indices],
                    points["label"].to_numpy()[point_indices],
                ],
                ["powered", "neighbour_id", "label"],
            )
            neighbour_lists = group_into_lists(query_indices, neighbours, len(queries))
            return queries.select(["id", "point", *BLOCK]).append_column(
                "found", neighbour_lists
            )

        skew_df = (
            probes_df.groupBy(*BLOCK)
            .agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("lanes"))
            .filter("lanes > 1")
        )
        hot_shards_df, lookup_bytes = materialize_with_totals(
            skew_df, "busy-shards", estimate_row_bytes(skew_df)
        )

        def with_salt_count(df: DataFrame) -> DataFrame:
            if not lookup_bytes:
                return df.withColumn("lanes", F.lit(1).cast("long"))
            joined_df = join_lookup(
                df,
                hot_shards_df,
                BLOCK,
                spread_by=["id"],
                how="left",
                lookup_bytes=lookup_bytes,
            )
            return joined_df.fillna({"lanes": 1})

        queries_df = with_salt_count(probes_df).withColumn(
            "lane", F.pmod(F.xxhash64("id"), "lanes")
        )
        points_df = with_salt_count(_with_shard(self.points, self.cells)).withColumn(
            "lane", _explode_range("lanes")
        )
        keys = [*BLOCK, "lane"]
        # The search is compute-heavy relative to its input size, so set the task count explicitly.
        num_tasks = max(
            2 * probes_df.sparkSession.sparkContext.defaultParallelism,
            self._block_count // 16,
        )
        left = (
            queries_df.select(*keys, "id", "point", "reach")
            .repartition(num_tasks, *keys)
            .groupBy(*keys)
        )
        right = (
            points_df.select(*keys, "id", "point", "label")
            .repartition(num_tasks, *keys)
            .groupBy(*keys)
        )
        return left.cogroup(right).applyInArrow(search_block, VISIT_SCHEMA)


def _split_oversized_cells(points: DataFrame, cells: list[dict]) -> list[dict]:
    """Add per-axis quantile split points (``cuts``) to the cells until no shard exceeds ``BLOCK_ROWS``."""
    width = len(cells[0]["low"])
    cells = {cell["cell"]: cell | {"cuts": [[]] * width} for cell in cells}
    oversized_ids = [
        cell_id for cell_id, cell in cells.items() if cell["size"] > BLOCK_ROWS
    ]
    num_buckets = 2
    while oversized_ids and num_buckets**width < 2**63:
        quantiles = (np.arange(1, num_buckets) / num_buckets).tolist()
        cuts = (
            F.array_distinct(F.percentile_approx(F.col("point")[axis], quantiles))
            for axis in range(width)
        )
        oversized_df = points.filter(F.col("cell").isin(oversized_ids))
        for cell_id, cell_cuts in (
            oversized_df.groupBy("cell").agg(F.array(*cuts)).collect()
        ):
            cells[cell_id]["cuts"] = cell_cuts
        shard_sizes_df = (
            _with_shard(oversized_df, list(cells.values())).groupBy(*BLOCK).count()
        )
        oversized_ids = [
            row.cell
            for row in shard_sizes_df.filter(F.col("count") > BLOCK_ROWS)
            .select("cell")
            .distinct()
            .collect()
        ]
        num_buckets *= 2
    return list(cells.values())


def _with_cuts(df: DataFrame, cells: list[dict]) -> DataFrame:
    cuts_df = create_small_df(
        df.sparkSession, [(cell["cell"], cell["cuts"]) for cell in cells], CUTS
    )
    lookup_bytes = sum(
        8 * (len(axis_cuts) + 2) for cell in cells for axis_cuts in cell["cuts"]
    )
    return join_lookup(
        df, cuts_df, ["cell"], spread_by=["id"], lookup_bytes=lookup_bytes
    )


def _with_shard(df: DataFrame, cells: list[dict]) -> DataFrame:
    """Add ``shard``, the ID of the shard that contains each point within its cell."""
    if not any(any(cell["cuts"]) for cell in cells):
        return df.withColumn("shard", F.lit(0).cast("long"))
    shard = _shards_within_radius(F.lit(0.0), len(cells[0]["cuts"]))[0]
    return _with_cuts(df, cells).withColumn("shard", shard).drop("cuts")


def _shards_within_radius(radius: Column, width: int) -> Column:
    """Return the shards within ``radius`` of ``point`` on every axis, as mixed-radix IDs (one digit per axis)."""

    def expand_axis(shards: Column, axis: int) -> Column:
        cuts = F.col("cuts")[axis]
        value = F.col("point")[axis]
        first = F.size(F.filter(cuts, lambda cut: cut < value - radius))
        last = F.size(F.filter(cuts, lambda cut: cut < value + radius))
        shifted = F.transform(shards, lambda shard: shard * (F.size(cuts) + 1))
        return F.flatten(
            F.transform(shifted, lambda shard: F.sequence(shard + first, shard + last))
        )

    return reduce(expand_axis, range(width), F.array(F.lit(0).cast("long")))


def _assign_home_cell(box_tree: BoxTree) -> Column:
    @F.arrow_udf("bigint")
    def home_cell(points: pa.Array) -> pa.Array:
        return pa.array(box_tree.home(to_matrix(points, box_tree.low.shape[1])))

    return home_cell("point")


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))
