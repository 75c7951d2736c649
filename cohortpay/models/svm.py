"""One-vs-one linear support vector machines.

Each class pair minimises its summed hinge loss plus half the squared L2 norm of the weights. MLlib's
``LinearSVC`` needs hundreds of passes per pair on this non-smooth loss and reports no optimality gap.
Here all pairs share a few passes, using aggregation and disaggregation (Park and Klabjan, 2016):

1. Spark groups the rows into clusters and returns their sizes and centroids.
2. Optimising over the centroids gives the next hyperplane and a lower bound on the true optimum.
3. The next pass splits the clusters along that hyperplane's margin and computes its true objective.

The hinge loss is linear on either side of a margin, so the two bounds converge quickly. The number of
clusters depends on the number of features and passes, but not on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.functions.conditions import count_true
from cohortpay.functions.scores import linear_predictor
from cohortpay.models.arrays import to_matrix
from cohortpay.sources.tables import create_small_df

# A pair has converged when its objective is provably within this relative tolerance of the optimum.
GAP = 1e-4
# Raise rather than publish a pair whose optimality gap has not shrunk for this many passes.
STALLED_PASSES = 10
# Initial clusters are unit grid cells of the standardised features, up to this many standard deviations.
GRID_REACH = 3
# Clusters are also bucketed by log2 distance from the latest margin, clamped to this range.
FINEST_BAND, WIDEST_BAND = -6, 1
# Maximum class pairs per pass, which limits the number of clusters collected to the driver at once.
PAIRS_PER_PASS = 128
SMOOTHINGS = 10.0 ** -np.arange(9)
NEWTON_STEPS = 50
SIDES = "pair int, label int, sign double, tried array<array<double>>"


@dataclass(frozen=True)
class PairwiseSvm:
    """One hyperplane (intercept, then weights) per class pair, positive for the higher class label."""

    class_count: int
    planes: list[list[float]]
    objectives: list[float]

    @classmethod
    def fit(cls, df: DataFrame, width: int, class_count: int) -> PairwiseSvm:
        """Fit on materialized rows with ``width`` standardised features in ``point`` and a 0-based ``label``."""
        states = [
            _PairFitState(pair, [np.zeros(width + 1)])
            for pair in combinations(range(class_count), 2)
        ]
        for start in range(0, len(states), PAIRS_PER_PASS):
            while pending := [
                state
                for state in states[start : start + PAIRS_PER_PASS]
                if not state.finished
            ]:
                clusters = _aggregate_clusters(df, width, pending)
                for pair_index, state in enumerate(pending):
                    state.advance(clusters.filter(pc.field("pair") == pair_index))
        return cls(
            class_count,
            [state.best.tolist() for state in states],
            [state.objective for state in states],
        )

    @property
    def pairs(self) -> list[tuple[int, int]]:
        return list(combinations(range(self.class_count), 2))

    def score(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a ``scores`` column with each class's vote count divided by the number of pairs."""
        if not self.pairs:
            return df.withColumn("scores", F.array(F.lit(1.0)))
        votes: list[list[Column]] = [[] for _ in range(self.class_count)]
        for (negative_class, positive_class), (intercept, *weights) in zip(
            self.pairs, self.planes, strict=True
        ):
            decision_value = linear_predictor(
                intercept, weights, [F.col(name) for name in features]
            )
            votes[negative_class].append(decision_value <= 0)
            votes[positive_class].append(decision_value > 0)
        return df.withColumn(
            "scores",
            F.array(
                *(count_true(class_votes) / len(self.pairs) for class_votes in votes)
            ),
        )


@dataclass
class _PairFitState:
    """Solver state for one class pair: candidate hyperplanes, the best so far, and bounds on the optimum."""

    pair: tuple[int, int]
    tried: list[np.ndarray]
    best: np.ndarray = field(init=False)
    objective: float = math.inf
    lower_bound: float = 0.0
    stalled: int = 0

    @property
    def finished(self) -> bool:
        return self.objective <= self.lower_bound * (1 + GAP)

    def advance(self, clusters: pa.Table) -> None:
        latest_plane = self.tried[-1]
        previous_gap = self.objective - self.lower_bound
        sizes = clusters["size"].to_numpy()
        centroids = to_matrix(clusters["centre"], len(latest_plane))
        # No cluster straddles the margin of a candidate hyperplane, so this is the objective over all rows.
        if (
            objective := _smoothed_hinge_objective(latest_plane, sizes, centroids)
        ) < self.objective:
            self.best, self.objective = latest_plane, objective
        self.tried.append(_optimise_plane(latest_plane, sizes, centroids))
        self.lower_bound = max(
            self.lower_bound,
            _smoothed_hinge_objective(self.tried[-1], sizes, centroids),
        )
        self.stalled = (
            0 if self.objective - self.lower_bound < previous_gap else self.stalled + 1
        )
        if self.stalled >= STALLED_PASSES:
            raise ArithmeticError(
                f"the separator of the classes {self.pair} does not converge"
            )


def _aggregate_clusters(
    df: DataFrame, width: int, states: Sequence[_PairFitState]
) -> pa.Table:
    """Collect each pair's clusters. ``centre`` is the mean of (1, features), negated for the lower class label."""
    plane_rows = [
        (pair_index, label, sign, [plane.tolist() for plane in reversed(state.tried)])
        for pair_index, state in enumerate(states)
        for label, sign in zip(state.pair, (-1.0, 1.0), strict=True)
    ]
    planes_df = F.broadcast(create_small_df(df.sparkSession, plane_rows, SIDES))
    feature_cols = [F.col("point")[i] for i in range(width)]
    sign = F.col("sign")
    slacks = [_margin_slack(f"tried[{i}]", width) for i in range(len(states[0].tried))]
    grid_buckets = [
        _clamp(F.floor(col), -GRID_REACH, GRID_REACH - 1) for col in feature_cols
    ]
    slack_bucket = _clamp(F.floor(F.log2(F.abs(slacks[0]))), FINEST_BAND, WIDEST_BAND)
    margin_violations = [slack > 0 for slack in slacks]
    grouped = df.join(planes_df, "label").groupBy(
        "pair", "sign", slack_bucket, *grid_buckets, *margin_violations
    )
    centroid = F.array(sign, *(sign * F.avg(col) for col in feature_cols))
    clusters_df = grouped.agg(F.count("*").alias("size"), centroid.alias("centre"))
    return clusters_df.select("pair", "size", "centre").toArrow()


def _margin_slack(plane_expr: str, width: int) -> Column:
    """Return a row's slack for the hyperplane ``plane_expr``; positive if the row violates the margin."""
    terms = (f"{plane_expr}[{i + 1}] * point[{i}]" for i in range(width))
    return F.expr(f"1 - sign * ({plane_expr}[0] + {' + '.join(terms)})")


def _clamp(value: Column, low: int, high: int) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _smoothed_hinge_objective(
    plane: np.ndarray, sizes: np.ndarray, centroids: np.ndarray, smoothing: float = 0.0
) -> float:
    slack = 1 - centroids @ plane
    return (
        float(sizes @ (slack + np.hypot(slack, smoothing)) + plane[1:] @ plane[1:]) / 2
    )


def _optimise_plane(
    plane: np.ndarray, sizes: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Fit a hyperplane to weighted centroids by Newton's method, gradually reducing the hinge smoothing."""
    penalty_mask = np.arange(len(plane)) > 0
    for smoothing in SMOOTHINGS:
        for _ in range(NEWTON_STEPS):
            slack = 1 - centroids @ plane
            smooth_abs = np.hypot(slack, smoothing)
            gradient = (
                penalty_mask * plane
                - (sizes * (1 + slack / smooth_abs) / 2) @ centroids
            )
            hessian = (
                np.diag(penalty_mask + 1e-9)
                + (centroids.T * (sizes * smoothing**2 / smooth_abs**3 / 2)) @ centroids
            )
            step = np.linalg.lstsq(hessian, gradient)[0]
            old_loss = _smoothed_hinge_objective(plane, sizes, centroids, smoothing)
            while (
                new_loss := _smoothed_hinge_objective(
                    plane - step, sizes, centroids, smoothing
                )
            ) > old_loss:
                step /= 2
            plane = plane - step
            if old_loss - new_loss <= 1e-12 * old_loss:
                break
    return plane
