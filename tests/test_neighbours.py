import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cohortpay.models import boxes, neighbours
from cohortpay.models.boxes import KnnSearchConfig, nearest
from cohortpay.models.neighbours import KnnModel
from cohortpay.sources.tables import create_small_df
from tests.support import get_physical_plan, collect_tuples

COORDINATES = st.one_of(st.integers(-3, 3).map(float), st.floats(-1e6, 1e6))


def matrices(max_rows):
    return arrays(
        float, st.tuples(st.integers(1, max_rows), st.just(3)), elements=COORDINATES
    )


def brute_force_neighbours(points, queries, k, p):
    distances = (np.abs(queries[:, None] - points) ** p).sum(axis=2)
    return distances.argsort(axis=1, kind="stable")[:, :k]


def make_points_df(spark, points):
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]
    return create_small_df(spark, rows, "id long, point array<double>, label int")


@settings(deadline=None, database=None)
@given(matrices(150), matrices(20), st.integers(1, 20), st.sampled_from([1, 2]))
def test_cell_search_matches_brute_force(points, queries, k, p):
    _, indices, _ = nearest(
        points, queries, np.full(len(queries), np.inf), KnnSearchConfig(k, p)
    )
    assert (
        indices.tolist()
        == brute_force_neighbours(points, queries, k, p).ravel().tolist()
    )


@pytest.mark.parametrize("tolerance", [0.0, 0.5])
def test_batched_search_stays_within_distance_tolerance(monkeypatch, tolerance):
    monkeypatch.setattr(boxes, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(5000, 4))
    queries = rng.normal(size=(300, 4))
    _, _, cubed_distances = nearest(
        points, queries, np.full(300, np.inf), KnnSearchConfig(5, 3, tolerance)
    )
    exact_cubed = (
        np.abs(queries[:, None] - points[brute_force_neighbours(points, queries, 5, 3)])
        ** 3
    ).sum(axis=2)
    assert (
        np.cbrt(cubed_distances / exact_cubed.ravel()) <= 1 + tolerance + 1e-12
    ).all()


@pytest.mark.parametrize(
    ("block_rows", "cell_depth", "p"), [(100, 15, 2), (150, 2, 1), (60, 0, 3)]
)
def test_distributed_search_matches_brute_force_on_skewed_data(
    spark, monkeypatch, block_rows, cell_depth, p
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "MAX_CELL_DEPTH", cell_depth)
    rng = np.random.default_rng(7)
    points = rng.permutation(
        np.vstack([rng.normal(size=(1400, 4)).round(1), np.ones((700, 4))])
    )
    outliers = rng.normal(size=(20, 4)) * 1e4
    queries = np.vstack(
        [rng.normal(size=(400, 4)).round(1), np.ones((250, 4)), outliers]
    )

    model = KnnModel.fit(make_points_df(spark, points), 4, class_count=1, k=5, p=p)
    result_df = model.find(make_points_df(spark, queries))

    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    neighbour_ids = [
        neighbour
        for (neighbour,) in collect_tuples(
            result_df.orderBy("id", "position"), "neighbour_id"
        )
    ]
    assert (
        neighbour_ids == brute_force_neighbours(points, queries, 5, p).ravel().tolist()
    )
    assert model.points.count() <= 1405


def test_returns_all_points_when_k_exceeds_training_size(spark):
    model = KnnModel.fit(
        make_points_df(spark, np.array([[3.0, 4.0], [0.0, 1.0]])), 2, class_count=1, k=5
    )
    result_df = model.find(make_points_df(spark, np.zeros((1, 2)))).orderBy("position")
    assert collect_tuples(result_df, "neighbour_id", "distance") == [(1, 1.0), (0, 5.0)]
