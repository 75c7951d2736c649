import math
import random

import numpy as np
import pytest

from cohortpay.llm import jobs, jobs_sql
from cohortpay.llm.vector_search import (
    ApproximationFile,
    VectorPage,
    quantise_embeddings,
)
from tests.llm.corpus import make_df
from tests.support import assert_matches_sql, get_physical_plan, collect_tuples

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (None, [1.0]),
    (900, None),
    (901, [None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (904, [1e30]),
]


def brute_force_search(rows, query_ids, k):
    vectors = [
        (vec_id, [math.floor(1024 * value) for value in embedding])
        for vec_id, embedding in rows
    ]
    neighbours = []
    for query_id, query in (vector for vector in vectors if vector[0] in query_ids):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize(
    ("bits", "k", "scale"), [(1, 10, 1), (6, 10, 1), (4, 3, 2e5), (8, 500, 1)]
)
def test_search_matches_brute_force(spark, bits, k, scale):
    rng = random.Random(bits)
    embeddings = [[scale * rng.gauss(0, 1) for _ in range(8)] for _ in range(200)]
    embeddings += [embeddings[0]] * 100 + [[0.0] * 8, [], [-0.0001], [0.5] * 11] * 3
    rows = [*enumerate(embeddings, -50), (1, embeddings[0]), (1, embeddings[0])]
    vectors_df = quantise_embeddings(make_df(spark, rows + INVALID_VECTORS, SCHEMA))
    index = ApproximationFile.build(vectors_df, bits, page_values=900)
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 3 = 0"), k, block_values=500
    )
    assert not any(
        join in get_physical_plan(neighbours_df) for join in ("Cartesian", "NestedLoop")
    )
    assert sorted(collect_tuples(neighbours_df)) == brute_force_search(
        rows, range(-51, 900, 3), k
    )


def test_score_bounds_prune_most_exact_reads(spark):
    embeddings = np.random.default_rng(0).normal(size=(2000, 16))
    vectors_df = quantise_embeddings(
        make_df(spark, enumerate(embeddings.tolist()), SCHEMA)
    )
    (page_row,) = ApproximationFile.build(vectors_df).pages.collect()
    page = VectorPage.unpack(*page_row[1:])
    lower_bounds, upper_bounds = page.bounds(page.vectors[:20])
    exact_scores = page.vectors[:20] @ page.vectors.T
    assert (lower_bounds <= exact_scores).all() and (exact_scores <= upper_bounds).all()
    assert (
        page.nearest(page.vectors[:20], np.zeros(exact_scores.shape, bool), 10)[2]
        < 0.05 * exact_scores.size
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [(1, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = quantise_embeddings(make_df(spark, rows, SCHEMA))
    assert ApproximationFile.build(vectors_df).search(vectors_df).collect() == []


def test_nearest_embeddings_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, data_dir), jobs_sql.NEAREST_EMBEDDINGS, data_dir
    )
