import random

import numpy as np
import pytest

from cohortpay.llm import jobs
from cohortpay.llm.quality import QualityModel, knn_vote
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    random_words,
    read_stored_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(rng, is_high_quality):
    """Generate normal text, or low-quality text that is either uppercase with "!!" or one repeated word."""
    words = random_words(rng, rng.randrange(30, 200), 300)
    return " ".join(
        words
        if is_high_quality
        else rng.choice([[f"{word.upper()}!!" for word in words], words[:1] * 80])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = make_df(
        spark,
        [
            *((n, make_synthetic_text(rng, n % 2)) for n in range(120)),
            (0, None),
            (120, None),
        ],
    )
    labels = [
        *((n, n % 2) for n in range(121)),
        (1, 1),
        (3, None),
        (5, 7),
        (None, 1),
        (999, 1),
    ]
    return QualityModel.fit(
        docs, make_df(spark, labels, LABELS_SCHEMA), max_labelled=100
    )


def test_knn_vote_matches_full_sort_including_ties():
    rng = np.random.default_rng(0)
    queries, train_vectors = (
        rng.integers(-2, 4, (num_rows, 4)).astype(np.float32)
        for num_rows in (700, 3000)
    )
    labels = rng.integers(0, 2, len(train_vectors)).astype(float)
    for similarities, score in zip(
        queries @ train_vectors.T,
        knn_vote(queries, train_vectors, labels, 5),
        strict=True,
    ):
        weights = similarities * (similarities >= max(1, np.sort(similarities)[-5]))
        assert score == pytest.approx(
            np.average(labels, weights=weights) if weights.any() else labels.mean()
        )


def test_filters_unseen_low_quality_documents_without_shuffle(spark, model):
    rng = random.Random(1)
    docs = make_documents_df(
        spark, [make_synthetic_text(rng, n < 20) for n in range(40)]
    )
    filtered_df = model.keep(docs)
    assert len(model.labels) == 100 and filtered_df.columns == docs.columns
    assert get_physical_plan(filtered_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")
    assert sorted(collect_tuples(filtered_df, "doc_id")) == [(n,) for n in range(20)]


def test_score_depends_only_on_text(spark, model):
    scores = dict(
        collect_tuples(model.score(make_documents_df(spark, EDGE_CASE_TEXTS)))
    )
    assert [scores[n] for n in range(3)] == [0.0] * 3 and all(
        0 <= score <= 1 for score in scores.values()
    )
    rescored_df = model.score(
        make_df(
            spark, [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 4)]
        )
    )
    assert_same_rows(
        collect_tuples(rescored_df),
        [(doc_id, score) for score in scores.values() for doc_id in (None, 4)],
    )


def test_handles_empty_labels_and_empty_input(spark, model):
    docs = make_documents_df(spark, ["some text"])
    assert collect_tuples(
        QualityModel.fit(docs, make_df(spark, [], LABELS_SCHEMA)).score(docs)
    ) == [(0, 0.5)]
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_quality_job_meets_min_recall_on_held_out_labels(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    held_out_rows = [
        row
        for row in jobs.quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if labels[row.doc_id] == label
                ]
            )
            >= min_recall
        )
