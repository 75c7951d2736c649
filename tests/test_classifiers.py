import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from cohortpay.models.classifiers import CLASSIFIER_SPECS
from cohortpay.models import svm
from cohortpay.models.registry import ModelRegistry
from cohortpay.plans import classifiers, classifiers_sql, samples_sql, scoring
from cohortpay.sources.store import Store
from tests.support import assert_matches_sql, run_sql, collect_tuples, write_samples


@pytest.fixture(scope="module")
def plants(tmp_path_factory):
    """Write sample tables for four overlapping species (one rare), with label noise, duplicates and invalid rows."""
    rng = np.random.default_rng(8)
    centroids = {
        "a": (11, 6, 3, 1),
        "A": (13, 5, 6, 2),
        "b ": (14, 5, 8, 3),
        "ё": (16, 6, 8, 4),
    }
    rows = []
    for species in rng.choice(list(centroids), 1800, p=[0.3, 0.36, 0.3, 0.04]):
        features = rng.normal(centroids[species], (1, 0.7, 0.8, 0.4)).round(3).tolist()
        label = rng.choice(list(centroids)) if rng.random() < 0.01 else species
        rows.append(
            (rng.choice(["train", "val", "test"], p=[0.7, 0.1, 0.2]), features, label)
        )
    base_features = rows[0][1]
    rows += [("train", base_features, label) for label in [*centroids] * 3]
    rows += [("test", base_features, "unseen"), (None, base_features, "a")]
    for split in ("train", "val", "test"):
        rows += [
            (split, [invalid, *base_features[1:]], "a")
            for invalid in (None, math.nan, math.inf)
        ] + [(split, base_features, None)]
    data_dir = str(tmp_path_factory.mktemp("plants"))
    write_samples(data_dir, rows)
    return data_dir


@pytest.fixture(scope="module")
def sets(plants):
    """Return the IDs, standardised features and species of each dataset split, ordered by ID."""
    sql = f"WITH {samples_sql.SAMPLES} SELECT * FROM samples ORDER BY sample_id"
    samples_pdf = run_sql(sql, plants).to_pandas()
    features = np.stack(samples_pdf.numbers)
    train_features = features[samples_pdf.dataset_type == "train"]
    features = (features - train_features.mean(axis=0)) / train_features.std(axis=0)
    return {
        split: SimpleNamespace(
            ids=split_pdf.sample_id.values,
            points=features[split_pdf.index],
            species=split_pdf.species.values,
        )
        for split, split_pdf in samples_pdf.groupby("dataset_type")
    }


def nearest_centroid_accuracy(splits):
    train, test = splits["train"], splits["test"]
    classes = np.unique(train.species)
    centroids = np.array(
        [train.points[train.species == label].mean(axis=0) for label in classes]
    )
    return (
        classes[np.linalg.norm(test.points[:, None] - centroids, axis=2).argmin(axis=1)]
        == test.species
    ).mean()


def pairwise_distances(splits, split, p=2):
    return np.linalg.norm(
        splits[split].points[:, None] - splits["train"].points, ord=p, axis=2
    )


def reference_knn_votes(splits, split, k, p):
    neighbour_labels = splits["train"].species[
        pairwise_distances(splits, split, p).argsort(axis=1, kind="stable")[:, :k]
    ]
    return [
        min(Counter(row).items(), key=lambda vote: (-vote[1], vote[0]))
        for row in neighbour_labels
    ]


def add_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_naive_bayes_matches_sql(spark, data_dir):
    predictions_df = classifiers.gaussian_nb_classifier(spark, data_dir)
    assert_matches_sql(predictions_df, classifiers_sql.GAUSSIAN_NB_CLASSIFIER, data_dir)


def test_naive_bayes_is_unaffected_by_constant_features(spark, folder):
    train_rows = [
        ("train", (float(x), 1.0, 1.0, 1.0), label) for x, label in enumerate("abab")
    ]
    write_samples(
        folder,
        [
            *train_rows,
            ("test", (1.0, 1.0, 1.0, 1e6), "a"),
            ("test", (1.5, 1.0, 1.0, 1.0), "b"),
        ],
    )
    predictions_df = classifiers.gaussian_nb_classifier(spark, folder).orderBy(
        "sample_id"
    )
    assert [row.confidence for row in predictions_df.collect()] == pytest.approx(
        [1 / (1 + math.exp(-0.5)), 0.5]
    )


def test_knn_predictions_match_brute_force(spark, plants, sets):
    predictions_df = classifiers.knn_classifier(spark, plants).orderBy("sample_id")
    expected = [
        (species, count / 5)
        for species, count in reference_knn_votes(sets, "test", 5, 2)
    ]
    assert collect_tuples(predictions_df, "predicted", "confidence") == expected


def test_knn_tuning_selects_most_accurate_hyperparameters(spark, plants, sets):
    rows = classifiers.knn_choose_neighbours(spark, plants).collect()
    assert len(rows) == 10
    for row in rows:
        predicted = [
            species
            for species, _ in reference_knn_votes(sets, "val", row.n_neighbors, row.p)
        ]
        assert (row.val_rows, row.correct) == (
            len(predicted),
            (sets["val"].species == predicted).sum(),
        )
    assert [row for row in rows if row.chosen] == [
        min(rows, key=lambda r: (-r.correct, r.n_neighbors, r.p))
    ]


def test_approx_nearest_neighbours_has_high_recall(spark, plants, sets):
    neighbours_pdf = (
        classifiers.approx_nearest_neighbours(spark, plants)
        .orderBy("sample_id", "position")
        .toPandas()
    )
    exact_distances = pairwise_distances(sets, "test")
    neighbour_indices = (
        sets["train"].ids.searchsorted(neighbours_pdf.neighbour_id).reshape(-1, 5)
    )
    reported_distances = neighbours_pdf.distance.to_numpy().reshape(-1, 5)
    assert reported_distances == pytest.approx(
        np.take_along_axis(exact_distances, neighbour_indices, axis=1), abs=1e-9
    )
    assert list(neighbours_pdf.neighbour_species) == list(
        sets["train"].species[neighbour_indices.ravel()]
    )
    assert (
        reported_distances <= np.sort(exact_distances)[:, 4:5] + 1e-9
    ).mean() >= 0.95


def test_logistic_regression_converges_to_optimum(spark, plants, sets):
    design = add_intercept(sets["train"].points)
    classes = np.unique(sets["train"].species)
    one_hot = sets["train"].species[:, None] == classes
    penalty_mask = np.arange(5)[:, None] > 0

    def objective(coefficients):
        return (
            -np.log(softmax(design @ coefficients)[one_hot]).sum()
            + (coefficients[1:] ** 2).sum() / 2
        )

    optimum = np.zeros((5, len(classes)))
    for _ in range(25):
        probabilities = softmax(design @ optimum)
        gradient = design.T @ (probabilities - one_hot) + penalty_mask * optimum
        softmax_jacobian = probabilities[:, :, None] * (
            np.eye(len(classes)) - probabilities[:, None]
        )
        hessian = np.einsum(
            "ni,nj,nab->iajb", design, design, softmax_jacobian
        ).reshape(optimum.size, -1)
        hessian += np.diag(penalty_mask.repeat(len(classes)))
        optimum -= np.linalg.lstsq(hessian, gradient.ravel(), rcond=1e-12)[0].reshape(
            optimum.shape
        )

    rows = classifiers.logistic_coefficients(spark, plants).orderBy("species").collect()
    coefficients = np.array([row[2:7] for row in rows]).T
    assert rows[0].objective == pytest.approx(objective(coefficients), rel=1e-9)
    assert rows[0].objective == pytest.approx(objective(optimum), rel=1e-4)
    assert coefficients[0].sum() == pytest.approx(0, abs=1e-9)
    predictions_pdf = (
        classifiers.logistic_classifier(spark, plants).orderBy("sample_id").toPandas()
    )
    expected_confidence = softmax(add_intercept(sets["test"].points) @ optimum).max(
        axis=1
    )
    assert predictions_pdf.confidence.to_numpy() == pytest.approx(
        expected_confidence, abs=0.005
    )


def svm_dual_bound(features, labels):
    """Return a lower bound on the SVM objective, using pairwise coordinate ascent (SMO) on the dual problem."""
    dual_coefs = np.zeros(len(labels))
    weights = np.zeros(features.shape[1])
    lower = np.minimum(labels, 0)
    upper = np.maximum(labels, 0)
    for _ in range(5000):
        gradient = labels - features @ weights
        i = np.where(dual_coefs < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coefs > lower, gradient, np.inf).argmin()
        direction = features[i] - features[j]
        unclipped_step = (gradient[i] - gradient[j]) / max(direction @ direction, 1e-12)
        step = max(
            0, min(unclipped_step, upper[i] - dual_coefs[i], dual_coefs[j] - lower[j])
        )
        dual_coefs[i] += step
        dual_coefs[j] -= step
        weights += step * direction
    return dual_coefs @ labels - weights @ weights / 2


def test_svm_converges_to_optimum_and_predicts_by_one_vs_one_vote(spark, plants, sets):
    train, pair_predictions = sets["train"], []
    for row in classifiers.svm_pair_hyperplanes(spark, plants).collect():
        pair_mask = np.isin(train.species, [row.species_a, row.species_b])
        hyperplane = np.array(row[3:8])
        features = train.points[pair_mask]
        labels = np.where(train.species[pair_mask] == row.species_b, 1.0, -1.0)
        primal_objective = (
            np.maximum(1 - labels * (add_intercept(features) @ hyperplane), 0).sum()
            + hyperplane[1:] @ hyperplane[1:] / 2
        )
        assert (row.train_rows, row.objective) == pytest.approx(
            (len(features), primal_objective), rel=1e-9
        )
        assert row.objective == pytest.approx(
            svm_dual_bound(features, labels), rel=1e-3
        )
        pair_predictions.append(
            np.where(
                add_intercept(sets["test"].points) @ hyperplane > 0,
                row.species_b,
                row.species_a,
            )
        )

    top_votes = [
        min(Counter(row).items(), key=lambda vote: (-vote[1], vote[0]))
        for row in np.transpose(pair_predictions)
    ]
    predictions_df = classifiers.svm_classifier(spark, plants).orderBy("sample_id")
    assert collect_tuples(predictions_df, "predicted", "confidence") == [
        (species, count / len(pair_predictions)) for species, count in top_votes
    ]


@pytest.mark.parametrize(
    ("job", "allowance"),
    [(classifiers.forest_classifier, 0.02), (classifiers.tree_classifier, 0.06)],
)
def test_tree_model_accuracy_is_within_tolerance_of_baseline(
    spark, plants, sets, job, allowance
):
    predictions_pdf = job(spark, plants).orderBy("sample_id").toPandas()
    assert list(predictions_pdf.species) == list(sets["test"].species)
    assert (
        predictions_pdf.predicted == predictions_pdf.species
    ).mean() >= nearest_centroid_accuracy(sets) - allowance
    assert predictions_pdf.confidence.between(0.25, 1).all()


def test_all_classifiers_are_registered_and_score_the_same_after_reload(
    spark, plants, sets, output_dir
):
    metrics = classifiers.train_all_classifiers(spark, plants, output_dir).collect()
    assert [row.model_name for row in metrics] == list(CLASSIFIER_SPECS)
    for row in metrics:
        assert row.accuracy >= nearest_centroid_accuracy(sets) - 0.06
        rescored_df = scoring.classifier_smoke_test(
            spark, plants, model_name=row.model_name, model_dir=output_dir
        )
        assert collect_tuples(rescored_df, "test_rows", "correct") == [
            (row.test_rows, row.correct)
        ]
    params_by_model = dict(
        collect_tuples(
            ModelRegistry(Store(spark, output_dir)).table.read(), "model_name", "params"
        )
    )
    assert dict(params_by_model["KNN"]) == {"n_neighbors": "5", "p": "2"}


def test_specimen_classifiers_train_from_split_files(spark, small_data_dir):
    metrics = classifiers.specimen_classifiers(spark, small_data_dir).collect()
    assert len(metrics) == 6 and all(row.accuracy > 0.75 for row in metrics)


def test_all_classifiers_handle_single_valid_training_sample(spark, folder):
    write_samples(
        folder,
        [
            ("train", (1.0, 2.0, 3.0, 4.0), "only"),
            ("train", (math.nan, 2.0, 3.0, 4.0), "incomplete"),
            ("train", (math.inf, 2.0, 3.0, 4.0), "infinite"),
            ("train", (1.0, 2.0, 3.0, 4.0), None),
            ("test", (1e308, -1e308, 0.0, 0.0), "only"),
            ("test", (1.0, 2.0, 3.0, 4.0), "unseen"),
        ],
    )
    metrics_df = classifiers.train_all_classifiers(spark, folder)
    assert collect_tuples(metrics_df.drop("model_name")) == [(1, 2, 1, 0.5)] * 6


def test_empty_training_set_raises(spark, folder):
    write_samples(folder, [("test", (1.0, 2.0, 3.0, 4.0), "only")])
    with pytest.raises(ValueError, match="training samples"):
        classifiers.gaussian_nb_classifier(spark, folder)


def test_svm_raises_on_non_convergence(spark, small_data_dir, monkeypatch):
    monkeypatch.setattr(svm, "GAP", -0.5)
    monkeypatch.setattr(svm, "STALLED_PASSES", 1)
    with pytest.raises(ArithmeticError, match="does not converge"):
        classifiers.svm_pair_hyperplanes(spark, small_data_dir)


@pytest.mark.parametrize(
    "job", [classifiers.gaussian_nb_classifier, classifiers.tree_classifier]
)
def test_handles_hundreds_of_classes(spark, folder, job):
    split_offsets = (("train", 0.0), ("train", 0.2), ("test", 0.1))
    write_samples(
        folder,
        [
            (split, (n + offset,) * 4, f"s{n}")
            for n in range(300)
            for split, offset in split_offsets
        ],
    )
    assert job(spark, folder).where("predicted = species").count() == 300
