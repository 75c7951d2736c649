import math

import pytest
from cohortpay.operators.deliveries import sanitize_column_names
from cohortpay.plans import samples, samples_sql
from cohortpay.sources.store import Store, Table
from tests.support import assert_matches_sql, collect_tuples, write_table


def test_features_and_labels_are_joined_by_id_not_position(spark, folder):
    write_table(
        folder,
        "sample_features",
        [(n, "train", float(n), math.nan, 0.0, 0.0) for n in (1, 2, 3)],
    )
    write_table(folder, "sample_labels", [(4, "d"), (2, None), (1, "a")])
    aligned_df = samples.align_features_labels(spark, folder)
    assert sorted(
        collect_tuples(aligned_df, "sample_id", "status", "f0", "f1", "species")
    ) == [
        (1, "paired", 1.0, None, "a"),
        (2, "paired", 2.0, None, None),
        (3, "no_label", 3.0, None, None),
        (4, "no_features", None, None, "d"),
    ]


def test_unknown_headers_are_sanitized_to_unique_column_names():
    name_mapping = sanitize_column_names(
        ["a b", "a.b", "", "Year", "_verdict", "выпуск"]
    )
    assert list(name_mapping.values()) == [
        "a_b",
        "a_b_",
        "unnamed",
        "Year_",
        "verdict",
        "выпуск",
    ]


@pytest.mark.parametrize(
    "job", [samples.align_features_labels, samples.standardize_samples]
)
def test_sample_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), getattr(samples_sql, job.__name__.upper()), data_dir
    )


def test_scaling_handles_constant_missing_and_infinite_features(spark, folder):
    rows = [
        (1, "train", 1.0, 7.0, None, math.inf),
        (2, "train", 3.0, 7.0, math.nan, 4.0),
        (3, "Train", 100.0, 9.0, 5.0, -math.inf),
    ]
    write_table(folder, "sample_features", rows)
    assert sorted(collect_tuples(samples.standardize_samples(spark, folder))) == [
        (1, "train", -1.0, 0.0, None, None),
        (2, "train", 1.0, 0.0, None, 0.0),
        (3, "Train", 98.0, 2.0, None, None),
    ]


def test_specimens_round_trip_through_csv(spark, folder, output_dir):
    labels = [
        " padded ",
        "",
        None,
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "end\r",
        "back\\",
        "NA",
        '""',
        " ",
    ]
    measurements = (0.1 + 0.2, None, -math.inf)
    write_table(
        folder,
        "specimens",
        [(n, *measurements, math.nan, label) for n, label in enumerate(labels)],
    )

    samples.specimen_split_files(spark, folder, output_dir, test_share=0.5)
    rows = (
        samples.specimen_split_files(spark, folder, output_dir)
        .orderBy("specimen_id")
        .collect()
    )

    assert [row[3:] for row in rows] == [
        (*measurements, None, label) for label in labels
    ]
    expected_split_indices = [("test", n) for n in range(3)] + [
        ("train", n) for n in range(8)
    ]
    assert sorted((row.split, row.row_index) for row in rows) == expected_split_indices
    all_labels_df = Table(
        spark, Store(spark, output_dir).document("split_paths").read()["all_labels"]
    ).read()
    assert sorted(row.row_index for row in all_labels_df.collect()) == list(range(11))
