import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from cohortpay.models.registry import ModelRegistry
from cohortpay.plans import classifiers, scoring, scoring_sql
from cohortpay.sources.files import exists
from cohortpay.sources.store import Store
from tests.support import assert_matches_sql, collect_tuples, write_samples, write_table

FIXED_TIMESTAMP = datetime(2025, 1, 31, 23, 59, 58, 999_999)
RECORD = '{"0": 1, "1": 2.5, "2": 3e0, "3": -4}'
LABEL = '{"0": "a"}'

# Synthetic, intentionally malformed JSON documents.
MALFORMED_JSON_SUFFIXES = ['],"x":[1', '],"closed":true} junk', "]] junk", "],[1"]
INVALID_CASES = [
    *(
        f'{{"X": [{RECORD}], "y": [{LABEL}]}}{suffix}'
        for suffix in MALFORMED_JSON_SUFFIXES
    ),
    "",
    "null",
    f'[{{"X": [{RECORD}], "y": [{LABEL}]}}]',
    f'{{"X": [{RECORD}], "y": [{LABEL}]',
    f'{{"X": [{RECORD}], "y": [{LABEL}]}} and more',
    f'{{"x": [{RECORD}], "y": [{LABEL}]}}',
    '{"X": [], "y": []}',
    f'{{"X": {RECORD}, "y": {LABEL}}}',
    f'{{"X": [{RECORD}, {RECORD}], "y": [{LABEL}]}}',
    f'{{"X": [{RECORD}], "y": [{{"0": 1}}]}}',
    f'{{"X": [{RECORD}], "y": [{{"0": null}}]}}',
    f'{{"X": [null], "y": [{LABEL}]}}',
    *(
        f'{{"X": [{RECORD.replace("-4", bad)}], "y": [{LABEL}]}}'
        for bad in ('"4"', "NaN", "1e999", "true")
    ),
]
INVALID_BODIES = [
    None,
    *('{"features": [1, 2, 3, 4]}' + suffix for suffix in MALFORMED_JSON_SUFFIXES),
    "[1, 2, 3, 4]",
    "{'features': [1, 2, 3, 4]}",
    '{"Features": [1, 2, 3, 4]}',
    '{"features": [1, 2, 3]}',
    '{"features": [1, 2, 3, 4]',
    '{"features": [1, 2, 3, 4]}}',
    '{"features": [1, 2, 3, 4]}, {"features": [1, 2, 3, 4]}',
    *(f'{{"features": [1, 2, 3, {bad}]}}' for bad in ("null", '"4"', '"NaN"', "[4]")),
    *(f'{{"features": [1, 2, 3, {bad}]}}' for bad in ("Infinity", "1e999", "04")),
]
VALID_BODIES = [
    '{"note": {"features": []},\n "features": [12, 5.2, 64e-1, 2.5]} ',
    '{"features": [1.7e308, -1.7e308, 1e-320, 123456789012345678901234567890]}',
]


@pytest.fixture(scope="module")
def model_dir(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    classifiers.gaussian_nb_classifier(spark, data_dir, path)
    return path


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_case_files,
        scoring.classifier_confusion,
        scoring.score_prediction_requests,
        scoring.rescore_prediction_log,
    ],
)
def test_scoring_with_saved_model_matches_sql(spark, data_dir, model_dir, job):
    sql = getattr(scoring_sql, job.__name__.upper())
    assert_matches_sql(job(spark, data_dir, model_dir=model_dir), sql, data_dir)


@pytest.mark.parametrize(
    "job", [scoring.classifier_smoke_test, scoring.case_files_flatten]
)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), getattr(scoring_sql, job.__name__.upper()), data_dir
    )


def test_raises_for_unknown_unregistered_or_missing_model(spark, data_dir, output_dir):
    with pytest.raises(ValueError, match="unknown classifier"):
        scoring.classifier_smoke_test(spark, data_dir, model_name="gnb")
    with pytest.raises(LookupError, match="train it first"):
        scoring.classifier_smoke_test(spark, data_dir, model_dir=output_dir)
    registry = ModelRegistry(Store(spark, output_dir))
    registry.register([("GNB", registry.new_folder("GNB"), {})])
    with pytest.raises(FileNotFoundError, match="is not there"):
        scoring.classifier_smoke_test(spark, data_dir, model_dir=output_dir)


def test_quarantines_invalid_cases_and_records_experiment_per_valid_case(
    spark, folder, output_dir, model_dir
):
    valid = f'{{"y": [{LABEL}],\n "note": [1, {{}}], "X": [{RECORD}]}}'
    files = {
        "common_1.json": valid,
        "common_2.json": valid,
        "skipped.json.bak": valid,
        "skipped.JSON": valid,
    }
    files |= {f"bad_{n:02}.json": content for n, content in enumerate(INVALID_CASES)}
    write_table(
        folder,
        "case_files",
        [(name, content, FIXED_TIMESTAMP) for name, content in files.items()],
    )

    result_df = scoring.score_case_files(
        spark, folder, output_dir, model_dir=model_dir
    ).orderBy("file_name")

    expected = [("invalid", None, None)] * len(INVALID_CASES)
    expected += [("scored", 1, "exp_common_2025_01_31_23_59_58")] * 2
    assert collect_tuples(result_df, "status", "records", "experiment_id") == expected
    store = Store(spark, output_dir)
    quarantined_df = store.table("invalid_case_files").read().orderBy("file_name")
    assert [row.content for row in quarantined_df.collect()] == INVALID_CASES
    experiments = store.table("experiments").read().collect()
    assert [row.mode for row in experiments] == ["func"] * 2
    assert all(
        Store(spark, row.model_path).document("model").exists() for row in experiments
    )
    assert all(
        exists(spark, experiments[0][f"{name}_path"])
        for name in ("features", "labels", "cases")
    )


def test_reads_case_files_from_directory(spark, folder, model_dir):
    path = Path(folder, "case 1.json")
    path.write_text(
        json.dumps(
            {"X": [json.loads(RECORD)] * 2, "y": [{"0": "a"}, {"0": "б"}]}, indent=2
        )
    )
    os.utime(path, (0, int(FIXED_TIMESTAMP.replace(tzinfo=UTC).timestamp())))
    Path(folder, "notes.txt").write_text("not a case")
    assert collect_tuples(scoring.case_files_flatten(spark, folder)) == [
        ("case 1.json", 0, 1.0, 2.5, 3.0, -4.0, "a"),
        ("case 1.json", 1, 1.0, 2.5, 3.0, -4.0, "б"),
    ]
    scored_df = scoring.score_case_files(spark, folder, model_dir=model_dir)
    assert collect_tuples(scored_df, "experiment_id") == [
        ("exp_case 1_2025_01_31_23_59_58",)
    ]


def test_requests_are_logged_or_quarantined_exactly_once(
    spark, folder, output_dir, model_dir
):
    request_rows = [
        (n, FIXED_TIMESTAMP, None, body)
        for n, body in enumerate([None, *VALID_BODIES, *INVALID_BODIES])
    ]
    existing_prediction = (0, None, "[]", 9, 0.5, None, "someone")
    write_table(folder, "predict_requests", request_rows * 2)
    write_table(folder, "predictions", [existing_prediction])

    first_run_df = scoring.score_prediction_requests(
        spark, folder, output_dir, model_dir=model_dir
    )
    rerun_df = scoring.score_prediction_requests(
        spark, folder, output_dir, model_dir=model_dir
    )

    assert collect_tuples(rerun_df.orderBy("request_id")) == collect_tuples(
        first_run_df.orderBy("request_id")
    )
    statuses = [row.status for row in first_run_df.orderBy("request_id").collect()]
    assert statuses == ["already_logged", "saved", "saved"] + ["rejected"] * len(
        INVALID_BODIES
    )
    store = Store(spark, output_dir)
    existing_row, typical_row, outlier_row = (
        store.table("predictions").read().orderBy("id").collect()
    )
    assert tuple(existing_row) == existing_prediction
    assert json.loads(typical_row.input_features) == [12, 5.2, 6.4, 2.5]
    assert outlier_row.confidence == 1.0
    rejected_df = store.table("rejected_requests").read().orderBy("request_id")
    assert [row.body for row in rejected_df.collect()] == INVALID_BODIES


def test_rerun_picks_up_new_input_log_records(spark, folder, output_dir, model_dir):
    write_table(
        folder,
        "predict_requests",
        [(n, FIXED_TIMESTAMP, None, VALID_BODIES[0]) for n in (1, 2)],
    )
    for logged_ids in ([], [2, 3]):
        write_table(
            folder,
            "predictions",
            [(n, None, "[]", 9, 0.5, None, None) for n in logged_ids],
        )
        result_df = scoring.score_prediction_requests(
            spark, folder, output_dir, model_dir=model_dir
        )
    assert dict(collect_tuples(result_df, "request_id", "status")) == {
        1: "saved",
        2: "already_logged",
    }
    assert sorted(
        collect_tuples(Store(spark, output_dir).table("predictions").read(), "id")
    ) == [(1,), (2,), (3,)]


def test_confusion_matrix_and_rescoring_with_well_separated_classes(spark, folder):
    write_samples(
        folder,
        [("train", (size,) * 4, "ab"[size > 5]) for size in (0.0, 1.0, 9.0, 10.0)],
    )
    samples = [(0, "a"), (1, "a"), (0, "a"), (9, "a"), (9, "c")]
    case = {
        "X": [dict.fromkeys("0123", size) for size, _ in samples],
        "y": [{"0": label} for _, label in samples],
    }
    write_table(folder, "case_files", [("a.json", json.dumps(case), FIXED_TIMESTAMP)])
    inputs = ["[0, 0, 0, 0]", "[9, 9, 9, 9]", "[9, 9, 9]"]
    write_table(
        folder,
        "predictions",
        [(n, None, text, 0, 0.5, None, None) for n, text in enumerate(inputs)],
    )

    confusion = sorted(collect_tuples(scoring.classifier_confusion(spark, folder)))
    assert confusion == [("a", "a", 3, 0.75), ("a", "b", 1, 0.25), ("c", "b", 1, 1.0)]
    rescored = sorted(collect_tuples(scoring.rescore_prediction_log(spark, folder)))
    assert rescored == [
        (0, 0, 0, 1.0, False),
        (1, 0, 1, 1.0, True),
        (2, 0, None, None, None),
    ]
