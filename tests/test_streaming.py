import math
import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortpay.columns import TARGET
from cohortpay.sources.store import Document, Store
from cohortpay.streaming import records, records_sql, salaries, salaries_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_graduate,
    collect_stage_metrics,
    collect_tuples,
    write_graduates,
    write_table,
)

EARLY = datetime(2024, 3, 31, 2)
LATE = datetime(2025, 1, 1, 0, 59, 59, 999_999)


@pytest.fixture
def stopped_once(spark, small_data_dir, output_dir, monkeypatch):
    """Return a runner that fails a job just after its second write to ``table``, then reruns it to completion."""

    def run(job, table):
        original_write = Document.write

        def write_then_fail(document, *args):
            original_write(document, *args)
            if (
                document.path.endswith(f"/{table}/_manifest")
                and document.version() == 2
            ):
                raise InterruptedError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Document, "write", write_then_fail)
            job(spark, small_data_dir, output_dir)
        return job(spark, small_data_dir, output_dir)

    return run


@pytest.fixture
def arrival(folder):
    """Return a factory that creates a new subdirectory of the inbox on each call."""

    def make_subdir():
        path = Path(folder, f"arrival-{len(os.listdir(folder))}")
        path.mkdir()
        return path

    return make_subdir


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (salaries.stream_salary_file_ingest, "salaries", salaries_sql),
        (salaries.stream_deduplicate_graduates, "distinct_records", salaries_sql),
        (salaries.stream_missing_profile, "missing_profile", salaries_sql),
        (salaries.stream_top_specialties, "contender_means", salaries_sql),
        (salaries.stream_salary_forecast, "forecasts", salaries_sql),
        (records.stream_prediction_hourly, "hourly_calls", records_sql),
        (records.stream_metric_history, "model_metrics", records_sql),
    ],
)
def test_stream_matches_sql_after_mid_batch_failure(
    small_data_dir, stopped_once, job, table, sql
):
    assert_matches_sql(
        stopped_once(job, table), getattr(sql, job.__name__.upper()), small_data_dir
    )


def test_scoring_logs_exactly_once_after_mid_batch_failure(
    small_data_dir, stopped_once
):
    log_df = stopped_once(records.stream_prediction_scoring, "predictions")
    parsed_df = log_df.withColumn(
        "input_features", F.from_json("input_features", "array<double>")
    )
    assert_matches_sql(parsed_df, records_sql.SCORED_LOG_WITH_ARRAYS, small_data_dir)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            salaries.stream_salary_file_ingest,
            "salary_lines",
            salaries_sql.STREAM_SALARY_FILE_INGEST,
        ),
        (
            salaries.stream_deduplicate_graduates,
            "graduates",
            salaries_sql.STREAM_DEDUPLICATE_GRADUATES,
        ),
        (
            salaries.stream_missing_profile,
            "graduates",
            salaries_sql.STREAM_MISSING_PROFILE,
        ),
        (
            salaries.stream_top_specialties,
            "graduates",
            salaries_sql.STREAM_TOP_SPECIALTIES,
        ),
        (
            salaries.stream_salary_forecast,
            "graduates",
            salaries_sql.STREAM_SALARY_FORECAST,
        ),
        (
            records.stream_prediction_scoring,
            "predict_requests",
            records_sql.SCORED_LOG_WITH_ARRAYS,
        ),
        (
            records.stream_prediction_hourly,
            "predictions",
            records_sql.STREAM_PREDICTION_HOURLY,
        ),
        (
            records.stream_metric_history,
            "metric_posts",
            records_sql.STREAM_METRIC_HISTORY,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rerun_processes_rows_appended_to_single_file_table(
    spark, small_data_dir, folder, output_dir, job, table, sql
):
    for name in ("sample_features", "sample_labels"):
        shutil.copy(f"{small_data_dir}/{name}.parquet", folder)
    source_df = spark.read.parquet(f"{small_data_dir}/{table}.parquet")
    in_first_batch = (F.hash(source_df[0]) < 0) | (source_df[0] == source_df.first()[0])
    for batch_df in (
        source_df.filter(in_first_batch),
        source_df.filter(~in_first_batch),
    ):
        assert not batch_df.isEmpty()
        batch_df.coalesce(1).write.parquet(f"{folder}/{table}.parquet", mode="append")
        result_df = job(spark, folder, output_dir)
    if "input_features" in result_df.columns:
        result_df = result_df.withColumn(
            "input_features", F.from_json("input_features", "array<double>")
        )
    assert_matches_sql(result_df, sql, small_data_dir)


def test_overwritten_table_emits_only_new_rows(spark, folder, output_dir):
    for row_count in (20, 50, 50):
        write_graduates(folder, [("R", "U", "S", 2020, 1.0)] * row_count)
        profile_df = salaries.stream_missing_profile(spark, folder, output_dir)
        assert set(collect_tuples(profile_df, "row_count")) == {(row_count,)}


def test_partitioned_table_is_replayed_in_multiple_batches(
    spark, small_data_dir, folder, output_dir
):
    graduates_df = spark.read.parquet(f"{small_data_dir}/graduates.parquet")
    graduates_df.write.partitionBy("gender").parquet(f"{folder}/graduates.parquet")
    profile_df = salaries.stream_missing_profile(spark, folder, output_dir)
    assert_matches_sql(profile_df, salaries_sql.STREAM_MISSING_PROFILE, small_data_dir)
    assert Path(
        output_dir, "streams", "missing_profile", "checkpoint", "commits", "2"
    ).exists()


def test_csv_files_are_ingested_once_regardless_of_modification_time(
    spark, folder, output_dir
):
    def ingest():
        salaries_df = salaries.stream_salary_file_ingest(
            spark, folder, output_dir, inbox=folder
        )
        return sorted(
            collect_tuples(salaries_df, "file_name", "line_no", "year", TARGET)
        )

    assert ingest() == []
    Path(folder, "b.csv").write_text(f"year;{TARGET}\n2020;1\n\n2020;1\n2020;x\n")
    ingest()
    Path(folder, "a.csv").write_text(f"{TARGET};year\n2;2021\n")
    os.utime(Path(folder, "a.csv"), (1e9, 1e9))
    assert ingest() == [
        ("a.csv", 2, 2021, 2.0),
        ("b.csv", 2, 2020, 1.0),
        ("b.csv", 4, 2020, 1.0),
    ]
    assert collect_tuples(
        Store(spark, output_dir).table("rejected_lines").read(), "line"
    ) == [("2020;x",)]


def test_duplicate_arriving_after_restart_is_dropped(
    spark, folder, output_dir, arrival
):
    write_graduates(
        arrival(), [make_graduate("R", None, "S", 2020, None, oktmo="1")] * 2
    )
    salaries.stream_deduplicate_graduates(spark, folder, output_dir, inbox=folder)
    write_graduates(
        arrival(), [("R", None, "S", 2020, math.nan), ("R", None, "S", "2020.0", None)]
    )
    deduplicated_df = salaries.stream_deduplicate_graduates(
        spark, folder, output_dir, inbox=folder
    )
    assert sorted(collect_tuples(deduplicated_df, "year", TARGET)) == [
        ("2020", None),
        ("2020.0", None),
    ]


def test_stale_top_specialties_are_removed(spark, folder, output_dir, arrival):
    def ingest_and_rank(*rows):
        write_graduates(arrival(), rows)
        top_df = salaries.stream_top_specialties(
            spark, folder, output_dir, inbox=folder, top_n=1
        )
        return collect_tuples(top_df, "specialty", "salary")

    assert ingest_and_rank(("R", "U", "a", 2022, 9.0), ("R", "U", "b", 2022, 6.0)) == [
        ("a", 9.0)
    ]
    assert ingest_and_rank(("R", "U", "a", 2022, 1.0), ("R", "U", "c", 2021, 99.0)) == [
        ("b", 6.0)
    ]
    assert ingest_and_rank(("R", "U", None, 2023, 1.0)) == []


def test_forecast_resumes_from_inbox_after_replay(
    spark, folder, output_dir, tmp_path, arrival
):
    historical_rows = [
        ("R", "U", "a", 2021, 10.0),
        ("R", "U", "a", 2022, 30.0),
        ("R", "U", "b", 2022, 5.0),
    ]
    write_graduates(tmp_path, historical_rows)
    salaries.stream_salary_forecast(spark, str(tmp_path), output_dir)
    write_graduates(
        arrival(), [("R", "U", "a", 2020, 10.0), ("R", "U", "a", 2021, 30.0)]
    )
    forecast_df = salaries.stream_salary_forecast(
        spark, str(tmp_path), output_dir, inbox=folder
    )
    expected = [("a", 3, 2022, 30.0, 60.0), ("b", 1, 2022, 5.0, None)]
    assert_same_rows(collect_tuples(forecast_df.drop("region", "university")), expected)


def test_late_row_updates_hourly_aggregate(spark, folder, output_dir, arrival):
    for rows in ([(EARLY, 0.2), (LATE, 0.5), (None, 0.5)], [(EARLY, 0.6)]):
        write_table(
            arrival(),
            "predictions",
            [(0, ts, "[]", 7, prob, None, None) for ts, prob in rows],
        )
        hourly_df = records.stream_prediction_hourly(
            spark, folder, output_dir, inbox=folder
        )
    assert sorted(collect_tuples(hourly_df)) == [
        (EARLY, "unknown", 2, 0.4),
        (datetime(2025, 1, 1), "unknown", 1, 0.5),
    ]


def test_redelivered_and_late_posts_are_counted_once(
    spark, folder, output_dir, arrival
):
    for posts in ([(1, LATE), (2, EARLY)], [(1, LATE), (3, EARLY)]):
        write_table(
            arrival(), "metric_posts", [(*post, "r2", "0.5", None) for post in posts]
        )
        history_df = records.stream_metric_history(
            spark, folder, output_dir, inbox=folder, limit=2
        )
    assert dict(collect_tuples(history_df, "position", "post_id")) == {1: 1, 2: 3}
    assert Store(spark, output_dir).table("model_metrics").read().count() == 3


@pytest.mark.parametrize(
    "job", [salaries.stream_missing_profile, salaries.stream_salary_forecast]
)
def test_empty_stream_returns_empty_table(spark, folder, job):
    write_graduates(folder, [])
    assert collect_tuples(job(spark, folder)) == []


def test_table_is_split_into_batches_without_buffering_rows(spark, folder):
    write_graduates(folder, [("R", "U", f"s{n}", 2020, 1.0) for n in range(300)])
    stages = collect_stage_metrics(
        spark, lambda: salaries.stream_missing_profile(spark, folder)
    )
    write_stages = [stage for stage in stages if stage.outputRecords()]
    assert sum(stage.outputRecords() for stage in write_stages) == 300
    assert sum(stage.peakExecutionMemory() for stage in write_stages) == 0
