"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortpay.columns import TARGET
from cohortpay.sources.tables import SCHEMAS

INPUT_SCHEMAS = SCHEMAS | {
    "report_requests": (
        "request_id bigint, received_at timestamp_ntz, report string, object_name string, university string, "
        "specialty string, top_n int, min_data_points int, years_ahead int"
    ),
    "extract_lines": SCHEMAS["salary_lines"],
    "specimens": "specimen_id bigint, a double, b double, c double, d double, species string",
    "sample_features": "sample_id bigint, dataset_type string, f0 double, f1 double, f2 double, f3 double",
    "sample_labels": "sample_id bigint, species string",
    "case_files": "file_name string, content string, received_at timestamp_ntz",
}


def write_table(data_dir, table_name, rows, schemas=INPUT_SCHEMAS):
    """Write an input table as Parquet from tuples or dicts. Columns omitted from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(schemas[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{data_dir}/{table_name}.parquet"
    )


def make_graduate(region, university, specialty, year, salary, **extra_columns):
    year = None if year is None else str(year)
    series_key = {
        "object_name": region,
        "university": university,
        "specialty": specialty,
    }
    return series_key | {"year": year, TARGET: salary} | extra_columns


def write_graduates(data_dir, rows):
    """Write the ``graduates`` table from ``make_graduate`` records, or from tuples of its arguments."""
    records = [row if isinstance(row, dict) else make_graduate(*row) for row in rows]
    write_table(
        data_dir,
        "graduates",
        [{"row_id": n} | record for n, record in enumerate(records, 1)],
    )


def write_deliveries(data_dir, lines_by_file):
    """Write the ``salary_lines`` table from a mapping of file names to their lines."""
    rows = [
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    write_table(data_dir, "salary_lines", rows)


def write_samples(data_dir, rows):
    """Write the feature and label tables from (dataset_type, four features, species) tuples. IDs start at 0."""
    write_table(
        data_dir,
        "sample_features",
        [(n, split, *features) for n, (split, features, _) in enumerate(rows)],
    )
    write_table(
        data_dir,
        "sample_labels",
        [(n, species) for n, (_, _, species) in enumerate(rows)][::-1],
    )


def collect_tuples(df, *columns):
    """Collect a DataFrame, or the given columns of it, as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets (ignoring order), within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _is_close(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-6)
    return ours == theirs


def collect_stage_metrics(spark, action):
    """Run ``action`` and return Spark's metrics for each stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
