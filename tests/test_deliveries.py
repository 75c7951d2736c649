import csv
import io
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from cohortpay.columns import TARGET
from cohortpay.plans import deliveries, deliveries_sql, publishing, publishing_sql
from cohortpay.sources.folders import read_salary_lines
from cohortpay.sources.store import Document, Store
from tests.support import (
    assert_matches_sql,
    collect_tuples,
    write_deliveries,
    write_graduates,
)

HEADER = f"object_name;year;{TARGET}"

# Synthetic, intentionally malformed CSV files.
MALFORMED_FILES = {
    "a.csv": [
        "\ufeff\r",
        f'\ufeff"{TARGET}";size;object_name;year;size\r',
        ' 1e3 ;7;"North; ""Upper""";2021.7\r',
        "",
        '"NA";; the "Best" ;soon',
        "5",
        '5;1;"cut off',
        "5;1;North;2021;;",
        "5,5;x;North;2021",
        f"{TARGET};size;object_name;year",
    ],
    "blank.csv": ["", "\r"],
    "header.csv": [HEADER],
}


@pytest.mark.parametrize(
    "job",
    [
        deliveries.salary_csv_ingest,
        deliveries.delivery_quality_report,
        deliveries.delivery_feature_columns,
        deliveries.encode_delivered_rows,
        deliveries.salary_delivery_merge,
    ],
)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), getattr(deliveries_sql, job.__name__.upper()), data_dir
    )


@pytest.mark.parametrize(
    "job", [deliveries.encode_delivered_rows, deliveries.salary_delivery_merge]
)
def test_salted_joins_match_sql(spark, small_data_dir, without_broadcasts, job):
    sql = getattr(deliveries_sql, job.__name__.upper())
    assert_matches_sql(job(spark, small_data_dir), sql, small_data_dir)


def test_published_reports_match_sql(spark, data_dir, output_dir):
    totals_df = publishing.salary_reports_publish(spark, data_dir, output_dir)
    assert_matches_sql(totals_df, publishing_sql.SALARY_REPORTS_PUBLISH, data_dir)
    assert (
        "y2024"
        in Store(spark, output_dir).table("top_specialties_matrix").read().columns
    )


def test_ingest_quarantines_malformed_lines_and_is_idempotent(
    spark, folder, output_dir
):
    write_deliveries(folder, MALFORMED_FILES)
    deliveries.salary_csv_ingest(spark, folder, output_dir)
    lines_df = deliveries.salary_csv_ingest(spark, folder, output_dir).orderBy(
        "line_no"
    )

    assert collect_tuples(
        lines_df, "line_no", "status", "object_name", "year", TARGET
    ) == [
        (3, "ok", 'North; "Upper"', 2021, 1000.0),
        (5, "ok", ' the "Best" ', None, None),
        (6, "ok", None, None, 5.0),
        (7, "open_quote", None, None, None),
        (8, "extra_fields", None, None, None),
        (9, "bad_number", None, None, None),
        (10, "bad_number", None, None, None),
    ]
    store = Store(spark, output_dir)
    salaries_df = store.table("salaries").read().orderBy("line_no")
    assert collect_tuples(salaries_df, "extra_columns") == [
        ({"size": "7"},),
        ({"size": None},),
        ({"size": None},),
    ]
    quarantined_df = store.table("rejected_lines").read().orderBy("line_no")
    assert [row.line for row in quarantined_df.collect()] == MALFORMED_FILES["a.csv"][
        6:
    ]


def test_reports_include_files_without_data_rows(spark, folder):
    write_deliveries(folder, MALFORMED_FILES)
    quality_df = deliveries.delivery_quality_report(spark, folder).orderBy("file_name")
    counts = collect_tuples(quality_df, "data_lines", "accepted_lines", "missing_cells")
    assert counts == [(7, 3, 40), (0, 0, 0), (0, 0, 0)]
    columns_df = deliveries.delivery_feature_columns(spark, folder).orderBy(
        "file_name", "position"
    )
    assert collect_tuples(columns_df, "position", "inferred_type", "role") == [
        (1, "double", "target"),
        (2, "integer", "numeric"),
        (3, "string", "category"),
        (4, "string", "dropped"),
        (1, "empty", "category"),
        (2, "empty", "numeric"),
        (3, "empty", "target"),
    ]


def test_ingest_round_trips_csv_writer_output(spark, folder):
    rng = np.random.default_rng(3)

    def random_text():
        return "".join(rng.choice(list('a; "\\,я'), rng.integers(1, 7)))

    records = [(random_text(), random_text(), random_text()) for _ in range(500)] + [
        ('";' * 50_000, "long", "field")
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(
        [("gender", "university", "specialty"), *records]
    )
    write_deliveries(folder, {"a.csv": buffer.getvalue().split("\n")})
    lines_df = deliveries.salary_csv_ingest(spark, folder).orderBy("line_no")
    assert collect_tuples(lines_df, "gender", "university", "specialty") == records


def test_line_numbers_are_preserved_across_input_partitions(spark, folder):
    large_file_lines = [f"line {n}\r" if n % 9 else "" for n in range(3000)]
    lines_by_file = {"big 1+1%.csv": large_file_lines, "small.csv": ["x", "y"]}
    for name, lines in lines_by_file.items():
        Path(folder, name).write_bytes("\n".join(lines).encode())
    Path(folder, "notes.txt").write_text("not a delivery")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")

    expected = [
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    assert sorted(collect_tuples(read_salary_lines(session, folder))) == expected


def test_merge_keeps_latest_record_regardless_of_arrival_order(
    spark, folder, output_dir, monkeypatch
):
    write_graduates(
        folder,
        [("A", None, None, "2020.0", 1.0)] * 2 + [("B", None, None, None, 2.0)] * 2,
    )
    table = Store(spark, output_dir).table("merged_salaries")

    def run_merge(lines_by_file):
        write_deliveries(folder, lines_by_file)
        merged_df = deliveries.salary_delivery_merge(spark, folder, output_dir)
        return sorted(
            collect_tuples(merged_df, "object_name", "source", "action", TARGET)
        )

    unchanged_rows = [("B", "graduates", "kept", 2.0)] * 2
    merged_rows = run_merge({"2.csv": [HEADER, "A;2020;8", "A;2020;", "C;2020;3"]})
    assert merged_rows == [
        ("A", "2.csv", "updated", None),
        *unchanged_rows,
        ("C", "2.csv", "inserted", 3.0),
    ]

    folders_before = table.folders()
    assert run_merge({"1.csv": [HEADER, "A;2020;9"]}) == merged_rows
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Document, "write", Mock(side_effect=InterruptedError))
        run_merge({"3.csv": [HEADER, "C;2020;4"]})
    assert table.folders() == folders_before
    assert run_merge({"3.csv": [HEADER, "C;2020;4"]})[-1] == (
        "C",
        "3.csv",
        "inserted",
        4.0,
    )
