import csv
import random
from pathlib import Path

import pytest

from cohortpay.columns import TARGET
from cohortpay.operators import quoting
from cohortpay.plans import cleaning, extracts, extracts_sql, reports
from cohortpay.sources.store import Store
from tests.support import assert_matches_sql, collect_tuples

HEADER = f"object_name;university;specialty;year;{TARGET};average_salary_fact_avg"

# Synthetic, intentionally malformed CSV files.
FILES = {
    "top.csv": "year\n",
    "annual 2024%/a.csv": (
        f'year;"class.size";Year;{TARGET}\r\n2024;7;"two\r\n\r\nlines";1\r\n2024;8;x;1,5\r\n'
    ),
    "annual 2024%/b.csv": f'{TARGET};note\n2;\n3;"cut\noff',
}


def test_extract_load_matches_sql(spark, data_dir):
    assert_matches_sql(
        extracts.salary_extract_load(spark, data_dir),
        extracts_sql.SALARY_EXTRACT_LOAD,
        data_dir,
    )


def test_loads_one_table_per_folder_without_losing_records(spark, folder, output_dir):
    for name, content in FILES.items():
        Path(folder, name).parent.mkdir(exist_ok=True)
        Path(folder, name).write_bytes(content.encode())
    extracts.salary_extract_load(spark, folder, output_dir)
    records_df = extracts.salary_extract_load(spark, folder, output_dir).orderBy(
        "file_name", "line_no"
    )

    assert collect_tuples(records_df, "line_no", "line_count", "status") == [
        (2, 3, "ok"),
        (5, 1, "bad_number"),
        (2, 1, "ok"),
        (3, 2, "open_quote"),
    ]
    store = Store(spark, output_dir)
    root_report, annual_report = (
        store.table("extract_report").read().orderBy("extract_name").collect()
    )
    assert [
        (row.extract_name, row.loaded, row.quarantined)
        for row in (root_report, annual_report)
    ] == [("", 0, 0), ("annual 2024%", 2, 2)]
    assert store.table(root_report.table_name).read().dtypes == [("year", "int")]
    annual_df = store.table(annual_report.table_name).read().orderBy(TARGET)
    assert annual_df.columns == ["year", "class.size", "Year_", TARGET, "note"]
    assert collect_tuples(annual_df) == [
        (2024, 7.0, "two\r\n\r\nlines", 1.0, None),
        (None, None, None, 2.0, None),
    ]
    rejected_df = store.table("rejected_records").read()
    assert sorted(collect_tuples(rejected_df, "line")) == [
        ("2024;8;x;1,5\r",),
        ('3;"cut\noff',),
    ]


def test_load_round_trips_csv_writer_output_across_blocks(
    spark, folder, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(quoting, "BLOCK_BITS", 2)
    rng = random.Random(0)
    rows = [
        tuple(
            "".join(rng.choices('a;"\n\n\r я', k=rng.choice([1, 4, 60])))
            for _ in range(2)
        )
        for _ in range(200)
    ]
    with Path(folder, "a.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=";").writerows([("university", "specialty"), *rows])
    loaded_df = extracts.salary_extract_load(spark, folder).orderBy("line_no")
    assert collect_tuples(loaded_df, "university", "specialty") == rows


def test_report_reads_multiline_csv_and_raises_on_malformed_record(spark, folder):
    csv_text = f'{HEADER};note\nR;U;S;2024;200;1\nR;U;S;2024;800;1;"two\nlines"\nR;U;S;soon;5;1\n'
    Path(folder, "a.csv").write_text(csv_text)
    assert dict(
        collect_tuples(reports.yearly_salary_means(spark, folder), "year", "salary")
    ) == {2024: 500.0, 0: 5.0}
    Path(folder, "a.csv").write_text(f"{csv_text}R;U;S;2024;500;1,5\n")
    with pytest.raises(
        ValueError, match=r"1 unreadable records, the first at a.csv:6 \(bad_number\)"
    ):
        reports.yearly_salary_means(spark, folder)


def test_csv_profile_does_not_count_unparseable_year_as_missing(spark, folder):
    Path(folder, "a.csv").write_text(f"year;{TARGET}\nsoon;1\n;1\n2020;1\n2021;1\n")
    assert collect_tuples(cleaning.missing_by_column(spark, folder)) == [
        ("year", 1, "25.00%", "string", 1)
    ]
