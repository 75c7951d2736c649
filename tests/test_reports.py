import math
from pathlib import Path

import numpy as np
import pytest

from cohortpay.plans import dashboards, reports, reports_sql
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    run_sql,
    collect_tuples,
    write_graduates,
)

SAMPLE_ROWS = [
    ("North", "Alder", "Maths", 2022, 900.0),
    ("North", "Alder", "Physics", 2022, 990.0),
    ("North", "Alder", "Maths", 2023, 950.0),
    ("South", "Birch", "Maths", 2022, 700.0),
    ("South", "Birch", "Physics", 2023, 750.0),
    ("East", "Cedar", "Maths", 2022, 600.0),
]


@pytest.mark.parametrize(
    "job",
    [
        reports.top_specialties_by_year,
        dashboards.top_specialties_matrix,
        reports.top_regions_by_year,
        dashboards.top_regions_matrix,
        dashboards.region_year_matrix,
        reports.yearly_salary_means,
        reports.available_filters,
        reports.list_regions,
        reports.list_universities,
        reports.specialties_by_university,
        reports.year_range,
    ],
)
def test_report_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), getattr(reports_sql, job.__name__.upper()), data_dir
    )


def test_ranking_uses_latest_year_per_region(spark, folder):
    write_graduates(folder, SAMPLE_ROWS)
    assert collect_tuples(reports.top_specialties_by_year(spark, folder)) == [
        ("East", "Maths", "Cedar", 2022, 600.0, 1),
        ("North", "Maths", "Alder", 2022, 900.0, 1),
        ("North", "Maths", "Alder", 2023, 950.0, 1),
        ("South", "Physics", "Birch", 2023, 750.0, 1),
    ]


@pytest.mark.parametrize("top_n", [1, 5000])
def test_programme_with_null_name_sets_latest_year_but_is_not_ranked(
    spark, folder, top_n
):
    write_graduates(
        folder,
        [
            ("Empty", "U", "a", 2022, 1.0),
            ("Empty", "U", None, 2023, 2.0),
            ("Kept", "U", "a", 2023, 1.0),
            ("Kept", None, "b", 2023, 9.0),
            ("Kept", "U", "c", 2024, math.nan),
            (None, "U", "a", 2023, 1.0),
        ],
    )
    result_df = reports.top_specialties_by_year(spark, folder, top_n=top_n)
    assert collect_tuples(result_df) == [("Kept", "a", "U", 2023, 1.0, 1)]


def test_tied_means_rank_by_name_regardless_of_row_count(spark, folder):
    row_counts = {"a": 1, "b": 3, "c": 7, "d": 10}
    write_graduates(
        folder,
        [
            ("R", "U", name, 2023, 50000.1)
            for name, n in row_counts.items()
            for _ in range(n)
        ],
    )
    result_df = reports.top_specialties_by_year(spark, folder)
    assert collect_tuples(result_df, "specialty", "salary") == [
        (name, 50000.1) for name in row_counts
    ]


def test_regions_below_min_years_leave_rank_gaps(spark, folder):
    latest_rows = [
        ("A", "U", "S", 2023, 300.0),
        ("B", "U", "S", 2023, 200.0),
        ("C", "U", "S", 2023, 100.0),
    ]
    write_graduates(
        folder,
        [*latest_rows, ("B", "U", "S", "unknown", 1.0), ("C", "U", "S", 2022, 1.0)],
    )
    result_df = reports.top_regions_by_year(spark, folder, top_n=2)
    assert collect_tuples(result_df, "region", "year", "rank") == [
        ("B", 0, 2),
        ("B", 2023, 2),
    ]
    lenient_df = reports.top_regions_by_year(
        spark, folder, top_n=1, min_years=1, university="U", specialty="S"
    )
    assert collect_tuples(lenient_df, "region", "rank") == [("A", 1)]


def test_matrix_infers_year_columns_unless_specified(spark, folder):
    write_graduates(folder, SAMPLE_ROWS)
    matrix_df = reports.top_specialties_matrix(
        spark, folder, region="North", years=None
    )
    assert matrix_df.columns == ["region", "rank", "label", "y2022", "y2023"]
    assert collect_tuples(matrix_df) == [("North", 1, "Maths (Alder)", 900.0, 950.0)]
    by_specialty_df = reports.region_year_matrix(
        spark, folder, label="specialty", years=[2021, 2023]
    )
    assert sorted(collect_tuples(by_specialty_df)) == [
        ("Maths", None, 950.0),
        ("Physics", None, 750.0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        reports.top_specialties_matrix,
        reports.top_regions_matrix,
        reports.region_year_matrix,
    ],
)
def test_matrix_adds_column_for_new_year_by_default(spark, folder, job):
    write_graduates(folder, [("R", "U", "S", 2023, 1.0), ("R", "U", "S", 2024, 2.0)])
    assert collect_tuples(job(spark, folder), "y2023", "y2024") == [(1.0, 2.0)]


def test_yearly_means_include_duplicates_and_unparseable_years(spark, folder):
    year_salaries = [
        (2022, 10.0),
        ("2022.5", 10.0),
        (2022, 40.0),
        ("soon", 7.0),
        (2023, math.nan),
    ]
    write_graduates(
        folder,
        [
            *(("R", "U", "S", *row) for row in year_salaries),
            ("R", None, "S", 2023, 1.0),
        ],
    )
    means = collect_tuples(
        reports.yearly_salary_means(spark, folder).drop(
            "region", "university", "specialty"
        )
    )
    assert sorted(means) == [(0, 7.0, 1, 2, False), (2022, 20.0, 3, 2, True)]


def test_filters_sort_names_by_code_point_and_years_numerically(spark, folder):
    names = ["", " ", "Z", "a", "\uff5e", "\U0001f600"]
    years = ["999", " 2021 ", "2021.7", "1e3", "2020 or so", "-5"]
    write_graduates(
        folder,
        [
            (name, None, None, year, None)
            for name, year in zip(names, years, strict=True)
        ],
    )
    values = [
        value
        for (value,) in collect_tuples(
            reports.available_filters(spark, folder), "value"
        )
    ]
    assert values == [*names, "-5", "0", "999", "1000", "2021"]


def test_report_reads_csv_extract_directly(spark, folder):
    with pytest.raises(FileNotFoundError):
        reports.year_range(spark, folder)
    lines = [
        ("object_name", "university", "specialty", "year", "average_salary_norm_med"),
        *SAMPLE_ROWS,
    ]
    Path(folder, "extract.csv").write_text(
        "".join(";".join(map(str, line)) + "\n" for line in lines)
    )
    result_df = reports.top_specialties_by_year(spark, folder, region="South")
    assert collect_tuples(result_df) == [("South", "Physics", "Birch", 2023, 750.0, 1)]


def test_empty_extract_produces_empty_reports(spark, folder):
    write_graduates(folder, [])
    assert collect_tuples(reports.top_regions_matrix(spark, folder, years=None)) == []
    assert collect_tuples(reports.specialties_by_university(spark, folder)) == []
    assert collect_tuples(reports.year_range(spark, folder)) == [(None, None)]


def test_rejects_negative_top_n(spark, data_dir):
    with pytest.raises(ValueError, match="negative"):
        reports.top_specialties_by_year(spark, data_dir, top_n=-1)


def test_ranking_scans_once_and_applies_window_group_limit_before_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(reports.top_specialties_by_year(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "row_number(), 5, Partial" in plan
    assert "Join" not in plan


def test_scan_pushes_down_region_filter_and_prunes_columns(spark, data_dir, capsys):
    reports.top_specialties_by_year(spark, data_dir, region="North").explain(
        "formatted"
    )
    plan_fields = dict(
        line.split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if ": " in line
    )
    assert "EqualTo(object_name,North)" in plan_fields["PushedFilters"]
    assert plan_fields["ReadSchema"].count(":") == 5


def test_approx_quartiles_are_within_rank_error(spark, folder):
    salaries = np.random.default_rng(0).lognormal(11, 0.5, 30_000)
    write_graduates(
        folder,
        [("R", None, None, 2020, salary) for salary in [*salaries, math.nan, None]],
    )
    (row,) = reports.approx_salary_quartiles(spark, folder).collect()
    assert row.row_count == len(salaries)
    for quantile, value in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
        assert value in salaries
        assert (salaries < value).mean() == pytest.approx(quantile, abs=0.01)


def test_approx_filter_counts_are_close_to_exact_counts(spark, folder):
    large_region_rows = [
        ("Big", f"u{n // 7}", f"s{n // 100}", 2020, None) for n in range(30_000)
    ]
    write_graduates(
        folder,
        [
            *large_region_rows,
            ("Blank", "", "", 2020, None),
            ("Bare", None, None, 2020, None),
        ],
    )
    exact = {
        row.pop("region"): row
        for row in run_sql(reports_sql.EXACT_FILTER_COUNTS, folder).to_pylist()
    }
    estimates = reports.approx_filter_counts(spark, folder).collect()
    assert {row.region for row in estimates} == set(exact)
    for row in estimates:
        assert row[1:] == pytest.approx(tuple(exact[row.region].values()), rel=0.05)
