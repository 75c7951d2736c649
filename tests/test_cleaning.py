import math
import statistics

import numpy as np
import pytest

from cohortpay.columns import TARGET, WORK_STUDY
from cohortpay.plans import cleaning, cleaning_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_graduate,
    collect_tuples,
    write_graduates,
)


def make_salary_rows(*salaries):
    return [("R", "U", f"s{n}", 2020, salary) for n, salary in enumerate(salaries)]


@pytest.mark.parametrize(
    "job",
    [
        cleaning.salary_clean_table,
        cleaning.cleaning_audit,
        cleaning.cleaned_top_specialties,
        cleaning.missing_summary,
        cleaning.missing_by_column,
        cleaning.deduplicate_graduates,
        cleaning.impute_salary_medians,
        cleaning.impute_work_study_percent,
        cleaning.exact_salary_medians,
        cleaning.salary_outlier_filter,
        cleaning.graduation_year_features,
        cleaning.category_dictionaries,
    ],
)
def test_step_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), getattr(cleaning_sql, job.__name__.upper()), data_dir
    )


def test_deduplication_ignores_region_codes_and_treats_nan_as_null(spark, folder):
    write_graduates(
        folder,
        [
            make_graduate("R", "U", None, "2021", None, oktmo="01"),
            make_graduate("R", "U", None, "2021", math.nan, oktmo="02"),
            make_graduate("R", "U", None, "2021.0", None),
            make_graduate("r", "U", None, "2021", None),
        ],
    )
    result = cleaning.deduplicate_graduates(spark, folder)
    assert sorted(collect_tuples(result, "row_id", "copies", TARGET)) == [
        (1, 2, None),
        (3, 1, None),
        (4, 1, None),
    ]


def test_overall_median_includes_values_imputed_from_series_medians(spark, folder):
    values = [
        ("a", 10.0),
        ("a", None),
        ("a", math.nan),
        ("b", 20.0),
        ("b", 30.0),
        ("c", None),
        (None, None),
    ]
    write_graduates(
        folder, [("R", "U", specialty, 2020, salary) for specialty, salary in values]
    )
    imputed_df = cleaning.impute_salary_medians(spark, folder).orderBy("row_id")
    assert collect_tuples(
        imputed_df, TARGET, "target_source", "average_salary_fact_avg"
    ) == [
        (10.0, "given", None),
        (10.0, "series", None),
        (10.0, "series", None),
        (20.0, "given", None),
        (30.0, "given", None),
        (10.0, "overall", None),
        (10.0, "overall", None),
    ]


def test_percentage_with_null_series_key_is_preserved_but_not_used_for_imputation(
    spark, folder
):
    values = [(None, 40.0), (None, None), ("a", 1.0), ("a", 2.0), ("a", None)]
    write_graduates(
        folder,
        [
            make_graduate("R", "U", specialty, 2020, 1.0, **{WORK_STUDY: pct})
            for specialty, pct in values
        ],
    )
    imputed_df = (
        cleaning.impute_work_study_percent(spark, folder)
        .orderBy("row_id")
        .drop("row_id")
    )
    assert collect_tuples(imputed_df) == [
        (None, 40.0),
        (None, 0.0),
        (1.5, 1.0),
        (1.5, 2.0),
        (1.5, 1.5),
    ]


@pytest.mark.parametrize(
    ("values", "verdicts"),
    [
        ([100.0] * 20 + [10_000.0], ["kept"] * 20 + ["outlier"]),
        (
            [5.0, 0.0, -1.0, math.nan, None],
            ["outlier", "not_positive", "not_positive", "missing", "missing"],
        ),
        ([0.1] * 7, ["kept"] * 7),
    ],
)
def test_outlier_filter_classifies_salaries(spark, folder, values, verdicts):
    write_graduates(folder, make_salary_rows(*values))
    result = cleaning.salary_outlier_filter(spark, folder).orderBy("row_id")
    assert [row.verdict for row in result.collect()] == verdicts


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(1).lognormal(11, 0.6, 400).round(-2).tolist(),
        [1e9 + n / 8 for n in range(30)] + [1e9 + 100],
        [7.0] * 20 + [1e6],
        [3.0],
    ],
)
def test_iterative_clipping_matches_reference_implementation(spark, folder, values):
    write_graduates(
        folder, make_salary_rows(*values, 0.0, -5.0, math.inf, math.nan, None)
    )
    expected = []
    while len(values) > 1 and (not expected or expected[-1][-1]):
        mean = statistics.mean(values)
        stddev = statistics.stdev(values)
        lower, upper = max(0.0, mean - 3 * stddev), mean + 3 * stddev
        inliers = [value for value in values if lower <= value <= upper]
        expected.append(
            (
                len(expected) + 1,
                len(values),
                mean,
                stddev,
                lower,
                upper,
                len(values) - len(inliers),
            )
        )
        values = inliers
    assert_same_rows(
        collect_tuples(cleaning.iterative_outlier_clipping(spark, folder)), expected
    )


def test_year_parsing_accepts_only_decimal_numbers(spark, folder):
    valid_years = {
        "2021.9": 2021,
        " +2030 ": 2030,
        "2.021e3": 2021,
        "-1.5": -1,
        ".5": 0,
        "999999999.9": 10**9 - 1,
    }
    invalid_years = [None, "", "1e9", "2021d", "0x7E5", "NaN", "Infinity"]
    invalid_years += ["2021\n", "\t2021", "20 21", "2021 г."]
    write_graduates(
        folder, [("R", "U", "S", year, 1.0) for year in [*valid_years, *invalid_years]]
    )
    result = (
        cleaning.graduation_year_features(spark, folder)
        .orderBy("row_id")
        .drop("row_id")
    )
    assert collect_tuples(result) == [
        (year, 2024 - year) for year in valid_years.values()
    ] + [(0, None)] * len(invalid_years)


def test_profiling_and_audit_handle_empty_extract(spark, folder):
    write_graduates(folder, [])
    assert collect_tuples(cleaning.missing_summary(spark, folder)) == [
        (0, 15, 0, 0, 0.0)
    ]
    assert collect_tuples(cleaning.missing_by_column(spark, folder)) == []
    assert (
        collect_tuples(cleaning.cleaning_audit(spark, folder), "value") == [(0,)] * 25
    )


def test_approximate_medians_are_within_rank_tolerance(spark, folder):
    rng = np.random.default_rng(2)
    series = {
        f"s{size}": rng.normal(0, 1e4, size) for size in (1, 2, 3, 10, 999, 60_000)
    }
    observed_rows = [
        ("R", "U", specialty, 2020, value)
        for specialty, values in series.items()
        for value in values
    ]
    write_graduates(
        folder,
        [("R", "U", specialty, 2020, None) for specialty in [*series, "unpaid", None]]
        + observed_rows,
    )

    rows = cleaning.approx_median_imputation(spark, folder).orderBy("row_id").collect()

    assert [row.source for row in rows] == ["series"] * 6 + ["overall"] * 2 + [
        "given"
    ] * len(observed_rows)
    pooled_salaries = np.array([row.salary for row in rows if row.source != "overall"])
    for row, values in zip(
        rows, [*series.values(), pooled_salaries, pooled_salaries], strict=False
    ):
        assert (values < row.salary).mean() <= 0.501 and (
            values > row.salary
        ).mean() <= 0.501


def test_cleaning_demotes_programme_ranked_first_due_to_outlier(spark, folder):
    baseline_rows = [("Other", "U", f"s{n}", 2020, 100.0 + n) for n in range(20)]
    region_salaries = [
        ("a", 90.0),
        ("a", 1e6),
        ("b", 110.0),
        ("b", -500.0),
        ("c", 100.0),
    ]
    write_graduates(
        folder,
        [
            *baseline_rows,
            *(
                ("R", "U", specialty, 2020, salary)
                for specialty, salary in region_salaries
            ),
        ],
    )
    top_df = (
        cleaning.cleaned_top_specialties(spark, folder, top_n=2)
        .filter("region = 'R'")
        .orderBy("rank")
    )
    assert collect_tuples(top_df, "specialty", "salary", "raw_rank") == [
        ("b", 110.0, None),
        ("c", 100.0, 2),
    ]
