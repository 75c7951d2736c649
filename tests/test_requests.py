import pytest

from cohortpay.plans import requests, requests_sql
from cohortpay.sources.store import Store
from tests.support import (
    assert_matches_sql,
    collect_tuples,
    write_graduates,
    write_table,
)

JOBS = [
    requests.answer_specialty_requests,
    requests.answer_region_requests,
    requests.answer_forecast_requests,
    requests.answer_filter_requests,
]


def make_request(
    request_id, report, region="R", university="U", specialty="S", **parameters
):
    filters = {"object_name": region, "university": university, "specialty": specialty}
    return {"request_id": request_id, "report": report} | filters | parameters


@pytest.mark.parametrize("job", JOBS)
def test_answers_match_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), getattr(requests_sql, job.__name__.upper()), data_dir
    )


@pytest.mark.parametrize("job", JOBS)
def test_answers_match_sql_with_salted_joins(
    spark, small_data_dir, without_broadcasts, job
):
    sql = getattr(requests_sql, job.__name__.upper())
    assert_matches_sql(job(spark, small_data_dir), sql, small_data_dir)


def test_applies_top_n_per_request_and_quarantines_invalid_requests(
    spark, folder, output_dir
):
    write_graduates(folder, [("R", "U", f"s{n}", 2023, float(n)) for n in range(1500)])
    top_n_by_id = {1: None, 2: 0, 3: -1, 4: 2**31 - 1, 5: 8}
    rows = [
        make_request(n, "top_specialties", top_n=top_n)
        for n, top_n in top_n_by_id.items()
    ]
    write_table(
        folder,
        "report_requests",
        [*rows, *rows, make_request(6, "top_specialties", region=None)],
    )

    answers_df = requests.answer_specialty_requests(spark, folder, output_dir)

    assert dict(collect_tuples(answers_df.groupBy("request_id").count())) == {
        1: 5,
        4: 1500,
        5: 8,
    }
    rejected_df = (
        Store(spark, output_dir).table("rejected_top_specialties_requests").read()
    )
    assert sorted(collect_tuples(rejected_df, "request_id")) == [(3,), (6,)]


def test_forecast_answers_are_written_as_documents(spark, folder, output_dir):
    write_graduates(
        folder,
        [
            ("R", "U", "S", 2022, 100.0),
            ("R", "U", "S", 2023, 200.0),
            ("R", "U", "short", 2023, 1.0),
        ],
    )
    write_table(
        folder,
        "report_requests",
        [
            make_request(1, "forecast", years_ahead=4),
            make_request(2, "forecast", years_ahead=0),
            make_request(3, "forecast", university=None),
            make_request(4, "forecast", specialty="s"),
            make_request(5, "forecast", specialty="short"),
            make_request(6, "forecast", years_ahead=10_001),
            make_request(7, "forecast", years_ahead=2**31 - 1),
        ],
    )

    answers_df = requests.answer_forecast_requests(spark, folder, output_dir).orderBy(
        "request_id"
    )

    statuses = [row.status for row in answers_df.collect()]
    assert statuses == [
        "ok",
        "rejected",
        "rejected",
        "no_data",
        "too_few_years",
        "ok",
        "ok",
    ]
    store = Store(spark, output_dir)
    (points,), (long_series,) = collect_tuples(
        store.table("forecast_answers").read().orderBy("request_id"), "points"
    )
    assert len(long_series) == 10_003
    assert collect_tuples(
        store.table("oversized_forecast_answers").read(), "request_id"
    ) == [(7,)]
    assert [(point.year, point.salary) for point in points] == [
        (2021 + n, n * 100.0) for n in range(1, 7)
    ]
    assert [point.type for point in points] == ["history"] * 2 + ["forecast"] * 4
    assert (points[2].confidence_lower, points[2].confidence_upper) == pytest.approx(
        (255.0, 345.0)
    )


def test_region_request_applies_min_data_points_after_ranking(spark, folder):
    rows = [
        ("A", 2023, 300.0),
        ("B", 2023, 200.0),
        ("B", 2022, 150.0),
        ("C", 2023, 100.0),
        ("C", 2022, 1.0),
    ]
    write_graduates(
        folder, [(region, "U", "S", year, salary) for region, year, salary in rows]
    )
    request_rows = [
        make_request(1, "top_regions", top_n=2),
        make_request(2, "top_regions", top_n=1, min_data_points=1),
    ]
    write_table(folder, "report_requests", request_rows)
    answers = sorted(collect_tuples(requests.answer_region_requests(spark, folder)))
    assert answers == [
        (1, 2, "B", 2022, 150.0),
        (1, 2, "B", 2023, 200.0),
        (2, 1, "A", 2023, 300.0),
    ]


def test_filter_answers_are_deduplicated_and_empty_lists_get_placeholder_row(
    spark, folder, output_dir
):
    write_graduates(
        folder,
        [
            (None, "U", "b", 2021, None),
            (None, "U", "a", "?", 1.0),
            (None, "", None, 2021, 1.0),
        ],
    )
    universities = {5: None, 3: None, 7: "U", 8: "u", 9: ""}
    write_table(
        folder,
        "report_requests",
        [
            make_request(n, "filters", university=name)
            for n, name in universities.items()
        ]
        * 2,
    )

    answers_df = requests.answer_filter_requests(spark, folder, output_dir)

    assert collect_tuples(
        answers_df.orderBy("answer_id", "filter_name", "position")
    ) == [
        (3, None, 2, "regions", 0, None),
        (3, None, 2, "specialties", 1, "a"),
        (3, None, 2, "specialties", 2, "b"),
        (3, None, 2, "universities", 1, ""),
        (3, None, 2, "universities", 2, "U"),
        (3, None, 2, "years", 1, "0"),
        (3, None, 2, "years", 2, "2021"),
        (7, "U", 1, "specialties", 1, "a"),
        (7, "U", 1, "specialties", 2, "b"),
        (8, "u", 1, "specialties", 0, None),
        (9, "", 1, "specialties", 0, None),
    ]
    request_to_answer_df = Store(spark, output_dir).table("filter_requests").read()
    assert dict(collect_tuples(request_to_answer_df)) == {5: 3, 3: 3, 7: 7, 8: 8, 9: 9}
