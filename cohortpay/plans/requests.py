"""Process report requests in batches instead of one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.operators.forecast import forecast_metrics
from cohortpay.operators.ranking import (
    PROGRAMMES_IN_REGION,
    REGIONS_BY_PROGRAMME,
    RankingSpec,
)
from cohortpay.operators.requests import (
    build_filter_responses,
    build_forecast_responses,
    build_ranking_responses,
    build_forecast_documents,
    is_valid_ranking_request,
    get_report_requests,
)
from cohortpay.operators.series import get_salary_rows, prepare_report_rows
from cohortpay.plans.inputs import read_extract
from cohortpay.sources.store import Store
from cohortpay.sources.tables import read_table


def _load_ranking_responses(
    store: Store, data_dir: str, report: str, spec: RankingSpec
) -> DataFrame:
    requests_df = get_report_requests(
        read_table(store.spark, data_dir, "report_requests"), report
    )
    store.table(f"rejected_{report}_requests").replace(
        requests_df.filter(~is_valid_ranking_request(spec))
    )
    return build_ranking_responses(
        requests_df, get_salary_rows(read_extract(store.spark, data_dir)), spec
    )


def answer_specialty_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the highest-paying programmes for the region in each request.

    Requests with a missing region or a negative ``top_n`` are written to ``rejected_top_specialties_requests``.
    """
    responses_df = _load_ranking_responses(
        Store.at(spark, output_dir), data_dir, "top_specialties", PROGRAMMES_IN_REGION
    )
    return responses_df.select(
        "request_id", "rank", "specialty", "university", F.inline("history")
    )


def answer_region_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the highest-paying regions for the programme in each request.

    Requests with an incomplete programme key or a negative ``top_n`` are written to
    ``rejected_top_regions_requests``.
    """
    responses_df = _load_ranking_responses(
        Store.at(spark, output_dir), data_dir, "top_regions", REGIONS_BY_PROGRAMME
    )
    sufficient_history_df = responses_df.filter(
        F.col("year_count") >= F.col("min_data_points")
    )
    return sufficient_history_df.select(
        "request_id", "rank", "region", F.inline("history")
    )


def answer_forecast_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return forecast metrics for each request, or a status explaining why no forecast is available.

    Successful responses are also written, with their chart points, to the JSON table ``forecast_answers``.
    Those whose horizon is too long to fit in a document are written to ``oversized_forecast_answers``
    without their points.
    """
    requests_df = get_report_requests(
        read_table(spark, data_dir, "report_requests"), "forecast"
    )
    responses_df = build_forecast_responses(
        requests_df, get_salary_rows(read_extract(spark, data_dir))
    )
    store, (documents_df, oversized_df) = Store.at(
        spark, output_dir
    ), build_forecast_documents(responses_df)
    store.table("forecast_answers").replace(documents_df, "json")
    store.table("oversized_forecast_answers").replace(oversized_df, "json")
    return responses_df.select(
        "request_id", "years_ahead", "status", *forecast_metrics(F.col("years_ahead"))
    )


def answer_filter_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the requested filter values: a university's specialties, or all four lists if none is given.

    Requests for the same university share one response, keyed by the lowest request ID. An empty list is
    represented by one row with position 0. Responses are written to ``filter_answers``, and
    ``filter_requests`` maps each request to its response.
    """
    store = Store.at(spark, output_dir)
    requests_df = get_report_requests(
        read_table(spark, data_dir, "report_requests"), "filters"
    )
    responses_df, request_mapping_df = build_filter_responses(
        requests_df, prepare_report_rows(read_extract(spark, data_dir))
    )
    stored_df = store.table("filter_answers").replace(responses_df)
    store.table("filter_requests").replace(request_mapping_df)
    return stored_df
