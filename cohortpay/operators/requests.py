"""Build responses for a batch of report requests, each with its own parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.columns import SERIES_KEY
from cohortpay.functions.conditions import all_not_null
from cohortpay.operators import facets, forecast, ranking
from cohortpay.operators.joins import join_lookup, prefilter_by_keys
from cohortpay.operators.series import build_series_summaries
from cohortpay.sources.scratch import materialize

# Each document is built in a single task and takes about 130 bytes per year.
MAX_DOCUMENT_YEARS = 500_000


def get_report_requests(requests_df: DataFrame, report: str) -> DataFrame:
    """Return the deduplicated requests for one report, with defaults for missing parameters."""
    report_requests_df = requests_df.filter(F.col("report") == report).select(
        "request_id",
        "received_at",
        F.col("object_name").alias("region"),
        "university",
        "specialty",
        F.coalesce("top_n", F.lit(ranking.TOP_N)).alias("top_n"),
        F.coalesce("min_data_points", F.lit(ranking.MIN_YEARS)).alias(
            "min_data_points"
        ),
        F.coalesce("years_ahead", F.lit(forecast.YEARS_AHEAD)).alias("years_ahead"),
    )
    return materialize(report_requests_df.distinct(), "requests")


def is_valid_ranking_request(spec: ranking.RankingSpec) -> Column:
    """Check that a ranking request has no null scope columns and a non-negative ``top_n``."""
    return all_not_null(spec.scope) & (F.col("top_n") >= 0)


def build_ranking_responses(
    requests_df: DataFrame, salaries_df: DataFrame, spec: ranking.RankingSpec
) -> DataFrame:
    """Join each request with the summaries of the series that rank within its ``top_n``.

    Every scope is ranked once, up to the largest requested ``top_n``. Ranks are grouped into buckets
    that double in size, and a request joins only the buckets it needs, so one very large ``top_n``
    does not make the other requests expensive.
    """
    valid_requests_df = requests_df.filter(
        is_valid_ranking_request(spec) & (F.col("top_n") > 0)
    )
    max_top_n = valid_requests_df.agg(F.max("top_n")).first()[0] or 0
    series_df = build_series_summaries(
        prefilter_by_keys(salaries_df, valid_requests_df.select(*spec.scope).distinct())
    )
    ranked_df = ranking.rank_top_series(series_df, spec, max_top_n).select(
        *SERIES_KEY,
        "rank",
        "year_count",
        "history",
        _rank_bucket(F.col("rank")).alias("tier"),
    )
    buckets = F.explode(F.sequence(F.lit(1), _rank_bucket(F.col("top_n")))).alias(
        "tier"
    )
    request_buckets_df = valid_requests_df.select(
        "request_id", *spec.scope, "top_n", "min_data_points", buckets
    )
    responses_df = join_lookup(
        request_buckets_df,
        materialize(ranked_df, "ranked"),
        [*spec.scope, "tier"],
        spread_by=["request_id"],
    )
    return responses_df.filter(F.col("rank") <= F.col("top_n"))


def _rank_bucket(rank: Column) -> Column:
    return F.length(F.bin(rank))


def build_forecast_responses(
    requests_df: DataFrame, salaries_df: DataFrame
) -> DataFrame:
    """Left-join each request with its series summary and add a ``status``."""
    is_valid = all_not_null(SERIES_KEY) & (F.col("years_ahead") >= 1)
    filtered_df = prefilter_by_keys(
        salaries_df.filter(all_not_null(SERIES_KEY)),
        requests_df.filter(is_valid).select(*SERIES_KEY).distinct(),
    )
    series_df = materialize(build_series_summaries(filtered_df), "series")
    responses_df = join_lookup(
        requests_df, series_df, SERIES_KEY, spread_by=["request_id"], how="left"
    )
    return responses_df.withColumn(
        "status", F.when(is_valid, forecast.forecast_status()).otherwise("rejected")
    )


def build_forecast_documents(responses_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a nested, chart-ready document per successful response, and the responses too large for a document."""
    horizon = F.col("years_ahead")
    summary_columns = [
        "request_id",
        *SERIES_KEY,
        horizon,
        *forecast.forecast_metrics(horizon),
    ]
    points = F.concat(
        forecast.history_points(), forecast.forecast_points(horizon.cast("long"))
    )
    successful_df = responses_df.filter(F.col("status") == "ok")
    within_limit = horizon <= MAX_DOCUMENT_YEARS
    documents_df = successful_df.filter(within_limit).select(
        *summary_columns, points.alias("points")
    )
    return documents_df, successful_df.filter(~within_limit).select(*summary_columns)


def build_filter_responses(
    requests_df: DataFrame, report_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each response's filter lists, one row per value, and a mapping from request to ``answer_id``.

    Requests for the same university share a response, so each list is computed only once.
    """
    # Wrap the key in a struct for a null-safe join; a null university requests every filter list.
    request_key = F.struct("university").alias("asked")
    request_groups_df = requests_df.groupBy(request_key).agg(
        F.min("request_id").alias("answer_id"), F.count("*").alias("requests")
    )
    request_groups_df = materialize(request_groups_df, "answers")

    specialties_df = facets.get_specialties_by_university(
        prefilter_by_keys(report_df, request_groups_df.select("asked.university"))
    )
    specialties_df = specialties_df.withColumnRenamed("specialty", "value").withColumn(
        "filter_name", F.lit("specialties")
    )
    values_df = specialties_df.unionByName(
        facets.get_filter_values(report_df), allowMissingColumns=True
    ).select("*", request_key)
    lists_df = materialize(
        join_lookup(values_df, request_groups_df, ["asked"], spread_by=["value"]),
        "lists",
    )

    all_filters = F.lit(list(facets.FILTER_COLUMNS))
    filter_names = F.when(F.isnull("asked.university"), all_filters).otherwise(
        F.lit(["specialties"])
    )
    expected_lists_df = request_groups_df.select(
        "answer_id",
        "asked.university",
        "requests",
        F.explode(filter_names).alias("filter_name"),
    )
    empty_lists_df = expected_lists_df.join(
        lists_df.filter("position = 1"), ["answer_id", "filter_name"], "left_anti"
    )
    responses_df = lists_df.unionByName(
        empty_lists_df.withColumn("position", F.lit(0)), allowMissingColumns=True
    )
    mapping_df = join_lookup(
        requests_df.select("request_id", request_key),
        request_groups_df,
        ["asked"],
        spread_by=["request_id"],
    )
    return responses_df.select(
        *expected_lists_df.columns, "position", "value"
    ), mapping_df.select("request_id", "answer_id")
