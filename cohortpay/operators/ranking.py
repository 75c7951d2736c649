"""Rank series by salary within a region or programme, and pivot the results by year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortpay.columns import PROGRAMME_KEY, YEAR
from cohortpay.functions.conditions import all_not_null
from cohortpay.functions.labels import programme_label
from cohortpay.operators.joins import join_lookup
from cohortpay.operators.ordering import WINDOW_LIMIT, top_n_per_group
from cohortpay.sources.scratch import materialize

TOP_N = 5
MIN_YEARS = 2
MAX_YEAR_COLUMNS = 10_000


@dataclass(frozen=True)
class RankingSpec:
    """The columns to partition by (``scope``) and those identifying a ranked item (``entity``, in tie-break order)."""

    scope: tuple[str, ...]
    entity: tuple[str, ...]


PROGRAMMES_IN_REGION = RankingSpec(
    scope=("region",), entity=("specialty", "university")
)
REGIONS_BY_PROGRAMME = RankingSpec(scope=PROGRAMME_KEY, entity=("region",))


def rank_top_series(
    series_df: DataFrame, spec: RankingSpec, top_n: int = TOP_N
) -> DataFrame:
    """Return the ``top_n`` series of each scope by mean salary in the scope's latest year, with ``rank``.

    A series with a null entity can determine the latest year but is never ranked. Such series, and
    those that ended earlier, sort after the eligible ones, so a single top-N pass yields both the
    latest year and the ranks.
    """
    scope = list(spec.scope)
    has_entity = all_not_null(spec.entity)
    order = [
        F.desc("last_year"),
        has_entity.desc(),
        F.desc("last_salary"),
        *spec.entity,
    ]
    top_df = top_n_per_group(series_df.filter(all_not_null(scope)), scope, order, top_n)
    if top_n <= WINDOW_LIMIT:
        top_df = top_df.withColumn(
            "_latest", F.max("last_year").over(Window.partitionBy(*scope))
        )
    else:
        latest_years_df = top_df.filter(F.col("rank") == 1).select(
            *scope, F.col("last_year").alias("_latest")
        )
        top_df = join_lookup(
            top_df,
            materialize(latest_years_df, "latest-years"),
            scope,
            spread_by=["rank"],
        )
    return top_df.filter(has_entity & (F.col("last_year") == F.col("_latest"))).drop(
        "_latest"
    )


def rank_top_programmes(series_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    return rank_top_series(series_df, PROGRAMMES_IN_REGION, top_n)


def top_regions(
    series_df: DataFrame, top_n: int = TOP_N, min_years: int = MIN_YEARS
) -> DataFrame:
    """Rank regions per programme. The ``min_years`` filter is applied after ranking, so ranks may have gaps."""
    return rank_top_series(series_df, REGIONS_BY_PROGRAMME, top_n).filter(
        F.col("year_count") >= min_years
    )


def explode_ranked_history(ranked_df: DataFrame, spec: RankingSpec) -> DataFrame:
    """Return one row per ranked series and year, sorted by scope, rank and year."""
    points_df = ranked_df.select(*spec.scope, *spec.entity, F.inline("history"), "rank")
    return points_df.orderBy(*spec.scope, "rank", YEAR)


def pivot_by_year(
    series_df: DataFrame, index: Sequence[str], years: Sequence[int] | None
) -> DataFrame:
    """Return the ``index`` columns and a ``y<year>`` salary column per year; all years present if ``years`` is None."""
    if years is None:
        series_df = materialize(series_df.select(*index, "history"), "matrix")
        years = _collect_distinct_years(series_df)
    salaries_df = series_df.select(
        *index, F.map_from_entries("history").alias("_salaries")
    )
    year_columns = [
        F.try_element_at("_salaries", F.lit(year)).alias(f"y{year}") for year in years
    ]
    return salaries_df.select(*index, *year_columns)


def build_programme_matrix(
    ranked_df: DataFrame, years: Sequence[int] | None
) -> DataFrame:
    """Build the heat map matrix from the output of ``rank_top_programmes``."""
    labelled_df = ranked_df.withColumn(
        "label", programme_label(F.col("specialty"), F.col("university"))
    )
    return pivot_by_year(labelled_df, ["region", "rank", "label"], years).orderBy(
        "region", "rank"
    )


def build_region_matrix(ranked_df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Build the heat map matrix from the output of ``top_regions``."""
    labelled_df = ranked_df.withColumn("label", F.col("region"))
    return pivot_by_year(labelled_df, [*PROGRAMME_KEY, "rank", "label"], years).orderBy(
        *PROGRAMME_KEY, "rank"
    )


def _collect_distinct_years(series_df: DataFrame) -> list[int]:
    year_rows = (
        series_df.select(F.explode(f"history.{YEAR}"))
        .distinct()
        .take(MAX_YEAR_COLUMNS + 1)
    )
    if len(year_rows) > MAX_YEAR_COLUMNS:
        raise ValueError(
            f"more than {MAX_YEAR_COLUMNS} different years; pass the years to show"
        )
    return sorted(row[0] for row in year_rows)
