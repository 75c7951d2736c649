"""Streaming jobs for salary records and delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.columns import DATA_COLUMNS, ROW_ID, SERIES_KEY, YEAR
from cohortpay.functions.conditions import all_not_null
from cohortpay.operators import forecast, profiling, ranking
from cohortpay.operators.cleaning import record_columns
from cohortpay.operators.deliveries import (
    LINE_KEY,
    ParsedDeliveries,
    get_accepted_lines,
    get_rejected_lines,
)
from cohortpay.operators.imputation import replace_nan_with_null
from cohortpay.operators.joins import join_lookup, prefilter_by_keys
from cohortpay.operators.series import (
    get_salary_rows,
    summarize_series,
    compute_yearly_means,
)
from cohortpay.session import run_concurrently
from cohortpay.sources.folders import (
    CSV_READ_OPTIONS,
    with_line_location,
    with_line_numbers,
)
from cohortpay.sources.scratch import materialize
from cohortpay.sources.store import Store
from cohortpay.streaming.feeds import (
    MAX_BYTES_PER_BATCH,
    NO_FILE_AGE_LIMIT_OPTIONS,
    StreamJob,
)

MEAN_KEY = (*SERIES_KEY, YEAR)


def stream_salary_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Append each line of the incoming CSV files to ``salaries`` or ``rejected_lines`` exactly once.

    For this job, ``inbox`` contains raw CSV files rather than Parquet.
    """
    store = Store.at(spark, output_dir)

    def ingest_batch(lines_df: DataFrame, batch_id: int | None) -> None:
        validated_df = ParsedDeliveries.parse(
            with_line_numbers(lines_df) if inbox else lines_df
        ).checked()
        run_concurrently(
            spark,
            lambda: store.table("salaries").append(
                get_accepted_lines(validated_df), batch_id
            ),
            lambda: store.table("rejected_lines").append(
                get_rejected_lines(validated_df), batch_id
            ),
        )

    job = StreamJob(store, "file_ingest", ingest_batch)
    if inbox:
        reader = spark.readStream.options(
            **CSV_READ_OPTIONS,
            **NO_FILE_AGE_LIMIT_OPTIONS,
            maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
        )
        job.drain(with_line_location(reader.text(str(inbox))))
    else:
        job.feed_in_groups("salary_lines", data_dir)
    return store.table("salaries").read().select(*LINE_KEY, *DATA_COLUMNS)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its min and max batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_seen", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_seen") == F.max("_seen")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")


def stream_deduplicate_graduates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Append each record to ``distinct_records`` when first seen, dropping duplicates however late they arrive."""
    store = Store.at(spark, output_dir)
    table = store.table("distinct_records")

    def deduplicate_records(stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            replace_nan_with_null(stream_df).select(*record_columns(stream_df))
        )

    StreamJob(store, "deduplicate", table.append, deduplicate_records, "update").feed(
        "graduates", data_dir, inbox
    )
    return table.read()


def stream_missing_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain a running count of each column's missing values in ``missing_profile``."""
    store = Store.at(spark, output_dir)
    table = store.table("missing_profile")

    def profile_columns(stream_df: DataFrame) -> DataFrame:
        return profiling.column_profile(stream_df.drop(ROW_ID))

    job = StreamJob(
        store,
        "missing_profile",
        lambda counts_df, _: table.replace(counts_df),
        profile_columns,
        "complete",
    )
    job.feed("graduates", data_dir, inbox)
    return table.read()


def stream_top_specialties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    top_n: int = ranking.TOP_N,
) -> DataFrame:
    """Maintain the highest-paid programmes of each region's latest year in ``top_specialties``.

    A top programme's mean salary can fall, so the means of all candidates are stored. A region's latest
    year never decreases, so earlier years are not stored. Each batch re-ranks only the affected regions.
    """
    store = Store.at(spark, output_dir)
    years_table, means_table, top_table = map(
        store.table, ("latest_years", "contender_means", "top_specialties")
    )

    def compute_running_means(stream_df: DataFrame) -> DataFrame:
        return compute_yearly_means(
            get_salary_rows(stream_df).filter(all_not_null(["region"]))
        )

    def update_rankings(updates_df: DataFrame, batch_id: int | None) -> None:
        updates_df = materialize(updates_df, "changed-means")
        batch_years_df = updates_df.select("region", YEAR).distinct()
        all_years_df = (
            batch_years_df.unionByName(years_table.read())
            if years_table.exists()
            else batch_years_df
        )
        latest_years_df = years_table.replace(
            all_years_df.groupBy("region").agg(F.max(YEAR).alias(YEAR))
        )
        means_table.upsert(
            prefilter_by_keys(updates_df, latest_years_df), MEAN_KEY, batch_id
        )
        affected_regions_df = materialize(
            latest_years_df.join(batch_years_df, ["region", YEAR], "left_semi"),
            "touched-regions",
        )
        candidates_df = join_lookup(
            means_table.read(),
            affected_regions_df,
            ["region", YEAR],
            spread_by=SERIES_KEY,
            how="left_semi",
        )
        candidates_df = candidates_df.withColumns(
            {"last_year": F.col(YEAR), "last_salary": F.col("salary")}
        )
        ranked_df = ranking.rank_top_programmes(candidates_df, top_n)
        ranked_df = ranked_df.select(
            "region", "rank", "specialty", "university", YEAR, "salary"
        )
        if top_table.exists():
            ranked_df = ranked_df.unionByName(
                top_table.read().join(affected_regions_df, "region", "left_anti")
            )
        top_table.replace(ranked_df)

    StreamJob(
        store, "top_specialties", update_rankings, compute_running_means, "update"
    ).feed("graduates", data_dir, inbox)
    return top_table.read()


def stream_salary_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    years_ahead: int = forecast.YEARS_AHEAD,
) -> DataFrame:
    """Maintain a forecast per series in ``forecasts``, refitting only the series that a batch updates.

    Each stored forecast includes its ``history``, which supplies the years that the batch did not update.
    """
    store = Store.at(spark, output_dir)
    horizon = forecast.validate_horizon(years_ahead)
    forecasts_table = store.table("forecasts")

    def compute_running_means(stream_df: DataFrame) -> DataFrame:
        return compute_yearly_means(
            get_salary_rows(stream_df).filter(all_not_null(SERIES_KEY))
        ).drop("row_count")

    def refit_forecasts(updates_df: DataFrame, batch_id: int | None) -> None:
        means_df = materialize(updates_df, "changed-means").withColumn(
            "fresh", F.lit(True)
        )
        if forecasts_table.exists():
            affected_series_df = forecasts_table.read().join(
                means_df, list(SERIES_KEY), "left_semi"
            )
            history_df = affected_series_df.select(
                *SERIES_KEY, F.inline("history"), F.lit(False).alias("fresh")
            )
            means_df = means_df.unionByName(history_df)
        grouped = means_df.repartition(*SERIES_KEY).groupBy(*MEAN_KEY)
        latest_means_df = grouped.agg(F.max_by("salary", "fresh").alias("salary"))
        refitted_df = summarize_series(latest_means_df).select(
            *SERIES_KEY,
            "year_count",
            "last_year",
            F.col("last_salary").alias("avg_salary_last_year"),
            forecast.forecast_salary(horizon).alias("avg_salary_forecast"),
            "history",
        )
        forecasts_table.upsert(refitted_df, SERIES_KEY, batch_id)

    StreamJob(store, "forecast", refit_forecasts, compute_running_means, "update").feed(
        "graduates", data_dir, inbox
    )
    return forecasts_table.read().drop("history")
