"""Jobs that profile and clean the salary extract: the full pipeline, and individual steps for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.columns import (
    CATEGORICAL_COLUMNS,
    ROW_ID,
    SALARY_COLUMNS,
    SERIES_COLUMNS,
    TARGET,
    WORK_STUDY,
    YEAR,
)
from cohortpay.operators import imputation, outliers, profiling
from cohortpay.operators.cleaning import (
    REFERENCE_YEAR,
    clean,
    deduplicate,
    with_year_features,
)
from cohortpay.operators.encoding import (
    build_dictionaries,
    distinct_categories,
    encode,
    store_dictionaries,
)
from cohortpay.operators.imputation import source_column_name
from cohortpay.operators.medians import median_column, overall_medians
from cohortpay.operators.ranking import TOP_N, rank_top_programmes
from cohortpay.operators.series import (
    UNKNOWN_YEAR,
    get_salary_rows,
    build_series_summaries,
)
from cohortpay.operators.splitting import three_way_sizes
from cohortpay.plans.inputs import read_extract
from cohortpay.sources.scratch import materialize, scratch_scope
from cohortpay.sources.store import Store
from cohortpay.sources.tables import create_small_df


def _read_measures(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return imputation.replace_nan_with_null(
        read_extract(spark, data_dir).select(ROW_ID, *SERIES_COLUMNS, *names)
    )


def _read_series_imputed_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    df = imputation.with_series_medians(
        _read_measures(spark, data_dir, *SALARY_COLUMNS), SALARY_COLUMNS
    )
    return imputation.impute_from_series_medians(df, SALARY_COLUMNS).drop(
        *SERIES_COLUMNS
    )


def store_clean_table(
    store: Store,
    extract: DataFrame,
    target: str = TARGET,
    reference_year: int = REFERENCE_YEAR,
) -> DataFrame:
    """Clean and encode an extract, overwrite the ``cleaned`` table and its dictionaries, and return it."""
    with scratch_scope():
        cleaned_df = clean(extract, target, reference_year).kept
        dictionaries_name, dictionaries = store_dictionaries(
            store, build_dictionaries(cleaned_df)
        )
        encoded_df = encode(cleaned_df, dictionaries, [ROW_ID]).select(
            *cleaned_df.columns
        )
        return store.table("cleaned").replace(
            encoded_df, dictionaries=dictionaries_name
        )


def salary_clean_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = TARGET,
    reference_year: int = REFERENCE_YEAR,
) -> DataFrame:
    """Build the modelling table: deduplicate, impute missing values, drop outliers and encode categories."""
    extract = read_extract(spark, data_dir)
    return store_clean_table(
        Store.at(spark, output_dir), extract, target, reference_year
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each cleaning step drops, imputes and encodes, and the train/validation/test sizes."""
    result = clean(read_extract(spark, data_dir))
    counts = result.counts()
    for split, size in three_way_sizes(counts["output_rows", "*"]).items():
        counts[f"{split}_rows", "*"] = size
    cardinalities = dict(
        distinct_categories(result.kept).groupBy("column_name").count().collect()
    )
    counts |= {
        ("categories", name): cardinalities.get(name, 0) for name in CATEGORICAL_COLUMNS
    }
    rows = [(step, name, value) for (step, name), value in counts.items()]
    return create_small_df(spark, rows, "step string, column_name string, value bigint")


def cleaned_top_specialties(
    spark: SparkSession, data_dir: str, *, top_n: int = TOP_N
) -> DataFrame:
    """Return each region's best-paid programmes after cleaning, with their rank in the raw extract."""
    extract = read_extract(spark, data_dir)
    join_keys = ["region", "specialty", "university"]
    raw_ranks = rank_top_programmes(
        build_series_summaries(get_salary_rows(extract)), top_n
    )
    clean_ranks = rank_top_programmes(
        build_series_summaries(get_salary_rows(clean(extract).kept)), top_n
    )
    joined_df = clean_ranks.join(
        raw_ranks.select(*join_keys, F.col("rank").alias("raw_rank")), join_keys, "left"
    )
    latest_columns = [
        F.col("last_year").alias(YEAR),
        F.col("last_salary").alias("salary"),
    ]
    return joined_df.select(
        "region", "rank", "specialty", "university", *latest_columns, "raw_rank"
    )


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing values across the whole extract."""
    return profiling.table_profile(read_extract(spark, data_dir).drop(ROW_ID))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extract's columns that have missing values, ranked by descending missing count."""
    return profiling.columns_with_gaps(read_extract(spark, data_dir).drop(ROW_ID))


def deduplicate_graduates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the region codes and deduplicate the records, counting the occurrences of each."""
    return deduplicate(read_extract(spark, data_dir))


def impute_salary_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the four salary columns with the series median, falling back to the overall median."""
    imputed_df = imputation.impute_remaining_nulls(
        _read_series_imputed_salaries(spark, data_dir), SALARY_COLUMNS
    )
    return imputed_df.select(
        ROW_ID,
        *SALARY_COLUMNS,
        F.col(source_column_name(TARGET)).alias("target_source"),
    )


def impute_work_study_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the work-and-study percentage with the series median, falling back to 0."""
    df = imputation.with_series_medians(
        _read_measures(spark, data_dir, WORK_STUDY), [WORK_STUDY]
    )
    median = F.col(median_column(WORK_STUDY))
    imputed = F.coalesce(WORK_STUDY, median, F.lit(0.0))
    return df.select(ROW_ID, median.alias("series_median"), imputed.alias(WORK_STUDY))


def approx_median_imputation(
    spark: SparkSession, data_dir: str, *, salary: str = TARGET
) -> DataFrame:
    """Impute a salary column with approximate medians, each with a rank error of at most 0.01%."""
    imputed_df = imputation.impute_with_approx_medians(
        _read_measures(spark, data_dir, salary), salary
    )
    return imputed_df.select(
        ROW_ID,
        F.col(salary).alias("salary"),
        F.col(source_column_name(salary)).alias("source"),
    )


def exact_salary_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each salary column, before and after per-series imputation."""
    imputed_df = materialize(
        _read_series_imputed_salaries(spark, data_dir).drop(ROW_ID), "filled"
    )
    observed = {
        f"given_{name}": F.when(F.col(source_column_name(name)) == "given", F.col(name))
        for name in SALARY_COLUMNS
    }
    medians = overall_medians(
        imputed_df.withColumns(observed), [*observed, *SALARY_COLUMNS]
    )
    return create_small_df(
        spark,
        [(name, *medians[f"given_{name}"], *medians[name]) for name in SALARY_COLUMNS],
        "column_name string, present_count bigint, present_median double, "
        "filled_count bigint, filled_median double",
    )


def salary_outlier_filter(
    spark: SparkSession, data_dir: str, *, target: str = TARGET
) -> DataFrame:
    """Label each record as kept by the positive-salary and three-sigma rules, or with its rejection reason."""
    df = _read_measures(spark, data_dir, target)
    stats = outliers.positive_spread(df, target)
    lower, upper = (stats.lower_bound, stats.upper_bound) if stats else (None, None)
    return df.select(
        ROW_ID,
        outliers.verdict(F.col(target), stats).alias("verdict"),
        F.lit(lower).cast("double").alias("lower_bound"),
        F.lit(upper).cast("double").alias("upper_bound"),
    )


def iterative_outlier_clipping(
    spark: SparkSession, data_dir: str, *, target: str = TARGET
) -> DataFrame:
    """Repeat three-sigma clipping until no rows are removed, because large outliers mask smaller ones."""
    passes = outliers.clip_repeatedly(read_extract(spark, data_dir), target)
    return create_small_df(
        spark,
        [
            (
                pass_no,
                stats.count,
                stats.mean,
                stats.deviation,
                stats.lower_bound,
                stats.upper_bound,
                removed,
            )
            for pass_no, (stats, removed) in enumerate(passes, 1)
        ],
        "pass_no int, rows_in bigint, mean_salary double, deviation double, "
        "lower_bound double, upper_bound double, removed bigint",
    )


def graduation_year_features(
    spark: SparkSession, data_dir: str, *, reference_year: int = REFERENCE_YEAR
) -> DataFrame:
    """Return each record's numeric graduation year (0 if unparseable) and the years since graduation."""
    features_df = with_year_features(
        read_extract(spark, data_dir).select(ROW_ID, YEAR), reference_year
    )
    return features_df.fillna({YEAR: UNKNOWN_YEAR})


def category_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a value-to-code mapping per categorical column of the raw extract, stored as ``dictionaries``."""
    dictionaries = build_dictionaries(read_extract(spark, data_dir))
    return Store.at(spark, output_dir).table("dictionaries").replace(dictionaries)
