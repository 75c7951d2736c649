"""Jobs that process delivered CSV files. ``data_dir`` holds the raw files or the ``salary_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpay.columns import CATEGORICAL_COLUMNS, DATA_COLUMNS
from cohortpay.operators import merging
from cohortpay.operators.deliveries import (
    LINE_KEY,
    get_accepted_lines,
    infer_column_role,
    get_rejected_lines,
)
from cohortpay.operators.encoding import build_dictionaries, encode
from cohortpay.plans.inputs import read_deliveries
from cohortpay.sources.store import Store
from cohortpay.sources.tables import read_table


def store_lines(store: Store, validated_df: DataFrame) -> DataFrame:
    """Overwrite the ``rejected_lines`` table, then overwrite and return the ``salaries`` table."""
    store.table("rejected_lines").replace(get_rejected_lines(validated_df))
    return store.table("salaries").replace(get_accepted_lines(validated_df))


def salary_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered files and return every data line with its status.

    Valid lines are written to the typed ``salaries`` table, with unknown columns in the
    ``extra_columns`` map. Malformed lines are written to ``rejected_lines`` with their raw text.
    """
    validated_df = read_deliveries(spark, data_dir).checked()
    store_lines(Store.at(spark, output_dir), validated_df)
    return validated_df.select(*LINE_KEY, "status", *DATA_COLUMNS)


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines, duplicates and missing values per delivered file, to check it before use."""
    return read_deliveries(spark, data_dir).quality()


def delivery_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and modelling role of each column in each delivered file."""
    column_types = read_deliveries(spark, data_dir).column_types()
    return column_types.withColumn(
        "role", infer_column_role(F.col("column_name"), F.col("inferred_type"))
    )


def encode_delivered_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode delivered records with the extract's stored dictionaries; unseen values get a reserved code."""
    fitted_dictionaries = build_dictionaries(read_table(spark, data_dir, "graduates"))
    dictionaries = (
        Store.at(spark, output_dir).table("dictionaries").replace(fitted_dictionaries)
    )
    accepted_df = get_accepted_lines(read_deliveries(spark, data_dir).lines)
    return encode(
        accepted_df.select(*LINE_KEY, *CATEGORICAL_COLUMNS), dictionaries, LINE_KEY
    )


def salary_delivery_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into ``merged_salaries``, updating revised records and inserting new ones.

    The table is initialised from the extract, and each merge writes only the changed records.
    The job is idempotent: merging the same files again writes nothing.
    """
    table = Store.at(spark, output_dir).table("merged_salaries")
    if not table.exists():
        table.upsert(
            merging.build_initial_table(read_table(spark, data_dir, "graduates")),
            merging.MERGE_KEY,
        )
    changes = merging.get_pending_upserts(
        table.read(), get_accepted_lines(read_deliveries(spark, data_dir).lines)
    )
    if not changes.isEmpty():
        table.upsert(changes, merging.MERGE_KEY)
    return table.read()
