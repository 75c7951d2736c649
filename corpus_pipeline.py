"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage
except the last returns unmodified rows of ``documents``, preserving any extra columns. Empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortpay.llm.decontamination import decontaminate
from cohortpay.llm.jaccard_join import drop_near_duplicates
from cohortpay.llm.jobs import export_and_list, fit_quality_model
from cohortpay.llm.mixing import mix_documents
from cohortpay.llm.staging import stage_result
from cohortpay.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fit on the labels in ``sf_dir``. Null and blank texts are dropped."""
    return fit_quality_model(spark, sf_dir).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster and one row per ID. Rows with a null ID are retained."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop document IDs whose text contains a benchmark item from ``sf_dir``. Null texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match source weights. Null counts as a source; texts with no words are dropped."""
    return mix_documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token IDs for all rows, including duplicates, and return a manifest. Null text is just EOS."""
    return export_and_list(docs, output_dir)


STAGES: list[tuple[str, Callable[..., DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet.

    Write the token files to ``output_dir`` (a new directory) or to scratch space, and return their manifest.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, export_fn) = STAGES
    for name, stage_fn in transform_stages:
        docs = stage_result(spark, name, partial(stage_fn, spark, docs, sf_dir))
    return export_fn(spark, docs, sf_dir, output_dir)
