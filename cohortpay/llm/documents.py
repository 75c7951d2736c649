"""Helpers for selecting, filtering and deduplicating documents, regardless of their other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.llm.staging import LookupTable
from cohortpay.operators.joins import can_broadcast


def sanitise_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with the replacement character."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a bigint, the sanitised ``text`` and any extra columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitise_text(), *extra_cols)


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def keep_ids(docs: DataFrame, ids: LookupTable) -> DataFrame:
    return _filter_by_id(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: LookupTable) -> DataFrame:
    return _filter_by_id(docs, ids, "left_anti") if ids.count else docs


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept."""
    id_counts = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = LookupTable.of(
        id_counts.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if not duplicate_ids.count:
        return docs
    duplicates = keep_ids(docs, duplicate_ids).select(
        "doc_id", sanitise_text(), F.struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by("row", "text").alias("row")
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated.select("row.*"))


def _filter_by_id(docs: DataFrame, ids: LookupTable, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``. Ids are not skewed, so the sort-merge fallback needs no salting."""
    hinted_ids = ids.rows.hint("broadcast" if can_broadcast(ids.size) else "merge")
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(hinted_ids, "doc_id", how)
        .select("row.*")
    )
