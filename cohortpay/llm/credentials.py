"""Secret detection by linking nearby credential parts.

High-confidence (``certain``) parts are identified by their format alone. Low-confidence (weak) parts, such
as a user name, short password, high-entropy token or host, are inconclusive in isolation. An interval join
reports a weak part only if a complementary part is nearby in the same scope (paragraph or config section).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortpay.llm.credential_parts import (
    DETECTION_RULES,
    SECRET,
    find_credential_parts,
)
from cohortpay.llm.documents import select_texts
from cohortpay.llm.spans import prefilter_texts
from cohortpay.llm.staging import LookupTable, stage
from cohortpay.llm.words import slice_text_batches

PART_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "role": pa.string(),
        "scope": pa.int64(),
    }
)
PARTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "parts": pa.list_(PART_TYPE)})


def find_secrets(docs_df: DataFrame, reach: int = 200) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans`` (``kind``, ``start``, ``end``, ``certain``).

    A weak secret requires an identifier or endpoint within ``reach`` code points, and a weak identifier or
    endpoint likewise requires a secret. Overlapping parts are not linked. High-confidence parts are always
    reported, even if they overlap. Null or empty text has no spans. Each row is scanned independently,
    regardless of its ID.
    """
    if reach < 1:
        raise ValueError(f"the reach must be at least 1, got {reach}")
    scanned_df = select_texts(docs_df).mapInArrow(
        _scan, from_arrow_schema(PARTS_SCHEMA)
    )
    scanned_df = stage(
        scanned_df.withColumn("row", F.monotonically_increasing_id()), "parts"
    )
    linked_df = _find_linked_weak_parts(
        scanned_df.where(F.size("parts") > 1).select("row", F.inline("parts")), reach
    )
    span = F.struct("kind", "start", "end", "certain")
    linked_spans = LookupTable.of(
        linked_df.groupBy("row").agg(F.collect_set(span).alias("linked")), "linked"
    )
    candidate_spans = F.transform(
        "parts", lambda part: part.dropFields("role", "scope")
    )
    spans = F.concat(
        F.filter(candidate_spans, lambda part: part["certain"]),
        F.coalesce("linked", F.array()),
    )
    joined_df = linked_spans.join_to(scanned_df, ["row"], "row", "left")
    return joined_df.select("doc_id", F.sort_array(spans).alias("spans"))


def _find_linked_weak_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Join the intervals before and after each weak part to the nearest boundaries of complementary parts.

    The backward search is a forward search on negated positions. Boundaries are binned by ``reach`` and
    aggregated to the minimum and maximum per bin. An interval covers the end of one bin and the start of
    the next, so those two values are sufficient and the join stays linear regardless of part density.
    """
    is_secret = F.col("role") == SECRET
    start = F.col("start")
    end = F.col("end")

    def stack_directions(forward: Column, backward: Column) -> Column:
        return F.stack(
            F.lit(2), F.lit("ahead"), forward, F.lit("back"), -backward
        ).alias("way", "at")

    join_keys = ["row", "scope", "way", "is_secret", "bin"]
    bin_id = F.floor(F.col("at") / reach)
    bounds_df = parts_df.select("*", stack_directions(start, end)).withColumns(
        {"is_secret": is_secret, "bin": bin_id}
    )
    bounds_df = bounds_df.groupBy(*join_keys).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    weak_df = (
        parts_df.where("NOT certain")
        .select("*", stack_directions(end, start))
        .withColumn("is_secret", ~is_secret)
    )
    intervals_df = weak_df.withColumn("bin", F.explode(F.array(bin_id, bin_id + 1)))
    in_range = (F.col("last") >= F.col("at")) & (F.col("first") <= F.col("at") + reach)
    return intervals_df.join(bounds_df, join_keys).where(in_range)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        rule_masks = zip(
            *(prefilter_texts(batch["text"], rule.pattern) for rule in DETECTION_RULES),
            strict=True,
        )
        parts = [
            (
                find_credential_parts(
                    text.as_py(), compress(DETECTION_RULES, rule_mask)
                )
                if any(rule_mask)
                else []
            )
            for text, rule_mask in zip(batch["text"], rule_masks, strict=True)
        ]
        yield pa.record_batch([batch["doc_id"], parts], PARTS_SCHEMA)
