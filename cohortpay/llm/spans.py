"""Helpers for text spans detected by a scan. Offsets are in code points, with an exclusive end."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.llm.staging import LookupTable


def redact(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``detections`` with ``[KIND]`` placeholders, preserving all other columns.

    Overlapping spans are merged into one placeholder. Null texts stay null. Rows that share a ``doc_id``,
    including a null one, are each redacted with the union of their spans.
    """
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
    exploded = detections.select(key, F.inline("spans")).select(
        "key", F.struct("start", "end", "kind").alias("span")
    )
    spans = LookupTable.of(
        exploded.groupBy("key").agg(F.sort_array(F.collect_set("span")).alias("spans")),
        "spans",
    )
    joined = spans.join_to(
        docs.select(key, F.struct("*").alias("row")), ["key"], "key", "left"
    )
    redacted_text = F.arrow_udf(_redact_texts, "string")("row.text", "spans")
    return joined.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def prefilter_texts(texts: pa.Array, pattern: str) -> list[bool]:
    """Flag the texts that match ``pattern``. This RE2 check is much faster than locating matches in Python."""
    return (
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False).tolist()
    )


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    mask = pc.and_(spans.is_valid(), texts.is_valid())
    redacted = map(
        _redact_text, texts.filter(mask).to_pylist(), spans.filter(mask).to_pylist()
    )
    return pc.replace_with_mask(texts, mask, pa.array(redacted, texts.type))


def _redact_text(text: str, spans: Sequence[Mapping]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if cursor <= span["start"] < len(text):
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
