"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's ``multiLine`` reader processes each file in a single task. However, a line starts inside a quoted
field if and only if an odd number of preceding lines have an odd quote count. Those few lines are counted
per block, so a file stays split across tasks and only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortpay.functions.barrier import evaluate_once
from cohortpay.functions.delimited import has_unclosed_quote
from cohortpay.operators.joins import join_lookup, estimate_row_bytes
from cohortpay.sources.scratch import materialize, materialize_with_totals

BLOCK_BITS = 10


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return one row per CSV record, with ``file_name``, starting ``line_no``, ``line_count`` and ``line``.

    A record ends at the first line that balances its quotes, or at the end of the file.
    """
    line_no = F.col("line_no")
    has_odd_quotes = has_unclosed_quote(F.col("line"))
    lines_df = lines_df.select(
        "file_name", line_no, "line", F.shiftright(line_no, BLOCK_BITS).alias("block")
    )
    boundaries_df = _find_record_boundaries(lines_df)
    boundaries_df, size = materialize_with_totals(
        boundaries_df, "quotes", estimate_row_bytes(boundaries_df)
    )
    annotated_df = join_lookup(
        lines_df,
        boundaries_df,
        ["file_name", "block"],
        spread_by=["line_no"],
        how="left",
        lookup_bytes=size,
    )
    annotated_df = annotated_df.withColumn(
        "turns", evaluate_once(F.filter("turns", lambda boundary: boundary < line_no))
    )
    record_start = F.when(F.array_size("turns") % 2 == 1, F.array_max("turns")).when(
        has_odd_quotes, line_no
    )

    single_line_df = annotated_df.filter(record_start.isNull()).select(
        "file_name", line_no, F.lit(1).alias("line_count"), "line"
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, "line")))["line"], "\n"
    )
    multiline_df = annotated_df.filter(record_start.isNotNull())
    merged_df = multiline_df.groupBy("file_name", record_start.alias("first")).agg(
        F.count("*"), record_text
    )
    return single_line_df.union(
        materialize(merged_df.toDF(*single_line_df.columns), "joined-records")
    )


def _find_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Return, per block, the line numbers that open or close a multiline record.

    If a block starts inside a record, that record's opening line number is included too.
    """
    boundary_line_no = F.when(has_unclosed_quote(F.col("line")), F.col("line_no"))
    blocks_df = lines_df.groupBy(
        "file_name", "block", boundary_line_no.alias("odd")
    ).count()
    blocks_df = blocks_df.groupBy("file_name", "block").agg(
        F.collect_list("odd").alias("own")
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_record_start = F.when(
        F.sum(F.size("own")).over(preceding_window) % 2 == 1,
        F.max(F.array_max("own")).over(preceding_window),
    )
    boundaries_df = blocks_df.select(
        "file_name",
        "block",
        F.array_compact(F.array_append("own", open_record_start)).alias("turns"),
    )
    return boundaries_df.filter(F.size("turns") > 0)
