"""Read and write a corpus as a single stream of token ids, stored in patched frame-of-reference blocks.

A token folder contains two Parquet tables, so that Spark can commit them safely on any file system:

- ``segments``: one file per ``part``, sorted by ``doc_id``. Each row holds consecutive whole documents:
  their ``doc_ids``, ``lengths``, token ids as ``blocks`` (see ``pfor``) and ``offset`` within the part.
- ``parts``: each part's start offset in the stream. Written last, it also serves as the completion marker.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortpay.llm import pfor
from cohortpay.llm.documents import select_texts
from cohortpay.llm.ragged import lengths_to_offsets, run_offsets, to_binary
from cohortpay.llm.staging import lean_execution
from cohortpay.llm.tokenizing import TextEncoder
from cohortpay.llm.words import slice_text_batches
from cohortpay.operators.joins import join_lookup

TOKENIZER_FILE = "byte_bpe_50k.json"
END_TOKEN_ID = 2
TOKENS_PER_SEGMENT = 1 << 17

SEGMENT_SCHEMA = "part long, offset long, size long, doc_ids array<long>, lengths array<long>, blocks binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_TOKEN_ID,
    percentile: float = 90,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``folder``.

    Defaults to the byte-level tokenizer in ``TOKENIZER_DIR``. Null or empty texts produce only ``end_id``.
    Rows with a duplicate ``doc_id`` are all written, ordered by text hash, and rows with a null id come
    first. ``percentile`` is the percentage of each block's ids to bit-pack; the rest are stored as
    exceptions.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"the percentile must be above 0 and at most 100, got {percentile}"
        )
    spark = docs.sparkSession
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )
    encode_partition = partial(
        _encode_segments,
        shared=broadcast_tokenizer,
        end_id=end_id,
        percentile=percentile,
    )
    # Range partitioning collects a sample of the sort keys on the driver, so sort by hash, not full text.
    segments = (
        select_texts(docs)
        .orderBy("doc_id", F.xxhash64("text"))
        .mapInArrow(encode_partition, SEGMENT_SCHEMA)
    )
    with lean_execution(spark):
        segments.write.parquet(f"{folder}/segments", compression="none")
    part_sizes = (
        _read_segments(spark, folder).groupBy("part").agg(F.sum("size").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, its ``start`` in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    return _read_segments_with_start(spark, folder).mapInArrow(
        _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read tokens in ``[start, stop)`` as rows of ``start`` and ``ids``, decoding only overlapping blocks."""

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_start, blocks in zip(
                batch["start"].to_pylist(), batch["blocks"], strict=True
            ):
                ids = pfor.decode(
                    blocks.as_py(), max(0, start - segment_start), stop - segment_start
                )
                yield pa.record_batch(
                    {"start": [max(start, segment_start)], "ids": [ids.tobytes()]}
                )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("size"), F.lit(stop)
    )
    return (
        _read_segments_with_start(spark, folder)
        .filter(overlaps)
        .mapInArrow(decode_range, "start long, ids binary")
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _read_segments_with_start(spark: SparkSession, folder: str) -> DataFrame:
    parts = spark.read.parquet(f"{folder}/parts")
    joined = join_lookup(
        _read_segments(spark, folder), parts, ["part"], spread_by=["offset"]
    )
    return joined.withColumn("start", F.col("part_start") + F.col("offset"))


def _encode_segments(
    batches: Iterable[pa.RecordBatch],
    shared: Broadcast[dict],
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there keeps its cache warm.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    tokens_written = 0
    for batch in slice_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
        row_bounds = run_offsets(offsets[:-1] // TOKENS_PER_SEGMENT).astype(np.int32)
        token_bounds = offsets[row_bounds]
        yield pa.record_batch(
            {
                "part": np.full(len(row_bounds) - 1, TaskContext.get().partitionId()),
                "offset": tokens_written + token_bounds[:-1],
                "size": np.diff(token_bounds),
                "doc_ids": pa.ListArray.from_arrays(row_bounds, batch["doc_id"]),
                "lengths": pa.ListArray.from_arrays(row_bounds, np.diff(offsets)),
                "blocks": [
                    pfor.encode(ids[start:end], percentile)
                    for start, end in pairwise(token_bounds)
                ],
            }
        )
        tokens_written += len(ids)


def _decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            lengths = batch["lengths"][row].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][row].values,
                    "start": batch["start"][row].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_binary(
                        pfor.decode(batch["blocks"][row].as_py()), offsets
                    ),
                }
            )
