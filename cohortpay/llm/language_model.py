"""Score documents with an n-gram backoff automaton trained on the corpus itself.

N-grams are not pruned, so the model grows with the corpus and always stays distributed:

1. Texts are tokenised once into blocks of bounded size.
2. For each order, a block hash-partitions its distinct n-grams and their training counts into shards.
   Each shard sums the counts and returns the totals to every block. This pre-aggregation limits skew:
   a very frequent n-gram adds only one entry per block to its shard.
3. Each block uses its totals to build the states and arcs reachable from its texts, and traverses them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortpay.llm import ragged
from cohortpay.llm.automaton import END_TOKEN, NGramAutomaton, Smoothing, TokenStream
from cohortpay.llm.documents import select_texts
from cohortpay.llm.staging import shard_count, stage_with_totals
from cohortpay.llm.words import TokenizedTexts, hash_texts, slice_text_batches

BLOCK_BYTES = 8 * 1024 * 1024
TOKENS_PER_SHARD = 1_000_000

BLOCK_SCHEMA = "doc_ids array<long>, learn array<boolean>, vocabulary binary, tokens binary, size long, taught long"
COUNT_SCHEMA = "block long, shard long, keys binary, counts binary"
TOTAL_SCHEMA = "block long, shard long, totals binary, types long"
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every document with a model trained on the rows where ``train_filter`` is true.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Null or empty
    text yields only the end token. Each row is counted and scored independently, even with a null or
    duplicate ``doc_id``. With no training rows, every token is the unknown word and has probability 1.
    N-grams are compared by their 64-bit hashes.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score`` (log10 probability under the unigram and full models) and ``perplexity``.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, got {order}")
    texts = select_texts(docs, F.coalesce(train_filter, F.lit(False)).alias("learn"))
    tokenised = texts.mapInArrow(
        partial(_tokenise, block_bytes=block_bytes), BLOCK_SCHEMA
    )
    with_block_ids = tokenised.withColumn("block", F.monotonically_increasing_id())
    blocks, total_tokens, train_tokens = stage_with_totals(
        with_block_ids, "blocks", F.col("size"), F.col("taught")
    )
    shards = shard_count(docs.sparkSession, total_tokens, TOKENS_PER_SHARD)
    totals, distinct_counts = zip(
        *(_compute_corpus_totals(blocks, n, shards) for n in range(1, order + 1)),
        strict=True,
    )
    unigram_denominator = train_tokens + 0.5 * (distinct_counts[0] + 1)

    def score_group(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        block_totals = block_totals.sort_by("shard")
        totals_by_order = (
            block_totals.filter(pc.field("order") == n)["totals"]
            for n in range(1, order + 1)
        )
        return _score_block(
            block,
            list(map(ragged.from_varints, totals_by_order)),
            unigram_denominator,
            smoothing,
        )

    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, totals).groupBy("block")
    )
    return cogrouped.applyInArrow(score_group, SCORE_SCHEMA).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _compute_corpus_totals(
    blocks: DataFrame, order: int, shards: int
) -> tuple[DataFrame, int]:
    """Return the corpus-wide counts of each block's n-grams, and the number of distinct training n-grams."""
    count_fn = partial(_count_ngrams, order=order, shards=shards)
    counts = blocks.select("block", "learn", "vocabulary", "tokens").mapInArrow(
        count_fn, COUNT_SCHEMA
    )
    totals = (
        counts.groupBy("shard")
        .applyInArrow(_sum_shard_counts, TOTAL_SCHEMA)
        .withColumn("order", F.lit(order))
    )
    return stage_with_totals(totals, "totals", F.col("types"))


def _tokenise(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, block_bytes):
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        # Frequent words get small ids (one-byte varints). No word is empty, so "" represents END_TOKEN.
        by_frequency = np.argsort(-np.bincount(words.ids))
        vocabulary = np.append(
            hash_texts(pa.array([""])), hash_texts(words.vocabulary)[by_frequency]
        )
        tokens = np.insert(
            np.argsort(by_frequency)[words.ids] + 1, words.offsets, END_TOKEN
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "learn": pa.ListArray.from_arrays([0, len(batch)], batch["learn"]),
                "vocabulary": ragged.to_binary(vocabulary, [0, len(vocabulary)]),
                "tokens": ragged.to_varints(tokens, [0, len(tokens)]),
                "size": [len(tokens) - 1],
                "taught": [
                    (words.lengths + 1)[
                        batch["learn"].to_numpy(zero_copy_only=False)
                    ].sum()
                ],
            }
        )


def _stream(block: pa.RecordBatch | pa.Table) -> TokenStream:
    vocabulary, _ = ragged.from_binary(block["vocabulary"], np.uint64)
    return TokenStream(
        vocabulary, ragged.from_varints(block["tokens"]).astype(np.int32)
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        stream = _stream(block)
        ngrams = stream.grams(order)
        train_mask = np.repeat(
            block["learn"].flatten().to_numpy(zero_copy_only=False), stream.lengths
        )
        train_ngrams = ngrams.ending_at[1:][train_mask]
        shard_ids = ragged.assign_buckets(ngrams.keys, shards)
        offsets = ragged.run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "shard": shard_ids[offsets[:-1]],
                "keys": ragged.to_binary(ngrams.keys, offsets),
                "counts": ragged.to_varints(
                    np.bincount(
                        train_ngrams[train_ngrams >= 0], minlength=len(shard_ids)
                    ),
                    offsets,
                ),
            }
        )


def _sum_shard_counts(shard: pa.Table) -> pa.Table:
    """Sum counts per n-gram. Totals follow each block's key order, so the keys need not be shuffled back."""
    keys, offsets = ragged.from_binary(shard["keys"], np.uint64)
    _, ngram_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(ngram_ids, ragged.from_varints(shard["counts"])).astype(
        np.int64
    )
    distinct_counts = np.zeros(len(shard), np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    encoded_totals = ragged.to_varints(totals[ngram_ids], offsets)
    return pa.table(
        {
            "block": shard["block"],
            "shard": shard["shard"],
            "totals": encoded_totals,
            "types": distinct_counts,
        }
    )


def _score_block(
    block: pa.Table,
    counts: list[np.ndarray],
    unigram_denominator: float,
    smoothing: Smoothing,
) -> pa.Table:
    stream = _stream(block)
    log_probs = NGramAutomaton.build(
        stream, counts, unigram_denominator, smoothing
    ).traverse(stream.tokens[1:])
    unigram_counts = counts[0][stream.grams(1).ending_at[1:]]
    doc_starts = ragged.lengths_to_offsets(stream.lengths)[:-1]
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": stream.lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((unigram_counts + 0.5) / unigram_denominator), doc_starts
            ),
            "score": np.add.reduceat(log_probs, doc_starts),
        }
    )
