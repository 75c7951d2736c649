"""Detect exact and edited copies of benchmark items in a corpus using seed-and-extend alignment.

The first pass counts the corpus frequency of each benchmark n-gram and selects the rare ones as seeds.
The second pass joins the corpus to the seeds and aligns the passage around each hit with the seed's item.
The benchmark is broadcast in shards of bounded size, so the corpus is never shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.llm import ragged
from cohortpay.llm.alignment import MATCH_SCORE, align
from cohortpay.llm.documents import select_texts, sanitise_text, exclude_ids
from cohortpay.llm.staging import LookupTable, stage
from cohortpay.llm.words import TokenizedTexts, grams, slice_text_batches

SHARD_BYTES = 16 * 1024 * 1024
MAX_ALIGNMENT_CELLS = 1 << 16
FILTER_SLOTS = 1 << 22

# Latin-1, general and CJK punctuation and spaces.
UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
NORMALISED_WORD_PATTERN = re.compile(r"\S+", re.ASCII)

MATCH_SCHEMA = (
    "doc_id long, item_id long, score long, similarity double, start long, end long"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection and match detection.

    An n-gram of ``seed_words`` words is a seed if its relative corpus frequency is at most ``rare_share``.
    So that heavily duplicated items still have seeds, an n-gram also qualifies if its frequency is at most
    twice the median nonzero frequency of its item's n-grams, or if it is the rarest in any window of
    ``least_words`` words.

    An alignment is a match if it reaches the fraction ``similarity`` of the item's maximum score, or the
    score of ``ample_words`` matching words. A score below that of ``least_words`` matching words counts
    only if the entire item matches.
    """

    seed_words: int = 3
    rare_share: float = 1e-7
    similarity: float = 0.5
    least_words: int = 9
    ample_words: int = 13

    def passing_score(self, lengths: np.ndarray) -> np.ndarray:
        required_words = np.clip(
            self.similarity * lengths, self.least_words, self.ample_words
        )
        return MATCH_SCORE * np.minimum(required_words, lengths)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark_df`` item (``item_id``, ``text``).

    Each row has the best alignment's ``score``, its ``similarity`` (1 for a complete, exact match) and
    its ``start`` and ``end`` in code points. Ties go to the earliest alignment. Case and punctuation are
    ignored. Texts that are null or shorter than a seed never match. Benchmark items are deduplicated,
    while each row of ``docs_df`` is searched independently. Null IDs are preserved.
    """
    texts_df = select_texts(docs_df)
    items = LookupTable.of(
        benchmark_df.select(F.col("item_id").cast("long"), sanitise_text()).distinct(),
        "benchmark",
    )
    num_shards = max(1, -(-items.size // shard_bytes))
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    match_dfs = (
        _find_matches(texts_df, items.rows.filter(shard_id == n).toArrow(), config)
        for n in range(num_shards)
    )
    return reduce(DataFrame.union, match_dfs)


def flag_documents(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, number of matched items and best match."""
    match_struct = F.struct("similarity", "score", "item_id", "start", "end")
    summary_df = matches_df.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"), F.max(match_struct).alias("best")
    )
    flagged_df = LookupTable.of(summary_df, "flags").join_to(
        docs_df.select("doc_id"), ["doc_id"], "doc_id", "left"
    )
    return flagged_df.select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"),
        "best.item_id",
        "best.start",
        "best.end",
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that match a benchmark item. Rows that share an ID, including null, are dropped together."""
    matched_ids_df = (
        find_contamination(docs_df, benchmark_df, config).select("doc_id").distinct()
    )
    leaked_ids = LookupTable.of(matched_ids_df, "leaked")
    clean_df = exclude_ids(docs_df, leaked_ids)
    return (
        clean_df
        if leaked_ids.rows.filter("doc_id IS NULL").isEmpty()
        else clean_df.filter("doc_id IS NOT NULL")
    )


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace punctuation with spaces, preserving code point offsets."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
    )
    content, offsets = ragged.from_binary(lowercased, np.uint8)
    translation_table = bytes.maketrans(
        string.punctuation.encode(), b" " * len(string.punctuation)
    )
    translated = np.frombuffer(content.tobytes().translate(translation_table), np.uint8)
    return ragged.to_binary(translated, offsets).view(pa.string())


def _find_matches(
    texts_df: DataFrame, items: pa.Table, config: ContaminationConfig
) -> DataFrame:
    tokenized = TokenizedTexts.of(normalise_texts(items["text"].combine_chunks()))
    hashes = tokenized.hashes()
    keys, starts = grams(hashes, tokenized.offsets, config.seed_words)
    item_idx = ragged.parent_indices(tokenized.offsets)[starts]
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    frequencies, total_ngrams = _count_corpus_ngrams(
        texts_df, unique_keys, config.seed_words
    )
    seeds = np.flatnonzero(
        _is_seed(item_idx, frequencies[key_idx], total_ngrams, config)
    )
    seeds = seeds[np.lexsort((item_idx[seeds], keys[seeds]))]
    seeds = seeds[ragged.is_run_start(keys[seeds], item_idx[seeds])]
    seed_index = (
        keys[seeds],
        item_idx[seeds],
        hashes,
        tokenized.offsets,
        items["item_id"].combine_chunks(),
    )
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(seed_index)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            _ShardAligner(*broadcast_index.value, config).matches,
            slice_text_batches(batches),
        )

    matches_df = stage(texts_df.mapInArrow(search_partition, MATCH_SCHEMA), "matches")
    broadcast_index.destroy()
    return matches_df


def _count_corpus_ngrams(
    texts_df: DataFrame, keys: np.ndarray, width: int
) -> tuple[np.ndarray, int]:
    """Return the corpus frequency of each of the sorted ``keys`` and the total n-gram count.

    The total is accumulated in an extra slot at the end of the counts array.
    """
    broadcast_keys = texts_df.sparkSession.sparkContext.broadcast(keys)
    num_slots = len(keys) + 1

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_index = _SortedHashIndex(broadcast_keys.value)
        counts = np.zeros(num_slots, np.int64)
        for batch in slice_text_batches(batches):
            tokenized = TokenizedTexts.of(normalise_texts(batch["text"]))
            ngram_hashes, _ = grams(tokenized.hashes(), tokenized.offsets, width)
            np.add.at(counts, key_index.find(ngram_hashes)[1], 1)
            counts[-1] += len(ngram_hashes)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts_df.mapInArrow(count_partition, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    broadcast_keys.destroy()
    counts = np.zeros(num_slots, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts[:-1], counts[-1]


def _is_seed(
    item_idx: np.ndarray,
    frequency: np.ndarray,
    total_ngrams: int,
    config: ContaminationConfig,
) -> np.ndarray:
    """Return a mask of the seed n-grams. The input arrays have one entry per benchmark n-gram, in text order."""
    sort_idx = np.lexsort((frequency, item_idx))
    sort_idx = sort_idx[frequency[sort_idx] > 0]
    offsets = ragged.run_offsets(item_idx[sort_idx])
    median = np.repeat(
        frequency[sort_idx[(offsets[:-1] + offsets[1:]) // 2]], np.diff(offsets)
    )
    seed_mask = np.zeros(len(item_idx), bool)
    seed_mask[sort_idx] = frequency[sort_idx] <= np.maximum(
        2 * median, config.rare_share * total_ngrams
    )

    offsets = ragged.run_offsets(item_idx)
    window_size = max(1, config.least_words - config.seed_words + 1)
    num_windows = np.maximum(1, np.diff(offsets) - window_size + 1)
    windows = ragged.concat_ranges(offsets[:-1], num_windows)[:, None] + np.arange(
        window_size
    )
    windows = np.minimum(windows, np.repeat(offsets[1:] - 1, num_windows)[:, None])
    seed_mask[windows[np.arange(len(windows)), frequency[windows].argmin(axis=1)]] = (
        True
    )
    return seed_mask


class _SortedHashIndex:
    """Sorted hashes with a single-hash Bloom filter that lets most lookups skip the binary search."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._filter = np.zeros(FILTER_SLOTS, bool)
        self._filter[ragged.assign_buckets(keys, FILTER_SLOTS)] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching ``queries``, the first key position of each, and its match count."""
        candidates = np.flatnonzero(
            self._filter[ragged.assign_buckets(queries, FILTER_SLOTS)]
        )
        left, right = (
            np.searchsorted(self._keys, queries[candidates], side)
            for side in ("left", "right")
        )
        return (
            candidates[right > left],
            left[right > left],
            (right - left)[right > left],
        )


class _ShardAligner:
    """Aligns documents against one broadcast benchmark shard within a task."""

    def __init__(
        self,
        seeds: np.ndarray,
        seed_items: np.ndarray,
        hashes: np.ndarray,
        offsets: np.ndarray,
        item_ids: pa.Array,
        config: ContaminationConfig,
    ) -> None:
        self._seeds = _SortedHashIndex(seeds)
        self._seed_items = seed_items
        self._hashes = hashes
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self._item_ids = item_ids
        self._sensitivity = config

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = normalise_texts(batch["text"])
        tokenized = TokenizedTexts.of(texts)
        hashes = tokenized.hashes()
        row_idx, item_idx, low, high = self._passages(hashes, tokenized.offsets)
        score, start, end = self._align(item_idx, hashes, low, high)
        best = np.lexsort((start, -score, item_idx, row_idx))
        best = best[ragged.is_run_start(row_idx[best], item_idx[best])]
        best = best[
            score[best]
            >= self._sensitivity.passing_score(self._lengths[item_idx[best]])
        ]
        row_idx = row_idx[best]
        item_idx = item_idx[best]
        score = score[best]
        start, end = _to_code_point_spans(
            texts,
            row_idx,
            start[best] - tokenized.offsets[row_idx],
            end[best] - tokenized.offsets[row_idx],
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "item_id": self._item_ids.take(item_idx),
                "score": score,
                "similarity": score / (MATCH_SCORE * self._lengths[item_idx]),
                "start": start,
                "end": end,
            }
        )

    def _passages(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, item index and word bounds of each candidate passage.

        Seed hits are binned by item length. Each bin yields one passage, extended by 1.5 lengths on each side.
        """
        ngram_hashes, starts = grams(hashes, offsets, self._sensitivity.seed_words)
        hits, first_seed, counts = self._seeds.find(ngram_hashes)
        position = np.repeat(starts[hits], counts)
        item_idx = self._seed_items[ragged.concat_ranges(first_seed, counts)]
        row_idx = np.searchsorted(offsets, position, "right") - 1
        position -= (position - offsets[row_idx]) % self._lengths[item_idx]
        _, unique_idx = np.unique(item_idx * len(hashes) + position, return_index=True)
        row_idx = row_idx[unique_idx]
        item_idx = item_idx[unique_idx]
        position = position[unique_idx]
        length = self._lengths[item_idx]
        low = position - 3 * length // 2
        high = position + 5 * length // 2
        return (
            row_idx,
            item_idx,
            np.maximum(low, offsets[row_idx]),
            np.minimum(high, offsets[row_idx + 1]),
        )

    def _align(
        self,
        item_idx: np.ndarray,
        hashes: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Return the alignment score, start and end for each passage, batching items of similar length."""
        results = np.empty((3, len(item_idx)), np.int64)
        pending = np.argsort(-self._lengths[item_idx])
        while len(pending):
            max_width = 4 * self._lengths[item_idx[pending[0]]]
            batch, pending = np.split(
                pending, [max(1, MAX_ALIGNMENT_CELLS // max_width)]
            )
            items = _to_padded_matrix(
                self._hashes,
                self._offsets[item_idx[batch]],
                self._lengths[item_idx[batch]],
                filler=0,
            )
            results[:, batch] = align(
                items,
                _to_padded_matrix(
                    hashes, low[batch], high[batch] - low[batch], filler=1
                ),
            )
        results[1:] += low
        return results


def _to_padded_matrix(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, filler: int
) -> np.ndarray:
    matrix = np.full((len(starts), lengths.max()), filler, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values[
        ragged.concat_ranges(starts, lengths)
    ]
    return matrix


def _to_code_point_spans(
    texts: pa.Array, row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Convert word spans in normalised texts to code point spans."""
    bounds = np.empty((2, len(row_idx)), np.int64)
    for i in set(row_idx.tolist()):
        word_spans = np.array(
            [
                match.span()
                for match in NORMALISED_WORD_PATTERN.finditer(texts[i].as_py())
            ]
        )
        bounds[:, row_idx == i] = (
            word_spans[start[row_idx == i], 0],
            word_spans[end[row_idx == i] - 1, 1],
        )
    return bounds
