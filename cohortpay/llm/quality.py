"""A k-nearest-neighbours (k-NN) classifier for document quality.

Texts are converted to TF-IDF vectors and reduced with latent semantic analysis (LSA). A bounded sample
of labelled vectors is broadcast, and each document is compared with all of them in a single pass over
the corpus, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.llm import ragged
from cohortpay.llm.documents import select_texts, sanitise_text
from cohortpay.llm.words import TokenizedTexts, hash_texts, slice_text_batches

# Number of terms per feature group: hashed words, hashed word shapes, word lengths, and distances to
# a word's previous occurrence. The text length terms come after these.
WORD_TERMS = (640, 256, 32, 32)
LENGTH_TERMS = 32
NUM_TERMS = sum(WORD_TERMS) + LENGTH_TERMS
LENGTH_WEIGHT = 0.25

# Unit vectors are quantised at this scale. Their dot products are then integers that float32
# represents exactly, so a score does not depend on the other documents in its block.
QUANTISATION_SCALE = 2048
MAX_PRODUCTS_PER_BLOCK = 1 << 20
QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection matrix and the embeddings of the labelled documents."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 10_000,
        dimensions: int = 48,
        neighbours: int = 5,
    ) -> QualityModel:
        """Fit the model on at most ``max_labelled`` labelled documents, sampled by a hash of their ids.

        ``labels`` has ``doc_id`` and a ``quality`` between 0 and 1. Out-of-range values, nulls and labels
        with no matching document are ignored, and multiple labels for an id are averaged. Documents are
        deduplicated by id, keeping the text that sorts last.
        """
        if min(max_labelled, dimensions, neighbours) < 1:
            raise ValueError(
                "the sample, the dimensions and the neighbours must each number at least 1"
            )
        texts = select_texts(docs)
        valid_labels = labels.select("doc_id", F.col("quality").cast("double")).filter(
            "quality BETWEEN 0 AND 1"
        )
        mean_labels = valid_labels.groupBy("doc_id").agg(
            F.avg("quality").alias("label")
        )
        sampled_labels = (
            mean_labels.join(texts, "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_labelled)
        )
        sample = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
            "doc_id", "label"
        )
        sample = sample.agg(F.max("text").alias("text"))
        table = sample.mapInArrow(
            _with_term_frequencies, "doc_id long, label double, terms binary"
        ).toArrow()
        table = table.sort_by("doc_id")
        terms = (
            ragged.from_binary(table["terms"], np.float16)[0]
            .reshape(-1, NUM_TERMS)
            .astype(np.float64)
        )
        projection = _fit_lsa_projection(terms, dimensions)
        return cls(
            projection, _embed(terms, projection), table["label"].to_numpy(), neighbours
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the nearest neighbours' mean label weighted by cosine similarity.

        Each row is scored independently, using only its text. All neighbours tied at the k-th rank are
        included. Null or blank texts score 0. A text with no similar labelled document gets the mean
        label, or 0.5 if there are no labels.
        """
        return self._scored(docs.select("doc_id", "text")).select("row.doc_id", "score")

    def keep(self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return self._scored(docs).filter(F.col("score") >= threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )
        neighbours = self.neighbours

        def score_texts(texts: pa.Array) -> pa.Array:
            projection, vectors, labels = broadcast_model.value
            scores = [np.empty(0)]
            for batch in slice_text_batches([pa.record_batch({"text": texts})]):
                terms = term_frequencies(batch["text"])
                predictions = knn_vote(
                    _embed(terms, projection), vectors, labels, neighbours
                )
                scores.append(np.where(terms.any(axis=1), predictions, 0.0))
            return pa.array(np.concatenate(scores))

        # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter and again for the output.
        score_udf = F.arrow_udf(score_texts, "double").asNondeterministic()
        return docs.select(
            F.struct("*").alias("row"), score_udf(sanitise_text()).alias("score")
        )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text: square roots of its relative term frequencies, then its length features."""
    words = TokenizedTexts.of(texts)
    text_idx = ragged.parent_indices(words.offsets)
    data, offsets = ragged.from_binary(words.vocabulary, np.uint8)
    terms_by_group = (
        ragged.assign_buckets(
            hash_texts(pc.utf8_lower(words.vocabulary)), WORD_TERMS[0]
        )[words.ids],
        ragged.assign_buckets(_hash_word_shapes(data, offsets), WORD_TERMS[1])[
            words.ids
        ],
        np.minimum(np.diff(offsets), WORD_TERMS[2] - 1)[words.ids],
        ragged.bit_length(_distance_to_previous_occurrence(words.ids, text_idx)),
    )
    counts = [
        np.bincount(text_idx * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        for terms, size in zip(terms_by_group, WORD_TERMS, strict=True)
    ]
    length_features = LENGTH_WEIGHT * (
        ragged.bit_length(words.lengths)[:, None] == 1 + np.arange(LENGTH_TERMS)
    )
    return np.hstack(
        [
            np.sqrt(np.hstack(counts) / np.maximum(words.lengths, 1)[:, None]),
            length_features,
        ]
    )


def knn_vote(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted mean of the ``labels`` of each query's nearest ``vectors``."""
    if not len(labels):
        return np.full(len(queries), 0.5)
    scores = np.full(len(queries), labels.mean())
    kth = max(0, len(labels) - neighbours)
    block_size = max(1, MAX_PRODUCTS_PER_BLOCK // len(labels))
    for start in range(0, len(queries), block_size):
        similarities = queries[start : start + block_size] @ vectors.T
        cutoff = np.maximum(np.partition(similarities, kth, axis=1)[:, kth, None], 1)
        query_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities >= cutoff), len(labels)
        )
        weights = similarities[query_idx, neighbour_idx].astype(np.float64)
        total_weight = np.bincount(query_idx, weights, len(similarities))
        weighted_sum = np.bincount(
            query_idx, weights * labels[neighbour_idx], len(similarities)
        )
        np.divide(
            weighted_sum,
            total_weight,
            out=scores[start : start + block_size],
            where=total_weight > 0,
        )
    return scores


def _with_term_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        terms = term_frequencies(batch["text"]).astype(np.float16).ravel()
        packed = ragged.to_binary(terms, NUM_TERMS * np.arange(len(batch) + 1))
        yield batch.select(["doc_id", "label"]).append_column("terms", packed)


def _fit_lsa_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors of the TF-IDF matrix, pre-multiplied by the IDF weights."""
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    eigenvalues, eigenvectors = np.linalg.eigh(terms.T @ terms * np.outer(idf, idf))
    is_nonzero = eigenvalues > 1e-9 * eigenvalues[-1]
    return idf[:, None] * (eigenvectors * is_nonzero)[:, -dimensions:]


def _embed(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    latent = terms @ projection
    norms = np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return np.rint(QUANTISATION_SCALE * latent / norms).astype(np.float32)


def _hash_word_shapes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last byte.

    Each punctuation mark is its own class.
    """
    char_classes = np.full(256, ord("a"), np.uint64)
    char_classes[list(string.ascii_uppercase.encode())] = ord("A")
    char_classes[list(string.digits.encode())] = ord("9")
    char_classes[list(string.punctuation.encode())] = list(string.punctuation.encode())
    first, last = offsets[:-1], offsets[1:] - 1
    shape = (
        char_classes[data[first]] << 16
        | char_classes[data[(first + last) // 2]] << 8
        | char_classes[data[last]]
    )
    return ragged.mix64(shape)


def _distance_to_previous_occurrence(
    ids: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in the same text, or 0 if none."""
    order = np.sort(ids.astype(np.int64) << 32 | np.arange(len(ids))) & 0xFFFFFFFF
    distances = np.empty(len(ids), np.int64)
    distances[order] = np.where(
        ragged.is_run_start(ids[order], text_idx[order]), 0, np.diff(order, prepend=0)
    )
    return distances
