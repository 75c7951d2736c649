"""Vectorised splitting of Arrow text batches into hashed words and n-grams, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortpay.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 * 1024 * 1024
NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even slices of at most ``limit`` bytes of ``text`` plus one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        num_slices = -(-byte_offsets[-1] // limit)
        for start, end in pairwise(
            run_offsets(byte_offsets[:-1] * num_slices // byte_offsets[-1])
        ):
            yield batch.slice(start, end - start)
        # Workers are reused and would otherwise retain the peak memory of any earlier job.
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, encoded as indices into a shared vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts by splitting on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        dict_encoded = tokens.filter(is_non_empty).dictionary_encode()
        num_empty_before = np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
        return cls(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            offsets - num_empty_before,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_texts(self.vocabulary)[self.ids]


def hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of ``width`` consecutive hashes."""
    count = max(0, len(hashes) - width + 1)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= NGRAM_HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return mix64(combined)


def grams(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of every n-gram that does not cross a text boundary."""
    starts = concat_ranges(offsets[:-1], np.maximum(0, np.diff(offsets) - width + 1))
    return hash_ngrams(hashes, width)[starts], starts
