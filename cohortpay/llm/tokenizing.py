"""Batch text encoding with a ``tokenizers`` tokenizer, caching token ids so each distinct word is encoded once."""

from __future__ import annotations

import string
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortpay.llm.piece_memory import PieceCache
from cohortpay.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

REMEMBERED_BYTES = 28 * 1024 * 1024
PIECES_PER_TEXT = 128
LAST_WHITE_SPACE = 0x3000

# Latin, Greek and Cyrillic letters with an optional leading space. The byte-level pre-tokenizer never splits these.
PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ſα-ωЀ-џ]+$"


class TextEncoder:
    """Caching encoder that returns the same ids as encoding each full text without special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and the token
    ids of each piece are cached. With any other tokenizer, each text is a single piece.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, models.BPE):
            # Disable the BPE cache: pieces are rarely encoded twice, and it would outlive the task in a reused worker.
            self._tokenizer.model._resize_cache(0)
        self._by_word = _respects_word_boundaries(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._unsplit = (
            _without_pretokenizer_split(self._tokenizer) if self._by_word else None
        )
        self._memory = PieceCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = (
            _is_word_end(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        dict_encoded = to_binary(data, piece_offsets).dictionary_encode()
        cached_ids, cached_offsets = self._memory.ids_at(
            self._remember(dict_encoded.dictionary)
        )
        piece_indices = dict_encoded.indices.to_numpy()
        lengths = np.diff(cached_offsets)[piece_indices]
        ids = cached_ids[concat_ranges(cached_offsets[piece_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if self._memory.nbytes > REMEMBERED_BYTES:
            self._memory.shrink(2 * REMEMBERED_BYTES // 3)
        cache_indices = self._memory.find(pieces)
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.zeros(len(misses), bool)
        if self._unsplit:
            matched = pc.match_substring_regex(
                pieces.take(misses).view(pa.string()), PLAIN_WORD
            )
            is_plain = matched.to_numpy(zero_copy_only=False)
        encode_fallback = (
            self._encode_pieces
            if self._by_word
            else partial(_encode_texts, self._tokenizer)
        )
        for indices, encode in (
            (misses[is_plain], self._encode_plain_words),
            (misses[~is_plain], encode_fallback),
        ):
            if len(indices):
                new_pieces = pieces.take(indices)
                cache_indices[indices] = self._memory.add(
                    new_pieces, *encode(new_pieces)
                )
        return cache_indices

    def _encode_plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words without the expensive regex split. A NUL byte after each prevents merges."""
        data, offsets = from_binary(words, np.uint8)
        delimited = np.insert(data, offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))
        chunks = to_binary(
            delimited, np.append(offsets[:-1:PIECES_PER_TEXT], offsets[-1])
        )
        ids, _ = _encode_texts(self._unsplit, chunks)
        is_delimiter = ids == ids[-1]
        return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces that meet at a word boundary as one text, then split the ids by token byte length."""
        data, offsets = from_binary(pieces, np.uint8)
        is_chunk_boundary = ~_is_word_end(data)[offsets]
        is_chunk_boundary[::PIECES_PER_TEXT] = True
        ids, _ = _encode_texts(
            self._tokenizer, to_binary(data, offsets[is_chunk_boundary])
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each text."""
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    ids = [
        np.array(encode([text])[0].ids, np.uint32)
        for text in texts.cast(pa.string()).to_pylist()
    ]
    return np.concatenate(ids), np.array(list(map(len, ids)), np.int64)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(set(token.content) & set(" \n.,") for token in added_tokens)
    )


def _without_pretokenizer_split(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return the tokenizer without its regex split, or None if that could alter NUL-delimited plain words' ids."""
    unsplit = Tokenizer(tokenizer.model)
    unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    ((nul_token, _),) = unsplit.pre_tokenizer.pre_tokenize_str("\0")
    has_nul_merges = any(
        nul_token in token and token != nul_token for token in unsplit.get_vocab()
    )
    has_added_words = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        None
        if has_nul_merges or has_added_words or tokenizer.model.ignore_merges
        else unsplit
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. Byte-level tokens have one character per byte."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def _is_word_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of whether a word ends before each byte, with one extra trailing False entry.

    A word ends at a space or line feed that follows a non-whitespace character, and at a period or comma
    that follows an ASCII letter.
    """
    is_whitespace_suffix, is_letter = _build_byte_class_tables()
    is_end = np.zeros(len(data) + 1, bool)
    tail = data[2:]
    space_idx = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n")))
    punctuation_idx = np.flatnonzero((tail == ord(".")) | (tail == ord(",")))
    is_end[2:][space_idx] = ~is_whitespace_suffix[data[space_idx], data[1:][space_idx]]
    is_end[2:][punctuation_idx] = is_letter[data[1:][punctuation_idx]]
    return is_end


@cache
def _build_byte_class_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for byte pairs that may end a UTF-8 whitespace character, and for ASCII letters."""
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for encoded in (
        chr(code).encode()
        for code in range(LAST_WHITE_SPACE + 1)
        if chr(code).isspace()
    ):
        is_whitespace_suffix[
            encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]
        ] = True
    return is_whitespace_suffix, np.isin(
        np.arange(256), list(string.ascii_letters.encode())
    )
