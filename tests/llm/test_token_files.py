import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortpay.llm import jobs, pfor, tokenizing
from cohortpay.llm.piece_memory import PieceCache
from cohortpay.llm.token_files import (
    TOKENIZER_FILE,
    read_token_files,
    read_token_range,
    write_token_files,
)
from cohortpay.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    random_words,
    read_stored_rows,
)
from tests.support import collect_tuples

FRAGMENTS = [
    *"  \n\n\t\r.,!'sa7éß×яλ\0\x85\xa0 　\x1c\U0001f600",
    "'ll",
    "the",
    "<|endoftext|>",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(texts):
    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4))
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("remembered_bytes", [0, 3000])
def test_cache_eviction_does_not_change_token_ids(
    encoders, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", remembered_bytes)
    encoder, tokenizer = encoders
    rng = random.Random(0)
    for text in (
        " ".join(random_words(rng, 80, vocabulary=300)) + " one two." for _ in range(20)
    ):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pre_tokenizer_does_not_split_plain_words():
    word = " " + "".join(
        filter(re.compile(tokenizing.PLAIN_WORD).fullmatch, map(chr, range(0x10000)))
    )
    assert len(word) > 300
    assert (
        len(Tokenizer.from_file(tokenizer_path()).pre_tokenizer.pre_tokenize_str(word))
        == 1
    )


@pytest.mark.parametrize(
    ("merge", "added"), [(("a", "b"), []), (("b", "Ā"), []), (("a", "b"), ["bc"])]
)
def test_handles_null_byte_merges_and_added_tokens(merge, added):
    """A byte-level vocabulary represents the null byte as Ā."""
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "".join(merge)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, [merge])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(added)
    text = "ab abc cab b\0 ab"
    assert (
        TextEncoder(tokenizer.to_str()).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )


def test_cache_evicts_least_frequently_used_pieces():
    cache = PieceCache()
    pieces = pa.array([b"often", b"never", b"twice"])
    cache.add(pieces, np.array([1, 2, 3, 4], np.uint32), np.array([2, 1, 1]))
    for lookup_indices in ([0, 2], [0, 2], [0]):
        cache.find(pieces.take(lookup_indices))
    cache.shrink(cache.nbytes - 20)
    assert cache.find(pieces).tolist() == [0, -1, 1]
    assert [part.tolist() for part in cache.ids_at(np.array([1, 0]))] == [
        [4, 1, 2],
        [0, 1, 3],
    ]


def test_cache_handles_hash_collisions():
    cached_piece, colliding_piece = (
        b"x" * 10 + marker + b"x" * 60 for marker in (b"a", b"b")
    )
    cache = PieceCache()
    cache.add(pa.array([cached_piece]), np.array([1], np.uint32), np.array([1]))
    assert cache.find(pa.array([colliding_piece, cached_piece])).tolist() == [-1, 0]


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    st.integers(0, 700),
)
def test_pfor_round_trips_full_and_partial_ranges(count, bit_width, percentile, start):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count) >> np.where(
        rng.random(count) < 0.05, 0, 32 - bit_width
    )
    encoded = pfor.encode(values, percentile)
    assert pfor.decode(encoded).tolist() == values.tolist()
    assert (
        pfor.decode(encoded, start, start + 150).tolist()
        == values[start : start + 150].tolist()
    )


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 8
    values[5] = 1000 + (300 << 3)
    encoded = pfor.encode(values)
    assert np.frombuffer(encoded, "<u4", 2).tolist() == [128, 8]
    assert np.frombuffer(encoded, pfor.HEADER_DTYPE, 1, 8).tolist() == [(1000, 3, 1, 2)]
    assert encoded[8 + 7 + 3 * 16 :] == bytes([5]) + (300).to_bytes(2, "little")


def test_token_files_contain_all_rows_in_order(spark, output_dir):
    rows = [
        (None, "no id"),
        (-5, "b"),
        (-5, "b"),
        (-4, "c"),
        *enumerate([*EDGE_CASE_TEXTS, "word, " * 90_000, "end"]),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(make_df(spark, rows[::-1]), output_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = reference_token_ids(text for _, text in rows)
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    actual_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in actual_rows] == [
        (row[0], start) for row, start in zip(rows, offsets)
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual_rows] == expected
    range_rows = (
        read_token_range(spark, output_dir, 7, offsets[-1] - 1)
        .orderBy("start")
        .collect()
    )
    assert (
        np.frombuffer(b"".join(row.ids for row in range_rows), "<u4").tolist()
        == sum(expected, [])[7:-1]
    )


def test_duplicate_ids_are_ordered_deterministically(spark):
    rows = [(1, "word " * n) for n in range(12)]
    first, second = (
        sorted(collect_tuples(jobs.export_and_list(make_df(spark, ordering))))
        for ordering in (rows, rows[::-1])
    )
    assert first == second and len(first) == len(rows)


def test_handles_empty_input(spark):
    assert jobs.export_and_list(make_documents_df(spark, [])).count() == 0


def test_token_export_job_matches_reference(spark, small_data_dir):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(small_data_dir, "documents", "doc_id", "text"))
    )
    token_ids = reference_token_ids(texts)
    lengths = list(map(len, token_ids))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    expected = list(zip(doc_ids, np.cumsum([0, *lengths]).tolist(), lengths, checksums))
    assert sorted(collect_tuples(jobs.token_export(spark, small_data_dir))) == expected
