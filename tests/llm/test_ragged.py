import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortpay.llm import ragged
from cohortpay.llm.words import TokenizedTexts, slice_text_batches
from tests.llm.corpus import words_of


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**53 - 1)), min_size=1))
def test_varint_and_binary_encodings_round_trip(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = ragged.lengths_to_offsets([len(sublist) for sublist in lists])
    assert (
        ragged.from_varints(ragged.to_varints(values, offsets)).tolist()
        == values.tolist()
    )
    tail, tail_offsets = ragged.from_binary(
        ragged.to_binary(values, offsets)[1:], np.int64
    )
    assert tail.tolist() == values[offsets[1] :].tolist()
    assert tail_offsets.tolist() == (offsets[1:] - offsets[1]).tolist()


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_sort_by_leading_bits_matches_stable_sort(values):
    sorted_values, indices = ragged.sort_with_indices(np.array(values, np.uint64))
    assert list(zip(sorted_values.tolist(), indices.tolist())) == sorted(
        zip(values, range(len(values)))
    )


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\r\x0b\x0c\x1c\x85 aAbÉ")))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pc.ascii_lower(pa.array(texts, pa.string())))
    flat_words = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    assert [
        flat_words[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == list(map(words_of, texts))


def test_batch_slices_are_bounded_and_preserve_all_rows():
    texts = ["a" * 30] * 20 + ["b" * 500] + [""] * 300
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(slices, []) == texts
    assert all(sum(len(text) + 1 for text in rows[:-1]) <= 100 for rows in slices)
