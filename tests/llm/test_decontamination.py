import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortpay.llm import jobs
from cohortpay.llm.alignment import align
from cohortpay.llm.decontamination import (
    decontaminate,
    find_contamination,
    flag_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    make_documents_df,
    random_words,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + (2 if a == b else -1),
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
    return scores.max()


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    (score,), (start,), (end,) = align(np.array([item]), np.array([passage]))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize("shard_bytes", [10**7, 150_000])
def test_detects_edited_and_partial_copies_without_false_positives(spark, shard_bytes):
    rng = random.Random(0)
    items = [random_words(rng, length) for length in (40, 40, 40, 60, 6, 40, 40)]
    with_indels = [
        word
        for n, original in enumerate(items[2])
        for word in ([], [original, "um"], *[[original]] * 9)[n % 11]
    ]
    leaked_passages = [
        [f"“{word.upper()}”," for word in items[0]],
        apply_random_edits(rng, items[1], 8),
        with_indels,
        items[3][20:34],
        items[4],
    ]
    clean_passages = [items[5][:6], rng.sample(items[6], 40), []]
    texts = [
        "É\U0001f600 "
        + " ".join(random_words(rng, 300) + words + random_words(rng, 50))
        for words in leaked_passages + clean_passages
    ]
    benchmark = make_df(
        spark,
        [*enumerate(map(" ".join, items)), *enumerate(EDGE_CASE_TEXTS[:-1], 50)] * 2,
        ITEMS_SCHEMA,
    )
    docs = make_documents_df(spark, texts + EDGE_CASE_TEXTS[:4] + EDGE_CASE_TEXTS[5:])
    matches = sorted(
        find_contamination(docs, benchmark, shard_bytes=shard_bytes).collect()
    )
    assert [(row.doc_id, row.item_id) for row in matches] == [(n, n) for n in range(5)]
    assert [row.similarity == 1 for row in matches] == [True, False, False, False, True]
    assert texts[3][matches[3].start : matches[3].end] == " ".join(leaked_passages[3])


def test_high_frequency_passage_retains_alignment_seed(spark):
    item = random_words(random.Random(1), 60)
    texts = [" ".join(item[:14])] * 500 + [
        " ".join(item[n : n + 3]) for n in range(14, 58)
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts),
        make_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA),
    )
    assert sorted(collect_tuples(matches_df, "doc_id")) == [(n,) for n in range(500)]


def test_handles_null_and_duplicate_ids(spark):
    benchmark = make_df(spark, [(None, "a b c d")], ITEMS_SCHEMA)
    docs = make_df(
        spark,
        [
            (None, "a b c d"),
            (1, "x a b c d a b c d"),
            (1, "other"),
            (2, "clean"),
            (2, "clean"),
        ],
    )
    assert_same_rows(
        collect_tuples(find_contamination(docs, benchmark)),
        [(None, None, 8, 1.0, 0, 7), (1, None, 8, 1.0, 2, 9)],
    )
    clean_df = decontaminate(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_tuples(clean_df, "doc_id") == [
        (2,),
        (2,),
    ]


def test_handles_empty_inputs(spark):
    docs = make_documents_df(spark, ["a b c", None])
    flags_df = flag_documents(
        docs, find_contamination(docs, make_df(spark, [], ITEMS_SCHEMA))
    )
    assert sorted(collect_tuples(flags_df, "doc_id", "contaminated")) == [
        (0, False),
        (1, False),
    ]
    assert (
        decontaminate(
            make_documents_df(spark, []), make_df(spark, [(1, "a b c")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_contamination_job_flags_exact_matches(spark, data_dir):
    items = [text for (text,) in read_stored_rows(data_dir, "benchmark", "text")]
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flags = dict(
        collect_tuples(
            jobs.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
    )
    assert (
        len(flags) == len(docs)
        and exact_match_ids
        and all(flags[doc_id] for doc_id in exact_match_ids)
    )
    assert sum(flags.values()) <= 1.5 * len(exact_match_ids)
