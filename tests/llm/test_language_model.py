import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortpay.llm import jobs
from cohortpay.llm.automaton import Smoothing
from cohortpay.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    random_words,
    read_stored_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_tuples

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def reference_scores(rows, is_training_doc, order):
    """Compute expected scores by applying the interpolation formula per token, without an automaton."""
    sequences = [(doc_id, ("", *words_of(text), "")) for doc_id, text in rows]
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (tokens for doc_id, tokens in sequences if is_training_doc(doc_id)):
        for end in range(1, len(tokens)):
            for start in range(max(0, end - order + 1), end + 1):
                ngram_counts[tokens[start : end + 1]] += 1
                context_counts[tokens[start:end]] += 1
    normalizer = context_counts[()] + 0.5 * (
        1 + sum(len(ngram) == 1 for ngram in ngram_counts)
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / normalizer
        prior = (
            Smoothing.strength * max(1, context_counts[ngram[:-1]]) ** Smoothing.growth
        )
        return (ngram_counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    def score(tokens, n):
        return sum(
            math.log10(probability(tokens[max(0, end - n) : end]))
            for end in range(2, len(tokens) + 1)
        )

    return [
        (
            doc_id,
            len(t) - 1,
            sum(ngram_counts[(w,)] > 0 for w in t[1:]),
            context_counts[()],
            score(t, 1),
            score(t, order),
        )
        for doc_id, t in sequences
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_automaton_scores_match_reference_across_blocks(spark, order):
    rng = random.Random(order)
    texts = [
        " ".join(random_words(rng, rng.choice([1, 2, 5, 300]), 12)) for _ in range(60)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS]),
        (None, "w1 W2 new"),
        (8, texts[1]),
        (8, "w3"),
    ]
    scores_df = score_documents(
        make_df(spark, rows), F.col("doc_id") % 3 != 0, order, block_bytes=4000
    )
    assert_same_rows(
        collect_tuples(scores_df, *COLUMNS),
        reference_scores(rows, lambda n: n and n % 3, order),
    )


def test_probabilities_sum_to_one(spark):
    """Each step emits EOS or a word, so the probability mass of all texts approaches 1 as length grows."""
    words = ["a", "b", "unseen"]
    texts = [""]
    for _ in range(7):
        texts = ["", *(f"{word} {suffix}" for word in words for suffix in texts)]
    training_rows = [(-n, text) for n, text in enumerate(["a", "b a", *[""] * 30], 1)]
    scores_df = score_documents(
        make_df(spark, [*training_rows, *enumerate(texts)]), F.col("doc_id") < 0
    )
    total_probability = (
        scores_df.filter("doc_id >= 0").agg(F.sum(F.pow(10.0, "score"))).first()[0]
    )
    assert 0.9999 < total_probability <= 1


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        make_documents_df(spark, ["a b", None]), F.lit(False)
    )
    assert sorted(collect_tuples(untrained_df, *COLUMNS)) == [
        (0, 3, 0, 0, 0.0, 0.0),
        (1, 1, 0, 0, 0.0, 0.0),
    ]
    assert score_documents(make_documents_df(spark, []), F.lit(True)).count() == 0


def test_language_model_job_beats_unigram_baseline_on_held_out_documents(
    spark, small_data_dir
):
    scores = jobs.language_model_scores(spark, small_data_dir).collect()
    rows = read_stored_rows(small_data_dir, "documents", "doc_id", "text")
    expected = reference_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1, 3
    )
    assert_same_rows([tuple(row[name] for name in COLUMNS) for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
