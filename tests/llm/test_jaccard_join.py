import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortpay.llm import jobs, ragged
from cohortpay.llm.components import connected_components
from cohortpay.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from cohortpay.llm.parity import ShingleSets, Sketches, build_bit_sketches
from cohortpay.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    make_documents_df,
    random_words,
    read_stored_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force_components(rows, width=5, percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text)
        shingles[doc_id] = {
            tuple(words[n : n + width])
            for n in range(max(1, len(words) - width + 1))
            if words
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                n: low if root == high else root for n, root in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]


def make_near_duplicates(rng):
    """Generate near-duplicate texts around the similarity threshold.

    Covers edits, truncations across size bands, transitive chains, a dense cluster and shared boilerplate.
    """
    texts, boilerplate = [], random_words(rng, 60)
    for length in (5, 9, 12, 13, 21, 36, 37, 68, 70, 133, 262, 600):
        words = random_words(rng, length)
        texts += [words, words, [word.upper() for word in words], boilerplate + words]
        texts += [
            words[: round((length - 4) * fraction) + 4]
            for fraction in (0.5, 0.63, 0.79, 0.81)
        ]
        texts += [
            apply_random_edits(rng, words, length // 40 + extra) for extra in (0, 1)
        ]
    chain_words = random_words(rng, 500)
    cluster_words = random_words(rng, 110)
    texts += [chain_words[start : start + 100] for start in range(0, 400, 9)]
    texts += [
        apply_random_edits(rng, cluster_words, rng.choice([1, 2, 2, 3]))
        for _ in range(150)
    ]
    texts += [random_words(rng, rng.randrange(12), 2) for _ in range(80)]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("width", "percent", "tile_places"), [(5, 80, 512), (5, 80, 6), (2, 45, 40)]
)
def test_components_match_brute_force(spark, width, percent, tile_places):
    texts = make_near_duplicates(random.Random(tile_places))
    components_df = jaccard_components(
        make_documents_df(spark, texts), SimilarityConfig(width, percent), tile_places
    )
    assert_same_rows(
        collect_tuples(components_df),
        brute_force_components(enumerate(texts), width, percent),
    )


def test_salted_join_components_match_brute_force(spark, without_broadcasts):
    texts = make_near_duplicates(random.Random(0))
    components_df = jaccard_components(make_documents_df(spark, texts), tile_places=30)
    assert_same_rows(
        collect_tuples(components_df), brute_force_components(enumerate(texts))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([12, 62, 64]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_enough_signatures(
    overlap, left_fraction, hash_bits, seed
):
    """Short hashes map all shingles to a few positions, leaving most of the sketch empty."""
    rng = random.Random(seed)
    hashes = list({rng.getrandbits(hash_bits): None for _ in range(3 * overlap + 20)})
    num_left_only = round(overlap // 4 * left_fraction)
    pair = sorted(hashes[: overlap + num_left_only]), sorted(
        hashes[num_left_only : overlap + overlap // 4]
    )
    shingle_sets = ShingleSets(
        np.array(pair[0] + pair[1], np.uint64),
        ragged.lengths_to_offsets(list(map(len, pair))),
    )
    sketches = Sketches.of(shingle_sets, 80)
    retained_signatures = [set(), set()]
    for n, row in enumerate(sketches.rows):
        signatures = sketches.signatures[sketches.offsets[n] : sketches.offsets[n + 1]]
        retained_signatures[row] |= set(np.sort(signatures)[sketches.spare[n] :])
    assert retained_signatures[0] & retained_signatures[1]
    left, right = build_bit_sketches(shingle_sets)
    assert np.bitwise_count(left ^ right).sum() <= overlap // 4


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(1000), 400)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(2000, 2300)),
        (7000, 7000),
    ]
    components = connected_components(
        create_small_df(spark, edges, "a long, b long").repartition(8)
    )
    expected = {(n, min(path)) for n in path} | {
        (n, 2000) for n in (5000, *range(2000, 2300))
    }
    assert sorted(collect_tuples(components.rows)) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_handles_null_and_duplicate_ids(spark):
    docs = make_df(
        spark,
        [
            (None, "a b"),
            (None, "a b"),
            (3, "a b"),
            (3, "a b"),
            (2, "a"),
            (2, "a b"),
            (1, "a"),
        ],
    )
    assert_same_rows(
        collect_tuples(jaccard_components(docs)),
        [(None, 1, None)] * 2 + [(1, 1, 1), (2, 1, 2), (3, 1, 2)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        [(None, "a b")] * 2 + [(1, "a"), (2, "a b")],
    )


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    components_df = jaccard_components(make_documents_df(spark, texts))
    assert sorted(collect_tuples(components_df)) == [
        (n, 0, n) for n in range(len(texts))
    ]


def test_near_duplicate_job_matches_brute_force(spark, small_data_dir):
    expected = brute_force_components(
        read_stored_rows(small_data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        collect_tuples(jobs.near_duplicate_components(spark, small_data_dir)), expected
    )
