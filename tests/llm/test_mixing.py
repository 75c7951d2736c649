import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortpay.llm import jobs
from cohortpay.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, read_stored_rows, words_of
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

SCHEMA = "doc_id long, source string, text string"
SOURCES = [None, "", "B", "a", "～", "\U0001f600", "hot", "hot", "hot", "hot"]


def make_corpus():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("w " * rng.choice([1, 3, 10, 40, 200]) for _ in range(900)),
    ]
    return [(n, rng.choice(SOURCES), text) for n, text in enumerate(texts)] + [
        (-1, "blank", None)
    ]


def reference_targets(rows):
    word_counts = Counter()
    for _, source, text in rows:
        word_counts[source] += len(words_of(text))
    source_names = sorted(word_counts, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(source_names)}
    targets = {}
    while True:
        words_per_weight = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 2 * word_counts[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2.0 * word_counts[name]
            del weights[name]


def assert_meets_targets(plan, rows):
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(words_of(text)) for doc_id, _, text in rows
    }
    for source, target in reference_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_sources_meet_targets_regardless_of_partitioning(spark):
    docs = make_df(spark, make_corpus(), SCHEMA)
    plan = plan_mix(docs)
    assert_meets_targets(plan.collect(), make_corpus())
    assert_same_rows(
        collect_tuples(plan_mix(docs.repartition(7))), collect_tuples(plan)
    )
    assert not any(
        keyword in get_physical_plan(plan) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_sample_is_prefix_of_pareto_ranking(spark, without_broadcasts):
    docs = make_df(
        spark, [(doc_id, "only", text) for doc_id, _, text in make_corpus()], SCHEMA
    )
    draw_col = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 12).alias("draw")
    plan = (
        plan_mix(docs, MixConfig(volume=1.3))
        .where("size > 0")
        .select("*", draw_col)
        .collect()
    )
    weighted_size = sum(math.ceil(row.size**0.5) * row.size for row in plan)
    sample_size = 0.3 * plan[0].source_size

    def pareto_rank_key(row):
        uniform = (row.draw + 0.5) / 2**52
        inclusion_prob = sample_size * math.ceil(row.size**0.5) / weighted_size
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    copies = [row.copies for row in sorted(plan, key=pareto_rank_key)]
    assert copies == sorted(copies, reverse=True) and set(copies) == {1, 2}
    short_repeats, long_repeats = (
        [row.copies - 1 for row in plan if row.size == size] for size in (3, 200)
    )
    assert sum(long_repeats) / len(long_repeats) > 3 * sum(short_repeats) / len(
        short_repeats
    )


def test_mix_replicates_rows_according_to_plan(spark):
    rows = [
        *make_corpus(),
        (None, "a", "no id"),
        (None, "a", "no id"),
        *make_corpus()[20:40],
        (9999, "hot", EDGE_CASE_TEXTS[-1]),
    ]
    docs = make_df(spark, rows, SCHEMA)
    config = MixConfig({"a": 1, None: 2, "hot": 1}, volume=0.3)
    mixed_df = mix_documents(docs, config)
    plan = plan_mix(docs, config).collect()
    assert mixed_df.columns == docs.columns and len(plan) == len(rows)
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert_same_rows(collect_tuples(mixed_df, "doc_id", "source"), expected)
    assert {source for _, source in expected} == {"a", None, "hot"}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_tuples(plan_mix(make_df(spark, rows, SCHEMA))) == [
        (1, 0, 0, 0.0, 0, 0, None)
    ] * len(rows)


def test_source_mix_job_meets_targets(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "source", "text")
    assert_meets_targets(jobs.source_mix(spark, data_dir).collect(), rows)
