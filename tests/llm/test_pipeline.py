import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortpay.llm.token_files import read_token_files
from cohortpay.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, make_df, random_words
from tests.support import collect_tuples

SCHEMA = "doc_id long, text string, source string"
CLEAN = range(60)
JUNK = range(60, 80)
COPIES = range(80, 90)
LEAKS = range(90, 95)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with low-quality texts, near duplicates and leaked benchmark items."""
    rng = random.Random(0)
    input_dir = tmp_path_factory.mktemp("corpus")
    item, texts = random_words(rng, 30), [random_words(rng, 150) for _ in CLEAN]
    texts += [[f"{word}$$$" for word in random_words(rng, 150)] for _ in JUNK]
    texts += [apply_random_edits(rng, texts[n % 5], n % 2) for n in COPIES]
    texts += [random_words(rng, 120) + apply_random_edits(rng, item, 3) for _ in LEAKS]
    rows = [(n, " ".join(words), "abc"[n % 3]) for n, words in enumerate(texts)]
    make_df(spark, rows, SCHEMA).write.parquet(f"{input_dir}/documents.parquet")
    labels = pa.table(
        {"doc_id": [*CLEAN, *JUNK], "quality": [1] * len(CLEAN) + [0] * len(JUNK)}
    )
    pq.write_table(labels, f"{input_dir}/labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(item)]}),
        f"{input_dir}/benchmark.parquet",
    )
    return str(input_dir)


def run_stages(spark, docs, corpus_dir):
    for name, stage_fn in corpus_pipeline.STAGES:
        result_df = materialize(stage_fn(spark, docs, corpus_dir), name)
        assert name == "token_ids" or result_df.columns == docs.columns
        docs = result_df
        yield Counter(doc_id for (doc_id,) in collect_tuples(docs, "doc_id"))


def test_each_stage_outputs_expected_documents(spark, corpus_dir, output_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    filtered, deduplicated, decontaminated, mixed, exported = run_stages(
        spark, docs, corpus_dir
    )
    assert filtered == Counter([*CLEAN, *COPIES, *LEAKS])
    assert deduplicated == Counter([*CLEAN, *LEAKS]) and decontaminated == Counter(
        CLEAN
    )
    assert [
        sum(copies for doc_id, copies in mixed.items() if doc_id % 3 == source)
        for source in range(3)
    ] == [40, 17, 33]
    assert (
        exported
        == mixed
        == Counter(
            row.doc_id
            for row in corpus_pipeline.run(spark, corpus_dir, output_dir).collect()
        )
    )
    assert read_token_files(spark, output_dir).count() == mixed.total()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, stage):
    stage_fn = dict(corpus_pipeline.STAGES)[stage]
    text = " ".join(random_words(random.Random(1), 150))
    rows = [(n, edge_case, "a") for n, edge_case in enumerate(EDGE_CASE_TEXTS)] + [
        (None, text, None),
        (9, text, None),
    ] * 2
    assert {None, 9} <= {
        row.doc_id
        for row in stage_fn(spark, make_df(spark, rows, SCHEMA), corpus_dir).collect()
    }
    assert stage_fn(spark, make_df(spark, [], SCHEMA), corpus_dir).collect() == []
