"""Helpers for building small synthetic test corpora."""

import re
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortpay.sources.tables import create_small_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row key size score node root block learn spans copies origin target rank count label group start marker "
    "component_id _salt a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é \U0001f600 \x1c\x85 A",
    "x" * 200_000,
    "ab " * 60_000,
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(spark, rows, schema="doc_id long, text string"):
    """Build a three-partition DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` appended."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        create_small_df(spark, rows, schema).select("*", *extra_columns).repartition(3)
    )


def make_documents_df(spark, texts):
    return make_df(spark, enumerate(texts))


def read_stored_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def random_words(rng, length, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return words
