"""Tests for credential detection. All credentials and hosts are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from cohortpay.llm import jobs
from cohortpay.llm.credential_parts import DETECTION_RULES, find_credential_parts
from cohortpay.llm.credentials import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_tuples

ACCESS = "AKIA" + "MADEUP0123456789"
TOKEN = "q7Zp2LmX9vRt4KbN8wYc3HdF"
FRAGMENTS = [
    *"  \n=:'\"é\U0001f600",
    "\n\n",
    ACCESS,
    "AKIA",
    TOKEN,
    "ToKen",
    "toKen",
    "api_key",
    "passwd=",
    "0f" * 8,
]
FRAGMENTS += [
    "user=ann ",
    "pwd=hunter2 ",
    "https://db.example.org/x ",
    "plain words " * 3,
]


def random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(count)]


def find_reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_low_confidence_parts_require_nearby_counterpart(spark):
    cases = {
        f"{ACCESS}\n{TOKEN}": {ACCESS, TOKEN},
        f"{ACCESS}\n\n{TOKEN}": {ACCESS},
        f"{ACCESS}\n[other]\n{TOKEN}": {ACCESS},
        f"{ACCESS} {'far ' * 60}{TOKEN}": {ACCESS},
        f"checksum {TOKEN} and {TOKEN[::-1]}": set(),
        "user=ann host=db.example.org": set(),
        "user=ann password=${PASSWORD}": set(),
        f"see https://example.org/watch?v={TOKEN}": set(),
        "Server=db.example.org;Uid=ann;Pwd=hunter2;": {
            "db.example.org",
            "ann",
            "hunter2",
        },
        "postgres://ann:s3!cr@db.example.org:5432/pay": {
            "ann",
            "s3!cr",
            "db.example.org:5432/pay",
        },
    }
    texts = list(cases)
    results = find_secrets(make_documents_df(spark, texts)).collect()
    assert {
        texts[n]: {texts[n][span.start : span.end] for span in spans}
        for n, spans in results
    } == cases


def test_binned_join_matches_brute_force(spark, without_broadcasts):
    texts = random_texts(200)
    for doc_id, spans in find_secrets(
        make_documents_df(spark, texts), reach=25
    ).collect():
        parts = find_credential_parts(texts[doc_id], DETECTION_RULES)

        def has_nearby_counterpart(start, end, role, scope):
            counterparts = [
                part
                for part in parts
                if part[5] == scope and (part[4] == "secret") != (role == "secret")
            ]
            return any(
                0 <= max(other[1] - end, start - other[2]) <= 25
                for other in counterparts
            )

        expected = [
            part[:4]
            for part in parts
            if part[3] or has_nearby_counterpart(*part[1:3], *part[4:])
        ]
        assert list(map(tuple, spans)) == sorted(expected)


def test_repetitive_input_scans_in_linear_time():
    for fragment in (
        "a",
        "key",
        "key ",
        "://",
        "://a:",
        "host=a",
        "\n",
        "\n[",
        " ",
        'token="',
    ):
        assert find_credential_parts(f"{ACCESS} {fragment * 100_000}", DETECTION_RULES)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_df(
        spark, [(None, ACCESS), (70, ACCESS), (70, TOKEN), *enumerate(EDGE_CASE_TEXTS)]
    )
    expected = [
        (None, 1),
        (70, 1),
        (70, 0),
        *((n, 0) for n in range(len(EDGE_CASE_TEXTS))),
    ]
    assert_same_rows(
        [(doc_id, len(spans)) for doc_id, spans in collect_tuples(find_secrets(docs))],
        expected,
    )
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_secret_spans_job_matches_reference(spark, small_data_dir, folder):
    texts = [
        text for (text,) in read_stored_rows(small_data_dir, "documents", "text")
    ] + random_texts(300)
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        f"{folder}/documents.parquet",
    )
    for row, text in zip(
        sorted(jobs.secret_spans(spark, folder).collect()), texts, strict=True
    ):
        spans = find_reference_spans(text)
        labels = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [label for label in row.spans.split(",") if label in labels] == labels
