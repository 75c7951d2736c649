"""Tests for PII detection and redaction. All addresses and numbers are fake."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortpay.llm import identifiers, jobs
from cohortpay.llm.personal_data import BootstrapConfig, find_personal_data
from cohortpay.llm.spans import redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_tuples

FRAGMENTS = [
    *"@@..+ -()_aé1",
    "0255",
    "256",
    "1.2.3",
    "x.org",
    "4111 1111 1111 1111",
    "5550100",
    "٣",
]


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        weighted = (
            digit * (1 + n % 2) for n, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seeds_match_reference_regexes(text):
    assert list(identifiers.find_seeds(text)) == find_reference_spans(text)


def test_repetitive_input_scans_in_linear_time():
    for fragment in ("a", "1", "1.", "a@", "+1", "1 ", "a-", "1/", "(1) ", "a [at] "):
        assert all(
            mention.kind in (None, "ip")
            for mention in identifiers.find_mentions(fragment * 100_000 + "x@")
        )


def test_bootstrapping_iteratively_learns_formats_and_patterns(spark):
    texts = [f"Ring me on +1 202 555 01{n:02d} tonight" for n in range(60)]
    texts += [f"please ring me on 020 7946 09{n:02d}" for n in range(30)]
    texts += [f"Hotline: 020 7946 09{n:02d}" for n in range(31)]
    texts += [
        "Invoice 2024-11-05 is due",
        *["Fax +1 202 555 0100"] * 50,
        "Fax 555-0142",
    ]
    result = find_personal_data(make_documents_df(spark, texts))
    inferred_spans = {
        doc_id: (span.kind, texts[doc_id][span.start : span.end])
        for doc_id, spans in result.spans.collect()
        for span in spans
        if not span.certain
    }
    assert inferred_spans == {n: ("phone", texts[n][-13:]) for n in range(60, 121)}
    assert {"me on _", "hotline _"} <= {
        row.pattern for row in result.patterns.collect()
    }
    first_generation = find_personal_data(
        make_documents_df(spark, texts), BootstrapConfig(generations=1)
    )
    assert "hotline _" not in {
        row.pattern for row in first_generation.patterns.collect()
    }


def test_redacts_edge_case_rows(spark, without_broadcasts):
    rows = [
        (None, "é\U0001f600 a@b.org"),
        (70, "at 10.0.0.1@x.org!"),
        (70, "at 10.0.0.1@x.org!"),
    ]
    docs = make_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)])
    spans_df = find_personal_data(docs).spans
    redacted_df = redact(docs, spans_df)
    assert spans_df.count() == docs.count() and redacted_df.columns == docs.columns
    expected = [
        (None, "é\U0001f600 [EMAIL]"),
        (70, "at [IP]!"),
        (70, "at [IP]!"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    assert_same_rows(collect_tuples(redacted_df, "doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).spans.collect() == []


def test_personal_data_job_matches_reference(spark, data_dir):
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    for row in jobs.personal_data_spans(spark, data_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        labels = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in identifiers.KINDS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [label for label in row.spans.split(",") if label in labels] == labels
    assert not texts
