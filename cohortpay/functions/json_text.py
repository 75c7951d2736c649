"""Strict JSON parsing for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortpay.functions.numbers import is_finite

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON document that matches ``schema``.

    Plain ``from_json`` ignores trailing content and returns partial results for malformed input.
    The text is therefore wrapped in an envelope whose ``closed`` sentinel is not reached in those cases.
    Input could close that envelope itself, but cannot also escape a second one with a different bracket type.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"documents":['), text, F.lit('],"closed":true}')),
        f"documents array<{schema}>, closed boolean, bad string",
        STRICT_JSON_OPTIONS,
    )
    is_enclosed = F.json_array_length(F.concat(F.lit("[["), text, F.lit("]]"))) == 1
    # Transforming a one-element array binds the envelope to a lambda variable, so it is evaluated only once.
    return F.when(
        is_enclosed, F.get(F.transform(F.array(envelope), _extract_single_document), 0)
    )


def _extract_single_document(envelope: Column) -> Column:
    is_valid = (
        envelope["closed"]
        & envelope["bad"].isNull()
        & (F.size(envelope["documents"]) == 1)
    )
    return F.when(is_valid, F.get(envelope["documents"], 0))


def all_finite(values: Column) -> Column:
    """Return true if the array is non-null and contains only finite numbers. Never returns null."""
    finite = F.forall(values, lambda x: F.coalesce(is_finite(x), F.lit(False)))
    return F.coalesce(finite, F.lit(False))
