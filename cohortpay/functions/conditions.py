"""Helpers for building multi-column predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )


def all_not_null(columns: Iterable[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in columns)


def matches(**wanted: str | None) -> Column:
    """Build an equality predicate from column-value pairs, skipping any whose value is ``None``."""
    return all_of(
        F.col(name) == value for name, value in wanted.items() if value is not None
    )
