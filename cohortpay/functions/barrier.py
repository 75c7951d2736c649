"""Optimiser barrier that prevents repeated evaluation of an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` in a generator so that downstream filters do not re-evaluate it.

    Use in a ``select`` or ``withColumn`` whose result is filtered later. The value is unchanged.
    Predicate pushdown inlines a projected expression at every reference in the filter, but Spark
    cannot push the filter below a generator.
    """
    return F.explode(F.array(expr))
