"""Numeric parsing, validation, aggregation and rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, exponent and surrounding spaces. A plain cast would also
# accept "NaN", "Infinity", "1d" and hexadecimal notation.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
YEAR_LIMIT = 1e9
HALF_TOLERANCE = 1e-9


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_year(value: Column) -> Column:
    """Parse a year from any decimal notation, truncating toward zero. Return null if it is invalid."""
    number = value.try_cast("double")
    return F.when(
        value.cast("string").rlike(DECIMAL_PATTERN) & (F.abs(number) < YEAR_LIMIT),
        number.try_cast("int"),
    )


def stable_mean(value: Column) -> Column:
    """Compute a numerically stable mean whose last digit does not depend on row order.

    Rankings apply tie-breakers to equal means, so identical groups must produce exactly the same double.
    Integer parts sum exactly, and rounding error in the fractional parts is far below a salary's last digit.
    """
    integer_part = F.rint(value)
    count = F.count(value)
    integer_sum = F.sum(integer_part)
    estimate = F.rint(F.try_divide(integer_sum, count))
    remainder = F.try_divide(
        integer_sum - estimate * count + F.sum(value - integer_part), count
    )
    is_constant = F.min(value) == F.max(value)
    return F.when(is_constant, F.min(value).cast("double")).otherwise(
        F.nanvl(estimate + remainder, estimate)
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Apply banker's rounding, treating values within floating-point tolerance of a midpoint as ties."""
    factor = 10.0**decimals
    scaled = value * factor
    nearest_half = F.rint(scaled * 2) / 2
    snapped = F.when(
        F.abs(scaled - nearest_half) <= HALF_TOLERANCE * factor, nearest_half
    ).otherwise(scaled)
    return F.rint(snapped) / factor + 0.0


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is zero or either input is null."""
    return F.coalesce(F.try_divide(part * 100.0, total), F.lit(0.0))


def format_percent(value: Column) -> Column:
    """Format a percentage with two decimals and a percent sign, as in ``0.30%``."""
    return F.format_string("%.2f%%", round_half_even(value, 2))
