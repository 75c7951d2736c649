"""Display names and identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels that the scoring service publishes for classes 0, 1 and 2, and the fallback for any other class.
CLASS_NAMES = ("setosa", "versicolor", "virginica")
UNKNOWN_CLASS = "unknown"


def class_name(prediction: Column, class_names: Sequence[str] = CLASS_NAMES) -> Column:
    """Map a class index to its published label, preserving nulls."""
    label = F.get(F.array(*map(F.lit, class_names)), prediction)
    return F.when(prediction.isNotNull(), F.coalesce(label, F.lit(UNKNOWN_CLASS)))


def programme_label(specialty: Column, university: Column) -> Column:
    """Build the heat-map row label ``specialty (university)``."""
    return F.concat(specialty, F.lit(" ("), university, F.lit(")"))


def experiment_id(file_name: Column, timestamp: Column) -> Column:
    """A readable, not necessarily unique, name such as ``exp_case_1_2025_01_31_23_59_58``."""
    # Date formatting would convert through the session time zone, where some local times do not exist (DST gaps).
    timestamp_suffix = F.translate(
        F.substring_index(timestamp.cast("string"), ".", 1), "- :", "___"
    )
    return F.concat_ws(
        "_", F.lit("exp"), F.substring(file_name, 1, 6), timestamp_suffix
    )
