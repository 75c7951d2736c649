import json
import math
from datetime import datetime

import pytest

from cohortpay.models.registry import ModelRegistry
from cohortpay.operators.records import build_id_range_filter
from cohortpay.sources.store import Store
from cohortpay.sources.tables import SCHEMAS, create_small_df
from tests.support import collect_tuples, write_table

EARLY = datetime(2024, 3, 31, 2, 30, 0, 1)
LATE = datetime(2024, 11, 2)


def test_registry_ignores_late_and_duplicate_events(spark, output_dir):
    registry = ModelRegistry(Store(spark, output_dir))
    first_batch = [
        (5, EARLY, "SVM", "old", [{"name": "c", "value": "1"}]),
        (6, EARLY, "svm", "other", []),
    ]
    second_batch = [(1, LATE, "SVM", "tied", []), (2, LATE, "SVM", "new", None)]
    for batch in (first_batch, second_batch, first_batch):
        registry.apply(create_small_df(spark, batch, SCHEMAS["model_saves"]))
    entries = sorted(
        collect_tuples(registry.table.read(), "model_name", "model_path", "params")
    )
    assert entries == [("SVM", "new", None), ("svm", "other", [])]


def test_id_range_filter_stays_selective_with_outlier_id(spark):
    batch_df = spark.range(90_000, 90_100).union(spark.range(5, 6))
    assert (
        spark.range(100_000).filter(build_id_range_filter(batch_df, "id")).count()
        == 101
    )
