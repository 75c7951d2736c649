import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortpay.functions.numbers import round_half_even, stable_mean
from cohortpay.operators.joins import join_lookup, prefilter_by_keys
from cohortpay.operators.ordering import with_row_number
from cohortpay.sources.tables import create_small_df
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

RNG = np.random.default_rng(4)
EDGE_CASE_VALUES = {
    "even": RNG.normal(0, 1e4, 400).tolist(),
    "odd": RNG.lognormal(11, 1, 401).tolist(),
    "nearly_equal": (1e6 + RNG.normal(0, 1e-6, 300)).tolist() + [1e6 + 1],
    "tied": [5.0] * 200 + [4.999, 5.001] * 20,
    "far_apart": [-1e300] * 30 + [1e-300] * 30,
    "zeros_and_infinities": [0.0, -0.0, math.inf, -math.inf, 5e-324] * 9,
    "absent": [None] * 40,
}


def reference_median(values):
    non_null = [value for value in values if value is not None]
    return float(np.median(non_null)) if non_null else None


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).select("id", F.least(F.col("id"), F.lit(3)).alias("group"))
    numbered_df = with_row_number(df, ["group"], [F.desc("id")], "position")
    assert dict(collect_tuples(numbered_df, "id", "position")) == {
        n: 1 if n < 3 else 5000 - n for n in range(5000)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, without_broadcasts, how):
    keys = ["hot"] * 50 + ["cold", "unknown", None]
    df = create_small_df(spark, list(enumerate(keys)), "id long, key string")
    lookup_df = create_small_df(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, value int"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(df.join(lookup_df, "key", how))
    )


def test_stable_mean_is_independent_of_partitioning(spark):
    values = RNG.uniform(2e4, 2e5, 2000).round(2).tolist()
    df = create_small_df(spark, [(value,) for value in values], "x double")
    means = {
        df.repartition(n).agg(stable_mean(F.col("x"))).first()[0] for n in (1, 3, 7)
    }
    assert len(means) == 1 and means.pop() == pytest.approx(
        math.fsum(values) / len(values), rel=1e-15
    )


def test_round_half_even_tolerates_floating_point_error(spark):
    cases = {
        2.675: 2.68,
        2.665: 2.66,
        0.125: 0.12,
        -0.135: -0.14,
        0.1250001: 0.13,
        1.0049999999999: 1.0,
    }
    df = create_small_df(spark, [(value,) for value in cases], "x double")
    assert dict(collect_tuples(df, "x", round_half_even(F.col("x"), 2))) == cases


def test_prefilter_handles_keys_too_large_to_broadcast(spark, without_broadcasts):
    df = spark.range(20_000).selectExpr("int(id) id")
    keys_df = spark.range(0, 20_000, 100)
    filtered = collect_tuples(prefilter_by_keys(df, keys_df))
    assert (
        set(filtered) >= set(collect_tuples(keys_df))
        and len(set(filtered)) == len(filtered) < 250
    )
