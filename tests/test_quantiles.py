"""Tests that exact quantiles match sort-based results across distributions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siftwell.operators.quantiles import exact_quantiles, order_statistics
from tests.helpers import NAN, create_numeric_dataframe, table

PROBABILITIES = [0, 0.001, 0.25, 0.5, 0.75, 1]


def test_quantiles_interpolate_and_ignore_missing_values(spark):
    df = table(
        spark,
        "a int, b double, c double",
        [(1, 1.0, None), (2, NAN, NAN), (3, None, None), (10, 3.0, None)],
    )
    actual = exact_quantiles(df, ["a", "b", "c"], [0.25, 0.5, 0.75])
    assert actual == {
        "a": [1.75, 2.5, 4.75],
        "b": [1.5, 2.0, 2.5],
        "c": [None, None, None],
    }


def test_quantiles_match_numpy_on_pathological_distributions(spark):
    rng, n = np.random.default_rng(1), 40_001
    columns = {
        "both_signs": rng.normal(size=n),
        "tiny_spread": 1.7e9 + rng.random(n),
        "neighbouring_doubles": 1 + rng.integers(3, size=n) * np.finfo(float).eps,
        "one_hot_value": np.where(rng.random(n) < 0.4, 7.0, rng.normal(7, 0.01, n)),
        "all_magnitudes": rng.choice([-1, 1], n) * 10 ** rng.uniform(-320, 308, n),
        "nested_clusters": 1
        + 10.0 ** -rng.choice([3, 8, 13], n, p=[0.1, 0.2, 0.7]) * rng.random(n),
    }
    actual = exact_quantiles(
        create_numeric_dataframe(spark, **columns), list(columns), PROBABILITIES
    )
    assert actual == {
        name: np.quantile(values, PROBABILITIES).tolist()
        for name, values in columns.items()
    }


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=30))
def test_median_matches_numpy_on_arbitrary_values(spark, values):
    actual = exact_quantiles(table(spark, "x double", values), ["x"], [0.5])
    assert actual["x"] == [pytest.approx(np.median(values))]


def test_order_statistics_preserve_integers_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 20_000).selectExpr("0 AS _position", "id AS _value")
    actual = order_statistics(lambda _: df, 1, F.lit([1, 12_345]))
    assert actual[0].values == {1: 2**62 + 1, 12_345: 2**62 + 12_345}


def test_order_statistics_are_correct_with_constant_first_bucket(spark):
    df = table(
        spark,
        "_position int, _value bigint",
        [(0, v) for v in (-(2**63), -5, -4, 3, 4, 2**63 - 1)],
    )
    actual = order_statistics(lambda _: df, 1, F.lit([1, 4]), first_bucket=F.lit("all"))
    assert actual[0].values == {1: -5, 4: 4}


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(1), ["id"], [1.5])
