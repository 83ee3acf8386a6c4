"""Tests for statistics, profiles and correlations not covered by the reference SQL queries."""

import json
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from siftwell.functions.columns import round_numeric_columns
from siftwell.operators import (
    categories,
    correlation,
    groups,
    histograms,
    lookup,
    profile,
    quality,
    statistics,
)
from siftwell.operators.ranking import with_row_index, with_surrogate_key
from siftwell.queries import cleaning, profiling
from tests.helpers import (
    NAN,
    assert_rows_equal,
    create_numeric_dataframe,
    collect_rows,
    stored,
    table,
)


def assert_within_rank_error(
    estimate: float, values: np.ndarray, probability: float
) -> None:
    sorted_values = np.sort(values)
    max_rank = len(values) - 1
    lower = math.floor((probability - 0.001) * max_rank) - 1
    upper = math.ceil((probability + 0.001) * max_rank) + 1
    assert (
        sorted_values[max(lower, 0)] <= estimate <= sorted_values[min(upper, max_rank)]
    )


def assert_top_values_within_error(top_values: pd.DataFrame, values: pd.Series) -> None:
    counts = values.value_counts()
    max_error = 0.001 * values.count()
    top_values = top_values.sort_values("place")
    assert top_values.place.tolist() == list(range(1, min(10, len(counts)) + 1))
    assert top_values.value.is_unique and top_values.n_estimate.is_monotonic_decreasing
    assert (top_values.n_present == values.count()).all()
    assert (
        np.abs(
            top_values.n_estimate.to_numpy() - counts[top_values.value].to_numpy()
        ).max()
        <= max_error
    )
    assert (
        counts.drop(top_values.value) <= counts[top_values.value].min() + 2 * max_error
    ).all()
    assert (
        abs(top_values.unique_estimate - len(counts)) <= max(2, 0.05 * len(counts))
    ).all()


def test_json_quality_report_lists_types_metrics_and_issues(spark, tmp_path):
    quality.quality_report(
        table(spark, "n int, s string", [(0, "a"), (0, "a")]), tmp_path / "report.json"
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["table"] == {
        "rows": 2,
        "columns": 2,
        "duplicate_rows": 1,
        "duplicate_percentage": 50,
    }
    assert report["columns"]["n"]["type"] == "int"
    assert report["columns"]["s"]["most_frequent"] == {"value": "a", "count": 2}
    assert {issue["issue"] for issue in report["issues"]} == {
        "zero_variance",
        "mostly_zeros",
        "single_value",
    }


@pytest.mark.parametrize(
    ("schema", "rows"), [("x double, s string", []), ("flag boolean", [True])]
)
def test_quality_report_handles_empty_and_boolean_only_tables(spark, schema, rows):
    report = quality.quality_report(table(spark, schema, rows)).collect()
    assert ("*", "rows", len(rows), None) in report
    assert not {row.metric for row in report} & set(quality.ISSUES)


def test_describe_includes_decimals_and_excludes_booleans(spark):
    df = table(
        spark,
        "d decimal(5, 2), flag boolean",
        [(Decimal("1.50"), True), (Decimal("2.50"), False)],
    )
    assert_rows_equal(
        statistics.describe(df),
        [("d", 2, 2.0, math.sqrt(0.5), 1.5, 1.75, 2.0, 2.25, 2.5)],
    )


def test_table_overview_reports_types_and_sizes(spark):
    df = table(
        spark, "n int, s string, l array<int>", [(1, "é", [1]), (None, "abc", None)]
    )
    expected = [
        ("n", 1, "int", 2, 8),
        ("s", 2, "string", 2, 5),
        ("l", 3, "array<int>", 2, 3),
    ]
    assert_rows_equal(profile.table_overview(df), expected)


def test_table_overview_measures_strings_in_utf8_bytes(spark, data_dir):
    sizes = dict(
        profiling.table_overview(spark, data_dir)
        .select("column_name", "n_bytes")
        .collect()
    )
    assert (
        sizes["note"]
        == stored(data_dir, "purchases").note.str.encode("utf-8").str.len().sum()
    )


def test_round_numeric_columns_rounds_half_to_even(spark):
    assert_rows_equal(
        round_numeric_columns(table(spark, "x double", [0.125, 0.375]), 2), [0.12, 0.38]
    )


def test_histogram_includes_upper_edge_and_pads_constant_range(spark):
    df = table(
        spark,
        "x double, constant int, empty double",
        [(0.0, 5, NAN), (1.0, 5, None), (2.0, 5, None)],
    )
    x_bins = [("x", 0, 0.0, 1.0, 1), ("x", 1, 1.0, 2.0, 2)]
    constant_bins = [("constant", 0, 4.5, 5.0, 0), ("constant", 1, 5.0, 5.5, 3)]
    assert_rows_equal(histograms.histograms(df, bins=2), x_bins + constant_bins)


def test_correlations_use_pairwise_complete_rows_and_tolerate_large_offsets(spark):
    rng, n = np.random.default_rng(2), 25_000
    x = rng.integers(20, size=n).astype(float)
    y = np.where(rng.random(n) < 0.3, NAN, x + rng.integers(20, size=n))
    columns = {
        "x": x,
        "y": y,
        "constant_with_y": np.where(np.isnan(y), x, 0.1),
        "never": np.full(n, NAN),
    }
    expected = pd.DataFrame(columns).corr()
    expected.loc["y", "constant_with_y"] = expected.loc["constant_with_y", "y"] = NAN
    actual = correlation.correlation_matrix(
        create_numeric_dataframe(spark, 2, **columns | {"x": x + 1e15})
    ).toPandas()
    matrix = actual.pivot(index="feature_1", columns="feature_2", values="correlation")
    np.testing.assert_allclose(
        matrix.loc[expected.index, expected.columns], expected, atol=1e-10
    )


def test_single_numeric_column_warns_and_returns_no_correlations(spark):
    with pytest.warns(UserWarning, match="two numeric columns"):
        assert correlation.high_correlations(spark.range(3)).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_group_statistics_are_independent_of_large_group_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(3)
    keys = rng.choice(np.array([None, 1, 2, 3]), 2000, p=[0.3, 0.6, 0.09, 0.01])
    rows = [
        *zip(keys, rng.standard_cauchy(2000).round(1), strict=True),
        *[(4, NAN), (5, 0.1), (1, None)] * 60,
    ]
    df = table(spark, "key int, x double", rows)
    assert_rows_equal(
        groups.statistics_by_group(df, ["key"], "x", 50),
        groups.statistics_by_group(df, ["key"], "x"),
    )


def test_row_index_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = with_row_index(
        session.range(1000).selectExpr("id * 7 % 1000 AS x"), ["x"], "number"
    )
    assert indexed_df.rdd.getNumPartitions() > 1
    assert_rows_equal(indexed_df, [(x, x) for x in range(1000)])


def test_surrogate_key_is_unique_and_independent_of_partitioning(spark):
    df = table(spark, "x int", [3, 1, None, 1, 1, 2])
    for partitions in (1, 4):
        assert_rows_equal(
            with_surrogate_key(df.repartition(partitions), "key"),
            zip([None, 1, 1, 1, 2, 3], range(6), strict=True),
        )


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    activity = stored(data_dir, "activity_wide").select_dtypes("number")
    summary_rows = profiling.approx_describe(spark, data_dir).collect()
    assert sorted(row.column_name for row in summary_rows) == sorted(activity.columns)
    for name, n, mean, std, minimum, *quartiles, maximum in summary_rows:
        values = activity[name].dropna().to_numpy()
        assert n == len(values)
        if n:
            expected = (
                values.mean(),
                (values - values[0]).std(ddof=1),
                values.min(),
                values.max(),
            )
            assert (mean, std, minimum, maximum) == pytest.approx(expected, 1e-7)
            for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
                assert_within_rank_error(estimate, values, probability)


def test_outlier_removal_is_exact_given_approximate_quartiles(spark, data_dir):
    purchases = stored(data_dir, "purchases")
    filtered_df = cleaning.approx_remove_outliers(spark, data_dir)
    ((q1, q3),) = collect_rows(filtered_df.select("q1", "q3").distinct())
    assert_within_rank_error(q1, purchases.amount.dropna(), 0.25)
    assert_within_rank_error(q3, purchases.amount.dropna(), 0.75)
    is_outlier = (purchases.amount < q1 - 1.5 * (q3 - q1)) | (
        purchases.amount > q3 + 1.5 * (q3 - q1)
    )
    assert_rows_equal(
        filtered_df.select("purchase_id"), purchases.purchase_id[~is_outlier]
    )


def test_approximate_top_values_are_within_error_bounds(spark, either_dir):
    purchases = stored(either_dir, "purchases").astype({"customer_id": "Int64"})
    actual = profiling.approx_categorical_profile(spark, either_dir).toPandas()
    assert actual.column_name.nunique() == 5
    for name, top_values in actual.groupby("column_name"):
        assert_top_values_within_error(top_values, purchases[name].dropna().astype(str))


def test_top_ten_values_are_returned_even_without_heavy_hitters(spark):
    df = spark.range(40_000).selectExpr(
        "string(id) AS flat", "string(greatest(id, 5000)) AS one_peak"
    )
    actual = categories.approx_categorical_profile(df).toPandas()
    pdf = df.toPandas()
    for name in df.columns:
        assert_top_values_within_error(actual[actual.column_name == name], pdf[name])
