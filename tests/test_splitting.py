"""Tests that random splits and samples are exactly sized, unbiased and independent of partitioning."""

import math

import numpy as np
import pandas as pd
import pytest

from siftwell.operators import splitting
from siftwell.queries import preparation
from tests.helpers import assert_rows_equal, expected_features, stored, table


def assert_independent_of_key(
    keys: pd.Series, is_selected: pd.Series, rate: float
) -> None:
    decile_rates = is_selected.groupby(pd.qcut(keys, 10), observed=True).mean()
    assert (
        abs(decile_rates - rate) < 5 * math.sqrt(rate * (1 - rate) / (len(keys) / 10))
    ).all()


def assert_stratified(labels: pd.Series, split: pd.Series) -> None:
    is_test = split == "test"
    n_test = math.ceil(len(split) / 5)
    assert is_test.sum() == n_test and (is_test | (split == "train")).all()
    per_class = is_test.groupby(labels, dropna=False)
    assert (abs(per_class.sum() - per_class.size() * n_test / len(split)) < 1).all()


def assert_balanced_folds(labels: pd.Series, folds: pd.Series) -> None:
    counts = pd.crosstab(labels.fillna(-1), folds)
    assert counts.columns.tolist() == [0, 1, 2, 3, 4]
    assert np.ptp(counts.to_numpy(), axis=1).max() <= 1 and np.ptp(counts.sum()) <= 1


def test_random_split_is_exactly_sized_and_unbiased(spark, data_dir):
    result = preparation.split_random(spark, data_dir).toPandas()
    assert sorted(result.row_id) == sorted(stored(data_dir, "spend_training").row_id)
    assert (result.split == "test").sum() == math.ceil(len(result) / 5)
    assert_independent_of_key(result.row_id, result.split == "test", 0.2)


def test_stratified_split_preserves_class_proportions(spark, data_dir):
    result = preparation.split_stratified(spark, data_dir).toPandas()
    assert len(result) == len(stored(data_dir, "customer_profiles"))
    assert_stratified(result.label, result.split)
    assert_independent_of_key(result.customer_id, result.split == "test", 0.2)


def test_folds_are_balanced_overall_and_per_class(spark, data_dir):
    result = preparation.stratified_folds(spark, data_dir).toPandas()
    assert len(result) == stored(data_dir, "segment_training").target.count()
    assert_balanced_folds(result.target, result.fold)


def test_injects_exact_number_of_nulls(spark, data_dir):
    result = (
        preparation.inject_missing_values(spark, data_dir)
        .toPandas()
        .set_index("row_id")
    )
    original = (
        stored(data_dir, "segment_training")
        .set_index("row_id")
        .loc[result.index, result.columns]
    )
    assert result[["basket_value", "frequency"]].isna().sum().tolist() == [
        5 * len(result) // 100,
        3 * len(result) // 100,
    ]
    assert result.fillna(original[["basket_value", "frequency"]]).equals(original)
    assert (result.basket_value.isna() & result.frequency.isna()).mean() < 0.01


def test_training_data_encodes_every_labelled_row(spark, either_dir):
    result = (
        preparation.prepare_training_data(spark, either_dir)
        .toPandas()
        .sort_values("row_id")
    )
    rows = (
        stored(either_dir, "segment_training")
        .dropna(subset=["target", "recency"])
        .sort_values("row_id")
    )
    assert result.target.tolist() == rows.target.tolist()
    np.testing.assert_array_equal(
        np.stack(result.features),
        expected_features(rows.drop(columns=["row_id", "target"])),
    )
    assert_stratified(result.target, result.split)


def test_split_depends_on_seed_not_partitioning_or_row_order(spark):
    baseline_df = splitting.train_test_split(spark.range(500, numPartitions=1), ["id"])
    assert_rows_equal(
        splitting.train_test_split(spark.range(499, -1, -1, 7), ["id"]), baseline_df
    )
    assert (
        splitting.train_test_split(spark.range(500), ["id"], seed=1)
        .exceptAll(baseline_df)
        .count()
        > 100
    )


def test_fold_sizes_are_exact_on_millions_of_rows(spark):
    folds = splitting.assign_folds(spark.range(10_000_001), ["id"], folds=3)
    assert_rows_equal(
        folds.groupBy("fold").count(), [(0, 3_333_334), (1, 3_333_334), (2, 3_333_333)]
    )


def test_rare_and_null_classes_are_stratified_identically_above_max_strata(
    spark, monkeypatch
):
    df = spark.range(203).selectExpr("id", "nullif(int(log2(id + 1)), 5) AS label")
    split = splitting.train_test_split(df, ["id"], stratify_by="label").toPandas()
    assert_stratified(split.label, split.split)
    folds = splitting.assign_folds(df, ["id"], stratify_by="label").toPandas()
    assert_balanced_folds(folds.label, folds.fold)

    monkeypatch.setattr(splitting, "MAX_STRATA", 3)
    monkeypatch.setattr(splitting, "_ROWS_PER_STRETCH", 16)
    for split_fn, expected in (
        (splitting.train_test_split, split),
        (splitting.assign_folds, folds),
    ):
        result = split_fn(df, ["id"], stratify_by="label")
        assert result.columns == list(expected.columns)
        assert_rows_equal(
            result.drop("label"), expected.drop(columns="label").itertuples(index=False)
        )


@pytest.mark.parametrize(
    ("n_rows", "share", "n_test"),
    [(0, 0.2, 0), (1, 0.2, 1), (100, 0.07, 7), (9, 0, 0), (9, 1, 9)],
)
def test_split_size_edge_cases(spark, n_rows, share, n_test):
    split = splitting.train_test_split(spark.range(n_rows), ["id"], share)
    assert_rows_equal(
        split.select("split"), ["test"] * n_test + ["train"] * (n_rows - n_test)
    )


def test_inject_nulls_can_affect_no_rows_or_all_rows(spark):
    df = table(spark, "id int, a int, b int", [(1, 1, 1), (2, 2, 2)])
    assert_rows_equal(
        splitting.inject_nulls(df, ["id"], {"a": 0.4, "b": 1}),
        [(1, 1, None), (2, 2, None)],
    )


def test_invalid_fraction_or_fold_count_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splitting.train_test_split(spark.range(5), ["id"], 20)
    with pytest.raises(ValueError, match="at least two folds"):
        splitting.assign_folds(spark.range(5), ["id"], 1)
