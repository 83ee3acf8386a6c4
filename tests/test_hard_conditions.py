"""Tests for task retries, empty tables and wide tables with hundreds of columns."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from siftwell.models.dataset import prepare_training_data
from siftwell.models.forest import RandomForest
from siftwell.models.trained import TrainedModel
from siftwell.operators import (
    correlation,
    missing,
    outliers,
    quality,
    scaling,
    splitting,
)
from siftwell.operators.ranking import with_surrogate_key
from siftwell.queries import cleaning, monitoring, preparation, profiling, storage
from siftwell.sources.csv_tables import read_typed_csv, write_csv
from tests.helpers import NAN, assert_rows_equal, create_numeric_dataframe


@pytest.fixture(scope="module")
def steady(spark):
    return spark.range(0, 600, 1, 2).selectExpr(
        "id", "sin(id) AS x", "int(sin(id) > 0.5) AS y"
    )


@pytest.fixture(scope="module")
def flaky(steady):
    """Return the same rows as ``steady``, but fail partition 0's first attempt after it has emitted its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return steady.mapInArrow(fail_once, steady.schema)


def test_task_retries_write_and_count_each_row_once(spark, steady, flaky, tmp_path):
    assert write_csv(flaky, tmp_path) == 600
    assert_rows_equal(read_typed_csv(spark, tmp_path, steady.schema), steady)


def test_task_retries_do_not_change_keys_folds_or_predictions(steady, flaky):
    def fit_and_predict(df):
        return TrainedModel.fit(
            RandomForest(trees=8), prepare_training_data(df, "y", ["id"]).train
        ).predict(df)

    assert_rows_equal(
        with_surrogate_key(flaky, "key"), with_surrogate_key(steady, "key")
    )
    assert_rows_equal(
        splitting.assign_folds(flaky, ["id"]), splitting.assign_folds(steady, ["id"])
    )
    assert_rows_equal(fit_and_predict(flaky), fit_and_predict(steady))


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(tiny_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (profiling.describe_numeric, 5),
        (profiling.correlation_matrix, 41 * 41),
        (profiling.data_profile, 0),
        (profiling.value_counts, 0),
        (profiling.approx_categorical_profile, 0),
        (profiling.monthly_profile_shift, 0),
        (cleaning.compare_missing_strategies, 15),
        (cleaning.drop_duplicate_rows, 0),
        (cleaning.validate_and_clean, 0),
        (cleaning.outlier_counts, 40),
        (preparation.dummy_encode, 0),
        (preparation.dummy_encode_many_categories, 0),
        (preparation.stratified_folds, 0),
        (preparation.inject_missing_values, 0),
        (preparation.apply_fitted_preprocessing, 0),
        (monitoring.model_accuracy, 0),
        (monitoring.append_experiment_log, 0),
        (storage.upsert_customer_updates, 0),
    ],
)
def test_queries_handle_empty_tables(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows


def test_operators_handle_wide_tables(spark):
    values = np.random.default_rng(11).uniform(size=(300, 60))
    values[0, 0], values[1, 1], values[-1] = NAN, 99, values[-2]
    wide_df = create_numeric_dataframe(
        spark, 2, **{f"c{index}": column for index, column in enumerate(values)}
    )
    medians_df = (
        quality.quality_report(wide_df).filter("metric = 'median'").select("number")
    )
    assert_rows_equal(medians_df, np.nanmedian(values, axis=1).tolist())
    assert_rows_equal(
        correlation.high_correlations(wide_df, 0.99), [("c298", "c299", 1.0)]
    )
    cleaned_df = scaling.scale(
        outliers.remove_outliers(missing.drop_missing(wide_df), method="zscore")
    )
    assert len(cleaned_df.collect()) == 58
