"""Tests that physical plans scale to large tables, covering shuffles, joins, column pruning and predicate pushdown."""

import logging
import re

import pytest

from siftwell.queries import cleaning, monitoring, preparation, profiling
from tests.helpers import assert_logged, get_executed_plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.fill_missing_mean,
        cleaning.detect_outliers_iqr,
        cleaning.remove_outliers_zscore,
        preparation.scale_minmax,
        preparation.date_features,
        preparation.dummy_encode,
        preparation.stratified_folds,
        preparation.prepare_training_data,
    ],
)
def test_fitted_transforms_avoid_shuffles_joins_and_python_udfs(spark, tiny_dir, query):
    assert not re.search(
        "Exchange|Join|Python|Arrow", get_executed_plan(query(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        profiling.value_counts,
        profiling.statistics_by_customer,
        profiling.class_histograms,
        profiling.correlation_matrix,
        preparation.dummy_encode_many_categories,
        monitoring.confusion_matrix,
        monitoring.best_experiment_runs,
    ],
)
def test_queries_avoid_cross_joins_and_single_partition_shuffles(
    spark, tiny_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(query(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiling.basic_statistics, "amount:double,quantity:bigint,discount:double"),
        (
            profiling.categorical_profile,
            "account_ref:string,source_system:string,plan:string",
        ),
        (
            monitoring.classification_report,
            "model_name:string,actual:string,predicted:string",
        ),
    ],
)
def test_queries_use_single_scan_with_column_pruning(spark, tiny_dir, query, columns):
    assert re.findall(
        "ReadSchema: struct<(.*)>", get_executed_plan(query(spark, tiny_dir))
    ) == [columns]


def test_drop_missing_rows_pushes_down_filters_when_count_logging_is_disabled(
    spark, tiny_dir, caplog
):
    caplog.set_level(logging.WARNING, "siftwell")
    assert "PushedFilters: [IsNotNull(" in get_executed_plan(
        cleaning.drop_missing_rows(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "query", [cleaning.detect_outliers_iqr, cleaning.detect_outliers_zscore]
)
def test_outlier_detection_pushes_down_filters(spark, tiny_dir, query):
    assert "PushedFilters: [Or(" in get_executed_plan(query(spark, tiny_dir))


@pytest.mark.parametrize(
    ("query", "report"),
    [
        (cleaning.drop_missing_rows, "were dropped"),
        (cleaning.drop_duplicate_rows, "were copies"),
    ],
)
def test_logging_row_counts_needs_no_extra_scan(spark, tiny_dir, logged, query, report):
    result_df = query(spark, tiny_dir)
    assert report not in logged.text
    assert get_executed_plan(result_df).count(
        "FileScan"
    ) == 1 and "ExistingRDD" not in get_executed_plan(result_df)
    result_df.write.format("noop").mode("append").save()
    assert_logged(logged, report)
